"""Inputs that break naive code: tables of many files, uneven streams, odd numbers and stray line ends."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from cablake.functions.codes import base_number_label
from cablake.functions.money import exact_sum
from cablake.plans import ingest, lake
from cablake.schemas import GREEN, YELLOW
from cablake.sources.raw_lines import monthly_lines, parse_service_files
from cablake.streaming import publish, rides
from cablake.streaming.codec import decode

STREAMS = {
    "decode": rides.ride_stream_decode,
    "dedup": rides.ride_stream_dedup,
    "vendors": rides.vendor_ride_counts,
    "zones": rides.stream_zone_revenue,
    "hours": rides.stream_hourly_zone_counts,
    "late": rides.stream_late_rides,
}


@pytest.mark.parametrize("name", STREAMS)
def test_topic_in_many_files(spark, tiny_dir, tmp_path, name):
    src = spark.read.parquet(f"{tiny_dir}/ride_messages.parquet")
    src.repartition(5, "offset").write.parquet(f"{tmp_path}/ride_messages.parquet")
    expected = sorted(map(repr, STREAMS[name](spark, tiny_dir).collect()))
    assert sorted(map(repr, STREAMS[name](spark, str(tmp_path)).collect())) == expected and expected


@pytest.mark.parametrize("name", STREAMS)
def test_empty_topic(spark, tiny_dir, tmp_path, name):
    spark.read.parquet(f"{tiny_dir}/ride_messages.parquet").limit(0).write.parquet(f"{tmp_path}/ride_messages.parquet")
    assert STREAMS[name](spark, str(tmp_path)).collect() == []


def test_uneven_partitions_and_restarts(spark, tiny_dir, tmp_path):
    """One topic partition after the other, newest files first, gives what a single batch gives."""
    src = spark.read.parquet(f"{tiny_dir}/ride_messages.parquet")
    run, hours = rides.StreamRun.under(f"{tmp_path}/log"), rides.StreamRun.under(f"{tmp_path}/hours")
    middle = src.agg(F.median(F.unix_micros(F.col("timestamp").cast("timestamp")))).first()[0]
    newer = F.unix_micros(F.col("timestamp").cast("timestamp")) >= middle
    for k, part in enumerate([newer & (F.col("partition") == 1), newer & (F.col("partition") == 0), ~newer]):
        src.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        topic = rides.topic_folder_source(spark, f"{tmp_path}/topic")
        rides.run_available(rides.start_message_log(topic, run))
        rides.run_available(rides.start_hourly_zone_counts(topic, hours))
    kept = rides.without_resends(spark.read.parquet(f"{run.output}/log")).collect()
    assert sorted(map(repr, kept)) == sorted(map(repr, rides.ride_stream_dedup(spark, tiny_dir).collect()))
    counts = rides.hourly_zone_counts(spark, hours).collect()
    assert sorted(map(repr, counts)) == sorted(map(repr, rides.stream_hourly_zone_counts(spark, tiny_dir).collect()))


def test_resend_window_counts_microseconds(spark):
    # Made-up messages: copies an hour, and an hour and 50 microseconds, after the first.
    rows = [(0, 1, "1", "2020-01-01 00:00:00"), (0, 2, "1", "2020-01-01 01:00:00"), (0, 3, "1", "2020-01-01 02:00:00.000050")]
    log = spark.createDataFrame(rows, "partition int, offset long, key string, at string").select(
        "*", F.lit(b"x").alias("value"), F.lit("d").alias("digest"), F.to_timestamp_ntz("at").alias("timestamp")
    )
    assert [r.offset for r in rides.without_resends(log).orderBy("offset").collect()] == [1, 3]


def test_sums_hold_any_double(spark):
    rows = [("plain", 0.1), ("plain", 0.2), ("tiny", 4e-7), ("tiny", 3e-7), ("big", 1e300), ("big", 1.0), ("nan", math.nan)]
    rows += [("nan", 1.0), ("inf", math.inf), ("inf", 2.5), ("none", None)]
    sums = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(exact_sum("v")).collect())
    assert math.isnan(sums.pop("nan"))
    assert sums == {"plain": 0.3, "tiny": pytest.approx(7e-7, abs=1e-15), "big": 1e300, "inf": math.inf, "none": None}


def _ride(**changes) -> dict:
    # A made-up ride message.
    times = {"tpep_pickup_datetime": ["2020-01-01 00:00:00"], "tpep_dropoff_datetime": ["2020-01-01 00:10:00"]}
    money = dict.fromkeys(
        "trip_distance fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount"
        " congestion_surcharge".split(),
        "1.50",
    )
    counts = dict.fromkeys("passenger_count rate_code_id pu_location_id do_location_id".split(), 1)
    return {"vendor_id": "1", "store_and_fwd_flag": "N", "payment_type": "1"} | times | money | counts | changes


def test_messages_must_be_one_strict_json_object(spark):
    good = json.dumps(_ride())
    cases = [
        (good, True),
        (good + "\n", True),
        (good.replace('"', "'"), False),
        (good + good, False),
        (good + " junk}", False),
        (json.dumps(_ride(fare_amount="1.50\n")), False),
        (json.dumps(_ride(tpep_pickup_datetime=["2020-01-01 00:00:00\n"])), False),
    ]
    rows = [(k, text.encode()) for k, (text, _) in enumerate(cases)]
    found = decode(spark.createDataFrame(rows, "key int, value binary")).orderBy("key").collect()
    assert [r.valid for r in found] == [ok for _, ok in cases]


def _lines(spark, folder: str, texts: list[str], service=YELLOW):
    rows = [(f"{folder}/a.csv", n, text) for n, text in enumerate([service.header, *texts], 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


TRIP = "1,2020-01-01 00:00:00,2020-01-01 00:10:00,1,0.0,1,N,1,2,1,7.0,0.5,0.5,0.0,0.0,0.3,8.3,0.0"


def test_line_ends_in_fields(spark):
    parsed = parse_service_files(_lines(spark, "raw/yellow/2020/01", [TRIP, TRIP + "\r", TRIP + "\r\r"]), YELLOW)
    assert (parsed.rows.count(), parsed.rejects.count()) == (2, 1)
    labels = spark.createDataFrame([("B00021",), ("B00021\n",)], "b string").select(base_number_label("b")).collect()
    assert labels[0][0] is not None and labels[1][0] is None


def test_files_in_subfolders_and_pruned_months(spark, tmp_path):
    lines = _lines(spark, "raw/yellow/2020/01/east/one", [TRIP])
    assert parse_service_files(lines, YELLOW, months=[(2020, 1)]).rows.count() == 1
    lines.write.parquet(f"{tmp_path}/lines")
    chosen = monthly_lines(spark.read.parquet(f"{tmp_path}/lines"), "yellow", [(2020, 1)])
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_path,raw/yellow/2020/01/)" in plan


def test_reloaded_month_replaces_even_with_nothing(spark, tmp_path):
    root = f"{tmp_path}/lake"
    both = _lines(spark, "raw/yellow/2020/01", [TRIP]).unionByName(_lines(spark, "raw/yellow/2020/02", [TRIP]))
    assert ingest.backfill(spark, both, root, "yellow", 2020, (m for m in (1, 2))).data.count() == 2
    ingest.backfill(spark, _lines(spark, "raw/yellow/2020/01", ["broken"]), root, "yellow", 2020, [1])
    assert [r.month for r in ingest.read_lake(spark, root, "yellow").select("month").collect()] == [2]


def test_oversized_amounts_are_rejected_and_the_rest_sent(spark, tmp_path):
    huge = TRIP.replace(",7.0,", ",1e30,")
    out = publish.ride_messages_from_lines(_lines(spark, "raw/yellow/2020/01", [TRIP, huge, TRIP]))
    assert out.rejects.count() == 1
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert [r.valid for r in decode(out.messages).collect()] == [True, True]
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    for _ in range(2):
        publish.publish(out.messages, topic_folder=f"{tmp_path}/topic")
    sent = spark.read.parquet(f"{tmp_path}/topic")
    assert sent.count() == sent.select("partition", "offset").distinct().count() == 4


def test_external_table_over_partition_folders(spark, tiny_dir, tmp_path):
    trips = spark.read.parquet(f"{tiny_dir}/green_trips.parquet")
    trips.write.partitionBy("VendorID").parquet(f"{tmp_path}/green_trips.parquet")
    table = lake.external_trip_table(spark, str(tmp_path))
    assert table.columns == list(GREEN.names) and table.count() == trips.count() > 0
