"""Silent zones and turnarounds against brute force, with the topic in one batch and in several."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cablake.schemas import TOPIC
from cablake.streaming import encounters, rides
from tests.test_streaming import py_decode


def _rides(messages: pd.DataFrame) -> list[dict]:
    decoded = [(m, py_decode(bytes(m.value))) for m in messages.itertuples(index=False)]
    return [{"id": (m.partition, m.offset), "timestamp": m.timestamp.to_pydatetime(), **d} for m, d in decoded if d]


def _silent(messages: pd.DataFrame) -> set:
    times, end = defaultdict(set), messages["timestamp"].max().to_pydatetime()
    for r in _rides(messages):
        times[r["pu_location_id"]].add(r["timestamp"])
    hour, out = dt.timedelta(hours=1), set()
    for zone, found in times.items():
        found = sorted(found)
        out |= {(zone, a) for a, b in zip(found, [*found[1:], end]) if b - a > hour}
    return out


def _turnarounds(messages: pd.DataFrame) -> set:
    late, by_zone = dt.timedelta(hours=2), defaultdict(list)
    found = _rides(messages)
    for r in found:
        if r["timestamp"] <= r["tpep_pickup_datetime"] + late:
            by_zone[r["pu_location_id"]].append(r)
    return {
        (*a["id"], *b["id"], a["do_location_id"], a["tpep_dropoff_datetime"], b["tpep_pickup_datetime"])
        for a in found if a["timestamp"] <= a["tpep_dropoff_datetime"] + late
        for b in by_zone[a["do_location_id"]]
        if a["id"] != b["id"] and dt.timedelta(0) <= b["tpep_pickup_datetime"] - a["tpep_dropoff_datetime"] <= dt.timedelta(minutes=10)
    }


@pytest.fixture(scope="module")
def busy_topic(spark, small_dir, tmp_path_factory):
    """The topic's messages squeezed into fewer days, so that rides meet; made up for the test."""
    src = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    value, day = F.decode("value", "UTF-8"), r"20(\d\d)-\d\d-\d\d "
    value = F.regexp_replace(F.regexp_replace(value, day, "20$1-03-05 "), r'"do_location_id": ?\d+', '"do_location_id": 132')
    value = F.regexp_replace(value, r'"pu_location_id": ?\d+', F.concat(F.lit('"pu_location_id": '), F.when(F.col("offset") % 3 == 0, 132).otherwise(F.col("offset") % 9).cast("string")))
    clock = F.to_timestamp_ntz(F.concat(F.lit("2020-03-05 "), F.date_format("timestamp", "HH:mm:ss")))
    path = str(tmp_path_factory.mktemp("busy") / "ride_messages.parquet")
    rows = src.withColumns({"value": F.encode(value, "UTF-8"), "timestamp": clock})
    rows.select(*TOPIC.names).coalesce(1).write.parquet(path)
    return path


def _in_batches(spark, path, folder, start):
    """Run ``start`` over the topic's thirds in order of time, stopping and restarting in between."""
    src = spark.read.parquet(path)
    times = [r[0] for r in src.select("timestamp").orderBy("timestamp").collect()]
    cuts = [times[0], times[len(times) // 3], times[2 * len(times) // 3], times[-1] + dt.timedelta(seconds=1)]
    run = rides.StreamRun.under(f"{folder}/run")
    for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
        inside = (F.col("timestamp") >= F.lit(low).cast("timestamp_ntz")) & (F.col("timestamp") < F.lit(high).cast("timestamp_ntz"))
        src.where(inside).coalesce(1).write.parquet(f"{folder}/topic/part{k}")
        for _ in range(2):
            source = spark.readStream.schema(TOPIC).option("recursiveFileLookup", "true").parquet(f"{folder}/topic")
            rides.run_available(start(source, run))
    return spark.read.parquet(run.output)


def test_silent_zones(spark, small_dir, tmp_path):
    path = f"{small_dir}/ride_messages.parquet"
    expected = _silent(pd.read_parquet(path))
    for found in (encounters.stream_silent_zones(spark, small_dir), _in_batches(spark, path, str(tmp_path), encounters.start_silent_zones)):
        rows = [tuple(r) for r in found.collect()]
        assert set(rows) == expected and len(rows) == len(expected)


def test_silent_zones_of_a_busy_day(spark, busy_topic, tmp_path):
    rows = [tuple(r) for r in _in_batches(spark, busy_topic, str(tmp_path), encounters.start_silent_zones).collect()]
    expected = _silent(pd.read_parquet(busy_topic))
    assert set(rows) == expected and len(rows) == len(expected) > 0


def test_turnarounds(spark, small_dir, busy_topic, tmp_path):
    expected = _turnarounds(pd.read_parquet(f"{small_dir}/ride_messages.parquet"))
    rows = [tuple(r) for r in encounters.stream_turnarounds(spark, small_dir).collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    expected = _turnarounds(pd.read_parquet(busy_topic))
    rows = [tuple(r) for r in _in_batches(spark, busy_topic, str(tmp_path), encounters.start_turnarounds).collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 100
