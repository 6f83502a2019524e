"""Streaming jobs against brute-force Python versions of the same rules."""

import datetime as dt
import decimal
import json
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cablake.schemas import RIDE_FIELDS
from cablake.streaming import rides
from cablake.streaming.codec import RIDE_COLUMNS
from cablake.streaming.publish import ride_messages_from_lines

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
DEC = re.compile(r"^-?\d+(\.\d+)?$")



def py_decode(value: bytes):
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, kind in RIDE_FIELDS:
        v = obj.get(name)
        if v is None:
            return None
        if kind == "string":
            if not isinstance(v, str):
                return None
            out[name] = v
        elif kind == "int":
            if isinstance(v, bool) or not isinstance(v, int) or not (-(2**31) <= v < 2**31):
                return None
            out[name] = v
        elif kind == "decimal":
            if not isinstance(v, str) or not DEC.match(v):
                return None
            out[name] = decimal.Decimal(v)
        else:
            if not isinstance(v, list) or len(v) != 1 or not isinstance(v[0], str) or not TIME.match(v[0]):
                return None
            try:
                out[name] = dt.datetime.strptime(v[0], "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None
    return out


@pytest.fixture(scope="module")
def messages(small_dir):
    return pd.read_parquet(f"{small_dir}/ride_messages.parquet")


@pytest.fixture(scope="module")
def expected(messages):
    rows = []
    for m in messages.itertuples(index=False):
        d = py_decode(bytes(m.value))
        if d is not None:
            rows.append({"partition": m.partition, "offset": m.offset, "timestamp": m.timestamp, **d})
    return rows


def test_decode_matches_python(spark, small_dir, expected):
    got = rides.ride_stream_decode(spark, small_dir)
    assert got.columns == ["partition", "offset", *RIDE_COLUMNS]
    rows = {(r.partition, r.offset): r for r in got.collect()}
    assert len(rows) == len(expected) == got.count()
    for e in expected:
        r = rows[(e["partition"], e["offset"])]
        for name in RIDE_COLUMNS:
            a, b = getattr(r, name), e[name]
            assert a == b, (name, a, b)


def test_decode_rejects_made_up_bad_messages(spark):
    # Made-up ride messages: one good, the others each breaking one rule of the format.
    good = {
        "vendor_id": "1", "tpep_pickup_datetime": ["2020-01-01 00:00:00"],
        "tpep_dropoff_datetime": ["2020-01-01 00:10:00"], "passenger_count": 1, "trip_distance": "1.50",
        "rate_code_id": 1, "store_and_fwd_flag": "N", "pu_location_id": 1, "do_location_id": 2,
        "payment_type": "1", "fare_amount": "7.00", "extra": "0.50", "mta_tax": "0.50", "tip_amount": "1.00",
        "tolls_amount": "0.00", "improvement_surcharge": "0.30", "total_amount": "9.30",
        "congestion_surcharge": "2.50",
    }
    variants = [good]
    for change in (
        {"passenger_count": "1"}, {"tpep_pickup_datetime": []}, {"vendor_id": None}, {"fare_amount": 7.0},
        {"tpep_dropoff_datetime": ["2020-02-30 00:00:00"]}, {"rate_code_id": 1.5},
    ):
        variants.append({**good, **change})
    missing = dict(good)
    del missing["extra"]
    variants.append(missing)
    values = [json.dumps(v).encode() for v in variants] + [json.dumps(good).encode()[:40], b"\xff\xfe"]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "key string, value binary")
    from cablake.streaming.codec import decode
    flags = [r.valid for r in decode(df).orderBy(F.col("key").cast("int")).collect()]
    assert flags == [True] + [False] * (len(values) - 1)
    assert [py_decode(v) is not None for v in values] == flags


def test_vendor_and_zone_counts(spark, small_dir, expected):
    got = {r.vendor_id: r["count"] for r in rides.vendor_ride_counts(spark, small_dir).collect()}
    assert got == dict(Counter(e["vendor_id"] for e in expected))
    zones = rides.stream_zone_revenue(spark, small_dir).collect()
    exp = defaultdict(lambda: [0, decimal.Decimal(0)])
    for e in expected:
        exp[e["pu_location_id"]][0] += 1
        exp[e["pu_location_id"]][1] += e["total_amount"]
    assert {r.pu_location_id: [r.rides, r.total_amount] for r in zones} == dict(exp)


def _deadline(e):
    hour = e["tpep_pickup_datetime"].replace(minute=0, second=0, microsecond=0)
    return hour, hour + dt.timedelta(hours=3)


def test_hourly_counts_and_late_rides(spark, small_dir, expected):
    exp_counts = Counter()
    exp_late = {}
    for e in expected:
        hour, deadline = _deadline(e)
        ts = pd.Timestamp(e["timestamp"]).to_pydatetime()
        if ts <= deadline:
            exp_counts[(hour, e["pu_location_id"])] += 1
        else:
            delay = (ts - e["tpep_dropoff_datetime"]).total_seconds() / 60
            exp_late[(e["partition"], e["offset"])] = int(delay // 1)
    got = {(r.hour, r.pu_location_id): r.rides for r in rides.stream_hourly_zone_counts(spark, small_dir).collect()}
    assert got == dict(exp_counts)
    late = {(r.partition, r.offset): r.delay_minutes for r in rides.stream_late_rides(spark, small_dir).collect()}
    assert late == exp_late and len(late) > 0


def test_dedup_matches_python(spark, small_dir, messages):
    order = messages.sort_values(["timestamp", "partition", "offset"])
    last = {}
    keep = set()
    for m in order.itertuples(index=False):
        k = (m.key, bytes(m.value))
        ts = pd.Timestamp(m.timestamp)
        if k not in last or ts - last[k] > pd.Timedelta(hours=1):
            keep.add((m.partition, m.offset))
        last[k] = ts
    got = rides.ride_stream_dedup(spark, small_dir)
    pairs = [(r.partition, r.offset) for r in got.select("partition", "offset").collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == keep and len(keep) < len(messages)


def test_restart_neither_loses_nor_repeats(spark, small_dir, tmp_path, expected):
    src = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    folder = str(tmp_path / "topic")
    first, second = src.where("partition = 0"), src.where("partition = 1")
    first.coalesce(1).write.parquet(folder + "/part0")
    run = rides.StreamRun.under(str(tmp_path / "run"))
    counts = rides.StreamRun.under(str(tmp_path / "counts"))

    def source():
        return spark.readStream.schema(src.schema).option("recursiveFileLookup", "true").parquet(folder)

    rides.run_available(rides.start_decode(source(), run))
    rides.run_available(rides.start_vendor_counts(source(), counts))
    second.coalesce(1).write.parquet(folder + "/part1")
    for _ in range(2):  # the second pass finds nothing new
        rides.run_available(rides.start_decode(source(), run))
        rides.run_available(rides.start_vendor_counts(source(), counts))
    decoded = spark.read.parquet(run.output + "/valid")
    assert decoded.count() == len(expected)
    assert decoded.select("partition", "offset").distinct().count() == len(expected)
    got = {r.vendor_id: r["count"] for r in rides.latest_state(spark, counts.output + "/state").collect()}
    assert got == dict(Counter(e["vendor_id"] for e in expected))
    quarantined = spark.read.parquet(run.output + "/quarantine")
    assert quarantined.count() + len(expected) == src.count()


def test_publish_round_trip(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_file_lines.parquet")
    pub = ride_messages_from_lines(lines)
    msgs = pub.messages
    from cablake.streaming.codec import decode
    d = decode(msgs)
    assert d.where("NOT valid").count() == 0
    assert d.count() > 0 and pub.rejects.count() > 0
    from cablake.schemas import YELLOW
    from cablake.sources.raw_lines import parse_service_files
    rows = parse_service_files(lines, YELLOW, require_all_fields=True).rows
    assert msgs.count() == rows.count()
    back = d.select(F.col("pu_location_id").alias("z"), F.col("total_amount").cast("double").alias("t"))
    orig = rows.select(F.col("PULocationID").alias("z"), F.col("total_amount").alias("t"))
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    assert d.where(F.col("key") != F.col("pu_location_id").cast("string")).count() == 0


def test_odd_tables(spark, odd_dir):
    messages = pd.read_parquet(f"{odd_dir}/ride_messages.parquet")
    decoded = [py_decode(bytes(v)) for v in messages["value"]]
    valid = sum(d is not None for d in decoded)
    assert rides.ride_stream_decode(spark, odd_dir).count() == valid
    got = {r.vendor_id: r["count"] for r in rides.vendor_ride_counts(spark, odd_dir).collect()}
    assert got == dict(Counter(d["vendor_id"] for d in decoded if d is not None))


def test_dedup_restart_in_log_order(spark, small_dir, tmp_path, messages):
    src = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    cut = messages["timestamp"].sort_values().iloc[len(messages) // 2]
    folder = str(tmp_path / "topic")
    src.where(F.col("timestamp") < F.lit(cut)).coalesce(1).write.parquet(folder + "/part0")
    run = rides.StreamRun.under(str(tmp_path / "run"))

    def start():
        source = spark.readStream.schema(src.schema).option("recursiveFileLookup", "true").parquet(folder)
        return rides.start_message_log(source, run)

    rides.run_available(start())
    src.where(F.col("timestamp") >= F.lit(cut)).coalesce(1).write.parquet(folder + "/part1")
    rides.run_available(start())
    rides.run_available(start())
    kept = [(r.partition, r.offset) for r in rides.without_resends(spark.read.parquet(run.output + "/log")).collect()]
    order = messages.sort_values(["timestamp", "partition", "offset"])
    last, expect = {}, set()
    for m in order.itertuples(index=False):
        k = (m.key, bytes(m.value))
        if k not in last or pd.Timestamp(m.timestamp) - last[k] > pd.Timedelta(hours=1):
            expect.add((m.partition, m.offset))
        last[k] = pd.Timestamp(m.timestamp)
    assert len(kept) == len(set(kept)) and set(kept) == expect


def test_vendor_snapshots_show_all_counts_in_order(spark, small_dir, tmp_path, expected, capsys):
    q = rides.start_vendor_snapshots(rides.ride_topic(spark, small_dir), str(tmp_path / "ck"), every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    printed = [tuple(cell.strip() for cell in line.strip("|").split("|")) for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    counts = Counter(e["vendor_id"] for e in expected)
    assert printed == [("vendor_id", "count"), *((vendor, str(counts[vendor])) for vendor in sorted(counts))]


def test_bounded_batches_give_the_same_counts(spark, small_dir, tmp_path, expected):
    src = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    folder = str(tmp_path / "topic")
    src.repartition(4).write.parquet(folder)
    run = rides.StreamRun.under(str(tmp_path / "run"))
    topic = rides.topic_folder_source(spark, folder, max_files_per_trigger=1)
    q = rides.run_available(rides.start_vendor_counts(topic, run))
    assert q.lastProgress["batchId"] >= 3
    got = {r.vendor_id: r["count"] for r in rides.latest_state(spark, run.output + "/state").collect()}
    assert got == dict(Counter(e["vendor_id"] for e in expected))
