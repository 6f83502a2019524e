"""Zoneless trip times must not move with the session time zone."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from cablake.functions.codes import trip_key
from cablake.functions.time import format_seconds, hour_start, month_start, parse_timestamp


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def test_buckets_and_keys_ignore_session_zone(new_york):
    # 02:30 on 2020-03-08 does not exist in New York (clocks jump from 02:00 to 03:00).
    df = new_york.createDataFrame([(1, "2020-03-08 02:30:15")], "v int, t string").select(
        "v", F.col("t").cast("timestamp_ntz").alias("t")
    )
    r = df.select(
        hour_start("t").alias("h"),
        month_start("t").alias("m"),
        format_seconds("t").alias("s"),
        trip_key("v", "t").alias("k"),
        parse_timestamp(F.lit("2020-03-08 02:30:15")).alias("p"),
    ).first()
    assert r.h == dt.datetime(2020, 3, 8, 2, 0)
    assert r.m == dt.datetime(2020, 3, 1)
    assert r.s == "2020-03-08 02:30:15"
    assert r.k == hashlib.md5(b"1-2020-03-08 02:30:15").hexdigest()
    assert r.p == dt.datetime(2020, 3, 8, 2, 30, 15)


def test_jobs_match_sql_under_a_daylight_saving_zone(new_york, small_dir):
    from cablake.plans import analytics, reports, warehouse
    from tests.oracle import assert_same_rows

    assert_same_rows(reports.monthly_revenue_report(new_york, small_dir), small_dir, reports.MONTHLY_REVENUE_SQL)
    assert_same_rows(warehouse.stage_green(new_york, small_dir), small_dir, warehouse.STAGE_GREEN_SQL)
    assert_same_rows(analytics.zone_weekly_profile(new_york, small_dir), small_dir, analytics.ZONE_WEEKLY_PROFILE_SQL)


def test_stream_results_ignore_session_zone(spark, small_dir):
    from cablake.streaming import rides

    def run():
        return (
            sorted(map(tuple, rides.stream_late_rides(spark, small_dir).collect())),
            sorted(map(tuple, rides.stream_hourly_zone_counts(spark, small_dir).collect())),
        )

    old = spark.conf.get("spark.sql.session.timeZone")
    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert run() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
