"""Zone trends against SQL, and quarter-hour vendor counts against plain Python."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from cablake.plans import trends
from cablake.streaming import rides
from tests.oracle import assert_same_rows


def test_zone_revenue_trend(spark, small_dir):
    assert_same_rows(trends.zone_revenue_trend(spark, small_dir), small_dir, trends.ZONE_REVENUE_TREND_SQL)


def test_vendor_windows(spark, small_dir):
    decoded = rides.valid_rides(spark.read.parquet(f"{small_dir}/ride_messages.parquet")).toPandas()
    expected: Counter = Counter()
    for r in decoded.itertuples():
        start = pd.Timestamp(r.tpep_pickup_datetime).floor("15min")
        if r.timestamp <= start + pd.Timedelta(minutes=135):
            expected[(start, r.vendor_id)] += 1
    found = rides.stream_vendor_windows(spark, small_dir).collect()
    assert {(pd.Timestamp(r.window_start), r.vendor_id): r.rides for r in found} == expected
    assert all(r.window_end - r.window_start == pd.Timedelta(minutes=15) for r in found)
