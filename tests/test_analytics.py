import math

import pytest
from pyspark.sql import functions as F

from cablake.plans import analytics as an
from tests.oracle import assert_same_rows, duck

EXACT = [
    ("zone_pair_monthly", an.ZONE_PAIR_MONTHLY_SQL),
    ("borough_monthly_revenue", an.BOROUGH_MONTHLY_REVENUE_SQL),
    ("payment_mix_monthly", an.PAYMENT_MIX_MONTHLY_SQL),
    ("top_zones_by_revenue", an.TOP_ZONES_BY_REVENUE_SQL),
    ("tip_share_by_zone", an.TIP_SHARE_BY_ZONE_SQL),
    ("trip_duration_profile", an.TRIP_DURATION_PROFILE_SQL),
    ("zone_hourly_demand", an.ZONE_HOURLY_DEMAND_SQL),
    ("zone_weekly_profile", an.ZONE_WEEKLY_PROFILE_SQL),
    ("airport_trips_monthly", an.AIRPORT_TRIPS_MONTHLY_SQL),
    ("fhv_base_monthly", an.FHV_BASE_MONTHLY_SQL),
    ("service_market_share", an.SERVICE_MARKET_SHARE_SQL),
    ("trip_quality_report", an.TRIP_QUALITY_REPORT_SQL),
    ("duplicate_trip_keys", an.DUPLICATE_TRIP_KEYS_SQL),
    ("borough_revenue_rollup", an.BOROUGH_REVENUE_ROLLUP_SQL),
    ("trip_speed_outliers", an.TRIP_SPEED_OUTLIERS_SQL),
    ("fhv_hourly_profile", an.FHV_HOURLY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_sql(spark, small_dir, odd_dir, name, sql):
    for d in (small_dir, odd_dir):
        assert_same_rows(getattr(an, name)(spark, d), d, sql)


def test_shares_sum_to_one(spark, small_dir):
    for name, keys in (
        ("payment_mix_monthly", ["service_type", "month"]),
        ("service_market_share", ["month"]),
        ("zone_weekly_profile", ["PULocationID"]),
    ):
        sums = getattr(an, name)(spark, small_dir).groupBy(*keys).agg(F.sum("share").alias("s"))
        assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0, name


def test_approx_distinct_bases(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {r.month: (r.trips, r.bases) for r in an.approx_distinct_bases_monthly(spark, d).collect()}
        exact = duck(d).execute(
            "SELECT date_trunc('month', pickup_datetime), count(*), "
            "count(DISTINCT upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g'))) "
            "FROM fhv_trips GROUP BY 1"
        ).fetchall()
        assert len(got) == len(exact)
        for m, trips, bases in exact:
            assert got[m][0] == trips
            if bases < 50:
                assert got[m][1] == bases
            else:
                assert abs(got[m][1] - bases) <= 0.05 * bases


def test_approx_quantiles_rank_error(spark, small_dir):
    df = an.approx_distance_quantiles(spark, small_dir)
    con = duck(small_dir)
    rows = df.collect()
    assert rows
    for r in rows:
        table, col = ("green_trips", "lpep_pickup_datetime") if r.service_type == "green" else ("yellow_trips", "tpep_pickup_datetime")
        vals = sorted(
            v for (v,) in con.execute(
                f"SELECT trip_distance FROM {table} WHERE trip_distance IS NOT NULL AND date_trunc('month', {col}) = ?",
                [r.month],
            ).fetchall()
        )
        assert len(vals) == r.trips
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            lo = sum(1 for v in vals if v < got) + 1
            hi = sum(1 for v in vals if v <= got)
            slack = 0.01 * len(vals)
            assert lo - slack <= target <= hi + slack, (r, q)


def test_heavy_pairs(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        got = {(r.PULocationID, r.DOLocationID): r.approx_trips for r in an.approx_heavy_zone_pairs(spark, d).collect()}
        con = duck(d)
        total = con.execute("SELECT count(*) FROM yellow_trips").fetchall()[0][0]
        exact = con.execute(
            "SELECT PULocationID, DOLocationID, count(*) FROM yellow_trips GROUP BY 1, 2"
        ).fetchall()
        for pu, do, n in exact:
            if n >= 0.01 * total:
                assert (pu, do) in got and abs(got[(pu, do)] - n) <= 0.001 * total
            if n < 0.009 * total:
                assert (pu, do) not in got
