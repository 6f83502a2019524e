import pytest
from pyspark.sql import functions as F

from cablake.operators.quality import CheckFailed
from cablake.plans import warehouse as wh
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_staging_matches_sql(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    g = wh.stage_green(spark, d)
    assert g.columns == wh.STAGING_COLUMNS
    assert_same_rows(g, d, wh.STAGE_GREEN_SQL)
    assert_same_rows(wh.stage_yellow(spark, d), d, wh.STAGE_YELLOW_SQL)
    assert spark.table("stg_green_tripdata").count() == g.count()


def test_staging_types(spark, tiny_dir):
    types = dict((f.name, f.dataType.simpleString()) for f in wh.stage_yellow(spark, tiny_dir).schema.fields)
    assert types["trip_distance"] == "decimal(38,9)"
    assert types["pickup_datetime"] == "timestamp_ntz"
    assert types["trip_type"] == "int"
    row = wh.stage_yellow(spark, tiny_dir).select("trip_type", "ehail_fee").distinct().collect()
    assert [(r.trip_type, float(r.ehail_fee)) for r in row] == [(1, 0.0)]


def test_dedup_keeps_one_whole_row(spark):
    # Two different trips share a vendor and pickup second; a third row repeats one exactly.
    rows = [
        (1, "2020-01-01 10:00:00", "2020-01-01 10:10:00", "N", 1, 10, 20, 1, 1.5, 7.0, 0.5, 0.5, 1.0, 0.0, None, 0.3, 9.3, 1, 1, 0.0),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:20:00", "N", 1, 11, 21, 2, 3.0, 12.0, 0.5, 0.5, 0.0, 0.0, None, 0.3, 13.3, 2, 1, 0.0),
        (1, "2020-01-01 10:00:00", "2020-01-01 10:10:00", "N", 1, 10, 20, 1, 1.5, 7.0, 0.5, 0.5, 1.0, 0.0, None, 0.3, 9.3, 1, 1, 0.0),
        (None, "2020-01-01 11:00:00", "2020-01-01 11:10:00", None, None, 5, 6, None, 1.0, 5.0, 0.0, 0.5, 0.0, 0.0, None, 0.3, 5.8, None, None, None),
    ]
    from cablake.schemas import GREEN
    df = spark.createDataFrame(rows, GREEN.schema.simpleString().replace("timestamp_ntz", "string"))
    df = df.withColumn("lpep_pickup_datetime", F.col("lpep_pickup_datetime").cast("timestamp_ntz"))
    df = df.withColumn("lpep_dropoff_datetime", F.col("lpep_dropoff_datetime").cast("timestamp_ntz"))
    out = wh.stage(df, GREEN).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.pickup_locationid, r.dropoff_locationid, float(r.total_amount)) == (10, 20, 9.3)
    import hashlib
    assert r.tripid == hashlib.md5(b"1-2020-01-01 10:00:00").hexdigest()
    assert r.payment_type_description == "Credit Card"


def test_fact_and_dim(spark, small_dir):
    fact = wh.fact_trips(spark, small_dir)
    assert fact.columns == wh.FACT_COLUMNS
    assert_same_rows(fact, small_dir, wh.FACT_TRIPS_SQL)
    assert fact.where(F.col("pickup_locationid").isin(264, 265) | F.col("dropoff_locationid").isin(264, 265)).count() == 0
    dim = wh.dim_zones(spark, small_dir)
    assert_same_rows(dim, small_dir, wh.DIM_ZONES_SQL)
    assert dim.where(F.col("service_zone") == "Boro Zone").count() == 0
    assert_same_rows(wh.zone_seed_load(spark, small_dir), small_dir, wh.ZONE_SEED_SQL)


def test_checks(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(wh.check_suite(spark, d), d, wh.CHECK_SUITE_SQL)
        assert_same_rows(wh.check_unique_tripid(spark, d), d, wh.CHECK_UNIQUE_SQL)
        assert_same_rows(wh.check_not_null_tripid(spark, d), d, wh.CHECK_NOT_NULL_SQL)
        assert_same_rows(wh.check_pickup_zone_listed(spark, d), d, wh.CHECK_RELATIONSHIPS_SQL)
        assert_same_rows(wh.check_payment_type_accepted(spark, d), d, wh.CHECK_ACCEPTED_VALUES_SQL)


def test_staging_test_run_and_build(spark, small_dir):
    assert_same_rows(wh.staging_test_run(spark, small_dir), small_dir, wh.STAGING_TEST_RUN_SQL)
    built = wh.warehouse_build(spark, small_dir)
    assert_same_rows(built, small_dir, wh.FACT_TRIPS_SQL)


def test_error_check_fails_run(spark, small_dir):
    from cablake.schemas import GREEN, YELLOW
    from cablake.sources.tables import trips, zones
    g = wh.stage(trips(spark, small_dir, GREEN), GREEN)
    y = wh.stage(trips(spark, small_dir, YELLOW), YELLOW)
    # A lookup without any zones makes every dropoff fail the error-level check.
    empty = wh.typed_zones(zones(spark, small_dir)).where(F.lit(False))
    with pytest.raises(CheckFailed):
        wh.run_check_suite(g, y, empty, fail_on_error=True)


def test_generic_checks_on_made_up_rows(spark):
    from cablake.operators.quality import Check, run_checks

    # Made-up model rows: a repeated id, a NULL id, an unknown zone and a bad code.
    model = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 9), (None, 3, 2), ("b", 99, 7), ("c", None, None)],
        "id string, zone int, code int",
    )
    zones = spark.createDataFrame([(1,), (2,), (3,)], "zone_id int")
    checks = [
        Check("m", "id", "unique"),
        Check("m", "id", "not_null"),
        Check("m", "zone", "relationships", severity="error", parent="zones", parent_column="zone_id"),
        Check("m", "code", "accepted_values", values=(1, 2)),
    ]
    got = {(r.column_name, r.check_name): (r.failures, r.status) for r in run_checks(checks, {"m": model}, {"zones": zones}).collect()}
    assert got == {
        ("id", "unique"): (1, "warn"),
        ("id", "not_null"): (1, "warn"),
        ("zone", "relationships"): (1, "error"),
        ("code", "accepted_values"): (2, "warn"),
    }
