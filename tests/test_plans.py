"""The physical plans the jobs rely on for scale."""

from pyspark.sql import functions as F

from cablake.plans import analytics, for_hire, reports, warehouse
from cablake.schemas import GREEN, YELLOW
from cablake.sources.tables import trips


def test_monthly_report_aggregates_before_the_shuffle(spark, small_dir):
    combined = reports.combined_trips(spark, small_dir)
    text = reports.monthly_revenue(combined)._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text and text.count("Exchange") == 1
    # Columns the report does not use are never read.
    assert "dropoff_datetime" not in text and "VendorID" not in text


def test_staging_limits_each_key_before_the_shuffle(spark, small_dir):
    staged = warehouse.stage(trips(spark, small_dir, YELLOW), YELLOW)
    text = staged._jdf.queryExecution().executedPlan().toString()
    above, _, below = text.partition("Exchange hashpartitioning(VendorID")
    assert "WindowGroupLimit" in above and "WindowGroupLimit" in below


def test_fact_joins_broadcast_the_zones(spark, small_dir):
    dim = warehouse.dim_zones_of(warehouse.typed_zones(spark.read.parquet(f"{small_dir}/taxi_zones.parquet")))
    fact = warehouse.fact_of(
        warehouse.stage(trips(spark, small_dir, GREEN), GREEN),
        warehouse.stage(trips(spark, small_dir, YELLOW), YELLOW),
        dim,
    )
    text = fact._jdf.queryExecution().executedPlan().toString()
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_filters_reach_the_scan(spark, small_dir):
    text = for_hire.for_hire_licensee_trips(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hvfhs_license_num), EqualTo(hvfhs_license_num,HV0003)]" in text
    weekly = analytics.zone_weekly_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(tpep_pickup_datetim" in weekly and "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,PULocationID:int>" in weekly


def test_no_python_in_batch_jobs(spark, small_dir):
    for df in (
        reports.monthly_revenue(reports.combined_trips(spark, small_dir)),
        warehouse.check_suite(spark, small_dir),
        analytics.trip_quality_report(spark, small_dir),
        for_hire.for_hire_trips_of(trips(spark, small_dir, "fhv")),
    ):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_skewed_key_is_combined_map_side(spark):
    # One made-up pickup zone holds a third of the rows; the partial aggregate
    # leaves at most one row per zone and input partition for the shuffle.
    n = 30_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(132)).otherwise((F.col("id") % 200).cast("int")).alias("PULocationID"),
        F.lit("2020-01-05 10:00:00").cast("timestamp_ntz").alias("pickup_datetime"),
        F.lit("yellow").alias("service_type"),
        (F.col("id") % 7).cast("double").alias("total_amount"),
    ).repartition(6)
    agg = df.groupBy("PULocationID").agg(F.sum("total_amount").alias("s"))
    agg.write.format("noop").mode("overwrite").save()
    metrics = agg._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in metrics
    hot = agg.where("PULocationID = 132").first().s
    assert hot == float(sum(i % 7 for i in range(n) if i % 3 == 0 or i % 200 == 132))
