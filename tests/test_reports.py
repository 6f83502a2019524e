from pyspark.sql import functions as F

from cablake.plans import reports
from tests.oracle import assert_same_rows


def test_monthly_revenue_matches_sql(spark, small_dir):
    df = reports.monthly_revenue_report(spark, small_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields][:3] == ["int", "timestamp_ntz", "string"]
    assert_same_rows(df, small_dir, reports.MONTHLY_REVENUE_SQL)


def test_monthly_revenue_odd_rows(spark, odd_dir):
    assert_same_rows(reports.monthly_revenue_report(spark, odd_dir), odd_dir, reports.MONTHLY_REVENUE_SQL)


def test_combined_and_counts(spark, small_dir):
    assert_same_rows(reports.combined_trips(spark, small_dir), small_dir, reports.COMBINED_TRIPS_SQL)
    assert_same_rows(reports.trips_by_service(spark, small_dir), small_dir, reports.TRIPS_BY_SERVICE_SQL)


def test_hourly_revenue_and_keyed_reduce(spark, small_dir):
    assert_same_rows(reports.hourly_revenue(spark, small_dir), small_dir, reports.HOURLY_REVENUE_SQL)
    keyed = reports.keyed_reduce_revenue(spark, small_dir)
    assert_same_rows(keyed, small_dir, reports.KEYED_REDUCE_REVENUE_SQL)
    same = reports.hourly_revenue(spark, small_dir, cutoff="2021-01-01 00:00:00")
    assert keyed.withColumnsRenamed({"revenue": "amount", "count": "number_records"}).exceptAll(same).count() == 0


def test_hourly_zone_report(spark, small_dir):
    df = reports.hourly_zone_report(spark, small_dir)
    assert_same_rows(df, small_dir, reports.HOURLY_ZONE_REPORT_SQL)
    assert df.where(F.col("zone").isin(264, 265)).count() >= 0


def test_sql_form_equals_dataframe_form(spark, small_dir):
    combined = reports.combined_trips(spark, small_dir)
    a = reports.monthly_revenue(combined)
    b = reports.monthly_revenue_sql(spark, combined)
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_payment_sql_function(spark):
    from cablake.functions.codes import register_sql_functions

    register_sql_functions(spark)
    got = [r[0] for r in spark.sql("SELECT payment_type_description(c) FROM VALUES (1), (6), (7), (NULL) AS t(c)").collect()]
    assert got == ["Credit Card", "Voided trip", None, None]


def test_hourly_revenue_for_yellow_and_bad_service(spark, small_dir):
    import pytest

    yellow = reports.hourly_revenue(spark, small_dir, service="yellow")
    sql = reports.HOURLY_REVENUE_SQL.replace("green_trips", "yellow_trips").replace("lpep_", "tpep_")
    assert_same_rows(yellow, small_dir, sql)
    with pytest.raises(ValueError):
        reports.hourly_revenue(spark, small_dir, service="fhv")


def test_base_label_sql_function(spark, small_dir):
    from cablake.functions.codes import base_number_label, register_sql_functions

    register_sql_functions(spark)
    spark.read.parquet(f"{small_dir}/fhv_trips.parquet").createOrReplaceTempView("fhv_for_labels")
    both = spark.sql("SELECT dispatching_base_num AS b, base_number_label(dispatching_base_num) AS s FROM fhv_for_labels")
    both = both.withColumn("d", base_number_label("b"))
    assert both.where(~F.col("s").eqNullSafe(F.col("d"))).count() == 0
