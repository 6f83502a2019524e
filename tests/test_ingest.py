import pytest
from pyspark.sql import functions as F

from cablake.plans import ingest
from cablake.schemas import YELLOW
from cablake.sources.raw_lines import HeaderMismatch, parse_service_files
from tests.oracle import assert_same_rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


HEADER = YELLOW.header


def test_parse_rules(spark):
    p = "raw/yellow/2021/01/yellow_tripdata_2021-01.0000.csv"
    good = "1,2021-01-01 10:00:00,2021-01-01 10:10:00,1,1.5,1,N,10,20,1,7.0,0.5,0.5,1.0,0.0,0.3,9.3,2.5"
    rows = [
        (p, 1, HEADER + "\r"),
        (p, 2, good + "\r"),
        (p, 3, good.replace("1,2021", "1.0,2021", 1)),  # integral text with .0
        (p, 4, ""),  # empty line: skipped, not rejected
        (p, 5, good + ",,"),  # extra empty fields
        (p, 6, good[:40]),  # cut short
        (p, 7, "<html><body>oops</body></html>"),
        (p, 8, good.replace("2021-01-01 10:00:00", "2021-02-30 10:00:00")),
        (p, 9, good.replace("1,2021", "1.5,2021", 1)),  # not integral
        (p, 10, ",2021-01-01 10:00:00,2021-01-01 10:10:00,,1.5,,,10,20,,7.0,0.5,0.5,1.0,0.0,0.3,9.3,"),
        (p, 11, good),  # repeated line, kept
    ]
    parsed = parse_service_files(_lines(spark, rows), YELLOW)
    kept = sorted(r.line_no for r in parsed.rows.collect())
    assert kept == [2, 3, 10, 11]
    rejected = {r.line_no: r.reason for r in parsed.rejects.collect()}
    assert set(rejected) == {5, 6, 7, 8, 9}
    assert rejected[8] == "bad tpep_pickup_datetime"
    assert rejected[9] == "bad VendorID"
    row10 = parsed.rows.where("line_no = 10").first()
    assert row10.VendorID is None and row10.passenger_count is None and row10.congestion_surcharge is None
    strict = parse_service_files(_lines(spark, rows), YELLOW, require_all_fields=True)
    assert sorted(r.line_no for r in strict.rows.collect()) == [2, 3, 11]


def test_header_mismatch_fails(spark):
    rows = [("raw/yellow/2021/01/a.csv", 1, HEADER.replace("VendorID", "vendor")), ("raw/yellow/2021/01/a.csv", 2, "x")]
    with pytest.raises(HeaderMismatch):
        parse_service_files(_lines(spark, rows), YELLOW)


def test_raw_to_parquet(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        df = ingest.raw_to_parquet(spark, d)
        assert df.columns == [*YELLOW.names, "service", "year", "month"]
        assert_same_rows(df, d, ingest.RAW_TO_PARQUET_SQL)


def test_backfill_replaces_only_chosen_months(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/trip_file_lines.parquet")
    root = str(tmp_path / "lake")
    first = ingest.backfill(spark, lines, root, "yellow", 2020, (1, 2))
    assert_same_rows(first.data, small_dir, ingest.BACKFILL_MONTHS_SQL)
    n1 = first.data.where("month = 1").count()
    second = ingest.backfill(spark, lines, root, "yellow", 2020, (2, 3))
    lake = ingest.read_lake(spark, root, "yellow")
    assert lake.where("month = 1").count() == n1
    assert lake.where("month = 2").count() == second.data.where("month = 2").count()
    assert {r.month for r in first.profile.collect()} == {1, 2}
    green = ingest.backfill(spark, lines, root, "green", 2020, (1,))
    assert "lpep_pickup_datetime" in green.data.columns and green.data.count() > 0
    assert_same_rows(ingest.backfill_months(spark, small_dir), small_dir, ingest.BACKFILL_MONTHS_SQL)


def test_sql_table_ingest(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(ingest.ingest_csv_to_table(spark, d), d, ingest.INGEST_CSV_TO_TABLE_SQL)
        assert_same_rows(ingest.ingest_clean_append(spark, d), d, ingest.INGEST_CLEAN_APPEND_SQL)


def test_replace_is_idempotent_and_append_doubles(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/trip_file_lines.parquet")
    target = ingest.SqlTarget("default.ingest_test_replace")
    ingest.load_month_replace(lines, YELLOW, [(2021, 1)], target)
    n = target.read(spark).count()
    ingest.load_month_replace(lines, YELLOW, [(2021, 1)], target)
    assert target.read(spark).count() == n
    app = ingest.SqlTarget("default.ingest_test_append")
    r1 = ingest.clean_and_append(lines, YELLOW, [(2021, 1)], app)
    ingest.clean_and_append(lines, YELLOW, [(2021, 1)], app)
    assert app.read(spark).count() == 2 * r1.appended.count()
    assert r1.zero_passengers_before > 0 and r1.zero_passengers_after == 0
    assert app.read(spark).where(F.col("passenger_count").isNull()).count() > 0
    spark.sql("DROP TABLE default.ingest_test_replace")
    spark.sql("DROP TABLE default.ingest_test_append")


def test_file_profiles(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(ingest.out_of_month_trips(spark, d), d, ingest.OUT_OF_MONTH_TRIPS_SQL)
        assert_same_rows(ingest.csv_infer_schema(spark, d), d, ingest.CSV_INFER_SCHEMA_SQL)


def test_lake_layout_and_file_counts(spark, small_dir, tmp_path):
    import glob
    import os

    lines = spark.read.parquet(f"{small_dir}/trip_file_lines.parquet")
    root = str(tmp_path / "lake")
    ingest.land_services(spark, lines, root, files_per_month=4)
    months = glob.glob(os.path.join(root, "service=*", "year=*", "month=*"))
    assert {os.path.basename(os.path.dirname(os.path.dirname(m))) for m in months} == {"service=green", "service=yellow"}
    for m in months:
        assert 1 <= len(glob.glob(os.path.join(m, "*.parquet"))) <= 4, m
