from pyspark.sql import functions as F

from cablake.functions.codes import base_number_label
from cablake.plans import for_hire as fh
from cablake.plans import lake
from tests.oracle import assert_same_rows


def test_base_label_rule(spark):
    rows = [("B00021",), ("B04097",), ("B00009",), ("B00010",), ("B00000",), ("b00021",), ("B00021 ",), ("B",), (None,), ("BX1",)]
    df = spark.createDataFrame(rows, "b string")
    got = [r[0] for r in df.select(base_number_label("b")).collect()]
    assert got == ["s/015", "e/1001", "a/009", "e/00a", "s/000", "s/015", None, None, None, None]
    py = [fh.base_label_py(r[0]) for r in rows]
    assert got == py


def test_for_hire_queries(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert_same_rows(fh.for_hire_trips(spark, d), d, fh.FOR_HIRE_TRIPS_SQL)
        assert_same_rows(fh.for_hire_licensee_trips(spark, d), d, fh.FOR_HIRE_LICENSEE_TRIPS_SQL)
        assert_same_rows(fh.base_number_labels(spark, d), d, fh.BASE_NUMBER_LABELS_SQL)


def test_licensee_filter_is_pushed_down(spark, small_dir):
    plan = fh.for_hire_licensee_trips(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hvfhs_license_num), EqualTo(hvfhs_license_num,HV0003)]" in plan


def test_user_function_equals_native(spark, odd_dir):
    df = fh.user_function_apply(spark, odd_dir)
    native = df.withColumn("native", base_number_label("dispatching_base_num"))
    assert native.where(~F.col("base_id").eqNullSafe(F.col("native"))).count() == 0
    assert df.count() == spark.read.parquet(f"{odd_dir}/fhv_trips.parquet").count()


def test_partition_row_counts_include_empty(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    total = df.count()
    counts = fh.rows_per_partition(df.repartition(4).where(F.lit(True)).union(df.limit(0))).collect()
    assert sum(r.rows for r in counts) == total
    # Hashing three vendor values into 16 partitions leaves most of them empty.
    spread = fh.rows_per_partition(df.repartition(16, "VendorID")).collect()
    assert len(spread) == 16 and sum(r.rows for r in spread) == total
    assert sum(1 for r in spread if r.rows == 0) >= 13
    assert sum(r.rows for r in fh.partition_row_counts(spark, small_dir).collect()) == total


def test_preview(spark, small_dir):
    rows = fh.preview_rows(spark, small_dir).collect()
    assert len(rows) == 20
    all_rows = spark.read.parquet(f"{small_dir}/yellow_trips.parquet")
    assert spark.createDataFrame(rows, all_rows.schema).exceptAll(all_rows).count() == 0


def test_lake_tables(spark, small_dir):
    assert_same_rows(lake.load_profile(spark, small_dir), small_dir, lake.LOAD_PROFILE_SQL)
    parted = lake.partitioned_trip_table(spark, small_dir)
    assert_same_rows(parted, small_dir, lake.PARTITIONED_TRIP_TABLE_SQL)
    one_month = parted.where((F.col("pickup_year") == 2020) & (F.col("pickup_month") == 3))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_year" in plan
    clustered = lake.clustered_trip_table(spark, small_dir)
    assert_same_rows(clustered, small_dir, lake.CLUSTERED_TRIP_TABLE_SQL)
    grouped = clustered.groupBy("PULocationID").count()
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(lake.external_trip_table(spark, small_dir), small_dir, lake.EXTERNAL_TRIP_TABLE_SQL)
    assert_same_rows(lake.lake_to_warehouse(spark, small_dir), small_dir, lake.LAKE_TO_WAREHOUSE_SQL)


def test_external_partitioned_location_and_append(spark, small_dir, tmp_path):
    src = spark.read.parquet(f"{small_dir}/green_trips.parquet")
    loc = str(tmp_path / "green")
    src.withColumn("m", F.month("lpep_pickup_datetime")).write.partitionBy("m").parquet(loc)
    df = lake.external_trip_table(spark, small_dir, location=loc)
    assert df.count() == src.count()
    name = "`default`.green_append_test"
    lake.load_lake_to_warehouse(spark, f"{small_dir}/green_trips.parquet", name, "overwrite")
    twice = lake.load_lake_to_warehouse(spark, f"{small_dir}/green_trips.parquet", name, "append")
    assert twice.count() == 2 * src.count()
    spark.sql(f"DROP TABLE {name}")


def test_transform_rows_with_user_code(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/fhv_trips.parquet").select("dispatching_base_num", "PULocationID")

    def keep_shared_zone(pdf):
        out = pdf[pdf["PULocationID"] == 132].copy()
        out["base"] = out["dispatching_base_num"].str.strip().str.upper()
        return out[["base", "PULocationID"]]

    got = fh.transform_rows(df, keep_shared_zone, "base string, PULocationID int")
    expected = df.where("PULocationID = 132").select(
        F.upper(F.trim("dispatching_base_num")).alias("base"), "PULocationID"
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_for_hire_landing_sized_adaptively(spark, small_dir, tmp_path):
    typed = spark.read.parquet(f"{small_dir}/fhv_trips.parquet")
    out = fh.run_for_hire_trips(spark, typed, str(tmp_path / "fhv"), files=None)
    assert out.count() == typed.count()


def test_clustered_table_files_do_not_grow_with_input_tasks(spark, tiny_dir, tmp_path):
    from cablake.plans.lake import write_clustered_trips

    rides = spark.read.parquet(f"{tiny_dir}/yellow_trips.parquet")
    spark.sql(f"CREATE DATABASE bucket_files LOCATION '{tmp_path}/db'")
    write_clustered_trips(rides.repartition(40), "bucket_files.trips")
    table = spark.table("bucket_files.trips")
    assert table.count() == rides.count() and len(table.inputFiles()) <= 32 * 2
    spark.sql("DROP DATABASE bucket_files CASCADE")
