"""Lake and warehouse table layouts: profiles, partitioned, bucketed and external tables,
and loading lake files into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.plans.warehouse import fresh_database
from cablake.schemas import GREEN, YELLOW
from cablake.sinks.tables import external_table, materialize_table
from cablake.sources.tables import table_path, trips


def load_profile_of(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and the table's row count.

    The count is one aggregate; the per-column rows are generated from it with
    ``inline``, so the profile needs no join and no second scan.
    """
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("row_count"),
        )
        for i, f in enumerate(df.schema.fields, start=1)
    ]
    return count.select(F.inline(F.array(*rows)))


def load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and row count of the loaded yellow trips."""
    return load_profile_of(trips(spark, tables_dir, YELLOW))


def with_pickup_partition(df: DataFrame, pickup: str) -> DataFrame:
    """Add pickup_year and pickup_month, the partition columns of the trip table."""
    return df.withColumns(
        {"pickup_year": F.year(pickup).cast("int"), "pickup_month": F.month(pickup).cast("int")}
    )


def write_partitioned_trips(df: DataFrame, name: str, pickup: str) -> str:
    """Catalog table partitioned by pickup year and month, so month filters skip other files.

    The ``rebalance`` hint clusters rows by month so each month gets few,
    large files, and lets adaptive execution split a busy month over several
    tasks instead of one.
    """
    parted = with_pickup_partition(df, pickup).hint("rebalance", "pickup_year", "pickup_month")
    return materialize_table(parted, name, partition_by=("pickup_year", "pickup_month"))


def partitioned_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips as a catalog table partitioned by pickup year and month."""
    db = fresh_database(spark, "partitioned_trip_table")
    name = f"`{db}`.yellow_trips_by_month"
    write_partitioned_trips(trips(spark, tables_dir, YELLOW), name, YELLOW.pickup)
    return spark.table(name)


def write_clustered_trips(df: DataFrame, name: str, column: str = "PULocationID", buckets: int = 32) -> str:
    """Catalog table hash-bucketed and sorted by ``column``.

    Grouping or joining the table on ``column`` then reads each bucket in one
    task and needs no shuffle. Rows are first brought together by ``column``, so
    the number of files follows its values and not the number of input tasks;
    the ``rebalance`` hint splits a busy value over several tasks.
    """
    return materialize_table(df.hint("rebalance", column), name, bucket_by=(buckets, [column]), sort_by=[column])


def clustered_trip_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips bucketed by pickup zone into 32 buckets, sorted by it."""
    db = fresh_database(spark, "clustered_trip_table")
    name = f"`{db}`.yellow_trips_by_zone"
    write_clustered_trips(trips(spark, tables_dir, YELLOW), name)
    return spark.table(name)


def external_trip_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Green trip files already in the lake, registered as a table queried in place."""
    db = fresh_database(spark, "external_trip_table")
    loc = location or table_path(tables_dir, "green_trips")
    partitioned = _looks_partitioned(spark, loc)
    return external_table(spark, f"`{db}`.green_trips_external", loc, partitioned=partitioned).select(
        *GREEN.names
    )


def _looks_partitioned(spark: SparkSession, location: str) -> bool:
    """True when the location holds ``key=value`` folders."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path) or not fs.getFileStatus(path).isDirectory():
        return False
    return any(s.isDirectory() and "=" in s.getPath().getName() for s in fs.listStatus(path))


def load_lake_to_warehouse(spark: SparkSession, path: str, table: str, mode: str = "overwrite") -> DataFrame:
    """Load lake files into a warehouse table, appending or replacing."""
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    materialize_table(spark.read.parquet(path), table, mode=mode)
    return spark.table(table)


def lake_to_warehouse(spark: SparkSession, tables_dir: str, mode: str = "overwrite") -> DataFrame:
    """The green trip files loaded into a warehouse table."""
    db = fresh_database(spark, "lake_to_warehouse")
    return load_lake_to_warehouse(spark, table_path(tables_dir, "green_trips"), f"`{db}`.green_trips", mode)


LOAD_PROFILE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM yellow_trips) AS row_count
FROM information_schema.columns WHERE table_name = 'yellow_trips'
"""

PARTITIONED_TRIP_TABLE_SQL = """
SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
FROM yellow_trips
"""

CLUSTERED_TRIP_TABLE_SQL = "SELECT * FROM yellow_trips"
EXTERNAL_TRIP_TABLE_SQL = "SELECT * FROM green_trips"
LAKE_TO_WAREHOUSE_SQL = "SELECT * FROM green_trips"
