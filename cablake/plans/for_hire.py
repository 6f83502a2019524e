"""For-hire trip jobs: typed trips with dates and coded base labels, licensee extracts,
and the user-code paths (a Python function on a column, a function per partition)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.functions.codes import base_number_label
from cablake.schemas import FHV, GREEN
from cablake.session import work_area
from cablake.sinks.files import write_parquet
from cablake.sources.tables import trips


def for_hire_trips_of(typed: DataFrame) -> DataFrame:
    """Coded base label, pickup and dropoff dates and zones of each for-hire trip."""
    return typed.select(
        base_number_label("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


def run_for_hire_trips(spark: SparkSession, typed: DataFrame, out_dir: str, files: int | None = 24) -> DataFrame:
    """Land typed trips as Parquet in ``files`` files, read them back and derive the columns.

    ``files=None`` lets adaptive execution size the files instead, which is
    the better choice once the table no longer fits a fixed number of files.
    """
    landed = typed.select(*FHV.names)
    if files is None:
        landed = landed.hint("rebalance")
    path = write_parquet(landed, f"{out_dir}/fhv", mode="overwrite", files=files)
    return for_hire_trips_of(spark.read.parquet(path))


def for_hire_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed for-hire trips with pickup and dropoff dates and a coded base label."""
    return run_for_hire_trips(spark, trips(spark, tables_dir, FHV), work_area(spark, "for_hire_trips"))


def _base_label_sql(c: str) -> str:
    n = f"CAST(substr({c}, 2) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match(substr({c}, 2), '[0-9]+') THEN "
        f"(CASE WHEN {n} % 7 = 0 THEN 's/' WHEN {n} % 3 = 0 THEN 'a/' ELSE 'e/' END) "
        f"|| printf('%03x', {n}) END"
    )


FOR_HIRE_TRIPS_SQL = f"""
SELECT {_base_label_sql('dispatching_base_num')} AS base_id,
       CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM fhv_trips
"""


def licensee_trips(df: DataFrame, licensee: str) -> DataFrame:
    """Trips of one licensee (exact match), licensee column dropped."""
    return df.where(F.col("hvfhs_license_num") == F.lit(licensee)).select(
        "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"
    )


def for_hire_licensee_trips(spark: SparkSession, tables_dir: str, licensee: str = "HV0003") -> DataFrame:
    """For-hire trips of one licensee; the filter is pushed down to the Parquet scan."""
    return licensee_trips(trips(spark, tables_dir, FHV), licensee)


FOR_HIRE_LICENSEE_TRIPS_SQL = """
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM fhv_trips
WHERE hvfhs_license_num = 'HV0003'
"""


def base_number_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded label and trip count for every distinct dispatching base number text."""
    return (
        trips(spark, tables_dir, FHV)
        .groupBy("dispatching_base_num")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("dispatching_base_num", base_number_label("dispatching_base_num").alias("base_id"), "trips")
    )


BASE_NUMBER_LABELS_SQL = f"""
SELECT dispatching_base_num, {_base_label_sql('dispatching_base_num')} AS base_id, count(*) AS trips
FROM fhv_trips GROUP BY 1
"""


# ---------------------------------------------------------------------------
# User code on columns and partitions
# ---------------------------------------------------------------------------


def base_label_py(base_num: str | None) -> str | None:
    """The base-label rule as plain Python, for use as a user function."""
    if base_num is None:
        return None
    rest = base_num[1:]
    if not rest or not rest.isascii() or not rest.isdigit():
        return None
    n = int(rest)
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return f"{prefix}{n:03x}"


def apply_user_function(
    df: DataFrame,
    column: str,
    fn: Callable,
    return_type: T.DataType | str,
    output: str,
) -> DataFrame:
    """Apply a user's Python function to ``column`` as a new column ``output``.

    Rows travel to Python in Arrow batches; the function still sees one value
    at a time, so it needs no changes. Prefer a built-in expression where one
    exists: it stays in the JVM and inside code generation.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(output, udf(F.col(column)))


def user_function_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The base-label rule written as a user's Python function, applied to every for-hire trip."""
    df = trips(spark, tables_dir, FHV).select("dispatching_base_num", "pickup_datetime")
    return apply_user_function(df, "dispatching_base_num", base_label_py, T.StringType(), "base_id")


def transform_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Filter and reshape rows with opaque user code into a declared schema.

    ``fn`` gets Arrow batches as pandas frames and returns frames of ``schema``;
    select only the columns it needs first, so less data crosses to Python.
    Prefer ``where``/``select`` when the logic can be written with Spark functions.
    """

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = fn(b)
            if len(out):
                yield out

    return df.mapInPandas(apply, schema)


def rows_per_partition(df: DataFrame) -> DataFrame:
    """(partition_id, rows) for every partition of ``df``, empty ones included.

    The count runs once per partition in Python, the way a per-partition
    function (for example a model scoring a batch) sees its input: batches
    arrive as Arrow record batches and only their sizes are read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        n = 0
        for b in batches:
            n += len(b)
        yield pd.DataFrame({"partition_id": [TaskContext.get().partitionId()], "rows": [n]})

    # One narrow column is enough to count rows; it keeps the Arrow transfer small.
    probe = df.select(F.lit(True).alias("__row"))
    return probe.mapInPandas(count, "partition_id int, rows long")


def partition_row_counts(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Row count of every partition of the green trips as read (or after ``repartition``)."""
    df = trips(spark, tables_dir, GREEN)
    if partitions:
        df = df.repartition(partitions)
    return rows_per_partition(df)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` yellow trips, in no stated order."""
    from cablake.schemas import YELLOW

    return trips(spark, tables_dir, YELLOW).limit(n)
