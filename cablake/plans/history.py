"""Every version of the trips across releases, each with the releases that hold it.

The history lies in one folder for each pickup month. A delivery brings whole months
again; only these are read and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.plans.fact_update import month_of, months_in
from cablake.schemas import YELLOW, Service
from cablake.session import work_area
from cablake.sinks.files import write_partitions_dynamic
from cablake.sources.tables import read_table, trips


def _write(history: DataFrame, path: str, service: Service) -> None:
    by_month = history.withColumn("pickup_month", month_of(service.pickup)).hint("rebalance", "pickup_month")
    write_partitions_dynamic(by_month, path, ["pickup_month"])


def read_history(spark: SparkSession, path: str, service: Service) -> DataFrame:
    """The saved records: the trip columns, ``valid_from``, ``valid_to`` and the folder's ``pickup_month``."""
    fields = [T.StructField(name, kind) for name, kind in service.columns]
    fields += [T.StructField(name, T.IntegerType()) for name in ("valid_from", "valid_to")]
    return spark.read.schema(T.StructType([*fields, T.StructField("pickup_month", T.DateType())])).parquet(path)


def start_history(release: DataFrame, path: str, service: Service) -> None:
    """Save the different trips of the first release as records that hold from 1 on."""
    records = release.select(*service.names).distinct()
    _write(records.withColumns({"valid_from": F.lit(1), "valid_to": F.lit(None).cast("int")}), path, service)


def merge_delivery(spark: SparkSession, delivery: DataFrame, release: int, path: str, staging: str, service: Service) -> None:
    """Bring the history under ``path`` up to ``release``, in which ``delivery`` replaces the months it has trips of.

    Records that the delivery no longer holds end with the release before, new ones
    begin with this one. NULL equals NULL and 0.0 equals -0.0. Merging a delivery
    again changes nothing. The new months are first written to ``staging``, as Spark
    cannot replace files that it is reading.
    """
    months = sorted(months_in(delivery, service.pickup))
    if not months:
        return
    held = read_history(spark, path, service).where(F.col("pickup_month").isin(months)).drop("pickup_month")
    new = delivery.where(F.col(service.pickup).isNotNull()).select(*service.names)
    sides = held.where("valid_to IS NULL").drop("valid_to").unionByName(new.withColumn("valid_from", F.lit(None).cast("int")).withColumn("new", F.lit(1)), True)
    merged = sides.groupBy(*service.names).agg(F.min("valid_from").alias("since"), F.max("new").alias("new"))
    merged = merged.select(
        *service.names,
        F.coalesce("since", F.lit(release)).alias("valid_from"),
        F.when(F.col("new").isNull(), release - 1).alias("valid_to"),
    )
    merged.unionByName(held.where("valid_to IS NOT NULL")).write.parquet(staging)
    _write(spark.read.parquet(staging), path, service)


def yellow_trip_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow trip record of the first release and of the one after it, with the releases that hold it."""
    root = work_area(spark, "yellow_trip_history")
    start_history(trips(spark, tables_dir, YELLOW), f"{root}/history", YELLOW)
    delivery = read_table(spark, tables_dir, "yellow_trips_reissued")
    merge_delivery(spark, delivery, 2, f"{root}/history", f"{root}/staging", YELLOW)
    return read_history(spark, f"{root}/history", YELLOW).drop("pickup_month")


YELLOW_TRIP_HISTORY_SQL = """
WITH again AS (SELECT DISTINCT date_trunc('month', tpep_pickup_datetime) AS month FROM yellow_trips_reissued),
one AS (SELECT DISTINCT * FROM yellow_trips),
two AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM yellow_trips WHERE date_trunc('month', tpep_pickup_datetime) NOT IN (SELECT month FROM again WHERE month IS NOT NULL)
       OR tpep_pickup_datetime IS NULL
    UNION ALL SELECT * FROM yellow_trips_reissued WHERE tpep_pickup_datetime IS NOT NULL)
)
SELECT *, 1 AS valid_from, NULL::INT AS valid_to FROM (SELECT * FROM one INTERSECT SELECT * FROM two)
UNION ALL SELECT *, 1, 1 FROM (SELECT * FROM one EXCEPT SELECT * FROM two)
UNION ALL SELECT *, 2, NULL FROM (SELECT * FROM two EXCEPT SELECT * FROM one)
"""
