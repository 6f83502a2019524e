"""Keep the trip fact up to date when whole months of trips are released again.

The fact lies in one folder per pickup month. A reissued month takes the place
of all its service's earlier trips of that month, but many reissues bring the
same trips in another order. Only months whose trips really differ are built
again, for both services; the files of all other months stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.plans.warehouse import FACT_TRIPS_SQL, dim_zones_of, fact_of, stage, typed_zones
from cablake.schemas import GREEN, YELLOW, Service
from cablake.session import work_area
from cablake.sinks.files import write_partitions_dynamic
from cablake.sources.tables import read_table, trips, zones

CABS = (GREEN, YELLOW)


def month_of(time: str) -> Column:
    """The first day of a trip time's month."""
    return F.make_date(F.year(time), F.month(time), F.lit(1))


def in_months(time: str, months: Collection[dt.date]) -> Column:
    """True for times in one of ``months``; plain comparisons, so files of other months can be skipped."""
    inside = F.lit(False)
    for month in sorted(months):
        after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
        low, high = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (month, after))
        inside = inside | ((F.col(time) >= low) & (F.col(time) < high))
    return inside


def months_in(df: DataFrame, time: str) -> set[dt.date]:
    """The months that ``df`` has trips of: one small row each."""
    return {r.month for r in df.where(F.col(time).isNotNull()).select(month_of(time).alias("month")).distinct().collect()}


def replace_months(current: DataFrame, reissued: DataFrame, service: Service) -> tuple[DataFrame, set[dt.date]]:
    """The trips after a reissue, and the months whose trips it changed.

    A month is changed when its distinct trips with a vendor differ; their order
    and repeats do not matter, and NULL equals NULL. Only months released again
    are compared. Reissued trips without a pickup time belong to no month and
    are left out.
    """
    months = months_in(reissued, service.pickup)
    replaced = in_months(service.pickup, months)
    new = reissued.where(F.col(service.pickup).isNotNull())
    sides = current.where(replaced).withColumn("__new", F.lit(0)).unionByName(new.withColumn("__new", F.lit(1)))
    one_sided = (
        sides.where(F.col("VendorID").isNotNull())
        .groupBy(*service.names)
        .agg(F.min("__new").alias("__low"), F.max("__new").alias("__high"))
        .where("__low = __high")
    )
    kept = current.where(~F.coalesce(replaced, F.lit(False)))
    return kept.unionByName(new), months_in(one_sided, service.pickup)


def first_files(fact: DataFrame, months: Collection[dt.date]) -> dict[dt.date, str]:
    """The first data file of each of these months, by name; every write gives its files new names."""
    files = fact.where(F.col("pickup_month").isin(sorted(months))).select("pickup_month", F.col("_metadata.file_path").alias("file"))
    return {r.pickup_month: r.file for r in files.groupBy("pickup_month").agg(F.min("file").alias("file")).collect()}


def write_fact(
    spark: SparkSession, cab_trips: dict[str, DataFrame], zone_df: DataFrame, path: str, months: Collection[dt.date] | None = None
) -> DataFrame:
    """Build the fact under ``path``, one folder per pickup month, and return all of it.

    With ``months``, only these are built and replaced. A trip competes only
    with trips of the same pickup time, so a month can be built by itself.
    """
    if months is not None:
        cab_trips = {s.name: cab_trips[s.name].where(in_months(s.pickup, months)) for s in CABS}
    fact = fact_of(*[stage(cab_trips[s.name], s) for s in CABS], dim_zones_of(typed_zones(zone_df)))
    fact = fact.withColumn("pickup_month", month_of("pickup_datetime"))
    by_month = fact.hint("rebalance", "pickup_month")
    if months is None:
        write_partitions_dynamic(by_month, path, ["pickup_month"])
    elif months:
        old = first_files(spark.read.schema(fact.schema).parquet(path), months)
        write_partitions_dynamic(by_month, path, ["pickup_month"])
        new = first_files(spark.read.schema(fact.schema).parquet(path), months)
        # A month left without trips writes no files, so its old ones are replaced by none here.
        nothing = spark.createDataFrame([], fact.drop("pickup_month").schema)
        for month in old:
            if old[month] == new[month]:
                nothing.write.mode("overwrite").parquet(f"{path}/pickup_month={month}")
    return spark.read.schema(fact.schema).parquet(path)


@dataclass
class FactUpdate:
    """The fact after an update, the months it rebuilt and the trips it now stands for."""

    fact: DataFrame
    rebuilt: set[dt.date]
    cab_trips: dict[str, DataFrame]


def update_fact(
    spark: SparkSession, cab_trips: dict[str, DataFrame], reissued: dict[str, DataFrame], zone_df: DataFrame, path: str
) -> FactUpdate:
    """Bring the fact under ``path``, built from ``cab_trips``, up to date with a reissue.

    Applying the same reissue again rebuilds nothing.
    """
    after = {s.name: replace_months(cab_trips[s.name], reissued[s.name], s) for s in CABS}
    rebuilt = after["green"][1] | after["yellow"][1]
    now = {name: df for name, (df, _) in after.items()}
    return FactUpdate(write_fact(spark, now, zone_df, path, rebuilt), rebuilt, now)


def fact_trips_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact after a reissue, with its month and whether that month was rebuilt."""
    path = work_area(spark, "fact_trips_incremental") + "/fact_trips"
    landed = {s.name: trips(spark, tables_dir, s) for s in CABS}
    reissued = {s.name: read_table(spark, tables_dir, f"{s.name}_trips_reissued").select(*s.names) for s in CABS}
    zone_df = zones(spark, tables_dir)
    write_fact(spark, landed, zone_df, path)
    update = update_fact(spark, landed, reissued, zone_df, path)
    rebuilt = F.coalesce(F.col("pickup_month").isin(sorted(update.rebuilt)), F.lit(False))
    return update.fact.withColumn("rebuilt", rebuilt)


def _reissue_sql(service: Service) -> tuple[str, str]:
    """SQL for the trips after a reissue, and for the months that it changed."""
    table, month = f"main.{service.name}_trips", f"date_trunc('month', {service.pickup})"
    again = f"SELECT {month} FROM {table}_reissued WHERE {service.pickup} IS NOT NULL"
    before = f"SELECT * FROM {table} WHERE VendorID IS NOT NULL AND {month} IN ({again})"
    new = f"SELECT * FROM {table}_reissued WHERE VendorID IS NOT NULL AND {service.pickup} IS NOT NULL"
    trips_after = f"""
SELECT * FROM {table} WHERE {service.pickup} IS NULL OR {month} NOT IN ({again})
UNION ALL SELECT * FROM {table}_reissued WHERE {service.pickup} IS NOT NULL"""
    changed = f"SELECT {month} AS month FROM (({before} EXCEPT {new}) UNION ALL ({new} EXCEPT {before}))"
    return trips_after, changed


FACT_TRIPS_INCREMENTAL_SQL = f"""
WITH green_trips AS ({_reissue_sql(GREEN)[0]}), yellow_trips AS ({_reissue_sql(YELLOW)[0]}),
changed AS ({_reissue_sql(GREEN)[1]} UNION {_reissue_sql(YELLOW)[1]})
SELECT *, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       coalesce(date_trunc('month', pickup_datetime) IN (SELECT month FROM changed), FALSE) AS rebuilt
FROM ({FACT_TRIPS_SQL})
"""
