"""Dispatching bases that two months have in common, from one small saved summary for each month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions.time import month_start
from cablake.schemas import FHV
from cablake.session import work_area
from cablake.sources.tables import trips

# Theta sketches keep up to 2^14 hashes, 128 KB: the error is about 0.8% of the bases of both months.
LG_ENTRIES = 14


def monthly_summaries(fhv: DataFrame) -> DataFrame:
    """(month, bases): a sketch of the bases with a trip in each month; case and padding do not matter."""
    base = F.upper(F.btrim("dispatching_base_num", F.lit(" \t\n\r\x0b\x0c")))
    month = month_start("pickup_datetime").alias("month")
    return fhv.where("pickup_datetime IS NOT NULL").groupBy(month).agg(F.theta_sketch_agg(base, LG_ENTRIES).alias("bases"))


def bases_in_both(summaries: DataFrame) -> DataFrame:
    """(first_month, second_month, bases_in_both) for every two months that have a summary."""
    months = [F.lit(str(row.month)).cast("timestamp_ntz") for row in summaries.select("month").orderBy("month").collect()]
    first = summaries.select(F.col("month").alias("first_month"), F.col("bases").alias("first"))
    later = F.filter(F.array(*months).cast("array<timestamp_ntz>"), lambda m: m > F.col("first_month"))
    pairs = first.withColumn("second_month", F.explode(later))
    pairs = pairs.join(summaries.select(F.col("month").alias("second_month"), F.col("bases").alias("second")), "second_month")
    both = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return pairs.select("first_month", "second_month", both.alias("bases_in_both"))


def bases_active_in_both_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a summary of the for-hire bases of each month, and compare all months by these alone."""
    path = work_area(spark, "bases_active_in_both_months") + "/summaries"
    monthly_summaries(trips(spark, tables_dir, FHV)).write.parquet(path)
    return bases_in_both(spark.read.parquet(path))
