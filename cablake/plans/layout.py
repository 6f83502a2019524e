"""A trip table laid out by zone and time together, so that filters on either skip most files."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.plans.warehouse import fresh_database
from cablake.schemas import YELLOW
from cablake.sinks.tables import materialize_table
from cablake.sources.tables import trips

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def zone_bands(counts: list[tuple[int, int]], files: int) -> list[tuple[int, int]]:
    """(last zone, files) of bands of neighbouring zones with about equal rows; all files add up to ``files``.

    ``counts`` has (zone, rows) in order of zones.
    """
    bands: list[list[int]] = []
    left, open_bands, rows = sum(n for _, n in counts), isqrt(files), 0
    for k, (zone, n) in enumerate(counts):
        rows += n
        if rows >= left / max(1, open_bands) or k == len(counts) - 1:
            bands.append([zone, rows])
            left, open_bands, rows = left - rows, open_bands - 1, 0
    total, given, share = sum(n for _, n in bands), 0, []
    for k, (zone, n) in enumerate(bands):
        after = files - (len(bands) - 1 - k)
        upto = min(after, max(given + 1, round(sum(m for _, m in bands[: k + 1]) * files / total)))
        share.append((zone, upto - given))
        given = upto
    return share


def write_zone_time_table(df: DataFrame, name: str, zone: str, time: str, files: int = 64) -> str:
    """Save ``df`` as a table of ``files`` data files, each with a band of zones and a stretch of time.

    Bands hold about equal numbers of rows, and so do the stretches of a band, which are cut
    at its own quantiles of ``time``. A column ``slice`` numbers the files. Tables with too few
    different times for that many stretches get fewer files.
    """
    # One small row for each zone.
    counts = df.where(F.col(zone).isNotNull()).groupBy(zone).count().orderBy(zone).collect()
    bands = zone_bands([tuple(row) for row in counts], files) or [(0, files)]
    band = F.lit(len(bands) - 1)
    for k in range(len(bands) - 2, -1, -1):
        band = F.when(F.col(zone) <= bands[k][0], k).otherwise(band)
    seconds = F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {time})")
    cuts = []
    marks = df.groupBy(band.alias("band")).agg(F.percentile_approx(seconds, [k / 1000 for k in range(1001)], 100_000).alias("marks"))
    marks = {row.band: row.marks or [] for row in marks.collect()}
    for k, (_, n) in enumerate(bands):
        found = marks.get(k) or [0] * 1001
        cuts.append(sorted({found[round(1000 * i / n)] for i in range(1, n)} - {found[-1]}))
    before = [sum(len(c) + 1 for c in cuts[:k]) for k in range(len(cuts))]
    stretch = F.lit(None)
    for k, edges in reversed(list(enumerate(cuts))):
        passed = F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<long>"), lambda edge: edge < seconds))
        stretch = F.when(band == k, passed + before[k]).otherwise(stretch)
    placed = df.withColumn("slice", F.coalesce(stretch, F.lit(0)).cast("int"))
    placed = placed.repartition("slice").sortWithinPartitions("slice", zone, time)
    return materialize_table(placed, name, partition_by=["slice"])


def files_skipped(table: DataFrame, zone: str, time: str) -> DataFrame:
    """For every zone and month in ``table``: its trips, and how many data files a filter on it reads and skips."""
    ranges = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(zone).alias("low_zone"), F.max(zone).alias("high_zone"), F.min(time).alias("since"), F.max(time).alias("until")
    )
    month = F.date_format(F.to_date(time), "yyyy-MM")
    # One row for each file; its months are compared as text, which sorts like time.
    files = ranges.select("low_zone", "high_zone", *(F.date_format(F.to_date(c), "yyyy-MM").alias(c) for c in ("since", "until"))).collect()

    def report(name: str, value: F.Column, low: str, high: str) -> DataFrame:
        found = table.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("trips")).where("value IS NOT NULL")
        bounds = F.array(*(F.struct(F.lit(f[low]).alias("low"), F.lit(f[high]).alias("high")) for f in files))
        read = F.size(F.filter(bounds, lambda f: (f["low"] <= F.col("value")) & (f["high"] >= F.col("value")))).cast("long")
        return found.select(
            F.lit(name).alias("filtered_by"), F.col("value").cast("string").alias("filter_value"), "trips",
            read.alias("files_read"), (F.lit(len(files)) - read).alias("files_skipped"),
        )

    return report("zone", F.col(zone), "low_zone", "high_zone").unionByName(report("month", month, "since", "until"))


def zone_time_clustered_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips in 64 files by pickup zone and time, and the files that each zone and month filter skips."""
    name = f"`{fresh_database(spark, 'zone_time_clustered_table')}`.yellow_trips_by_zone_and_time"
    write_zone_time_table(trips(spark, tables_dir, YELLOW), name, "PULocationID", YELLOW.pickup)
    return files_skipped(spark.table(name), "PULocationID", YELLOW.pickup)
