"""What happened just before, or at the same time, elsewhere: cabs and for-hire cars in the same zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.operators.columns import union_all
from cablake.operators.timeline import last_before, running_totals
from cablake.schemas import CAB_SERVICES, FHV, GREEN, YELLOW
from cablake.sources.tables import trips


def last_yellow_before_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every green trip with the last yellow pickup in its zone before it, and the minutes since then."""
    green = trips(spark, tables_dir, GREEN).select(GREEN.pickup, "PULocationID")
    yellow = trips(spark, tables_dir, YELLOW).select(YELLOW.pickup, "PULocationID")
    found = last_before(green, GREEN.pickup, yellow, YELLOW.pickup, "PULocationID", "last_yellow_pickup")
    since = F.timestamp_diff("MICROSECOND", "last_yellow_pickup", GREEN.pickup) / 60_000_000
    return found.withColumn("minutes_since", since)


LAST_YELLOW_BEFORE_GREEN_SQL = """
SELECT g.lpep_pickup_datetime, g.PULocationID, y.tpep_pickup_datetime AS last_yellow_pickup,
       epoch_us(g.lpep_pickup_datetime - y.tpep_pickup_datetime) / 60000000.0 AS minutes_since
FROM green_trips g
ASOF LEFT JOIN (SELECT DISTINCT tpep_pickup_datetime, PULocationID FROM yellow_trips) y
  ON g.PULocationID = y.PULocationID AND g.lpep_pickup_datetime > y.tpep_pickup_datetime
"""


def busy_cabs(cab_trips: DataFrame, starts: DataFrame) -> DataFrame:
    """Per zone and hour of day: for-hire starts, those without a cab under way, and the mean number of cabs.

    ``cab_trips`` has zone, pickup and dropoff, ``starts`` has zone and pickup.
    A cab is under way from its pickup up to, not at, its dropoff. Cab trips
    that do not end after they start, or last over 24 hours, are left out.

    Pairs of trips are never built: the number of cabs under way is a running
    total of pickups less dropoffs, read at the instants with starts.
    """
    valid = cab_trips.where("dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOURS")
    steps = F.inline(F.array(F.struct(F.col("pickup").alias("at"), F.lit(1).alias("cabs")), F.struct(F.col("dropoff").alias("at"), F.lit(-1).alias("cabs"))))
    changes = valid.select("zone", steps).withColumn("starts", F.lit(0))
    asked = starts.select("zone", F.col("pickup").alias("at"), F.lit(0).alias("cabs"), F.lit(1).alias("starts"))
    instants = running_totals(changes.unionByName(asked), "zone", "at", F.col("cabs"), starts=F.col("starts")).where("starts > 0")
    return instants.groupBy("zone", F.hour("at").alias("hour_of_day")).agg(
        F.sum("starts").alias("for_hire_trips"),
        F.sum(F.when(F.col("total") == 0, F.col("starts")).otherwise(0)).alias("without_cab"),
        (F.sum(F.col("starts") * F.col("total")) / F.sum("starts")).alias("avg_cabs"),
    )


def cabs_busy_at_for_hire_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many green and yellow trips from a zone are under way when for-hire trips start there."""
    cabs = union_all(
        trips(spark, tables_dir, s).select(F.col("PULocationID").alias("zone"), F.col(s.pickup).alias("pickup"), F.col(s.dropoff).alias("dropoff"))
        for s in CAB_SERVICES
    )
    starts = trips(spark, tables_dir, FHV).select(F.col("PULocationID").alias("zone"), F.col(FHV.pickup).alias("pickup"))
    return busy_cabs(cabs, starts)


CABS_BUSY_AT_FOR_HIRE_STARTS_SQL = """
WITH cabs AS (
  SELECT PULocationID AS zone, lpep_pickup_datetime AS s, lpep_dropoff_datetime AS e FROM green_trips
  UNION ALL SELECT PULocationID, tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
), starts AS (
  SELECT PULocationID AS zone, pickup_datetime AS t, row_number() OVER () AS id FROM fhv_trips WHERE PULocationID IS NOT NULL
), met AS (
  SELECT any_value(f.zone) AS zone, any_value(f.t) AS t, count(c.s) AS cabs
  FROM starts f LEFT JOIN (SELECT * FROM cabs WHERE e > s AND e <= s + INTERVAL 24 HOUR) c
    ON c.zone = f.zone AND f.t >= c.s AND f.t < c.e
  GROUP BY f.id
)
SELECT zone, CAST(hour(t) AS INTEGER) AS hour_of_day, count(*) AS for_hire_trips,
       count(*) FILTER (WHERE cabs = 0) AS without_cab, avg(cabs) AS avg_cabs
FROM met GROUP BY ALL
"""
