"""Fleet planning: the most trips under way at once, and pickups to expect per zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.functions.time import hour_start
from cablake.operators.columns import union_all, unprefix_times
from cablake.schemas import SERVICES, YELLOW
from cablake.sources.tables import trips, zones


def peak_in_progress(rides: DataFrame) -> DataFrame:
    """The largest number of trips under way at one instant, per service and day.

    ``rides`` has service_type, pickup_datetime and dropoff_datetime. Trips
    that do not end after they start, or last over 24 hours, are left out. A
    trip is under way from its pickup up to, not at, its dropoff, and counts on
    every day it touches. ``peak_at`` is the earliest instant with that number.

    Each trip becomes +1 and -1 on its days. These are added up per instant
    before the shuffle, so a day costs at most one row per distinct instant
    (86,400 for times in whole seconds) however many trips it has.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    valid = rides.where((end > start) & (end <= start + F.expr("INTERVAL 24 HOURS")))
    last_day = F.to_date(end - F.expr("INTERVAL 0.000001 SECOND"))
    days = valid.select("service_type", start.alias("s"), end.alias("e"), F.explode(F.sequence(F.to_date(start), last_day)).alias("day"))
    begins = F.struct(F.greatest("s", F.col("day").cast("timestamp_ntz")).alias("at"), F.lit(1).alias("step"))
    ends = F.struct(F.col("e").alias("at"), F.lit(-1).alias("step"))
    steps = days.select("service_type", "day", F.inline(F.array(begins, ends))).where(F.to_date("at") == F.col("day"))
    changes = steps.groupBy("service_type", "day", "at").agg(F.sum("step").alias("change"))
    so_far = Window.partitionBy("service_type", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("under_way", F.sum("change").over(so_far))
    return running.groupBy("service_type", "day").agg(
        F.max("under_way").alias("peak_trips"), F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_at")
    )


def peak_trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most green, yellow and for-hire trips under way at once on each day."""
    rides = [
        unprefix_times(trips(spark, tables_dir, service), service).select(
            F.lit(name).alias("service_type"), "pickup_datetime", "dropoff_datetime"
        )
        for name, service in SERVICES.items()
    ]
    return peak_in_progress(union_all(rides))


PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS s, lpep_dropoff_datetime AS e FROM green_trips
  UNION ALL SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips
  UNION ALL SELECT 'fhv', pickup_datetime, dropoff_datetime FROM fhv_trips
), v AS (SELECT * FROM t WHERE e > s AND e <= s + INTERVAL 24 HOUR
), p AS (
  SELECT service_type, CAST(s AS DATE) AS day, s, e FROM v
  UNION ALL
  SELECT service_type, CAST(e AS DATE), date_trunc('day', e), e FROM v
  WHERE CAST(e AS DATE) > CAST(s AS DATE) AND e > date_trunc('day', e)
), c AS (
  SELECT a.service_type, a.day, a.s AS moment, count(*) AS under_way
  FROM (SELECT DISTINCT service_type, day, s FROM p) a
  JOIN p b ON a.service_type = b.service_type AND a.day = b.day AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL
)
SELECT service_type, day, under_way AS peak_trips, CAST(moment AS TIMESTAMP) AS peak_at FROM c
QUALIFY row_number() OVER (PARTITION BY service_type, day ORDER BY under_way DESC, moment) = 1
"""


HISTORY_WEEKS = 8
PRIOR_WEEKS = 8


def forecast_pickups(pickups: DataFrame, zone_ids: DataFrame, month: dt.date) -> DataFrame:
    """Expected and actual pickups per zone and hour of ``month``: zone, hour, trips, forecast.

    ``pickups`` has zone and pickup (a time), ``zone_ids`` has zone. Only the
    ``HISTORY_WEEKS`` whole weeks before the month are learnt from. A zone's
    mean for an hour of the week is pulled towards the zone's hourly mean times
    the city's shape of the week, as if ``PRIOR_WEEKS`` such weeks had been
    seen; a zone with few trips so gets a smooth forecast and a busy one its
    own. A zone without recent trips gets 0.
    """
    first = dt.datetime(month.year, month.month, 1)
    after = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    since = first - dt.timedelta(weeks=HISTORY_WEEKS)

    def between(low: dt.datetime, high: dt.datetime) -> DataFrame:
        bounds = [F.lit(str(t)).cast("timestamp_ntz") for t in (low, high)]
        return pickups.where((F.col("pickup") >= bounds[0]) & (F.col("pickup") < bounds[1]))

    slot = [F.dayofweek("pickup").alias("weekday"), F.hour("pickup").alias("hour_of_day")]
    history = between(since, first).groupBy("zone", *slot).agg(F.count(F.lit(1)).alias("own"))
    by_zone = history.groupBy("zone").agg(F.sum("own").alias("zone_total"))
    city = history.groupBy("weekday", "hour_of_day").agg(F.sum("own").alias("slot_total"))
    city = city.withColumn("slot_share", F.col("slot_total") / F.sum("slot_total").over(Window.partitionBy()))
    actual = between(first, after).groupBy("zone", hour_start("pickup").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))

    hours = [F.lit(str(t)).cast("timestamp_ntz") for t in (first, after - dt.timedelta(hours=1))]
    grid = zone_ids.where("zone IS NOT NULL").distinct()
    grid = grid.select("zone", F.explode(F.sequence(*hours, F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    grid = grid.withColumns({"weekday": F.dayofweek("hour"), "hour_of_day": F.hour("hour")})
    known = (
        grid.join(history, ["zone", "weekday", "hour_of_day"], "left")
        .join(by_zone, "zone", "left")
        .join(city, ["weekday", "hour_of_day"], "left")
        .join(actual, ["zone", "hour"], "left")
        .na.fill(0, ["own", "zone_total", "slot_share", "trips"])
    )
    usual = F.col("zone_total") / HISTORY_WEEKS * F.col("slot_share")
    forecast = (F.col("own") + PRIOR_WEEKS * usual) / (HISTORY_WEEKS + PRIOR_WEEKS)
    return known.select("zone", "hour", "trips", forecast.alias("forecast"))


def zone_demand_forecast(spark: SparkSession, tables_dir: str, month: str = "2021-07") -> DataFrame:
    """Yellow pickups to expect per zone and hour of ``month``, next to those that came."""
    pickups = trips(spark, tables_dir, YELLOW).select(F.col("PULocationID").alias("zone"), F.col(YELLOW.pickup).alias("pickup"))
    zone_ids = zones(spark, tables_dir).select(F.col("LocationID").alias("zone"))
    return forecast_pickups(pickups, zone_ids, dt.date.fromisoformat(f"{month}-01"))
