"""Month-over-month trends of pickup zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions.money import exact_sum, exact_sum_sql
from cablake.functions.time import month_start
from cablake.operators.joins import checked_broadcast
from cablake.sources.tables import trips

PICKUP = {"green": "lpep_pickup_datetime", "yellow": "tpep_pickup_datetime"}


def zone_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per service, pickup zone and month, next to the calendar month before.

    A zone that had trips in one month and none in the next shows 0 there, as
    long as its service ran at all. Each monthly total is counted once for its
    own month and once as the past of the next, so no self-join is needed.
    """
    rows = None
    for service, pickup in PICKUP.items():
        part = trips(spark, tables_dir, service).select(
            F.lit(service).alias("service_type"), F.col("PULocationID").alias("zone"), month_start(pickup).alias("month"), "total_amount"
        )
        rows = part if rows is None else rows.unionByName(part)
    totals = rows.groupBy("service_type", "zone", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.round(exact_sum("total_amount"), 2).alias("revenue")
    )
    # One row for each service and month.
    running = checked_broadcast(rows.select("service_type", "month").distinct())
    own = totals.select("*", F.lit(0).cast("long").alias("previous_trips"), F.lit(0.0).alias("previous_revenue"))
    past = totals.select(
        "service_type",
        "zone",
        (F.col("month") + F.expr("INTERVAL 1 MONTH")).alias("month"),
        F.lit(0).cast("long").alias("trips"),
        F.lit(0.0).alias("revenue"),
        F.col("trips").alias("previous_trips"),
        F.col("revenue").alias("previous_revenue"),
    )
    both = own.unionByName(past).groupBy("service_type", "zone", "month")
    sums = both.agg(*[F.sum(c).alias(c) for c in ("trips", "previous_trips", "revenue", "previous_revenue")])
    change = F.round(F.col("revenue") - F.col("previous_revenue"), 2)
    return sums.join(running, ["service_type", "month"]).select(
        "service_type",
        "zone",
        "month",
        "trips",
        "previous_trips",
        (F.col("trips") - F.col("previous_trips")).alias("trips_change"),
        "revenue",
        "previous_revenue",
        change.alias("revenue_change"),
        F.when(F.col("previous_revenue") > 0, change / F.col("previous_revenue")).alias("revenue_change_share"),
    )


ZONE_REVENUE_TREND_SQL = f"""
WITH t AS (
  SELECT 'green' AS service_type, PULocationID AS zone, date_trunc('month', lpep_pickup_datetime) AS month, total_amount
  FROM green_trips
  UNION ALL
  SELECT 'yellow', PULocationID, date_trunc('month', tpep_pickup_datetime), total_amount FROM yellow_trips
), m AS (
  SELECT service_type, zone, month, count(*) AS trips, round({exact_sum_sql("total_amount")}, 2) AS revenue
  FROM t GROUP BY ALL
), places AS (
  SELECT service_type, zone, month FROM m
  UNION
  SELECT service_type, zone, month + INTERVAL 1 MONTH FROM m
), joined AS (
  SELECT p.service_type, p.zone, CAST(p.month AS TIMESTAMP) AS month, coalesce(a.trips, 0) AS trips,
         coalesce(b.trips, 0) AS previous_trips, coalesce(a.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS previous_revenue
  FROM places p
  LEFT JOIN m a ON a.service_type = p.service_type AND a.zone = p.zone AND a.month = p.month
  LEFT JOIN m b ON b.service_type = p.service_type AND b.zone = p.zone AND b.month = p.month - INTERVAL 1 MONTH
  WHERE EXISTS (SELECT 1 FROM m s WHERE s.service_type = p.service_type AND s.month = p.month)
)
SELECT service_type, zone, month, trips, previous_trips, trips - previous_trips AS trips_change, revenue, previous_revenue,
       round(revenue - previous_revenue, 2) AS revenue_change,
       CASE WHEN previous_revenue > 0 THEN round(revenue - previous_revenue, 2) / previous_revenue END AS revenue_change_share
FROM joined
"""
