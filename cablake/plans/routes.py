"""Fastest routes between zones over the trip times of all services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.operators.columns import union_all, unprefix_times
from cablake.operators.graph import shortest_routes
from cablake.operators.joins import lookup_join
from cablake.schemas import SERVICES
from cablake.sources.tables import trips, zones


def zone_legs(rides: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """(src, dst, cost): mean minutes of the trips from one zone to another, for zones in ``zone_ids`` (``zone``).

    ``rides`` has PULocationID, DOLocationID, pickup_datetime and dropoff_datetime.
    Trips that do not end after they start, or last over 24 hours, are left out.
    """
    valid = rides.where("dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS")
    took = F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    legs = valid.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
    # Whole numbers add up to the same sum in any order.
    legs = legs.agg((F.sum(took) / F.count(took) / 60_000_000).alias("cost")).where("src <> dst")
    for end in ("src", "dst"):
        legs = lookup_join(legs, zone_ids.select(F.col("zone").alias(end)), end, "left_semi")
    return legs


def fastest_zone_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest route between every two zones that are joined by trips, direct or over other zones."""
    times = ["PULocationID", "DOLocationID", "pickup_datetime", "dropoff_datetime"]
    rides = union_all(unprefix_times(trips(spark, tables_dir, s), s).select(*times) for s in SERVICES.values())
    listed = zones(spark, tables_dir).where("Borough <> 'Unknown'").select(F.col("LocationID").alias("zone")).distinct()
    found = shortest_routes(zone_legs(rides, listed))
    return found.select(F.col("src").alias("from_zone"), F.col("dst").alias("to_zone"), F.col("cost").alias("minutes"), "route")
