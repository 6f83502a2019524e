"""Demand, revenue and data-quality reports over the three trip services.

All reports are grouped aggregates. Zone attributes come from the small,
size-checked zone lookup through broadcast joins, and shares are computed
with windows over already-aggregated rows, so the trips are shuffled once per
report and only as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablake.functions.codes import payment_description, payment_description_sql
from cablake.functions.money import exact_mean, exact_mean_sql, exact_sum, exact_sum_sql
from cablake.functions.time import hour_start, month_start
from cablake.operators.columns import union_all
from cablake.operators.joins import checked_broadcast, lookup_join
from cablake.plans.reports import COMBINED_TRIPS_SQL, combined_trips
from cablake.schemas import FHV, GREEN, YELLOW
from cablake.sources.tables import trips, zones

SPAN_START = "2020-01-01 00:00:00"
SPAN_END = "2021-08-01 00:00:00"


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def _count() -> Column:
    return F.count(F.lit(1))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _normalized_base(c: str = "dispatching_base_num") -> Column:
    """Base number with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def _all_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup time and zones of all three services, tagged by service."""
    parts = []
    for svc in (GREEN, YELLOW, FHV):
        parts.append(
            trips(spark, tables_dir, svc).select(
                F.lit(svc.name).alias("service_type"),
                F.col(svc.pickup).alias("pickup_datetime"),
                "PULocationID",
                "DOLocationID",
            )
        )
    return union_all(parts)


ALL_TRIPS_SQL = """
SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup_datetime, PULocationID, DOLocationID FROM green_trips
UNION ALL SELECT 'yellow', tpep_pickup_datetime, PULocationID, DOLocationID FROM yellow_trips
UNION ALL SELECT 'fhv', pickup_datetime, PULocationID, DOLocationID FROM fhv_trips
"""




# ---------------------------------------------------------------------------
# Zone flows and revenue
# ---------------------------------------------------------------------------


def zone_pair_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, revenue and mean distance per (service, pickup zone, dropoff zone)."""
    return combined_trips(spark, tables_dir).groupBy(
        "service_type", month_start("pickup_datetime").alias("month"), "PULocationID", "DOLocationID"
    ).agg(
        _count().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("trip_distance").alias("avg_distance"),
    )


ZONE_PAIR_MONTHLY_SQL = f"""
SELECT service_type, date_trunc('month', pickup_datetime) AS month, PULocationID, DOLocationID,
       count(*) AS trips, {exact_sum_sql('total_amount')} AS revenue, {exact_mean_sql('trip_distance')} AS avg_distance
FROM ({COMBINED_TRIPS_SQL}) GROUP BY 1, 2, 3, 4
"""


def borough_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, revenue and mean fare per pickup borough and service.

    Trips with a NULL or unlisted pickup zone count in the NULL borough.
    """
    lookup = zones(spark, tables_dir).select(
        F.col("LocationID").alias("__id"), F.col("Borough").alias("pickup_borough")
    )
    joined = lookup_join(
        combined_trips(spark, tables_dir), lookup, F.col("PULocationID") == F.col("__id"), "left"
    )
    return joined.groupBy(
        "pickup_borough", month_start("pickup_datetime").alias("month"), "service_type"
    ).agg(
        _count().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
        exact_mean("fare_amount").alias("avg_fare"),
    )


BOROUGH_MONTHLY_REVENUE_SQL = f"""
SELECT z.Borough AS pickup_borough, date_trunc('month', t.pickup_datetime) AS month, t.service_type,
       count(*) AS trips, {exact_sum_sql('t.total_amount')} AS revenue, {exact_mean_sql('t.fare_amount')} AS avg_fare
FROM ({COMBINED_TRIPS_SQL}) t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY 1, 2, 3
"""


def payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips per payment type within each service and month."""
    counts = combined_trips(spark, tables_dir).groupBy(
        "service_type", month_start("pickup_datetime").alias("month"), "payment_type"
    ).agg(_count().alias("trips"))
    per_month = Window.partitionBy("service_type", "month")
    return counts.select(
        "service_type",
        "month",
        "payment_type",
        payment_description("payment_type").alias("payment_type_description"),
        "trips",
        (F.col("trips") / F.sum("trips").over(per_month)).alias("share"),
    )


PAYMENT_MIX_MONTHLY_SQL = f"""
SELECT service_type, month, payment_type, {payment_description_sql('payment_type')} AS payment_type_description,
       trips, trips / sum(trips) OVER (PARTITION BY service_type, month) AS share
FROM (SELECT service_type, date_trunc('month', pickup_datetime) AS month, payment_type, count(*) AS trips
      FROM ({COMBINED_TRIPS_SQL}) GROUP BY 1, 2, 3)
"""


def top_zones_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zones with the most revenue per month, both services together.

    Ties go to the smaller zone id. The window ranks already-aggregated
    (month, zone) rows and Spark keeps only the top ``k`` per month in each
    partition before the final ranking.
    """
    revenue = (
        combined_trips(spark, tables_dir)
        .where(F.col("PULocationID").isNotNull())
        .groupBy(month_start("pickup_datetime").alias("month"), F.col("PULocationID").alias("zone"))
        .agg(exact_sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("zone").asc())
    top = revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = zones(spark, tables_dir).select(F.col("LocationID").alias("__id"), F.col("Zone").alias("zone_name"))
    return lookup_join(top, names, F.col("zone") == F.col("__id"), "left").select(
        "month", F.col("rank").cast("int").alias("rank"), "zone", "zone_name", "revenue"
    )


TOP_ZONES_BY_REVENUE_SQL = f"""
WITH r AS (
  SELECT date_trunc('month', pickup_datetime) AS month, PULocationID AS zone, {exact_sum_sql('total_amount')} AS revenue
  FROM ({COMBINED_TRIPS_SQL}) WHERE PULocationID IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, zone ASC) AS rank FROM r)
SELECT ranked.month, CAST(ranked.rank AS INTEGER) AS rank, ranked.zone, z.Zone AS zone_name, ranked.revenue
FROM ranked LEFT JOIN taxi_zones z ON ranked.zone = z.LocationID
WHERE rank <= 10
"""


def tip_share_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip as a share of fare for card-paid trips with a positive fare, per pickup zone."""
    card = combined_trips(spark, tables_dir).where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("PULocationID").isNotNull()
    )
    return (
        card.groupBy("PULocationID")
        .agg(
            _count().alias("card_trips"),
            exact_sum("tip_amount").alias("tip_total"),
            exact_sum("fare_amount").alias("fare_total"),
        )
        .withColumn("tip_share", F.col("tip_total") / F.col("fare_total"))
    )


TIP_SHARE_BY_ZONE_SQL = f"""
SELECT PULocationID, count(*) AS card_trips, {exact_sum_sql('tip_amount')} AS tip_total,
       {exact_sum_sql('fare_amount')} AS fare_total, {exact_sum_sql('tip_amount')} / {exact_sum_sql('fare_amount')} AS tip_share
FROM ({COMBINED_TRIPS_SQL})
WHERE payment_type = 1 AND fare_amount > 0 AND PULocationID IS NOT NULL
GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Durations and demand shape
# ---------------------------------------------------------------------------


def trip_duration_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration, distance and speed by pickup hour of day and service.

    Only trips whose dropoff is after pickup by at most 24 hours count.
    Durations are summed in whole microseconds, so the means are exact.
    """
    t = combined_trips(spark, tables_dir).withColumn(
        "__us", F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    )
    t = t.where((F.col("__us") > 0) & (F.col("__us") <= 24 * 3600 * 1_000_000))
    return (
        t.groupBy("service_type", F.hour("pickup_datetime").alias("hour_of_day"))
        .agg(
            _count().alias("trips"),
            F.sum("__us").alias("__sum_us"),
            exact_sum("trip_distance").alias("__dist"),
            exact_mean("trip_distance").alias("avg_distance"),
        )
        .select(
            "service_type",
            "hour_of_day",
            "trips",
            (F.col("__sum_us").cast("double") / F.col("trips") / 60_000_000.0).alias("avg_minutes"),
            "avg_distance",
            (F.col("__dist") / (F.col("__sum_us").cast("double") / 3_600_000_000.0)).alias("avg_mph"),
        )
    )


TRIP_DURATION_PROFILE_SQL = f"""
WITH t AS (
  SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) AS us FROM ({COMBINED_TRIPS_SQL}))
SELECT service_type, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       CAST(sum(us) AS DOUBLE) / count(*) / 60000000.0 AS avg_minutes,
       {exact_mean_sql('trip_distance')} AS avg_distance,
       {exact_sum_sql('trip_distance')} / (CAST(sum(us) AS DOUBLE) / 3600000000.0) AS avg_mph
FROM t WHERE us > 0 AND us <= 86400000000
GROUP BY 1, 2
"""


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup hour and zone for green, yellow and for-hire side by side (0 when none)."""
    t = _all_trips(spark, tables_dir).where(F.col("PULocationID").isNotNull())
    return t.groupBy(hour_start("pickup_datetime").alias("hour"), F.col("PULocationID").alias("zone")).agg(
        _count_if(F.col("service_type") == "green").alias("green_trips"),
        _count_if(F.col("service_type") == "yellow").alias("yellow_trips"),
        _count_if(F.col("service_type") == "fhv").alias("fhv_trips"),
    )


ZONE_HOURLY_DEMAND_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS hour, PULocationID AS zone,
       count(*) FILTER (WHERE service_type = 'green') AS green_trips,
       count(*) FILTER (WHERE service_type = 'yellow') AS yellow_trips,
       count(*) FILTER (WHERE service_type = 'fhv') AS fhv_trips
FROM ({ALL_TRIPS_SQL}) WHERE PULocationID IS NOT NULL GROUP BY 1, 2
"""


def zone_weekly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by day of week (1 Monday .. 7 Sunday) and hour per pickup zone, with their share of the zone."""
    t = trips(spark, tables_dir, YELLOW).where(
        F.col("PULocationID").isNotNull()
        & (F.col(YELLOW.pickup) >= _ts(SPAN_START))
        & (F.col(YELLOW.pickup) < _ts(SPAN_END))
    )
    counts = t.groupBy(
        "PULocationID",
        (F.weekday(YELLOW.pickup) + 1).alias("day_of_week"),
        F.hour(YELLOW.pickup).alias("hour_of_day"),
    ).agg(_count().alias("trips"))
    return counts.withColumn(
        "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("PULocationID"))
    )


ZONE_WEEKLY_PROFILE_SQL = f"""
SELECT PULocationID, day_of_week, hour_of_day, trips,
       trips / sum(trips) OVER (PARTITION BY PULocationID) AS share
FROM (SELECT PULocationID, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week,
             CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
      FROM yellow_trips
      WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime >= TIMESTAMP '{SPAN_START}'
        AND tpep_pickup_datetime < TIMESTAMP '{SPAN_END}'
      GROUP BY 1, 2, 3)
"""


# ---------------------------------------------------------------------------
# Services and for-hire bases
# ---------------------------------------------------------------------------


def airport_trips_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips per service, and those starting or ending at an airport zone."""
    airports = zones(spark, tables_dir).where(F.col("service_zone") == "Airports")
    pu = airports.select(F.col("LocationID").alias("__pu"))
    do = airports.select(F.col("LocationID").alias("__do"))
    t = lookup_join(_all_trips(spark, tables_dir), pu, F.col("PULocationID") == F.col("__pu"), "left")
    t = lookup_join(t, do, F.col("DOLocationID") == F.col("__do"), "left")
    return t.groupBy("service_type", month_start("pickup_datetime").alias("month")).agg(
        _count().alias("trips"),
        F.count("__pu").alias("airport_pickups"),
        F.count("__do").alias("airport_dropoffs"),
    )


AIRPORT_TRIPS_MONTHLY_SQL = f"""
WITH a AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE service_zone = 'Airports')
SELECT service_type, date_trunc('month', pickup_datetime) AS month, count(*) AS trips,
       count(*) FILTER (WHERE PULocationID IN (SELECT LocationID FROM a)) AS airport_pickups,
       count(*) FILTER (WHERE DOLocationID IN (SELECT LocationID FROM a)) AS airport_dropoffs
FROM ({ALL_TRIPS_SQL}) GROUP BY 1, 2
"""


def fhv_base_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly for-hire trips and shared-ride share per licensee and normalized base."""
    t = trips(spark, tables_dir, FHV)
    return (
        t.groupBy("hvfhs_license_num", _normalized_base().alias("base"), month_start("pickup_datetime").alias("month"))
        .agg(_count().alias("trips"), _count_if(F.col("SR_Flag") == "1").alias("shared_trips"))
        .withColumn("shared_share", F.col("shared_trips") / F.col("trips"))
    )


FHV_BASE_MONTHLY_SQL = """
SELECT hvfhs_license_num, upper(regexp_replace(dispatching_base_num, '^\\s+|\\s+$', '', 'g')) AS base,
       date_trunc('month', pickup_datetime) AS month, count(*) AS trips,
       count(*) FILTER (WHERE SR_Flag = '1') AS shared_trips,
       count(*) FILTER (WHERE SR_Flag = '1') / count(*) AS shared_share
FROM fhv_trips GROUP BY 1, 2, 3
"""


def service_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trip share of green cabs, yellow cabs and each for-hire licensee."""
    parts = [
        trips(spark, tables_dir, GREEN).select(F.lit("green").alias("provider"), F.col(GREEN.pickup).alias("t")),
        trips(spark, tables_dir, YELLOW).select(F.lit("yellow").alias("provider"), F.col(YELLOW.pickup).alias("t")),
        trips(spark, tables_dir, FHV).select(F.col("hvfhs_license_num").alias("provider"), F.col(FHV.pickup).alias("t")),
    ]
    counts = union_all(parts).groupBy(month_start("t").alias("month"), "provider").agg(_count().alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy("month")))


SERVICE_MARKET_SHARE_SQL = """
SELECT month, provider, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
FROM (SELECT date_trunc('month', t) AS month, provider, count(*) AS trips FROM (
        SELECT 'green' AS provider, lpep_pickup_datetime AS t FROM green_trips
        UNION ALL SELECT 'yellow', tpep_pickup_datetime FROM yellow_trips
        UNION ALL SELECT hvfhs_license_num, pickup_datetime FROM fhv_trips)
      GROUP BY 1, 2)
"""


# ---------------------------------------------------------------------------
# Raw data quality
# ---------------------------------------------------------------------------


def trip_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations in raw cab trips per service and month."""
    ids = zones(spark, tables_dir).select("LocationID").distinct()
    listed = checked_broadcast(ids)
    frames = []
    for svc in (GREEN, YELLOW):
        t = trips(spark, tables_dir, svc).select(
            F.lit(svc.name).alias("service_type"),
            F.col(svc.pickup).alias("pu_t"),
            F.col(svc.dropoff).alias("do_t"),
            "VendorID",
            "passenger_count",
            "total_amount",
            "PULocationID",
            "DOLocationID",
        )
        frames.append(t)
    t = union_all(frames)
    t = t.join(listed.select(F.col("LocationID").alias("__pu")), F.col("PULocationID") == F.col("__pu"), "left")
    t = t.join(listed.select(F.col("LocationID").alias("__do")), F.col("DOLocationID") == F.col("__do"), "left")
    day = F.expr("INTERVAL 24 HOURS")
    return t.groupBy("service_type", month_start("pu_t").alias("month")).agg(
        _count().alias("rows"),
        _count_if(F.col("VendorID").isNull()).alias("null_vendor"),
        _count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        _count_if(F.col("passenger_count").isNull()).alias("null_passengers"),
        _count_if(F.col("do_t") <= F.col("pu_t")).alias("bad_duration"),
        _count_if(F.col("do_t") > F.col("pu_t") + day).alias("long_duration"),
        _count_if(F.col("total_amount") < 0).alias("negative_total"),
        _count_if(F.col("__pu").isNull() | F.col("__do").isNull()).alias("unlisted_zone"),
        _count_if((F.col("pu_t") < _ts(SPAN_START)) | (F.col("pu_t") >= _ts(SPAN_END))).alias("outside_span"),
    )


TRIP_QUALITY_REPORT_SQL = f"""
WITH t AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS pu_t, lpep_dropoff_datetime AS do_t, VendorID,
         passenger_count, total_amount, PULocationID, DOLocationID FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, passenger_count, total_amount,
         PULocationID, DOLocationID FROM yellow_trips),
z AS (SELECT DISTINCT LocationID FROM taxi_zones)
SELECT service_type, date_trunc('month', pu_t) AS month, count(*) AS rows,
       count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
       count(*) FILTER (WHERE do_t <= pu_t) AS bad_duration,
       count(*) FILTER (WHERE do_t > pu_t + INTERVAL 24 HOURS) AS long_duration,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
                          OR PULocationID NOT IN (SELECT LocationID FROM z)
                          OR DOLocationID NOT IN (SELECT LocationID FROM z)) AS unlisted_zone,
       count(*) FILTER (WHERE pu_t < TIMESTAMP '{SPAN_START}' OR pu_t >= TIMESTAMP '{SPAN_END}') AS outside_span
FROM t GROUP BY 1, 2
"""


def duplicate_trip_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(service, vendor, pickup time) keys held by several raw trips.

    ``n_distinct`` counts distinct rows under the key (NULL equal to NULL), so
    ``n_distinct > 1`` means different trips collide on the staging key. Rows
    are first grouped by all columns, which Spark pre-aggregates map-side;
    the second grouping then sees one row per distinct trip.
    """
    frames = []
    for svc in (GREEN, YELLOW):
        t = trips(spark, tables_dir, svc).where(F.col("VendorID").isNotNull())
        per_row = t.groupBy(*svc.names).agg(_count().alias("__n"))
        frames.append(
            per_row.groupBy(
                F.lit(svc.name).alias("service_type"),
                "VendorID",
                F.col(svc.pickup).alias("pickup_datetime"),
            ).agg(F.sum("__n").alias("n_rows"), _count().alias("n_distinct"))
        )
    return union_all(frames).where(F.col("n_rows") > 1)


DUPLICATE_TRIP_KEYS_SQL = """
SELECT * FROM (
  SELECT 'green' AS service_type, VendorID, lpep_pickup_datetime AS pickup_datetime, count(*) AS n_rows,
         count(DISTINCT green_trips) AS n_distinct
  FROM green_trips WHERE VendorID IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'yellow', VendorID, tpep_pickup_datetime, count(*), count(DISTINCT yellow_trips)
  FROM yellow_trips WHERE VendorID IS NOT NULL GROUP BY 1, 2, 3)
WHERE n_rows > 1
"""


# ---------------------------------------------------------------------------
# Sketches: approximate distinct counts, quantiles and heavy hitters
# ---------------------------------------------------------------------------

# HLL sketch size: 2^14 registers, about 0.8% standard error; small sets are counted exactly.
HLL_LG_K = 14


def approx_distinct_bases_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and an HLL estimate of distinct dispatching bases.

    Each task builds a fixed-size sketch per month and the sketches are
    merged, so the state per month stays a few kilobytes however many trips
    or bases there are. Small sets are held exactly by the sketch.
    """
    t = trips(spark, tables_dir, FHV)
    return t.groupBy(month_start("pickup_datetime").alias("month")).agg(
        _count().alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg(_normalized_base(), HLL_LG_K)).alias("bases"),
    )


def approx_distance_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of trip distance per service and month.

    ``percentile_approx`` keeps a bounded summary per group, with rank error
    at most 1/accuracy of the group's rows.
    """
    t = combined_trips(spark, tables_dir).where(F.col("trip_distance").isNotNull())
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy("service_type", month_start("pickup_datetime").alias("month"))
        .agg(_count().alias("trips"), q.alias("__q"))
        .select(
            "service_type",
            "month",
            "trips",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def approx_heavy_zone_pairs(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup/dropoff pairs carrying at least ``share`` of all yellow trips.

    Pair counts are pre-aggregated map-side, so the shuffle carries at most one
    row per pair and task; the counts reported are exact. The total is read
    from the aggregated pairs, which are checkpointed so the trips are scanned once.
    """
    from cablake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    pairs = (
        trips(spark, tables_dir, YELLOW)
        .groupBy("PULocationID", "DOLocationID")
        .agg(_count().alias("approx_trips"))
        .checkpoint(eager=True)
    )
    total = pairs.agg(F.sum("approx_trips")).first()[0] or 0
    return pairs.where(F.col("approx_trips") >= F.lit(share * total))


# ---------------------------------------------------------------------------
# Rollups and plausibility
# ---------------------------------------------------------------------------


def borough_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips and revenue by pickup borough and service, with subtotals.

    A rollup over (month, pickup_borough, service_type) adds one subtotal row
    per (month, borough), per month, and a grand total. ``grouping_level``
    tells them apart (0 detail, 1 per borough, 3 per month, 7 grand total),
    since a NULL borough also stands for trips from unlisted zones.
    """
    lookup = zones(spark, tables_dir).select(F.col("LocationID").alias("__id"), F.col("Borough").alias("pickup_borough"))
    t = lookup_join(combined_trips(spark, tables_dir), lookup, F.col("PULocationID") == F.col("__id"), "left")
    t = t.withColumn("month", month_start("pickup_datetime"))
    return t.rollup("month", "pickup_borough", "service_type").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        _count().alias("trips"),
        exact_sum("total_amount").alias("revenue"),
    )


BOROUGH_REVENUE_ROLLUP_SQL = f"""
SELECT date_trunc('month', t.pickup_datetime) AS month, z.Borough AS pickup_borough, t.service_type,
       CAST(GROUPING_ID(date_trunc('month', t.pickup_datetime), z.Borough, t.service_type) AS INTEGER) AS grouping_level,
       count(*) AS trips, {exact_sum_sql('t.total_amount')} AS revenue
FROM ({COMBINED_TRIPS_SQL}) t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
GROUP BY ROLLUP (date_trunc('month', t.pickup_datetime), z.Borough, t.service_type)
"""

FAST_MPH = 80.0
SLOW_MPH = 1.0
SLOW_MIN_MINUTES = 10


def trip_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with an implausible average speed, per service and month.

    Checked trips have a positive duration. ``too_fast``: over 80 mph.
    ``too_slow``: under 1 mph on a trip of at least 10 minutes.
    """
    t = combined_trips(spark, tables_dir).withColumn(
        "__us", F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    ).where(F.col("__us") > 0)
    mph = F.col("trip_distance") / (F.col("__us") / F.lit(3_600_000_000.0))
    return t.groupBy("service_type", month_start("pickup_datetime").alias("month")).agg(
        _count().alias("trips_checked"),
        _count_if(mph > FAST_MPH).alias("too_fast"),
        _count_if((mph < SLOW_MPH) & (F.col("__us") >= SLOW_MIN_MINUTES * 60_000_000)).alias("too_slow"),
    )


TRIP_SPEED_OUTLIERS_SQL = f"""
WITH t AS (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) AS us FROM ({COMBINED_TRIPS_SQL}))
SELECT service_type, date_trunc('month', pickup_datetime) AS month, count(*) AS trips_checked,
       count(*) FILTER (WHERE trip_distance / (us / 3600000000.0) > {FAST_MPH}) AS too_fast,
       count(*) FILTER (WHERE trip_distance / (us / 3600000000.0) < {SLOW_MPH}
                          AND us >= {SLOW_MIN_MINUTES * 60_000_000}) AS too_slow
FROM t WHERE us > 0 GROUP BY 1, 2
"""


def fhv_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For-hire trips and mean duration per licensee and pickup hour of day.

    Only trips lasting more than zero and at most 24 hours count; durations
    are summed in whole microseconds, so the mean is exact.
    """
    t = trips(spark, tables_dir, FHV).withColumn(
        "__us", F.timestamp_diff("MICROSECOND", "pickup_datetime", "dropoff_datetime")
    )
    t = t.where((F.col("__us") > 0) & (F.col("__us") <= 24 * 3600 * 1_000_000))
    return t.groupBy("hvfhs_license_num", F.hour("pickup_datetime").alias("hour_of_day")).agg(
        _count().alias("trips"),
        (F.sum("__us").cast("double") / _count() / 60_000_000.0).alias("avg_minutes"),
    )


FHV_HOURLY_PROFILE_SQL = """
WITH t AS (SELECT *, date_diff('microsecond', pickup_datetime, dropoff_datetime) AS us FROM fhv_trips)
SELECT hvfhs_license_num, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips,
       CAST(sum(us) AS DOUBLE) / count(*) / 60000000.0 AS avg_minutes
FROM t WHERE us > 0 AND us <= 86400000000 GROUP BY 1, 2
"""
