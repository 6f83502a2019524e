"""Revenue reports over green and yellow cab trips.

- ``monthly_revenue``: eight sums and two means per pickup zone, month and service.
- ``hourly_revenue``: revenue and trip count per pickup hour and zone from a cutoff.
- ``hourly_zone_report``: green and yellow hourly revenue side by side, with zone attributes.

Each report is a single aggregation: Spark computes partial aggregates before
the shuffle, so only one row per key and input partition crosses the network,
whatever the skew of a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions.money import exact_mean, exact_mean_sql, exact_sum, exact_sum_sql
from cablake.functions.time import hour_start, month_start
from cablake.operators.columns import common_columns, filter_since, tag, unprefix_times, union_all
from cablake.operators.joins import lookup_join
from cablake.schemas import GREEN, REVENUE_COLUMNS, YELLOW
from cablake.session import work_area
from cablake.sinks.files import write_parquet, write_single_file
from cablake.sources.tables import trips, zones


# ---------------------------------------------------------------------------
# Combined green and yellow trips
# ---------------------------------------------------------------------------


def combine_services(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Stack green and yellow on their shared columns, in yellow's order, tagged by service."""
    g = unprefix_times(green, GREEN)
    y = unprefix_times(yellow, YELLOW)
    shared = common_columns(g.columns, y.columns)
    cols = ["service_type", *shared]
    return union_all(
        [
            tag(g, "service_type", "green").select(*cols),
            tag(y, "service_type", "yellow").select(*cols),
        ]
    )


def combined_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every green and yellow trip on the shared columns, tagged by service."""
    return combine_services(trips(spark, tables_dir, GREEN), trips(spark, tables_dir, YELLOW))


def trips_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trips per service in the combined table."""
    return combined_trips(spark, tables_dir).groupBy("service_type").count()


COMBINED_TRIPS_SQL = """
SELECT 'green' AS service_type, VendorID, lpep_pickup_datetime AS pickup_datetime,
       lpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
FROM green_trips
UNION ALL
SELECT 'yellow', VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge
FROM yellow_trips
"""

TRIPS_BY_SERVICE_SQL = f"""
SELECT service_type, count(*) AS count FROM ({COMBINED_TRIPS_SQL}) GROUP BY service_type
"""


# ---------------------------------------------------------------------------
# Monthly revenue per zone and service
# ---------------------------------------------------------------------------


def monthly_revenue(combined: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone and service over a combined trip table.

    NULL keys form their own group; sums and means skip NULL values.
    """
    sums = [
        exact_sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in REVENUE_COLUMNS
    ]
    return combined.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        exact_mean("passenger_count").alias("avg_montly_passenger_count"),
        exact_mean("trip_distance").alias("avg_montly_trip_distance"),
    )


def monthly_revenue_sql(spark: SparkSession, combined: DataFrame, view: str = "trips_data") -> DataFrame:
    """The monthly report written in Spark SQL over a temporary view of the combined trips.

    Catalyst plans it exactly like :func:`monthly_revenue`; this form suits
    teams that keep report logic as SQL text.
    """
    combined.createOrReplaceTempView(view)
    return spark.sql(monthly_revenue_spark_sql(view))


def monthly_revenue_spark_sql(view: str) -> str:
    """Spark SQL text of the monthly report over ``view`` (combined trips)."""

    def exact(c: str) -> str:
        units = f"rint({c} * 1000000.0)"
        whole = f"floor({units} / 1000000.0)"
        frac = f"CAST({units} - {whole} * 1000000.0 AS BIGINT)"
        return f"(CAST(sum({whole}) AS DOUBLE) + CAST(sum({frac}) AS DOUBLE) / 1000000.0)"

    sums = ",\n       ".join(
        f"{exact(c)} AS {'revenue_monthly_fare' if c == 'fare_amount' else 'revenue_monthly_' + c}"
        for c in REVENUE_COLUMNS
    )
    return f"""
SELECT PULocationID AS revenue_zone,
       make_timestamp_ntz(year(pickup_datetime), month(pickup_datetime), 1, 0, 0, 0) AS revenue_month,
       service_type,
       {sums},
       {exact('passenger_count')} / count(passenger_count) AS avg_montly_passenger_count,
       {exact('trip_distance')} / count(trip_distance) AS avg_montly_trip_distance
FROM {view}
GROUP BY 1, 2, 3
"""


def run_monthly_revenue_report(
    spark: SparkSession,
    input_green: str,
    input_yellow: str,
    output: str | None = None,
    table: str | None = None,
    table_format: str | None = None,
    table_options: dict[str, str] | None = None,
) -> DataFrame:
    """The monthly revenue job: two lake datasets in, one report out.

    The report goes to ``output`` as a single Parquet file, or to a warehouse
    ``table`` (the session catalog, or an external connector given by
    ``table_format`` and ``table_options``).
    """
    green = spark.read.parquet(input_green).select(*GREEN.names)
    yellow = spark.read.parquet(input_yellow).select(*YELLOW.names)
    report = monthly_revenue(combine_services(green, yellow))
    if table:
        if table_format:
            (
                report.write.format(table_format)
                .options(**(table_options or {}))
                .option("table", table)
                .mode("overwrite")
                .save()
            )
            return report
        report.write.mode("overwrite").saveAsTable(table)
        return spark.table(table)
    if output:
        write_single_file(report, output)
        return spark.read.parquet(output)
    return report


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report over the landed green and yellow trips, written as one Parquet file."""
    out = work_area(spark, "monthly_revenue_report") + "/report"
    return run_monthly_revenue_report(
        spark,
        f"{tables_dir.rstrip('/')}/green_trips.parquet",
        f"{tables_dir.rstrip('/')}/yellow_trips.parquet",
        output=out,
    )




MONTHLY_REVENUE_SQL = f"""
SELECT PULocationID AS revenue_zone,
       date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       {', '.join(exact_sum_sql(c) + ' AS ' + ('revenue_monthly_fare' if c == 'fare_amount' else 'revenue_monthly_' + c) for c in REVENUE_COLUMNS)},
       {exact_mean_sql('passenger_count')} AS avg_montly_passenger_count,
       {exact_mean_sql('trip_distance')} AS avg_montly_trip_distance
FROM ({COMBINED_TRIPS_SQL})
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Hourly revenue per zone
# ---------------------------------------------------------------------------


def hourly_revenue_of(
    trips_df: DataFrame,
    pickup: str,
    cutoff: str = "2020-01-01 00:00:00",
    amount: str = "amount",
    count: str = "number_records",
) -> DataFrame:
    """Revenue and trips per (pickup hour, pickup zone) for pickups at or after ``cutoff``."""
    return (
        filter_since(trips_df, pickup, cutoff)
        .groupBy(hour_start(pickup).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(exact_sum("total_amount").alias(amount), F.count(F.lit(1)).alias(count))
    )


def hourly_revenue(
    spark: SparkSession,
    tables_dir: str,
    service: str = "green",
    cutoff: str = "2020-01-01 00:00:00",
) -> DataFrame:
    """Hourly revenue and trip count per pickup zone for one service from a cutoff."""
    cabs = {GREEN.name: GREEN, YELLOW.name: YELLOW}
    if service not in cabs:
        raise ValueError(f"service must be one of {sorted(cabs)}, not {service!r}")
    svc = cabs[service]
    return hourly_revenue_of(trips(spark, tables_dir, svc), svc.pickup, cutoff)


def keyed_reduce_revenue(
    spark: SparkSession, tables_dir: str, cutoff: str = "2021-01-01 00:00:00"
) -> DataFrame:
    """Hourly green revenue from 2021 as a keyed reduction of (amount, count) pairs.

    The reduction is associative, so it is a plain grouped aggregate: Spark
    combines values map-side before the shuffle, as a keyed reduce would.
    """
    return hourly_revenue_of(
        trips(spark, tables_dir, GREEN), GREEN.pickup, cutoff, amount="revenue", count="count"
    )


def _hourly_sql(table: str, pickup: str, cutoff: str, amount: str, count: str) -> str:
    return f"""
SELECT date_trunc('hour', {pickup}) AS hour, PULocationID AS zone,
       {exact_sum_sql('total_amount')} AS {amount}, count(*) AS {count}
FROM {table}
WHERE {pickup} >= TIMESTAMP '{cutoff}'
GROUP BY 1, 2
"""


HOURLY_REVENUE_SQL = _hourly_sql(
    "green_trips", "lpep_pickup_datetime", "2020-01-01 00:00:00", "amount", "number_records"
)
KEYED_REDUCE_REVENUE_SQL = _hourly_sql(
    "green_trips", "lpep_pickup_datetime", "2021-01-01 00:00:00", "revenue", "count"
)


def hourly_side_by_side(green_hourly: DataFrame, yellow_hourly: DataFrame) -> DataFrame:
    """Full outer join of green and yellow hourly revenue on (hour, zone).

    Both inputs are already hash-partitioned on (hour, zone) by their
    aggregation, so the join reuses that partitioning.
    """
    g = green_hourly.withColumnsRenamed(
        {"amount": "green_amount", "number_records": "green_number_records"}
    )
    y = yellow_hourly.withColumnsRenamed(
        {"amount": "yellow_amount", "number_records": "yellow_number_records"}
    )
    return g.join(y, ["hour", "zone"], "full")


def with_zone_attributes(hourly: DataFrame, zone_df: DataFrame) -> DataFrame:
    """Keep listed zones only and add borough, zone name and service zone.

    The lookup's ``Zone`` is renamed ``zone_name`` so it does not collide with
    the zone id (names resolve case-insensitively).
    """
    lookup = zone_df.select(
        F.col("LocationID").alias("__location_id"),
        "Borough",
        F.col("Zone").alias("zone_name"),
        "service_zone",
    )
    return lookup_join(hourly, lookup, F.col("zone") == F.col("__location_id")).drop(
        "__location_id"
    )


HOURLY_ZONE_COLUMNS = [
    "hour",
    "zone",
    "green_amount",
    "green_number_records",
    "yellow_amount",
    "yellow_number_records",
    "Borough",
    "zone_name",
    "service_zone",
]


def run_hourly_zone_report(
    spark: SparkSession,
    green: DataFrame,
    yellow: DataFrame,
    zone_df: DataFrame,
    out_dir: str,
    cutoff: str = "2020-01-01 00:00:00",
    files: int = 20,
) -> DataFrame:
    """Hourly revenue of both services with zone attributes.

    Writes the joined hourly table first (``out_dir/revenue``), then the report
    from it in ``files`` files (``out_dir/report``), and returns the report.
    """
    joined = hourly_side_by_side(
        hourly_revenue_of(green, GREEN.pickup, cutoff),
        hourly_revenue_of(yellow, YELLOW.pickup, cutoff),
    )
    revenue_path = write_parquet(joined, f"{out_dir}/revenue", mode="overwrite")
    report = with_zone_attributes(spark.read.parquet(revenue_path), zone_df).select(
        *HOURLY_ZONE_COLUMNS
    )
    report_path = write_parquet(report, f"{out_dir}/report", mode="overwrite", files=files)
    return spark.read.parquet(report_path)


def hourly_zone_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly green and yellow revenue side by side per pickup zone, with zone attributes."""
    return run_hourly_zone_report(
        spark,
        trips(spark, tables_dir, GREEN),
        trips(spark, tables_dir, YELLOW),
        zones(spark, tables_dir),
        work_area(spark, "hourly_zone_report"),
    )


HOURLY_ZONE_REPORT_SQL = f"""
WITH g AS ({_hourly_sql('green_trips', 'lpep_pickup_datetime', '2020-01-01 00:00:00', 'amount', 'number_records')}),
     y AS ({_hourly_sql('yellow_trips', 'tpep_pickup_datetime', '2020-01-01 00:00:00', 'amount', 'number_records')}),
     j AS (
       SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
              g.amount AS green_amount, g.number_records AS green_number_records,
              y.amount AS yellow_amount, y.number_records AS yellow_number_records
       FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT j.*, z.Borough, z.Zone AS zone_name, z.service_zone
FROM j JOIN taxi_zones z ON j.zone = z.LocationID
"""
