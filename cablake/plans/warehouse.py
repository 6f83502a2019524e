"""The trip warehouse: zone seed, staging views, zone dimension, trip fact and data checks.

Build order follows the model dependencies::

    taxi_zone_lookup (seed table)
    stg_green_tripdata, stg_yellow_tripdata (views, recomputed on read)
    dim_zones (table) -> fact_trips (table)
    check results (table)

Staging drops trips without a vendor, keeps one row per (vendor, pickup time)
- the first by the remaining columns, so rebuilds are repeatable - and gives
each trip a key, typed columns and a payment description.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.functions.codes import payment_description, replace_text, trip_key
from cablake.operators.dedup import first_per_key
from cablake.operators.joins import MAX_BROADCAST_ROWS, distinct_keys, has_at_most
from cablake.operators.quality import (
    Check,
    CheckFailed,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
)
from cablake.schemas import GREEN, INT, MONEY, YELLOW, Service
from cablake.session import work_area
from cablake.sinks.tables import materialize_table, publish_view
from cablake.sources.tables import trips, zones

log = logging.getLogger(__name__)

STAGING_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "payment_type_description",
    "congestion_surcharge",
]

FACT_COLUMNS = [
    "tripid",
    "vendorid",
    "service_type",
    "ratecodeid",
    "pickup_locationid",
    "pickup_borough",
    "pickup_zone",
    "dropoff_locationid",
    "dropoff_borough",
    "dropoff_zone",
    *STAGING_COLUMNS[5:],
]

MODEL_NAMES = {"green": "stg_green_tripdata", "yellow": "stg_yellow_tripdata"}
ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


# ---------------------------------------------------------------------------
# Staging
# ---------------------------------------------------------------------------


def stage(df: DataFrame, service: Service, limit: int | None = None) -> DataFrame:
    """Deduplicated, keyed and typed trips of one service.

    Order matters: drop NULL vendors, keep one row per (vendor, pickup time),
    project and cast, then apply the optional test-run ``limit`` (the rows
    with the smallest trip ids).
    """
    kept = first_per_key(df.where(F.col("VendorID").isNotNull()), ["VendorID", service.pickup])

    def money(c: str):
        return F.col(c).cast(MONEY).alias(c)

    def default_or(c: str, cast):
        if c in service.defaults:
            value, dtype = service.defaults[c]
            return F.lit(value).cast(dtype).alias(c)
        return F.col(c).cast(cast).alias(c)

    out = kept.select(
        trip_key(F.col("VendorID"), F.col(service.pickup)).alias("tripid"),
        F.col("VendorID").cast(INT).alias("vendorid"),
        F.col("RatecodeID").cast(INT).alias("ratecodeid"),
        F.col("PULocationID").cast(INT).alias("pickup_locationid"),
        F.col("DOLocationID").cast(INT).alias("dropoff_locationid"),
        F.col(service.pickup).alias("pickup_datetime"),
        F.col(service.dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast(INT).alias("passenger_count"),
        money("trip_distance"),
        default_or("trip_type", INT),
        money("fare_amount"),
        money("extra"),
        money("mta_tax"),
        money("tip_amount"),
        money("tolls_amount"),
        default_or("ehail_fee", MONEY),
        money("improvement_surcharge"),
        money("total_amount"),
        F.col("payment_type").cast(INT).alias("payment_type"),
        payment_description(F.col("payment_type").cast(INT)).alias("payment_type_description"),
        money("congestion_surcharge"),
    )
    if limit is not None:
        out = out.orderBy("tripid").limit(limit)
    return out


def stage_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging, published as the view ``stg_green_tripdata``."""
    return publish_view(stage(trips(spark, tables_dir, GREEN), GREEN), MODEL_NAMES["green"])


def stage_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow staging with trip_type 1 and ehail_fee 0, published as ``stg_yellow_tripdata``."""
    return publish_view(stage(trips(spark, tables_dir, YELLOW), YELLOW), MODEL_NAMES["yellow"])


def staging_test_run(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """A small test build of green staging: the ``limit`` rows with the smallest trip ids."""
    return stage(trips(spark, tables_dir, GREEN), GREEN, limit=limit)


# ---------------------------------------------------------------------------
# Seed, dimension and fact
# ---------------------------------------------------------------------------


def typed_zones(zone_df: DataFrame) -> DataFrame:
    """The zone lookup with an integer id; texts such as 'NA' and 'N/A' stay values."""
    return zone_df.select(
        F.col("LocationID").cast(INT).alias("LocationID"),
        F.col("Borough").cast("string").alias("Borough"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("service_zone").cast("string").alias("service_zone"),
    )


def dim_zones_of(seed: DataFrame) -> DataFrame:
    """Every zone, with the service zone 'Boro Zone' renamed 'Green Zone'."""
    return seed.select(
        F.col("LocationID").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


def fact_of(green_staged: DataFrame, yellow_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Both services stacked, with pickup and dropoff borough and zone matched on the id.

    Trips whose pickup or dropoff zone is NULL, unlisted or in an 'Unknown'
    borough are dropped. The dimension is small and size-checked, so both
    role joins are broadcast and the trips are not shuffled again.
    """
    trips_all = green_staged.withColumn("service_type", F.lit("Green")).unionByName(
        yellow_staged.withColumn("service_type", F.lit("Yellow"))
    )
    known = dim.where(F.col("borough") != F.lit("Unknown"))
    bc = F.broadcast if has_at_most(known, MAX_BROADCAST_ROWS) else (lambda d: d)
    pu = known.select(
        F.col("locationid").alias("__pu_id"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone"),
    )
    do = known.select(
        F.col("locationid").alias("__do_id"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone"),
    )
    joined = trips_all.join(bc(pu), F.col("pickup_locationid") == F.col("__pu_id"))
    joined = joined.join(bc(do), F.col("dropoff_locationid") == F.col("__do_id"))
    return joined.select(*FACT_COLUMNS)


def fresh_database(spark: SparkSession, job: str) -> str:
    """A new catalog database whose tables live in this run's work area."""
    location = work_area(spark, job) + "/warehouse"
    name = "cablake_" + location.rsplit("/", 2)[-2][:16]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def zone_seed_load(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Load the zone lookup as the catalog table ``taxi_zone_lookup``."""
    db = database or fresh_database(spark, "zone_seed_load")
    name = f"`{db}`.taxi_zone_lookup"
    materialize_table(typed_zones(zones(spark, tables_dir)), name)
    return spark.table(name)


def dim_zones(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The zone dimension, materialized as a table rebuilt in full."""
    db = database or fresh_database(spark, "dim_zones")
    name = f"`{db}`.dim_zones"
    materialize_table(dim_zones_of(typed_zones(zones(spark, tables_dir))), name)
    return spark.table(name)


def fact_trips(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """The trip fact, materialized as a table rebuilt in full."""
    db = database or fresh_database(spark, "fact_trips")
    dim = dim_zones_of(typed_zones(zones(spark, tables_dir)))
    fact = fact_of(
        stage(trips(spark, tables_dir, GREEN), GREEN),
        stage(trips(spark, tables_dir, YELLOW), YELLOW),
        dim,
    )
    name = f"`{db}`.fact_trips"
    materialize_table(fact, name)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Data checks
# ---------------------------------------------------------------------------


def staging_checks() -> list[Check]:
    """The ten staging checks: five per model. Green dropoff relationships is an error."""
    out = []
    for svc in ("green", "yellow"):
        model = MODEL_NAMES[svc]
        out += [
            Check(model, "tripid", "unique"),
            Check(model, "tripid", "not_null"),
            Check(model, "pickup_locationid", "relationships", parent="taxi_zone_lookup", parent_column="LocationID"),
            Check(
                model,
                "dropoff_locationid",
                "relationships",
                severity="error" if svc == "green" else "warn",
                parent="taxi_zone_lookup",
                parent_column="LocationID",
            ),
            Check(model, "payment_type", "accepted_values", values=ACCEPTED_PAYMENT_TYPES),
        ]
    return out


def model_check_counts(staged: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """The five staging checks of one model as one row of failure counts.

    One pass over the staged rows: zone membership comes from broadcast
    lookups, then a single aggregation with two grouping sets counts rows per
    trip id (for ``unique``, ``not_null`` and both ``relationships`` checks)
    and rows per unaccepted payment type (for ``accepted_values``). A final
    global aggregate folds those groups into the counts, so the model is
    deduplicated once for all five checks.
    """
    pu = zone_ids.select(F.col("__parent_key").alias("__pu"))
    do = zone_ids.select(F.col("__parent_key").alias("__do"))
    t = staged.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
    t = t.join(pu, F.col("pickup_locationid") == F.col("__pu"), "left")
    t = t.join(do, F.col("dropoff_locationid") == F.col("__do"), "left")
    pay = F.col("payment_type")
    t = t.select(
        "tripid",
        (F.col("pickup_locationid").isNotNull() & F.col("__pu").isNull()).cast("long").alias("pu_bad"),
        (F.col("dropoff_locationid").isNotNull() & F.col("__do").isNull()).cast("long").alias("do_bad"),
        F.when(pay.isNotNull() & ~pay.isin(list(ACCEPTED_PAYMENT_TYPES)), pay).alias("bad_pay"),
    )
    groups = t.groupingSets([["tripid"], ["bad_pay"]], "tripid", "bad_pay").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("pu_bad").alias("pu"),
        F.sum("do_bad").alias("do"),
    )
    by_trip = F.col("gid") == 1
    by_pay = F.col("gid") == 2
    return groups.agg(
        F.count(F.when(by_trip & F.col("tripid").isNotNull() & (F.col("n") > 1), 1)).alias("unique"),
        F.coalesce(F.sum(F.when(by_trip & F.col("tripid").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum(F.when(by_trip, F.col("pu"))), F.lit(0)).alias("pickup_relationships"),
        F.coalesce(F.sum(F.when(by_trip, F.col("do"))), F.lit(0)).alias("dropoff_relationships"),
        F.count(F.when(by_pay & F.col("bad_pay").isNotNull(), 1)).alias("accepted_values"),
    )


def _as_check_rows(counts: DataFrame, model: str) -> DataFrame:
    """One row per check of ``model`` from its row of counts."""
    rows = []
    for check in staging_checks():
        if check.model != model:
            continue
        source = {
            "unique": "unique",
            "not_null": "not_null",
            "accepted_values": "accepted_values",
        }.get(check.kind) or (
            "pickup_relationships" if check.column == "pickup_locationid" else "dropoff_relationships"
        )
        failures = F.col(source).cast("long")
        rows.append(
            F.struct(
                F.lit(model).alias("model"),
                F.lit(check.column).alias("column_name"),
                F.lit(check.kind).alias("check_name"),
                F.lit(check.severity).alias("severity"),
                failures.alias("failures"),
                F.when(failures == 0, F.lit("pass")).otherwise(F.lit(check.severity)).alias("status"),
            )
        )
    return counts.select(F.inline(F.array(*rows)))


def run_check_suite(
    green_staged: DataFrame,
    yellow_staged: DataFrame,
    seed: DataFrame,
    fail_on_error: bool = False,
) -> DataFrame:
    """Failures, severity and status of the ten checks.

    With ``fail_on_error`` the results are computed first and then
    :class:`CheckFailed` is raised if an error-level check failed.
    """
    zone_ids = distinct_keys(seed, "LocationID")
    results = _as_check_rows(model_check_counts(green_staged, zone_ids), MODEL_NAMES["green"]).unionByName(
        _as_check_rows(model_check_counts(yellow_staged, zone_ids), MODEL_NAMES["yellow"])
    )
    if fail_on_error:
        raise_on_error(results)
    return results


def raise_on_error(results: DataFrame) -> None:
    """Raise :class:`CheckFailed` naming the error-level checks that failed."""
    errors = results.where(F.col("status") == "error").select("model", "column_name", "check_name")
    failed = [tuple(r) for r in errors.limit(20).collect()]
    if failed:
        raise CheckFailed(f"error-level checks failed: {failed}")


def check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten staging checks, as a table of results."""
    return run_check_suite(
        stage(trips(spark, tables_dir, GREEN), GREEN),
        stage(trips(spark, tables_dir, YELLOW), YELLOW),
        typed_zones(zones(spark, tables_dir)),
    )


def green_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging rows, without publishing a view."""
    return stage(trips(spark, tables_dir, GREEN), GREEN)


def check_unique_tripid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip ids that repeat in green staging, with their counts."""
    return check_unique(green_staging(spark, tables_dir), "tripid")


def check_not_null_tripid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Green staging rows without a trip id."""
    return check_not_null(green_staging(spark, tables_dir), "tripid")


def check_pickup_zone_listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged yellow trips whose pickup zone id is missing from the zone lookup."""
    staged = stage(trips(spark, tables_dir, YELLOW), YELLOW).select("tripid", "pickup_locationid")
    return check_relationships(staged, "pickup_locationid", typed_zones(zones(spark, tables_dir)), "LocationID")


def check_payment_type_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment types outside 1 to 6 in green staging, with their row counts."""
    return check_accepted_values(
        green_staging(spark, tables_dir).select("payment_type"), "payment_type", ACCEPTED_PAYMENT_TYPES
    )


# ---------------------------------------------------------------------------
# End-to-end build
# ---------------------------------------------------------------------------


@dataclass
class BuildResult:
    """Where the warehouse was built, its fact and check tables, and whether it failed."""

    database: str
    fact: DataFrame
    checks: DataFrame
    failed: bool


def build_warehouse(
    spark: SparkSession,
    green: DataFrame,
    yellow: DataFrame,
    zone_df: DataFrame,
    database: str,
) -> BuildResult:
    """Seed, staging views, dimension, fact, then the checks, in dependency order.

    A failing error-level check marks the build failed; the built tables stay.
    """
    seed_name = f"`{database}`.taxi_zone_lookup"
    materialize_table(typed_zones(zone_df), seed_name)
    seed = spark.table(seed_name)
    green_view = publish_view(stage(green, GREEN), MODEL_NAMES["green"])
    yellow_view = publish_view(stage(yellow, YELLOW), MODEL_NAMES["yellow"])
    dim_name = f"`{database}`.dim_zones"
    materialize_table(dim_zones_of(seed), dim_name)
    fact_name = f"`{database}`.fact_trips"
    materialize_table(
        fact_of(spark.table(MODEL_NAMES["green"]), spark.table(MODEL_NAMES["yellow"]), spark.table(dim_name)),
        fact_name,
    )
    checks_name = f"`{database}`.staging_check_results"
    materialize_table(run_check_suite(green_view, yellow_view, seed), checks_name)
    checks = spark.table(checks_name)
    failed = checks.where(F.col("status") == "error").limit(1).count() > 0
    return BuildResult(database, spark.table(fact_name), checks, failed)


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole warehouse and return the fact table."""
    result = build_warehouse(
        spark,
        trips(spark, tables_dir, GREEN),
        trips(spark, tables_dir, YELLOW),
        zones(spark, tables_dir),
        fresh_database(spark, "warehouse_build"),
    )
    if result.failed:
        log.error("error-level data checks failed; see %s.staging_check_results", result.database)
    return result.fact


# ---------------------------------------------------------------------------
# The same models in SQL, used to test the DataFrame versions
# ---------------------------------------------------------------------------


def _staging_sql(service: Service) -> str:
    from cablake.functions.codes import payment_description_sql

    table = f"{service.name}_trips"
    others = [c for c in service.names if c not in ("VendorID", service.pickup)]
    order = ", ".join(f"{c} ASC NULLS LAST" for c in others)

    def money(c: str) -> str:
        if c in service.defaults:
            return f"CAST({service.defaults[c][0]} AS DECIMAL(38,9)) AS {c}"
        return f"CAST({c} AS DECIMAL(38,9)) AS {c}"

    trip_type = (
        f"CAST({service.defaults['trip_type'][0]} AS INTEGER) AS trip_type"
        if "trip_type" in service.defaults
        else "CAST(trip_type AS INTEGER) AS trip_type"
    )
    return f"""
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime({service.pickup}, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CAST(VendorID AS INTEGER) AS vendorid, CAST(RatecodeID AS INTEGER) AS ratecodeid,
       CAST(PULocationID AS INTEGER) AS pickup_locationid, CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
       {service.pickup} AS pickup_datetime, {service.dropoff} AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count,
       {money('trip_distance')}, {trip_type}, {money('fare_amount')}, {money('extra')},
       {money('mta_tax')}, {money('tip_amount')}, {money('tolls_amount')}, {money('ehail_fee')},
       {money('improvement_surcharge')}, {money('total_amount')},
       CAST(payment_type AS INTEGER) AS payment_type,
       {payment_description_sql('payment_type')} AS payment_type_description,
       {money('congestion_surcharge')}
FROM (SELECT *, row_number() OVER (PARTITION BY VendorID, {service.pickup} ORDER BY {order}) AS __rn
      FROM {table} WHERE VendorID IS NOT NULL)
WHERE __rn = 1
"""


STAGE_GREEN_SQL = _staging_sql(GREEN)
STAGE_YELLOW_SQL = _staging_sql(YELLOW)
STAGING_TEST_RUN_SQL = f"SELECT * FROM ({STAGE_GREEN_SQL}) ORDER BY tripid LIMIT 100"

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

ZONE_SEED_SQL = """
SELECT CAST(LocationID AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
WITH t AS (
  SELECT *, 'Green' AS service_type FROM ({STAGE_GREEN_SQL})
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM ({STAGE_YELLOW_SQL})),
d AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough != 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid,
       t.pickup_locationid, pu.borough AS pickup_borough, pu.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count,
       t.trip_distance, t.trip_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
       t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount, t.payment_type,
       t.payment_type_description, t.congestion_surcharge
FROM t JOIN d pu ON t.pickup_locationid = pu.locationid
       JOIN d dz ON t.dropoff_locationid = dz.locationid
"""

CHECK_UNIQUE_SQL = f"""
SELECT tripid, count(*) AS n_rows FROM ({STAGE_GREEN_SQL})
WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({STAGE_GREEN_SQL}) WHERE tripid IS NULL"

CHECK_RELATIONSHIPS_SQL = f"""
SELECT tripid, pickup_locationid FROM ({STAGE_YELLOW_SQL}) s
WHERE pickup_locationid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.pickup_locationid)
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT payment_type, count(*) AS n_rows FROM ({STAGE_GREEN_SQL})
WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)
GROUP BY payment_type
"""


def _suite_sql() -> str:
    parts = []
    for svc, sql in (("green", STAGE_GREEN_SQL), ("yellow", STAGE_YELLOW_SQL)):
        model = MODEL_NAMES[svc]
        do_sev = "error" if svc == "green" else "warn"
        checks = [
            ("tripid", "unique", "warn",
             f"(SELECT count(*) FROM (SELECT tripid FROM ({sql}) WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))"),
            ("tripid", "not_null", "warn", f"(SELECT count(*) FROM ({sql}) WHERE tripid IS NULL)"),
            ("pickup_locationid", "relationships", "warn",
             f"(SELECT count(*) FROM ({sql}) s WHERE pickup_locationid IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.pickup_locationid))"),
            ("dropoff_locationid", "relationships", do_sev,
             f"(SELECT count(*) FROM ({sql}) s WHERE dropoff_locationid IS NOT NULL AND NOT EXISTS "
             f"(SELECT 1 FROM taxi_zones z WHERE z.LocationID = s.dropoff_locationid))"),
            ("payment_type", "accepted_values", "warn",
             f"(SELECT count(DISTINCT payment_type) FROM ({sql}) WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6))"),
        ]
        for col, kind, sev, q in checks:
            parts.append(
                f"SELECT '{model}' AS model, '{col}' AS column_name, '{kind}' AS check_name, "
                f"'{sev}' AS severity, {q} AS failures, "
                f"CASE WHEN {q} = 0 THEN 'pass' ELSE '{sev}' END AS status"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_SUITE_SQL = _suite_sql()
