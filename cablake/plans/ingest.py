"""Ingest jobs for raw monthly trip files: to the Parquet lake and to SQL tables.

- ``raw_to_parquet``: all green and yellow files to typed Parquet partitioned
  by service, year and month.
- ``backfill_months``: chosen months of one service to gzip Parquet, replacing
  only those months.
- ``ingest_csv_to_table``: one month of one service replaces a SQL table.
- ``ingest_clean_append``: one month, minus zero-passenger trips, appended to a SQL table.
- ``csv_infer_schema`` and ``out_of_month_trips``: per-file profiles of the raw text.
- ``rejected_file_lines``: every line that cannot be loaded, with what is wrong with it.

SQL tables are catalog tables by default; pass a JDBC URL to write to an
external database instead.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cablake.functions.time import parse_timestamp
from cablake.operators.columns import drop_zero_passengers, union_all
from cablake.schemas import GREEN, SERVICES, YELLOW, Service
from cablake.session import work_area
from cablake.sinks.files import write_partitions_dynamic
from cablake.sinks.tables import create_empty_jdbc_table, materialize_table, write_jdbc
from cablake.sources.raw_lines import (
    ParsedLines,
    parse_lines,
    parse_service_files,
    require_headers,
    with_file_header,
    with_path_parts,
)
from cablake.sources.tables import file_lines

LAKE_PARTITIONS = ("service", "year", "month")

log = logging.getLogger(__name__)


# ---------------------------------------------------------------------------
# Lake
# ---------------------------------------------------------------------------


def _spread_months(df: DataFrame, files_per_month: int | None) -> DataFrame:
    """Cluster rows by month before writing.

    With ``files_per_month`` each month is spread over that many tasks, one
    file each. Without it, the ``rebalance`` hint lets adaptive execution size
    files by bytes and split a busy month over as many tasks as it needs.
    """
    if files_per_month:
        salt = F.pmod(F.xxhash64("file_path", "line_no"), F.lit(files_per_month))
        return df.repartition(*LAKE_PARTITIONS, salt)
    return df.hint("rebalance", *LAKE_PARTITIONS)


def land_services(
    spark: SparkSession,
    lines: DataFrame,
    lake_root: str,
    services: Sequence[Service] = (GREEN, YELLOW),
    files_per_month: int | None = None,
    rejects_path: str | None = None,
    any_folder: bool = False,
) -> dict[str, ParsedLines]:
    """Convert every file of the given services to typed Parquet under
    ``lake_root/service=S/year=Y/month=M``; each service keeps its own schema.
    Rejected lines go to ``rejects_path`` when given.

    By default adaptive execution sizes the files of each month (and splits a
    busy month); ``files_per_month`` asks for a fixed number of files instead.
    Files outside the months' folders are left out; with ``any_folder`` they are
    loaded too, into a folder for rows without a month.
    """
    require_headers(with_path_parts(lines, any_folder), services)
    parsed = {}
    for svc in services:
        p = parse_service_files(lines, svc, check_headers=False, any_folder=any_folder)
        out = _spread_months(p.rows, files_per_month).select(*svc.names, *LAKE_PARTITIONS)
        write_partitions_dynamic(out, lake_root, LAKE_PARTITIONS)
        if rejects_path:
            p.rejects.withColumn("service", F.lit(svc.name)).write.mode("append").parquet(rejects_path)
        parsed[svc.name] = p
    return parsed


def read_lake(spark: SparkSession, lake_root: str, service: str) -> DataFrame:
    """One service's lake dataset, with year and month from the folders."""
    return spark.read.option("basePath", lake_root).parquet(f"{lake_root}/service={service}")


def raw_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw green and yellow files to the lake; returns the yellow dataset read back."""
    root = work_area(spark, "raw_to_parquet")
    land_services(
        spark, file_lines(spark, tables_dir), f"{root}/lake", files_per_month=4, rejects_path=f"{root}/rejects"
    )
    return read_lake(spark, f"{root}/lake", "yellow").select(*YELLOW.names, "service", "year", "month")


@dataclass
class BackfillResult:
    """Landed months read back, their per-month profile and the rejected lines."""

    data: DataFrame
    profile: DataFrame
    rejects: DataFrame


def profile_by_month(rows: DataFrame, service: Service) -> DataFrame:
    """Column types of the loaded rows and the row count of each month."""
    counts = rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
    types = ", ".join(f"{n}:{t.simpleString()}" for n, t in service.columns)
    return counts.withColumn("column_types", F.lit(types))


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    lake_root: str,
    service: str = "yellow",
    year: int = 2020,
    months: Iterable[int] = (1, 2),
) -> BackfillResult:
    """Land the chosen months of one service as gzip Parquet, replacing only those months.

    Dynamic partition overwrite replaces exactly the month folders being
    written, so reloading a month never duplicates rows and other months
    stay untouched. A chosen month with no accepted lines becomes empty.
    """
    svc = SERVICES[service]
    months = list(months)
    pairs = [(year, m) for m in months]
    p = parse_service_files(lines, svc, months=pairs)
    rows = p.rows.select(*svc.names, *LAKE_PARTITIONS)
    write_partitions_dynamic(rows.hint("rebalance", *LAKE_PARTITIONS), lake_root, LAKE_PARTITIONS, compression="gzip")
    landed = {r.month for r in p.rows.select("month").distinct().collect()}
    for month in set(months) - landed:
        nothing = spark.createDataFrame([], p.rows.select(*svc.names).schema)
        nothing.write.mode("overwrite").parquet(f"{lake_root}/service={service}/year={year}/month={month}")
    cond = F.col("year") == year
    data = read_lake(spark, lake_root, service).where(cond & F.col("month").isin(months))
    # The profile is read from the landed months (counts need only the partition
    # folders) and kept as it was at load time: one row per chosen month.
    rows = profile_by_month(data, svc).orderBy("year", "month").collect()
    for r in rows:
        log.info("%s %04d-%02d: %d rows; %s", service, r.year, r.month, r.row_count, r.column_types)
    profile = spark.createDataFrame(rows, "year int, month int, row_count bigint, column_types string")
    return BackfillResult(data.select(*svc.names, "year", "month"), profile, p.rejects)


def backfill_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips of January and February 2020 landed as gzip Parquet, read back."""
    root = work_area(spark, "backfill_months")
    return backfill(spark, file_lines(spark, tables_dir), f"{root}/lake", "yellow", 2020, (1, 2)).data


# ---------------------------------------------------------------------------
# SQL tables
# ---------------------------------------------------------------------------


@dataclass
class SqlTarget:
    """A SQL table: a catalog table name, or a JDBC table when ``url`` is set."""

    table: str
    url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 100_000

    def create_empty(self, df: DataFrame) -> None:
        if self.url:
            create_empty_jdbc_table(df, self.url, self.table, self.properties)
        else:
            materialize_table(df.limit(0), self.table, mode="overwrite")

    def append(self, df: DataFrame) -> None:
        if self.url:
            write_jdbc(df, self.url, self.table, "append", self.properties, self.batch_size)
        elif _exists(df.sparkSession, self.table):
            df.write.mode("append").insertInto(self.table)
        else:
            materialize_table(df, self.table, mode="append")

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            props = dict(self.properties)
            return spark.read.jdbc(self.url, self.table, properties=props)
        return spark.table(self.table)


def _exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def _month_lines(spark: SparkSession, tables_dir: str, service: str, month: str) -> tuple[DataFrame, Service, list]:
    y, m = (int(x) for x in month.split("-"))
    return file_lines(spark, tables_dir), SERVICES[service], [(y, m)]


def load_month_replace(lines: DataFrame, service: Service, months, target: SqlTarget, rejects_path: str | None = None) -> ParsedLines:
    """Replace ``target`` with the accepted lines of the chosen month.

    The table is recreated empty with the column types of the parsed data,
    then the rows are appended; a rerun gives the same table.
    """
    p = parse_service_files(lines, service, months=months)
    rows = p.rows.select(*service.names)
    target.create_empty(rows)
    target.append(rows)
    if rejects_path:
        p.rejects.write.mode("overwrite").parquet(rejects_path)
    return p


def ingest_csv_to_table(spark: SparkSession, tables_dir: str, service: str = "yellow", month: str = "2021-01") -> DataFrame:
    """Replace a SQL table with one month of raw trip files; returns the table."""
    lines, svc, months = _month_lines(spark, tables_dir, service, month)
    from cablake.plans.warehouse import fresh_database

    db = fresh_database(spark, "ingest_csv_to_table")
    target = SqlTarget(f"`{db}`.{svc.name}_trip_data")
    load_month_replace(lines, svc, months, target, rejects_path=work_area(spark, "ingest_rejects"))
    return target.read(spark)


@dataclass
class AppendResult:
    """Rows one run appended, zero-passenger counts before and after, and rejected lines."""

    appended: DataFrame
    zero_passengers_before: int
    zero_passengers_after: int
    rejects: DataFrame


def clean_and_append(lines: DataFrame, service: Service, months, target: SqlTarget) -> AppendResult:
    """Drop zero-passenger trips (keeping missing counts) and append to ``target``.

    Zero-passenger counts before and after cleaning are observed during the
    write itself, so the data is read once. A second run appends the same
    rows again, by design.
    """
    p = parse_service_files(lines, service, months=months)
    before = Observation("before_cleaning")
    after = Observation("after_cleaning")
    zero = F.count(F.when(F.col("passenger_count") == 0, F.lit(1)))
    rows = p.rows.select(*service.names).observe(before, zero.alias("zero_passengers"))
    cleaned = drop_zero_passengers(rows).observe(after, zero.alias("zero_passengers"))
    target.append(cleaned)
    appended = drop_zero_passengers(p.rows.select(*service.names))
    return AppendResult(
        appended,
        int(before.get.get("zero_passengers", 0)),
        int(after.get.get("zero_passengers", 0)),
        p.rejects,
    )


def ingest_clean_append(spark: SparkSession, tables_dir: str, service: str = "yellow", month: str = "2021-01") -> DataFrame:
    """Rows appended by one cleaning run of one month, read back from the SQL table."""
    lines, svc, months = _month_lines(spark, tables_dir, service, month)
    from cablake.plans.warehouse import fresh_database

    db = fresh_database(spark, "ingest_clean_append")
    target = SqlTarget(f"`{db}`.{svc.name}_trip_data")
    result = clean_and_append(lines, svc, months, target)
    log.info(
        "zero-passenger trips: %d before cleaning, %d after",
        result.zero_passengers_before,
        result.zero_passengers_after,
    )
    if result.zero_passengers_after != 0:
        raise RuntimeError("zero-passenger trips left after cleaning")
    return target.read(spark)


# ---------------------------------------------------------------------------
# Per-file profiles of the raw text
# ---------------------------------------------------------------------------


def out_of_month_counts(lines: DataFrame) -> DataFrame:
    """Per file: data lines, accepted lines and accepted trips outside the file's month.

    A line is accepted when it has the header's field count and its pickup
    field (the header column named like ``*pickup_datetime``) parses.
    """
    base = with_file_header(with_path_parts(lines))
    fields = F.split(F.col("text"), ",", -1)
    pos = F.array_position(F.transform("__header", lambda h: h.like("%pickup_datetime")), F.lit(True))
    pickup = parse_timestamp(F.when(pos > 0, F.try_element_at(fields, pos.cast("int"))))
    is_data = (F.col("line_no") > 1) & (F.col("text") != "")
    accepted = is_data & (F.size(fields) == F.size("__header")) & pickup.isNotNull()
    outside = accepted & ((F.year(pickup) != F.col("year")) | (F.month(pickup) != F.col("month")))
    return base.groupBy("file_path", "service", "year", "month").agg(
        F.count(F.when(is_data, F.lit(1))).alias("data_lines"),
        F.count(F.when(accepted, F.lit(1))).alias("accepted"),
        F.count(F.when(outside, F.lit(1))).alias("out_of_month"),
    )


def out_of_month_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw monthly file, how many trips fall outside the month the file names."""
    return out_of_month_counts(file_lines(spark, tables_dir))


def infer_file_schemas(lines: DataFrame, sample: int = 100) -> DataFrame:
    """Inferred type of each header column of each file, from its first ``sample`` data lines.

    The first lines per file are picked with ``row_number() <= sample``, which
    Spark limits per partition before the shuffle, so a large file sends at
    most ``sample`` lines per input partition.
    """
    t = with_path_parts(lines)
    data = t.where((F.col("line_no") > 1) & (F.col("text") != ""))
    w = Window.partitionBy("file_path").orderBy("line_no")
    first = data.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= sample)
    fields = first.select("file_path", F.posexplode(F.split(F.col("text"), ",", -1)).alias("__pos", "__v"))
    fields = fields.where(F.col("__v") != "")
    votes = fields.groupBy("file_path", (F.col("__pos") + 1).alias("position")).agg(
        F.bool_and(F.col("__v").rlike(r"^-?\d+\z")).alias("__int"),
        F.bool_and(F.col("__v").rlike(r"^-?(\d+\.?\d*|\.\d+)\z")).alias("__double"),
        F.bool_and(parse_timestamp(F.col("__v")).isNotNull()).alias("__ts"),
    )
    headers = t.where(F.col("line_no") == 1).select(
        "file_path", F.posexplode(F.split(F.col("text"), ",", -1)).alias("__pos", "column_name")
    ).withColumn("position", (F.col("__pos") + 1).cast("int"))
    inferred = (
        F.when(F.col("__int"), F.lit("int"))
        .when(F.col("__double"), F.lit("double"))
        .when(F.col("__ts"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return headers.join(votes, ["file_path", "position"], "left").select(
        "file_path", "position", "column_name", inferred.alias("inferred_type")
    )


def csv_infer_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A column schema for each raw monthly file, inferred from its first 100 data lines."""
    return infer_file_schemas(file_lines(spark, tables_dir))


def bad_lines(lines: DataFrame, service: Service) -> DataFrame:
    """Lines of one service's files that cannot be loaded: file_path, line_no, line, problem.

    ``problem`` is ``header`` for a line 1 that does not list the service's
    columns, ``field count``, or the first column whose field has another type.
    A wrong header does not stop the other lines of its file from being judged.
    """
    ours = with_path_parts(lines.where(F.startswith("file_path", F.lit(f"raw/{service.name}/"))))
    headers = ours.where((F.col("line_no") == 1) & ~F.col("text").eqNullSafe(F.lit(service.header))).select(
        "file_path", "line_no", F.col("text").alias("line"), F.lit("header").alias("problem")
    )
    rejects = with_path_parts(parse_lines(ours, service).rejects)
    # The reason names the field count or ends in the column's name.
    problem = F.when(F.startswith("reason", F.lit("expected ")), F.lit("field count")).otherwise(
        F.substring_index("reason", " ", -1)
    )
    return headers.unionByName(rejects.select("file_path", "line_no", F.col("text").alias("line"), problem.alias("problem")))


def rejected_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line of the three services that cannot be loaded, with its place and problem."""
    lines = file_lines(spark, tables_dir)
    return union_all([bad_lines(lines, service) for service in SERVICES.values()])


# ---------------------------------------------------------------------------
# The same rules in SQL, used to test the DataFrame versions
# ---------------------------------------------------------------------------


def accepted_lines_sql(service: Service, year_months: list[tuple[int, int]] | None = None, any_folder: bool = False) -> str:
    month_folder = "[0-9]{4}/[0-9]{2}/[^/]*$"
    cols = []
    checks = []
    for i, (name, dtype) in enumerate(service.columns, start=1):
        f = f"f[{i}]"
        t = dtype.simpleString()
        if t == "int":
            val = f"TRY_CAST(regexp_extract({f}, '^(-?[0-9]+)', 1) AS INTEGER)"
            ok = f"(regexp_full_match({f}, '-?[0-9]+(\\.0+)?') AND {val} IS NOT NULL)"
        elif t == "double":
            val = f"TRY_CAST({f} AS DOUBLE)"
            ok = f"(regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AND {val} IS NOT NULL)"
        elif t == "timestamp_ntz":
            val = f"TRY_CAST({f} AS TIMESTAMP)"
            ok = f"(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND {val} IS NOT NULL)"
        else:
            val = f
            ok = "TRUE"
        cols.append(f"CASE WHEN {f} = '' THEN NULL ELSE {val} END AS {name}")
        checks.append(f"({f} = '' OR {ok})")
    months = ""
    if year_months:
        months = " AND (" + " OR ".join(f"(year = {y} AND month = {m})" for y, m in year_months) + ")"
    return f"""
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text,
         regexp_extract(file_path, '(^|/)raw/([^/]+)/{"" if any_folder else month_folder}', 2) AS service,
         TRY_CAST(regexp_extract(file_path, '(^|/)raw/([^/]+)/([0-9]{{4}})/([0-9]{{2}})/[^/]*$', 3) AS INTEGER) AS year,
         TRY_CAST(regexp_extract(file_path, '(^|/)raw/([^/]+)/([0-9]{{4}})/([0-9]{{2}})/[^/]*$', 4) AS INTEGER) AS month
  FROM trip_file_lines),
d AS (
  SELECT *, string_split(text, ',') AS f FROM l
  WHERE service = '{service.name}' AND line_no > 1 AND text <> ''{months})
SELECT {', '.join(cols)}, service, year, month
FROM d WHERE len(f) = {len(service.columns)} AND {' AND '.join(checks)}
"""


RAW_TO_PARQUET_SQL = accepted_lines_sql(YELLOW)
BACKFILL_MONTHS_SQL = f"SELECT * EXCLUDE (service) FROM ({accepted_lines_sql(YELLOW, [(2020, 1), (2020, 2)])})"
INGEST_CSV_TO_TABLE_SQL = f"SELECT * EXCLUDE (service, year, month) FROM ({accepted_lines_sql(YELLOW, [(2021, 1)])})"
INGEST_CLEAN_APPEND_SQL = (
    f"SELECT * EXCLUDE (service, year, month) FROM ({accepted_lines_sql(YELLOW, [(2021, 1)])}) "
    "WHERE passenger_count IS DISTINCT FROM 0"
)

OUT_OF_MONTH_TRIPS_SQL = """
WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text,
         regexp_extract(file_path, '(^|/)raw/([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$', 2) AS service,
         CAST(regexp_extract(file_path, '(^|/)raw/([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$', 3) AS INTEGER) AS year,
         CAST(regexp_extract(file_path, '(^|/)raw/([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$', 4) AS INTEGER) AS month
  FROM trip_file_lines),
h AS (SELECT file_path, string_split(text, ',') AS hf FROM l WHERE line_no = 1),
x AS (
  SELECT l.*, string_split(l.text, ',') AS f, h.hf,
         list_position(list_transform(h.hf, lambda c: c LIKE '%pickup_datetime'), TRUE) AS pos
  FROM l LEFT JOIN h USING (file_path)),
y AS (
  SELECT *, (line_no > 1 AND text <> '') AS is_data,
         CASE WHEN regexp_full_match(f[pos], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(f[pos] AS TIMESTAMP) END AS pickup
  FROM x),
z AS (SELECT *, is_data AND len(f) = len(hf) AND pickup IS NOT NULL AS accepted FROM y)
SELECT file_path, service, year, month,
       count(*) FILTER (WHERE is_data) AS data_lines,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE accepted AND (year(pickup) <> year OR month(pickup) <> month)) AS out_of_month
FROM z GROUP BY 1, 2, 3, 4
"""

CSV_INFER_SCHEMA_SQL = """
WITH l AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text FROM trip_file_lines),
d AS (
  SELECT file_path, text FROM (
    SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn
    FROM l WHERE line_no > 1 AND text <> '') WHERE rn <= 100),
v AS (
  SELECT file_path, CAST(p AS INTEGER) AS position, string_split(text, ',')[p] AS val
  FROM d, range(1, len(string_split(text, ',')) + 1) AS r(p)),
votes AS (
  SELECT file_path, position,
         bool_and(regexp_full_match(val, '-?[0-9]+')) AS is_int,
         bool_and(regexp_full_match(val, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')) AS is_double,
         bool_and(regexp_full_match(val, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                  AND TRY_CAST(val AS TIMESTAMP) IS NOT NULL) AS is_ts
  FROM v WHERE val <> '' GROUP BY 1, 2),
h AS (
  SELECT file_path, CAST(p AS INTEGER) AS position, string_split(text, ',')[p] AS column_name
  FROM l, range(1, len(string_split(text, ',')) + 1) AS r(p) WHERE line_no = 1)
SELECT h.file_path, h.position, h.column_name,
       CASE WHEN is_int THEN 'int' WHEN is_double THEN 'double' WHEN is_ts THEN 'timestamp' ELSE 'string' END
         AS inferred_type
FROM h LEFT JOIN votes USING (file_path, position)
"""
