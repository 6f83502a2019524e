"""Raw monthly trip files, held as one row per text line, parsed into typed trips.

Files land as ``raw/SERVICE/YYYY/MM/<name>.csv``; service, year and month
come from the path. Line 1 of each file is the header, and it must list the
service's columns in order. Every other line:

- loses one trailing carriage return; empty lines are skipped;
- is split on commas and must have as many fields as the header;
- an empty field is NULL; integer columns accept integral text such as
  ``2`` or ``2.0``; timestamps are ``yyyy-MM-dd HH:mm:ss``.

A line breaking a rule is rejected, with its file, line number and the
reason, never loaded. All parsing is column expressions, so it runs inside
whole-stage code generation and every line is handled where it is read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.operators.joins import checked_broadcast
from cablake.schemas import Service



class HeaderMismatch(RuntimeError):
    """A file's first line does not list the service's columns in order."""


@dataclass
class ParsedLines:
    """Typed rows of the accepted lines, and the rejected lines with a reason."""

    rows: DataFrame
    rejects: DataFrame
    metrics: str = ""  # name of the observed (lines, rejected) counts


def with_path_parts(lines: DataFrame, any_folder: bool = False) -> DataFrame:
    """Add service, year and month taken from the file path, and the line text
    without one trailing carriage return.

    Files outside a month's folder have none of the three; with ``any_folder``
    they have their service, and only year and month are NULL.
    """
    parts = F.split(F.col("file_path"), "/")

    def part(i: int):
        return F.try_element_at(parts, F.lit(i))

    in_raw = (part(1) == F.lit("raw")) & part(3).rlike(r"^\d{4}\z") & part(4).rlike(r"^\d{2}\z") & part(5).isNotNull()
    line = F.col("line")
    return lines.withColumns(
        {
            "service": F.when((part(1) == F.lit("raw")) & part(3).isNotNull() if any_folder else in_raw, part(2)),
            "year": F.when(in_raw, part(3).cast("int")),
            "month": F.when(in_raw, part(4).cast("int")),
            "text": F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line),
        }
    )


def monthly_lines(
    lines: DataFrame, service: str, months: Iterable[tuple[int, int]] | None = None, any_folder: bool = False
) -> DataFrame:
    """Lines of one service's files, optionally only for the given (year, month) pairs.

    The filter is on the start of the path, which Parquet checks against its
    statistics, so other files' lines are not read.
    """
    folders = [f"raw/{service}/"] if months is None else [f"raw/{service}/{y:04d}/{m:02d}/" for y, m in months]
    chosen = F.lit(False)
    for folder in folders:
        chosen = chosen | F.startswith("file_path", F.lit(folder))
    return with_path_parts(lines.where(chosen), any_folder).where(F.col("service") == service)


def header_problems(lines: DataFrame, services: Service | Iterable[Service]) -> DataFrame:
    """Files of the given services whose line 1 is missing or differs from their service's header.

    ``lines`` carries path parts (see :func:`with_path_parts`); one aggregation
    checks the files of every service at once.
    """
    services = [services] if isinstance(services, Service) else list(services)
    expected = F.create_map(*[x for s in services for x in (F.lit(s.name), F.lit(s.header))])
    return (
        lines.where(F.col("service").isin([s.name for s in services]))
        .groupBy("file_path")
        .agg(F.max(F.when(F.col("line_no") == 1, F.col("text") == expected[F.col("service")])).alias("ok"))
        .where(~F.coalesce(F.col("ok"), F.lit(False)))
        .select("file_path")
    )


def require_headers(lines: DataFrame, services: Service | Iterable[Service]) -> None:
    """Fail the job when a file's header is wrong."""
    bad = [r.file_path for r in header_problems(lines, services).limit(10).collect()]
    if bad:
        raise HeaderMismatch(f"header mismatch in: {bad}")


# Text shape of a non-empty field of each type; one regular expression per
# line checks the field count and every field's shape in a single pass.
FIELD_SHAPES = {
    "int": r"-?\d+(?:\.0+)?",
    "bigint": r"-?\d+(?:\.0+)?",
    "double": r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?",
    "timestamp_ntz": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    "string": r"[^,]*",
}


def line_pattern(service: Service, require_all_fields: bool = False) -> str:
    """A regular expression matching exactly the well-formed data lines of ``service``."""
    parts = []
    for _, dtype in service.columns:
        shape = FIELD_SHAPES[dtype.simpleString()]
        if require_all_fields:
            parts.append(f"(?:{shape.replace('*', '+') if dtype.simpleString() == 'string' else shape})")
        else:
            parts.append(f"(?:{shape})?")
    return "^" + ",".join(parts) + r"\z"


def _typed(field: Column, dtype: T.DataType, below: float | None = None) -> Column:
    """Typed value of a field whose shape is already checked; NULL when empty or out of range.

    ``below`` bounds the size of decimal fields.
    """
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = F.substring_index(field, ".", 1).try_cast(dtype)
    elif isinstance(dtype, T.TimestampNTZType):
        value = field.try_cast("timestamp_ntz")
    elif isinstance(dtype, T.DoubleType):
        value = field.try_cast("double")
        if below is not None:
            value = F.when(F.abs(value) < below, value)
    else:
        value = field
    return F.when(field != "", value)


def _field_problem(field: Column, dtype: T.DataType, name: str, require_all_fields: bool, below: float | None) -> Column:
    """Why one field is bad, or NULL; only evaluated for lines that failed the fast check."""
    t = dtype.simpleString()
    empty = F.coalesce(field, F.lit("")) == ""
    shape_ok = F.coalesce(field.rlike("^(?:" + FIELD_SHAPES[t] + r")\z"), F.lit(False))
    bad = F.when(~empty & ~shape_ok, F.lit(f"bad {name}"))
    if t != "string":
        bad = F.coalesce(bad, F.when(~empty & _typed(field, dtype, below).isNull(), F.lit(f"bad {name}")))
    if require_all_fields:
        bad = F.coalesce(F.when(empty, F.lit(f"empty {name}")), bad)
    return bad


def parse_lines(
    lines: DataFrame, service: Service, require_all_fields: bool = False, below: float | None = None
) -> ParsedLines:
    """Parse data lines (with ``text`` and path parts, see :func:`with_path_parts`).

    A well-formed line costs one regular-expression match, one split and one
    cast per field; the per-field reasons are worked out only for lines that
    fail. ``require_all_fields`` also rejects a line with any empty field, and
    ``below`` one with a decimal field of that size or more.
    """
    n = len(service.columns)
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    shaped = data.withColumns(
        {
            "__f": F.split(F.col("text"), ",", -1),
            "__shape_ok": F.col("text").rlike(line_pattern(service, require_all_fields)),
        }
    )
    typed = shaped.select(
        "file_path",
        "line_no",
        "line",
        "service",
        "year",
        "month",
        "__f",
        "__shape_ok",
        *[
            _typed(F.try_element_at(F.col("__f"), F.lit(i + 1)), dtype, below).alias(name)
            for i, (name, dtype) in enumerate(service.columns)
        ],
    )
    # A field whose shape is right can still be out of range (an int too big,
    # a date such as February 30): its value is then NULL although the text is not empty.
    in_range = F.lit(True)
    for i, (name, dtype) in enumerate(service.columns):
        if dtype.simpleString() != "string":
            field = F.try_element_at(F.col("__f"), F.lit(i + 1))
            in_range = in_range & ((field == "") | F.col(name).isNotNull())
    problems = [F.when(F.size("__f") != n, F.lit(f"expected {n} fields"))] + [
        _field_problem(F.try_element_at(F.col("__f"), F.lit(i + 1)), dtype, name, require_all_fields, below)
        for i, (name, dtype) in enumerate(service.columns)
    ]
    reason = F.when(~(F.col("__shape_ok") & in_range), F.coalesce(*problems, F.lit("malformed line")))
    parsed = typed.withColumn("__reason", reason).drop("__f", "__shape_ok")
    # Counting lines and rejects here also keeps Spark from copying the
    # parsing expressions into the filters below: each line is parsed once.
    metrics = f"parse_{service.name}_{uuid.uuid4().hex[:8]}"
    parsed = parsed.observe(
        metrics,
        F.count(F.lit(1)).alias("lines"),
        F.count("__reason").alias("rejected"),
    )
    rows = parsed.where(F.col("__reason").isNull()).drop("__reason", "line")
    rejects = parsed.where(F.col("__reason").isNotNull()).select(
        "file_path", "line_no", "line", F.col("__reason").alias("reason")
    )
    return ParsedLines(rows, rejects, metrics)


def parse_service_files(
    lines: DataFrame,
    service: Service,
    months: Iterable[tuple[int, int]] | None = None,
    check_headers: bool = True,
    require_all_fields: bool = False,
    below: float | None = None,
    any_folder: bool = False,
) -> ParsedLines:
    """Select one service's files, check their headers and parse their lines."""
    chosen = monthly_lines(lines, service.name, months, any_folder)
    if check_headers:
        require_headers(chosen, service)
    return parse_lines(chosen, service, require_all_fields, below)


# ---------------------------------------------------------------------------
# Per-file statistics that need each file's own header
# ---------------------------------------------------------------------------


def file_headers(lines: DataFrame) -> DataFrame:
    """(file_path, header fields) of every file, from its line 1."""
    return lines.where(F.col("line_no") == 1).select(
        "file_path", F.split(F.col("text"), ",", -1).alias("__header")
    )


def with_file_header(lines: DataFrame) -> DataFrame:
    """Attach each file's header fields to its lines.

    Headers are one row per file; the side is broadcast when the number of
    files is proven small, otherwise Spark joins by shuffle.
    """
    return lines.join(checked_broadcast(file_headers(lines)), "file_path", "left")
