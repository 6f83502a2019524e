"""Data checks. Each returns the offending rows; a check passes when it returns none."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablake.operators.joins import distinct_keys, missing_keys


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_relationships(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, present: DataFrame | None = None
) -> DataFrame:
    """Rows whose non-NULL ``column`` is absent from ``parent.parent_column``.

    ``present`` may carry the parent's keys prepared by ``distinct_keys``.
    """
    return missing_keys(df, column, parent, parent_column, present)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """One row per distinct non-NULL value outside ``values``, with ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


@dataclass(frozen=True)
class Check:
    """One declared check on a model column."""

    model: str
    column: str
    kind: str  # unique | not_null | relationships | accepted_values
    severity: str = "warn"
    values: tuple = ()
    parent: str | None = None  # name of the parent relation for relationships
    parent_column: str | None = None


def failures(
    check: Check, df: DataFrame, parents: dict[str, DataFrame], keys: dict | None = None
) -> DataFrame:
    """A one-row frame with the failure count of ``check`` on ``df``.

    unique and accepted_values count distinct failing values; not_null and
    relationships count failing rows.
    """
    if check.kind == "unique":
        bad = check_unique(df, check.column)
    elif check.kind == "not_null":
        bad = check_not_null(df.select(check.column), check.column)
    elif check.kind == "relationships":
        present = (keys or {}).get((check.parent, check.parent_column))
        bad = check_relationships(
            df.select(check.column), check.column, parents[check.parent], check.parent_column, present
        )
    elif check.kind == "accepted_values":
        bad = check_accepted_values(df, check.column, check.values)
    else:
        raise ValueError(f"unknown check {check.kind!r}")
    return bad.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.model).alias("model"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        F.col("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit(check.severity)).alias("status"),
    )


def run_checks(
    checks: Sequence[Check], models: dict[str, DataFrame], parents: dict[str, DataFrame]
) -> DataFrame:
    """All checks as one frame: (model, column_name, check_name, severity, failures, status).

    The per-check aggregates form one plan, so Spark computes each model's
    shared input once and reuses its shuffle output across the checks.
    """
    keys = {
        (c.parent, c.parent_column): distinct_keys(parents[c.parent], c.parent_column)
        for c in checks
        if c.kind == "relationships"
    }
    frames = [failures(c, models[c.model], parents, keys) for c in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


class CheckFailed(RuntimeError):
    """Raised when an error-level check fails."""
