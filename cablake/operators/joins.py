"""Joins against lookup tables, broadcasting only a side whose size was checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it holds at most this many rows.
# Zone-sized dimensions are far below it; anything larger is joined by shuffle.
MAX_BROADCAST_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap on any input.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is proven small; otherwise leave the choice to Spark."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def lookup_join(
    df: DataFrame,
    dim: DataFrame,
    condition: Column | list[str] | str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact-like frame to a lookup table, broadcasting the lookup when it is small."""
    return df.join(checked_broadcast(dim, max_rows), condition, how)


def distinct_keys(parent: DataFrame, parent_key: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The distinct values of ``parent_key`` as ``__parent_key``, broadcast when proven small.

    Build it once and pass it to :func:`missing_keys` for several checks
    against the same parent, so the size is checked once.
    """
    return checked_broadcast(parent.select(F.col(parent_key).alias("__parent_key")).distinct(), max_rows)


def missing_keys(
    df: DataFrame, key: str, parent: DataFrame, parent_key: str, present: DataFrame | None = None
) -> DataFrame:
    """Rows whose non-NULL ``key`` is absent from ``parent``: a left anti join."""
    if present is None:
        present = distinct_keys(parent, parent_key)
    return df.where(F.col(key).isNotNull()).join(present, F.col(key) == F.col("__parent_key"), "left_anti")
