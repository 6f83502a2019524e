"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (default: every other column,
    ascending, NULLs last), so the survivor is the same on every run.

    Filtering on ``row_number() = 1`` lets Spark insert a partial group limit
    before the shuffle: each input partition forwards at most one row per key,
    so a key holding a large share of the rows does not swamp one task.
    """
    if order is None:
        order = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")