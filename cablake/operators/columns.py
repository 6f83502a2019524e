"""Projections and row filters over trip tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.schemas import Service


def unprefix_times(df: DataFrame, service: Service) -> DataFrame:
    """Rename the service's pickup and dropoff columns to ``pickup_datetime`` / ``dropoff_datetime``."""
    return df.withColumnsRenamed(
        {service.pickup: "pickup_datetime", service.dropoff: "dropoff_datetime"}
    )


def tag(df: DataFrame, name: str, value: object) -> DataFrame:
    """Label every row with a constant, such as the service it came from."""
    return df.withColumn(name, F.lit(value))


def common_columns(left: Sequence[str], right: Sequence[str]) -> list[str]:
    """Columns present in both, in the order of ``right``."""
    present = set(left)
    return [c for c in right if c in present]


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def filter_since(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Rows at or after an inclusive cutoff; NULL times are dropped."""
    return df.where(F.col(column) >= F.lit(cutoff).cast("timestamp_ntz"))


def not_equal_null_safe(c: Column, value: object) -> Column:
    """``c != value`` that keeps NULL rows."""
    return ~c.eqNullSafe(F.lit(value))


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Drop trips with zero passengers; trips with no recorded count are kept."""
    return df.where(not_equal_null_safe(F.col(column), 0))
