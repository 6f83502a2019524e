"""Parquet writers for the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> str:
    """Write a dataset. ``files`` spreads rows evenly over that many files per write."""
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_single_file(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a small result as one Parquet file.

    ``repartition(1)`` adds a shuffle in front of the writer, so the work that
    produced ``df`` keeps its parallelism; ``coalesce(1)`` would run it in one task.
    """
    df.repartition(1).write.mode(mode).parquet(path)
    return path


def write_partitions_dynamic(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    compression: str | None = None,
) -> str:
    """Overwrite only the partitions present in ``df``, leaving the others in place."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return path
