"""Catalog tables, views and JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model that is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    bucket_by: tuple[int, Sequence[str]] | None = None,
    sort_by: Sequence[str] = (),
    path: str | None = None,
    fmt: str = "parquet",
) -> str:
    """Rebuild (or append to) a catalog table in full.

    ``bucket_by=(n, cols)`` hash-buckets rows into n files per write so later
    grouping or joining on ``cols`` needs no shuffle.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        n, cols = bucket_by
        writer = writer.bucketBy(n, *cols)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def external_table(
    spark: SparkSession,
    name: str,
    location: str,
    fmt: str = "parquet",
    partitioned: bool = False,
) -> DataFrame:
    """Register files already in the lake as a table queried in place; no data is copied.

    For a partitioned location the partitions found on disk are registered,
    otherwise the table would read as empty.
    """
    spark.catalog.createTable(name, path=location, source=fmt)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Write to a database table through JDBC, inserting ``batch_size`` rows per round trip."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def create_empty_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> None:
    """Create (or recreate) the table with the frame's column types and no rows."""
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
