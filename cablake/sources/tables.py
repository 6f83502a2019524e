"""Readers for the landed trip tables: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cablake.schemas import SERVICES, Service


def table_path(tables_dir: str, name: str) -> str:
    """Path of one landed table in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def trips(spark: SparkSession, tables_dir: str, service: str | Service) -> DataFrame:
    """Trips of one service (``green``, ``yellow`` or ``fhv``), columns in release order."""
    svc = SERVICES[service] if isinstance(service, str) else service
    df = read_table(spark, tables_dir, f"{svc.name}_trips")
    return df.select(*svc.names)


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone."""
    return read_table(spark, tables_dir, "taxi_zones")


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw monthly files, one row per text line."""
    return read_table(spark, tables_dir, "trip_file_lines")


def ride_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rides topic as a batch table."""
    return read_table(spark, tables_dir, "ride_messages")


def catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A named relation from the catalog: a table, a view or a staging model."""
    return spark.table(name)
