"""Readers for trip files as they are published: CSV (plain or gzip) and Parquet.

Monthly releases are named ``{service}_tripdata_{YYYY}-{MM}.csv[.gz]`` under
``{root}/{service}/{YYYY}/{MM}/``. Many months are read as one DataFrame in a
single scan, with year and month taken from each row's file path, so Spark
plans one job over all files instead of one job per month.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.schemas import Service

MONTH_FROM_PATH = r"_tripdata_(\d{4})-(\d{2})"


def csv_header(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A CSV file or folder with a header line; every column is a string."""
    return spark.read.option("header", True).csv(path)


def csv_typed(spark: SparkSession, path: str | list[str], schema: T.StructType, strict_header: bool = True) -> DataFrame:
    """CSV bound to a declared schema. The header is checked against the schema's
    names, and a field that does not parse becomes NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not strict_header)
        .option("mode", "PERMISSIVE")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def csv_inferred(spark: SparkSession, path: str | list[str], sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with types inferred from the data; gzip files are read by their extension.

    Inferred timestamps are read again as zoneless times, so a wall-clock time
    is never shifted by the session time zone.
    """
    inferred = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .option("preferDate", False)
        .csv(path)
        .schema
    )
    schema = T.StructType(
        [
            T.StructField(f.name, T.TimestampNTZType() if isinstance(f.dataType, T.TimestampType) else f.dataType, True)
            for f in inferred.fields
        ]
    )
    return csv_typed(spark, path, schema)


def monthly_paths(root: str, service: str, months: Iterable[tuple[int, int]], extension: str = "csv.gz") -> list[str]:
    """Paths of the chosen monthly release files."""
    return [
        f"{root.rstrip('/')}/{service}/{y:04d}/{m:02d}/{service}_tripdata_{y:04d}-{m:02d}.{extension}"
        for y, m in months
    ]


def monthly_files(spark: SparkSession, paths: list[str], service: Service) -> DataFrame:
    """The chosen monthly files as one typed table, with year and month from each file's name."""
    df = csv_typed(spark, paths, service.schema)
    src = F.col("_metadata.file_path")
    return df.withColumns(
        {
            "year": F.regexp_extract(src, MONTH_FROM_PATH, 1).cast("int"),
            "month": F.regexp_extract(src, MONTH_FROM_PATH, 2).cast("int"),
        }
    )


def parquet(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One Parquet dataset, a glob of many (``green/*/*``), local or on any Hadoop file system."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))
