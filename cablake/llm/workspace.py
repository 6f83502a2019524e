"""Intermediate tables in the shared folder, so that a lost executor costs no rerun of earlier steps."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from cablake.session import work_area


class Workspace:
    """Tables of one run under a fresh folder of the cluster's shared storage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_area(spark, job)
        self._names = itertools.count()
        self._made: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back, with its lineage cut."""
        path = f"{self.root}/{next(self._names):04d}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that :meth:`save` returned and no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(id(table)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
