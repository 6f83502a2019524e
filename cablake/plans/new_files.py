"""Loads newly arrived compressed trip files into the lake, each exactly once.

Files lie under ``FOLDER/raw/SERVICE/`` as ``.csv.gz``, in folders of any depth. A run is
a stream that ends when all files are loaded: Spark's checkpoint remembers the files,
and every batch writes to folders of its own, which a repeated batch writes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cablake.operators.columns import union_all
from cablake.schemas import SERVICES
from cablake.sources.raw_lines import parse_lines, require_headers, with_path_parts
from cablake.streaming.rides import StreamRun, read_batches, run_available

REPORT = "file_path string, service string, loaded_trips long, rejected_lines long"


def arriving_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_path, line) of the files under ``folder`` as a stream; paths begin at ``raw/`` and lack ``.gz``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath().rstrip("/")
    lines = (
        spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv.gz").option("lineSep", "\n").text(folder)
    )
    # File addresses are written like URLs.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = F.element_at(F.split(file, f"\\Q{root}/\\E", 2), -1)
    return lines.select(F.regexp_replace(inside, r"\.gz$", "").alias("file_path"), F.col("value").alias("line"))


def load_arrived(spark: SparkSession, folder: str, lake: str) -> DataFrame:
    """Load the files under ``folder`` that no earlier run loaded, and report all files loaded so far.

    Trips go to ``lake/trips/SERVICE``, lines that cannot be loaded to
    ``lake/rejected`` with file, line number and reason. A file with a wrong
    header fails the run before anything of its batch is loaded; so does a file of
    an unknown service. The report has file_path, service, loaded_trips and rejected_lines.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        session, part = batch.sparkSession, f"batch_id={batch_id}"
        # A compressed file is read by one task from its start, so numbers rise with its lines.
        batch.withColumn("number", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{lake}/lines/{part}")
        read = session.read.parquet(f"{lake}/lines/{part}")
        first = read.groupBy("file_path").agg(F.min("number").alias("first"))
        lines = read.join(first, "file_path").withColumn("line_no", F.col("number") - F.col("first") + 1)
        lines = with_path_parts(lines.select("file_path", "line_no", "line"), any_folder=True)
        unknown = lines.where(~F.coalesce(F.col("service").isin(*SERVICES), F.lit(False))).select("file_path").first()
        if unknown:
            raise ValueError(f"no such service: {unknown.file_path}")
        require_headers(lines, SERVICES.values())
        counts = []
        for name, service in SERVICES.items():
            parsed = parse_lines(lines.where(F.col("service") == name), service)
            parsed.rows.select("file_path", *service.names).write.mode("overwrite").parquet(f"{lake}/trips/{name}/{part}")
            parsed.rejects.write.mode("overwrite").parquet(f"{lake}/rejected/{part}/service={name}")
            loaded = session.read.schema("file_path string").parquet(f"{lake}/trips/{name}/{part}")
            rejected = session.read.schema("file_path string").parquet(f"{lake}/rejected/{part}/service={name}")
            counts += [loaded.select("file_path", F.lit(1).alias("good")), rejected.select("file_path", F.lit(0).alias("good"))]
        counts = union_all(counts).groupBy("file_path").agg(F.sum("good").alias("good"), F.count("good").alias("all"))
        report = first.join(counts, "file_path", "left").select(
            "file_path",
            F.split_part("file_path", F.lit("/"), F.lit(2)).alias("service"),
            F.coalesce("good", F.lit(0)).cast("long").alias("loaded_trips"),
            F.coalesce(F.col("all") - F.col("good"), F.lit(0)).cast("long").alias("rejected_lines"),
        )
        report.write.mode("overwrite").parquet(f"{lake}/report/{part}")

    run = StreamRun.under(lake)
    stream = arriving_lines(spark, folder).writeStream.foreachBatch(load).option("checkpointLocation", run.checkpoint)
    run_available(stream.trigger(availableNow=True).start())
    return read_batches(spark, f"{lake}/report", REPORT)


def loaded_trips(spark: SparkSession, lake: str, service: str) -> DataFrame:
    """All trips of a service that were loaded, with the file that each came from."""
    fields = [T.StructField("file_path", T.StringType()), *(T.StructField(n, t) for n, t in SERVICES[service].columns)]
    return spark.read.schema(T.StructType(fields)).parquet(f"{lake}/trips/{service}")
