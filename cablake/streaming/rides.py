"""Structured Streaming jobs over the rides topic.

Every job reads the topic from the earliest offset and keeps its progress in
a checkpoint, so a stopped job resumes where it left off and a restart
neither loses nor repeats a message. Results are written per micro-batch
under ``batch_id=N`` folders with overwrite, which makes a replayed batch
idempotent. Running aggregates have few keys; Spark keeps them in its own
state, and each batch writes all of them.

Sources: a Kafka topic (``kafka_source``) or a folder of topic records in
Parquet (``topic_folder_source``) with the same columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cablake.functions.time import hour_start
from cablake.schemas import TOPIC
from cablake.session import work_area
from cablake.sources.tables import table_path
from cablake.streaming.codec import RIDE_COLUMNS, valid_rides

# ---------------------------------------------------------------------------
# Sources and sinks
# ---------------------------------------------------------------------------


def topic_folder_source(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of topic records stored as Parquet files in ``folder``.

    ``max_files_per_trigger`` bounds each micro-batch, so a long backlog is
    worked off in steady batches instead of one huge one.
    """
    reader = spark.readStream.schema(TOPIC)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def kafka_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = 10_000_000,
    **options: str,
) -> DataFrame:
    """A Kafka topic from the earliest offset, keys as text (needs the Kafka connector).

    Each micro-batch reads at most ``max_offsets_per_trigger`` messages, so
    catching up on a long topic keeps batch sizes and state updates bounded.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    df = reader.options(**options).load()
    return df.withColumn("key", F.col("key").cast("string"))


def ride_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ``ride_messages`` table read as a stream."""
    path = table_path(tables_dir, "ride_messages")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        return topic_folder_source(spark, path)
    return topic_folder_source(spark, tables_dir, "ride_messages.parquet")


@dataclass
class StreamRun:
    """Where a job keeps its checkpoint and output."""

    checkpoint: str
    output: str

    @classmethod
    def under(cls, root: str) -> "StreamRun":
        return cls(f"{root}/checkpoint", f"{root}/output")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` run to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def latest_state(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The running aggregate as the newest batch wrote it.

    With ``schema``, the result is an empty table of it when no batch has
    written yet; without, that is an error.
    """
    log = read_batches(spark, path, schema and f"{schema}, batch_id int", keep_id=True)
    # Only the names of the batches' folders are read here.
    newest = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def read_batches(spark: SparkSession, path: str, schema: str | None, keep_id: bool = False) -> DataFrame:
    """All rows that micro-batches wrote under ``path``; an empty table of ``schema`` when there are none."""
    try:
        log = spark.read.parquet(path)
        return log if keep_id else log.drop("batch_id")
    except Exception as err:  # no batch has produced output yet
        if schema and ("PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err)):
            return spark.createDataFrame([], schema)
        raise


# ---------------------------------------------------------------------------
# Decode and quarantine
# ---------------------------------------------------------------------------


def start_decode(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Decode the topic: valid rides to ``output/valid``, invalid messages to ``output/quarantine``.

    Bad messages are quarantined with partition, offset and raw value, and the
    stream keeps running past them.
    """
    from cablake.streaming.codec import decode

    def write(batch: DataFrame, batch_id: int) -> None:
        d = decode(batch).persist()
        try:
            d.where("valid").select("partition", "offset", *RIDE_COLUMNS).write.mode("overwrite").parquet(
                f"{run.output}/valid/batch_id={batch_id}"
            )
            d.where("NOT valid").select("partition", "offset", "key", "value", "timestamp").write.mode(
                "overwrite"
            ).parquet(f"{run.output}/quarantine/batch_id={batch_id}")
        finally:
            d.unpersist()

    w = topic.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


DECODED_SCHEMA = (
    "partition int, offset bigint, vendor_id string, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count int, trip_distance decimal(38,9), "
    "rate_code_id int, store_and_fwd_flag string, pu_location_id int, do_location_id int, "
    "payment_type string, fare_amount decimal(38,9), extra decimal(38,9), mta_tax decimal(38,9), "
    "tip_amount decimal(38,9), tolls_amount decimal(38,9), improvement_surcharge decimal(38,9), "
    "total_amount decimal(38,9), congestion_surcharge decimal(38,9)"
)


def ride_stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rides decoded from the whole topic, one row per valid message."""
    run = StreamRun.under(work_area(spark, "ride_stream_decode"))
    run_available(start_decode(ride_topic(spark, tables_dir), run))
    return read_batches(spark, f"{run.output}/valid", DECODED_SCHEMA)


# ---------------------------------------------------------------------------
# Running aggregates
# ---------------------------------------------------------------------------


def _start_running(agg: DataFrame, run: StreamRun, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run.output}/state/batch_id={batch_id}")

    return start_batches(agg, write, run, available_now, "complete")


def vendor_counts(topic: DataFrame) -> DataFrame:
    """Running count of valid rides per vendor; every valid message counts, re-sends too."""
    return valid_rides(topic).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("count"))


def start_vendor_counts(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Re-key the stream by vendor and keep a running count in the checkpointed state."""
    return _start_running(vendor_counts(topic), run, available_now)


def start_vendor_snapshots(topic: DataFrame, checkpoint: str, every: str = "10 seconds") -> StreamingQuery:
    """Print all vendor counts, sorted by vendor, every ``every`` while the stream runs."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Rides per vendor after batch {batch_id}")
        batch.show(batch.count(), truncate=False)

    return (
        vendor_counts(topic)
        .orderBy("vendor_id")
        .writeStream.outputMode("complete")
        .foreachBatch(show)
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def vendor_ride_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-vendor counts after the whole topic."""
    run = StreamRun.under(work_area(spark, "vendor_ride_counts"))
    run_available(start_vendor_counts(ride_topic(spark, tables_dir), run))
    return latest_state(spark, f"{run.output}/state", "vendor_id string, count long")


def zone_revenue(topic: DataFrame) -> DataFrame:
    """Running ride count and exact revenue per pickup zone."""
    return valid_rides(topic).groupBy("pu_location_id").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("total_amount").alias("total_amount")
    )


def stream_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final ride count and revenue per pickup zone after the whole topic."""
    run = StreamRun.under(work_area(spark, "stream_zone_revenue"))
    run_available(_start_running(zone_revenue(ride_topic(spark, tables_dir)), run, True))
    out = latest_state(spark, f"{run.output}/state", "pu_location_id int, rides long, total_amount decimal(38,9)")
    return out.select("pu_location_id", "rides", F.col("total_amount").cast("decimal(38,9)"))


# ---------------------------------------------------------------------------
# Hourly counts with a lateness bound, and the late rides
# ---------------------------------------------------------------------------

LATENESS_HOURS = 2


def with_hour_deadline(rides: DataFrame) -> DataFrame:
    """Add the pickup hour and whether the message arrived by hour + 1 h + 2 h."""
    hour = hour_start("tpep_pickup_datetime")
    deadline = hour + F.expr(f"INTERVAL {1 + LATENESS_HOURS} HOURS")
    return rides.withColumns({"hour": hour, "on_time": F.col("timestamp") <= deadline})


def start_hourly_zone_counts(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Count on-time rides per (pickup hour, zone) and put late ones aside.

    Each micro-batch writes its own counts to ``output/counts``, which
    :func:`hourly_zone_counts` adds up, and its late rides to ``output/late``.
    No state is held between batches, so the result does not depend on how the
    topic's partitions are spread over batches, and a closed hour takes no memory.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rides = with_hour_deadline(valid_rides(batch)).persist()
        try:
            counts = rides.where("on_time").groupBy("hour", "pu_location_id").agg(F.count(F.lit(1)).alias("rides"))
            counts.write.mode("overwrite").parquet(f"{run.output}/counts/batch_id={batch_id}")
            _delays(rides.where("NOT on_time")).write.mode("overwrite").parquet(f"{run.output}/late/batch_id={batch_id}")
        finally:
            rides.unpersist()

    return start_batches(topic, write, run, available_now)


def start_batches(
    topic: DataFrame, write: Callable[[DataFrame, int], None], run: StreamRun, available_now: bool, mode: str = "append"
) -> StreamingQuery:
    w = topic.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", run.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def hourly_zone_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """On-time rides per pickup hour and zone over all batches so far."""
    counts = read_batches(spark, f"{run.output}/counts", "hour timestamp_ntz, pu_location_id int, rides long")
    return counts.groupBy("hour", "pu_location_id").agg(F.sum("rides").alias("rides"))


def stream_hourly_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final on-time ride counts per pickup hour and zone after the whole topic."""
    run = StreamRun.under(work_area(spark, "stream_hourly_zone_counts"))
    run_available(start_hourly_zone_counts(ride_topic(spark, tables_dir), run))
    return hourly_zone_counts(spark, run)


def start_vendor_windows(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Count rides per vendor and quarter hour of pickup that arrive within two hours of its end.

    As with the hourly counts, each micro-batch writes its own counts to
    ``output/windows`` and no state outlives it.
    """
    start = hour_start("tpep_pickup_datetime") + F.expr("make_dt_interval(0, 0, minute(tpep_pickup_datetime) div 15 * 15)")

    def write(batch: DataFrame, batch_id: int) -> None:
        rides = valid_rides(batch).withColumn("window_start", start)
        rides = rides.where("timestamp <= window_start + INTERVAL 135 MINUTES")
        counts = rides.groupBy("window_start", "vendor_id").agg(F.count(F.lit(1)).alias("rides"))
        counts.write.mode("overwrite").parquet(f"{run.output}/windows/batch_id={batch_id}")

    return start_batches(topic, write, run, available_now)


def stream_vendor_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per vendor in quarter hours of pickup time after the whole topic, late rides left out."""
    run = StreamRun.under(work_area(spark, "stream_vendor_windows"))
    run_available(start_vendor_windows(ride_topic(spark, tables_dir), run))
    counts = read_batches(spark, f"{run.output}/windows", "window_start timestamp_ntz, vendor_id string, rides long")
    return (
        counts.groupBy("window_start", "vendor_id")
        .agg(F.sum("rides").alias("rides"))
        .select("window_start", F.expr("window_start + INTERVAL 15 MINUTES").alias("window_end"), "vendor_id", "rides")
    )


def late_rides(topic: DataFrame) -> DataFrame:
    """Valid rides reaching the topic more than two hours after their pickup hour ends."""
    return _delays(with_hour_deadline(valid_rides(topic)).where(~F.col("on_time")))


def _delays(rides: DataFrame) -> DataFrame:
    delay_us = F.timestamp_diff("MICROSECOND", "tpep_dropoff_datetime", "timestamp")
    return rides.select(
        "partition",
        "offset",
        "tpep_pickup_datetime",
        F.col("timestamp").alias("arrived_at"),
        F.floor(delay_us / F.lit(60_000_000)).cast("bigint").alias("delay_minutes"),
    )


def start_late_rides(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append late rides to a Parquet folder; the file sink commits each batch exactly once."""
    w = (
        late_rides(topic)
        .writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def stream_late_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ride that reached the topic more than two hours after its pickup hour ended."""
    run = StreamRun.under(work_area(spark, "stream_late_rides"))
    run_available(start_late_rides(ride_topic(spark, tables_dir), run))
    return read_batches(
        spark,
        run.output,
        "partition int, offset long, tpep_pickup_datetime timestamp_ntz, arrived_at timestamp_ntz, delay_minutes long",
    )


# ---------------------------------------------------------------------------
# Re-sent messages
# ---------------------------------------------------------------------------

RESEND_WINDOW = "INTERVAL 1 HOUR"


def start_message_log(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep every message once, with a digest of its value, in ``output/log``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        log = batch.select("partition", "offset", "key", "value", "timestamp", F.sha2("value", 256).alias("digest"))
        log.write.mode("overwrite").parquet(f"{run.output}/log/batch_id={batch_id}")

    return start_batches(topic, write, run, available_now)


def without_resends(log: DataFrame) -> DataFrame:
    """Messages minus producer re-sends.

    A message is a re-send if the copy before it in log order (timestamp,
    partition, offset) is at most an hour older. Copies can reach the stream in
    any order when partitions advance unevenly, so this is decided on the log
    and not while it is read.
    """
    # Only the digests are shuffled here; re-sends are few, so that the values mostly stay where they are.
    return log.join(resent(log), ["partition", "offset"], "left_anti").select("partition", "offset", "key", "value")


def resent(log: DataFrame, *columns: str) -> DataFrame:
    """(partition, offset) of the re-sends among messages with ``key``, ``digest`` and ``timestamp``, and further ``columns``."""
    copies = Window.partitionBy("key", "digest").orderBy("timestamp", "partition", "offset")
    narrow = log.select("partition", "offset", "key", "digest", "timestamp", *columns)
    narrow = narrow.withColumn("__before", F.lag("timestamp").over(copies))
    return narrow.where(F.col("timestamp") <= F.col("__before") + F.expr(RESEND_WINDOW)).select("partition", "offset", *columns)


def ride_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic without re-sent messages, first copies kept, valid or not."""
    run = StreamRun.under(work_area(spark, "ride_stream_dedup"))
    run_available(start_message_log(ride_topic(spark, tables_dir), run))
    log = "partition int, offset long, key string, value binary, timestamp timestamp_ntz, digest string"
    return without_resends(read_batches(spark, f"{run.output}/log", log))
