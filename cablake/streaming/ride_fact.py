"""A warehouse fact of rides, kept up to date from the rides topic.

Each micro-batch adds its valid rides between known zones to a table partitioned
by pickup date, sets bad messages aside, and notes which rides the producer sent
again. A copy can reach the stream before the one that counts, when partitions
advance unevenly. A message once found to be a re-send stays one whatever follows,
so these notes only grow, and no ride is ever rewritten. To find the re-sends, a
batch is compared with the rides that arrived within an hour of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cablake.operators.joins import checked_broadcast
from cablake.plans.warehouse import typed_zones
from cablake.session import work_area
from cablake.sources.tables import zones
from cablake.streaming import rides
from cablake.streaming.codec import RIDE_COLUMNS, decode

ZONE_COLUMNS = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
_FACT_SCHEMA = f"{rides.DECODED_SCHEMA}, {', '.join(f'{name} string' for name in ZONE_COLUMNS)}, pickup_date date"
_RIDE_KEY = ["pickup_date", "partition", "offset"]


def between_known_zones(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rides with borough and zone of both ends; those with an end unlisted or in an 'Unknown' borough are dropped."""
    known = checked_broadcast(lookup.where("Borough <> 'Unknown'").select("LocationID", "Borough", "Zone"))
    for end, location in (("pickup", "pu_location_id"), ("dropoff", "do_location_id")):
        names = [F.col("LocationID").alias(f"__{end}"), F.col("Borough").alias(f"{end}_borough"), F.col("Zone").alias(f"{end}_zone")]
        valid = valid.join(known.select(*names), F.col(location) == F.col(f"__{end}")).drop(f"__{end}")
    return valid


def start_ride_fact(topic: DataFrame, lookup: DataFrame, run: rides.StreamRun, available_now: bool = True) -> StreamingQuery:
    """Keep ``output/rides``, ``output/resends`` and ``output/quarantine`` up to date; read them with :func:`ride_fact`.

    A batch that is repeated after a failure replaces what it wrote before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(batch).persist()
        try:
            bad = decoded.where("NOT valid").select("partition", "offset", "key", "value", "timestamp")
            bad.write.mode("overwrite").parquet(f"{run.output}/quarantine/batch_id={batch_id}")
            kept = between_known_zones(decoded.where("valid"), lookup).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))
            fact = kept.select("partition", "offset", *RIDE_COLUMNS, *ZONE_COLUMNS, "pickup_date").hint("rebalance", "pickup_date")
            fact.write.mode("overwrite").partitionBy("pickup_date").parquet(f"{run.output}/rides/batch_id={batch_id}")
            log = kept.select("partition", "offset", "key", "timestamp", F.sha2("value", 256).alias("digest"), "pickup_date")
            log = log.withColumns({"arrived_in": _month("timestamp"), "batch_id": F.lit(batch_id)}).hint("rebalance", "arrived_in")
            writer = log.write.mode("overwrite").partitionBy("arrived_in", "batch_id")
            writer.option("partitionOverwriteMode", "dynamic").parquet(f"{run.output}/arrivals")
        finally:
            decoded.unpersist()
        _note_resends(batch.sparkSession, run.output, batch_id)

    return rides.start_batches(topic, write, run, available_now)


def _month(time: Column | str) -> Column:
    return F.date_format(time, "yyyy-MM")


def _note_resends(spark: SparkSession, output: str, batch_id: int) -> None:
    """Write the re-sends known since the batch: its own, and those of which it brought an earlier copy.

    Of earlier batches, only rides that arrived in the same months and within an hour of the batch's are read.
    """
    hour = F.expr(rides.RESEND_WINDOW)
    new = rides.read_batches(spark, f"{output}/arrivals/arrived_in=*/batch_id={batch_id}", "timestamp timestamp_ntz")
    reach = F.explode(F.array(F.col("timestamp") - hour, F.col("timestamp") + hour)).alias("reach")
    # One row for each month.
    months = new.select(reach).groupBy(_month("reach").alias("month")).agg(F.min("reach").cast("string"), F.max("reach").cast("string")).collect()
    if not months:
        return
    log = spark.read.option("basePath", f"{output}/arrivals").parquet(f"{output}/arrivals/arrived_in={{{','.join(m[0] for m in months)}}}")
    first, last = (F.lit(x).cast(log.schema["timestamp"].dataType) for x in (min(m[1] for m in months), max(m[2] for m in months)))
    copies = log.where(F.col("timestamp").between(first, last))
    copies = copies.join(log.where(F.col("batch_id") == batch_id).select("digest").distinct(), "digest", "left_semi")
    rides.resent(copies, "pickup_date").write.mode("overwrite").parquet(f"{output}/resends/batch_id={batch_id}")


def ride_fact(spark: SparkSession, run: rides.StreamRun) -> DataFrame:
    """The fact as of the last batch, one row for each ride; a filter on ``pickup_date`` skips other dates."""
    log = rides.read_batches(spark, f"{run.output}/rides", _FACT_SCHEMA)
    resends = rides.read_batches(spark, f"{run.output}/resends", "partition int, offset long, pickup_date date")
    return log.join(resends, _RIDE_KEY, "left_anti").select("partition", "offset", *RIDE_COLUMNS, *ZONE_COLUMNS, "pickup_date")


def ride_stream_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ride fact after the whole topic."""
    run = rides.StreamRun.under(work_area(spark, "ride_stream_to_fact"))
    rides.run_available(start_ride_fact(rides.ride_topic(spark, tables_dir), typed_zones(zones(spark, tables_dir)), run))
    return ride_fact(spark, run)
