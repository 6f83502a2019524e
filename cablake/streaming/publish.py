"""Publish yellow trips from the raw monthly files to the rides topic.

Each accepted line becomes one message keyed by its pickup zone. A line with
the wrong field count, an empty field or an unparsable value is rejected to a
reject output and not sent; the others still are. The topic is Kafka when a
bootstrap server is given, otherwise a folder of (key, value) Parquet files
that the streaming jobs can read as a topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.schemas import YELLOW
from cablake.session import work_area
from cablake.sources.raw_lines import parse_service_files
from cablake.sources.tables import file_lines
from cablake.streaming.codec import encode_rides
from cablake.streaming.rides import read_batches


# Messages hold amounts with 38 digits, nine of them behind the point.
LARGEST_AMOUNT = 1e29


@dataclass
class Published:
    """Messages ready to send and the lines rejected on the way."""

    messages: DataFrame
    rejects: DataFrame


def ride_messages_from_lines(lines: DataFrame) -> Published:
    """(key, value) messages for every complete, parsable yellow line, repeats kept."""
    parsed = parse_service_files(lines, YELLOW, require_all_fields=True, below=LARGEST_AMOUNT)
    return Published(encode_rides(parsed.rows), parsed.rejects)


def publish(
    messages: DataFrame,
    topic_folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "rides",
    options: dict[str, str] | None = None,
) -> None:
    """Send messages to Kafka, or append them to a topic folder.

    ``options`` are further Kafka settings, such as ``kafka.security.protocol``
    and ``kafka.sasl.jaas.config`` for a broker that asks for a login.
    """
    if bootstrap_servers:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .options(**options or {})
            .save()
        )
    elif topic_folder:
        sent = read_batches(messages.sparkSession, topic_folder, "offset long").agg(F.max("offset")).first()[0]
        stamped = messages.withColumns(
            {
                "topic": F.lit(topic),
                "partition": F.pmod(F.hash("key"), F.lit(2)).cast("int"),
                "offset": F.monotonically_increasing_id() + (0 if sent is None else sent + 1),
                "timestamp": F.localtimestamp(),
                "timestampType": F.lit(0),
            }
        )
        stamped.write.mode("append").parquet(topic_folder)
    else:
        raise ValueError("give a topic folder or Kafka bootstrap servers")


def ride_stream_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the yellow raw files to a topic folder; returns the messages read back."""
    root = work_area(spark, "ride_stream_publish")
    out = ride_messages_from_lines(file_lines(spark, tables_dir))
    publish(out.messages, topic_folder=f"{root}/topic")
    out.rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/topic").select("key", "value")
