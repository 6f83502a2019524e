"""How users behave: their sessions, and the event sequences that many of their days share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablake.operators.timeline import sessions
from cablake.sources.tables import read_table


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events split into sessions wherever over 30 minutes pass without one."""
    return sessions(read_table(spark, tables_dir, "events"), "user_id", "ts", "event_id", idle="30 MINUTES")


USER_SESSIONS_SQL = """
WITH marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, TRUE) AS opens
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, session
"""


def frequent_sequences(events: DataFrame, one_in: int = 100) -> DataFrame:
    """(sequence, user_days): event types that occur in this order, others between them allowed, on many user-days.

    A user-day is what one user did on one date, in order of time. Sequences of
    any length are found that at least one in ``one_in`` of all user-days holds.
    ``events`` has event_id, user_id, ts and event_type; rows that lack one of the
    last three are left out and rows equal in all four count once.
    """
    different = events.select("event_id", "user_id", "ts", "event_type").dropna(subset=["user_id", "ts", "event_type"]).distinct()
    happened = F.sort_array(F.collect_list(F.struct("ts", "event_id", "event_type")))
    days = different.groupBy("user_id", F.to_date("ts").alias("day")).agg(happened.alias("happened"))
    days = days.select(F.transform("happened", lambda e: F.array(e["event_type"])).alias("sequence")).persist()
    try:
        count, longest = days.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
        if not count:
            return events.sparkSession.createDataFrame([], "sequence array<string>, user_days long")
        # Half a day below the least number, so that rounding the share cannot move it.
        share = (-(-count // one_in) - 0.5) / count
        found = PrefixSpan(minSupport=share, maxPatternLength=longest, sequenceCol="sequence").findFrequentSequentialPatterns(days)
        return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("user_days"))
    finally:
        days.unpersist()


def frequent_event_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event sequences that at least 1% of all user-days hold."""
    return frequent_sequences(read_table(spark, tables_dir, "events"))
