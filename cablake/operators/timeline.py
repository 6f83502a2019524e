"""Sessions, the last earlier event, and running totals over long timelines.

A plain window function sorts a key's whole history in one task, and one user or
zone can hold a large part of all rows. The functions here cut each timeline into
days (or hours), work inside these pieces in parallel and carry over only what the
next piece needs: one small row for each piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cablake.functions.time import hour_start


def sessions(events: DataFrame, user: str, time: str, event: str, idle: str = "30 MINUTES") -> DataFrame:
    """Each user's sessions: (user, session_start, session_end, events).

    An event belongs to the session of the one before it unless more than
    ``idle`` lies between them. ``events`` counts different values of ``event``.
    Rows without a user or a time are left out.
    """
    pause = F.expr(f"INTERVAL {idle}")
    at = F.col("at")
    rows = events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
    rows = rows.select(F.col(user).alias("who"), F.col(time).alias("at"), F.col(event).alias("what"), hour_start(time).alias("hour"))

    # Within an hour: the event that the run of events without a longer pause begins with.
    hour = Window.partitionBy("who", "hour").orderBy("at")
    before = F.lag("at").over(hour)
    begins = F.when(before.isNull() | (at > before + pause), at)
    rows = rows.withColumn("begins", begins).withColumn("run", F.last("begins", ignorenulls=True).over(hour))

    # Across hours: runs that follow closely continue the session. There are few runs for each user.
    runs = rows.groupBy("who", "hour", "run").agg(F.max("at").alias("until"))
    order = Window.partitionBy("who").orderBy("run")
    ended = F.lag("until").over(order)
    opens = F.when(ended.isNull() | (F.col("run") > ended + pause), F.col("run"))
    runs = runs.withColumn("opens", opens).withColumn("session_start", F.last("opens", ignorenulls=True).over(order))

    placed = rows.join(runs.select("who", "hour", "run", "session_start"), ["who", "hour", "run"])
    found = placed.groupBy("who", "session_start").agg(F.max("at").alias("session_end"), F.countDistinct("what").alias("events"))
    return found.withColumnRenamed("who", user)


def last_before(rows: DataFrame, time: str, events: DataFrame, event_time: str, key: str, output: str) -> DataFrame:
    """``rows`` with ``output``: the latest ``event_time`` of ``events`` before ``time`` for the same ``key``.

    Every row is kept once. An event at the very same instant does not count.
    ``output`` is NULL when no event came before, or the key or the time is NULL.
    """
    event = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.struct(F.col(key).alias("key"), F.to_date(event_time).alias("day")).alias("piece"), F.col(event_time).alias("event")
    )
    asked = F.struct(F.col(key).alias("key"), F.to_date(time).alias("day"))
    both = rows.select(asked.alias("piece"), F.col(time).alias("at"), F.struct(*rows.columns).alias("row")).unionByName(
        event.withColumn("at", F.col("event")), allowMissingColumns=True
    )
    # At equal times rows come before events.
    order = Window.partitionBy("piece").orderBy("at", F.col("event").isNotNull())
    near = both.withColumn("near", F.last("event", ignorenulls=True).over(order)).where("row IS NOT NULL")

    # The last event of each earlier day, known for every day on which something happened.
    days = both.groupBy("piece").agg(F.max("event").alias("event"))
    earlier = Window.partitionBy("piece.key").orderBy("piece.day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("piece", F.max("event").over(earlier).alias("far"))
    found = near.join(days.where("far IS NOT NULL"), "piece", "left")
    return found.select("row.*", F.coalesce("near", "far").alias(output))


def running_totals(changes: DataFrame, key: str, time: str, change: Column, **sums: Column) -> DataFrame:
    """(key, time, total, and the named sums) for each instant with rows: ``total`` adds up all changes so far.

    Changes at an instant count there. Rows of one instant are added up before the shuffle.
    """
    rows = changes.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    instants = rows.groupBy(key, time).agg(F.sum(change).alias("__change"), *(F.sum(c).alias(name) for name, c in sums.items()))
    instants = instants.withColumn("__day", F.to_date(time))
    inside = Window.partitionBy(key, "__day").orderBy(time)
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, F.to_date(time).alias("__day")).agg(F.sum(change).alias("__change"))
    days = days.select(key, "__day", F.coalesce(F.sum("__change").over(earlier), F.lit(0)).alias("__before"))
    found = instants.withColumn("__inside", F.sum("__change").over(inside)).join(days, [key, "__day"])
    return found.select(key, time, (F.col("__before") + F.col("__inside")).alias("total"), *sums)
