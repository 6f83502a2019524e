"""Streaming jobs that keep state of their own for each zone: silent zones and turnarounds.

Both take the broker's timestamps as the clock. Spark drops the state of a zone, or
wakes it up, when the clock of the whole topic has moved on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cablake.session import work_area
from cablake.streaming.codec import decode
from cablake.streaming.rides import StreamRun, read_batches, ride_topic, run_available

HOUR, MINUTE = 3_600_000_000, 60_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _micros(time: str) -> Column:
    """A zoneless time as microseconds since 1970."""
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH}, {time})")


def _time(micros: str) -> Column:
    return F.expr(f"timestampadd(MICROSECOND, {micros}, {EPOCH})")


def _clocked(topic: DataFrame, behind: str) -> DataFrame:
    """The decoded topic with a watermark on ``clock``, the broker's time, that stays ``behind``."""
    return decode(topic.withColumn("clock", F.timestamp_micros(_micros("timestamp"))).withWatermark("clock", behind))


def _append(rows: DataFrame, run: StreamRun, available_now: bool) -> StreamingQuery:
    """Append to a Parquet folder; the file sink commits each batch exactly once."""
    w = rows.writeStream.format("parquet").option("path", run.output).option("checkpointLocation", run.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ---------------------------------------------------------------------------
# Zones without rides for an hour
# ---------------------------------------------------------------------------


def silent_zones(topic: DataFrame) -> DataFrame:
    """(pu_location_id, last_ride_at) once a zone has had no ride for an hour after its last one.

    The alert comes as soon as any message, valid or not, is over an hour younger
    than that ride, without waiting for the zone's next one. A batch is to hold what
    all topic partitions have up to about the same time, as a broker delivers
    it: rides that are older than the batch before cannot take an alert back.
    """
    # Messages of the very same millisecond may still follow in the next batch.
    messages = _clocked(topic, "1 millisecond")
    rides = messages.select(F.when(F.col("valid"), F.col("pu_location_id")).alias("zone"), "clock", _micros("timestamp").alias("at"))

    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = [state.get[0]] if state.exists else []
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"zone": [key[0]], "last": last})
            return
        times = np.unique(np.concatenate([last, *(f["at"].to_numpy() for f in frames)]).astype(np.int64))
        if key[0] is None or pd.isna(key[0]):
            return
        times = times[np.searchsorted(times, last[0]) :] if last else times
        alerts = times[:-1][np.diff(times) > HOUR]
        # Fires when the watermark, a millisecond behind the clock, is later.
        timer = (int(times[-1]) + HOUR) // 1000 - 1
        if timer > state.getCurrentWatermarkMs():
            state.update((int(times[-1]),))
            state.setTimeoutTimestamp(timer)
        else:
            alerts = np.append(alerts, times[-1])
            state.remove()
        yield pd.DataFrame({"zone": [key[0]] * len(alerts), "last": alerts})

    found = rides.groupBy("zone").applyInPandasWithState(watch, "zone int, last long", "last long", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(F.col("zone").alias("pu_location_id"), _time("last").alias("last_ride_at"))


def start_silent_zones(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append an alert for each silent zone to the run's output."""
    return _append(silent_zones(topic), run, available_now)


def stream_silent_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time a pickup zone had no ride for an hour, over the whole topic."""
    run = StreamRun.under(work_area(spark, "stream_silent_zones"))
    run_available(start_silent_zones(ride_topic(spark, tables_dir), run))
    return read_batches(spark, run.output, "pu_location_id int, last_ride_at timestamp_ntz")


# ---------------------------------------------------------------------------
# Dropoffs followed by pickups in the same zone
# ---------------------------------------------------------------------------

GAP, LATENESS = 10 * MINUTE, 2 * HOUR
_RIDE = np.dtype([("at", "<i8"), ("partition", "<i4"), ("offset", "<i8")])
_PAIRS = "dropoff_partition int, dropoff_offset long, pickup_partition int, pickup_offset long, zone int, dropoff long, pickup long"


def _pairs(dropoffs: np.ndarray, pickups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every dropoff with each pickup of another ride up to ten minutes after it."""
    pickups = pickups[np.argsort(pickups["at"], kind="stable")]
    first = np.searchsorted(pickups["at"], dropoffs["at"])
    count = np.searchsorted(pickups["at"], dropoffs["at"] + GAP, side="right") - first
    left = np.repeat(np.arange(len(dropoffs)), count)
    right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[left]
    a, b = dropoffs[left], pickups[right]
    other = (a["partition"] != b["partition"]) | (a["offset"] != b["offset"])
    return a[other], b[other]


def turnarounds(topic: DataFrame, behind: str = "1 day") -> DataFrame:
    """Pairs of a dropoff and a pickup of another ride in the same zone within ten minutes after it.

    A dropoff or pickup counts if its message reached the topic at most two hours
    after it. A dropoff is therefore kept until two hours and ten minutes, a
    pickup until two hours after it, by the topic's clock. ``behind`` is how far a
    topic partition may lag behind the others. Zones are split by quarter of the day, so
    that a busy one is spread over several tasks.
    """
    messages = _clocked(topic, behind)
    events = F.array(
        F.struct(F.lit(True).alias("ends"), F.col("do_location_id").alias("zone"), F.col("tpep_dropoff_datetime").alias("time")),
        F.struct(F.lit(False).alias("ends"), F.col("pu_location_id").alias("zone"), F.col("tpep_pickup_datetime").alias("time")),
    )
    rides = messages.where("valid").select("clock", "timestamp", "partition", "offset", F.inline(events))
    rides = rides.where("timestamp <= time + INTERVAL 2 HOURS")
    # Pickups up to ten minutes later can lie in the next quarter.
    quarters = [F.expr(f"hour({time}) div 6") for time in ("time", "time + INTERVAL 10 MINUTES")]
    quarters = F.when(F.col("ends"), F.array_distinct(F.array(*quarters))).otherwise(F.array(quarters[0]))
    rides = rides.select("clock", "partition", "offset", "ends", "zone", _micros("time").alias("at"), F.explode(quarters).alias("quarter"))

    def match(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = [np.frombuffer(x, _RIDE) for x in state.get] if state.exists else [np.empty(0, _RIDE)] * 2
        new = [[], []]
        for frame in () if state.hasTimedOut else frames:
            rows = np.rec.fromarrays([frame[c].to_numpy() for c in _RIDE.names], dtype=_RIDE)
            for side, of in enumerate((frame["ends"].to_numpy(), ~frame["ends"].to_numpy())):
                new[side].append(np.asarray(rows[of]))
        dropoffs, pickups = (np.concatenate([np.empty(0, _RIDE), *x]) for x in new)
        all_pickups = np.concatenate((held[1], pickups))
        found = [_pairs(dropoffs, all_pickups), _pairs(held[0], pickups)]
        a, b = (np.concatenate(x) for x in zip(*found))
        clock = state.getCurrentWatermarkMs() * 1000
        dropoffs = np.concatenate((held[0], dropoffs))
        dropoffs = dropoffs[dropoffs["at"] + LATENESS + GAP >= clock]
        pickups = all_pickups[all_pickups["at"] + LATENESS >= clock]
        if len(dropoffs) or len(pickups):
            state.update((dropoffs.tobytes(), pickups.tobytes()))
            until = min([*(dropoffs["at"] + GAP), *pickups["at"]]) + LATENESS
            state.setTimeoutTimestamp(max(int(until) // 1000, state.getCurrentWatermarkMs()) + 1)
        elif state.exists:
            state.remove()
        yield pd.DataFrame(
            {
                "dropoff_partition": a["partition"],
                "dropoff_offset": a["offset"],
                "pickup_partition": b["partition"],
                "pickup_offset": b["offset"],
                "zone": np.full(len(a), key[0]),
                "dropoff": a["at"],
                "pickup": b["at"],
            }
        )

    grouped = rides.groupBy("zone", "quarter")
    found = grouped.applyInPandasWithState(match, _PAIRS, "dropoffs binary, pickups binary", "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(
        "dropoff_partition", "dropoff_offset", "pickup_partition", "pickup_offset", "zone",
        _time("dropoff").alias("dropoff_at"), _time("pickup").alias("pickup_at"),
    )


def start_turnarounds(topic: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    """Append each pair to the run's output as soon as its later message arrives."""
    return _append(turnarounds(topic), run, available_now)


def stream_turnarounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dropoff with the pickups that follow in its zone within ten minutes, over the whole topic."""
    run = StreamRun.under(work_area(spark, "stream_turnarounds"))
    run_available(start_turnarounds(ride_topic(spark, tables_dir), run))
    schema = "dropoff_partition int, dropoff_offset long, pickup_partition int, pickup_offset long, zone int, dropoff_at timestamp_ntz, pickup_at timestamp_ntz"
    return read_batches(spark, run.output, schema)
