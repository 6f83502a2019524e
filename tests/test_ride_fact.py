"""The ride fact against the same rules in plain Python, however the topic is cut into batches."""

import pandas as pd
import pytest

from cablake import cli
from cablake.streaming import ride_fact
from cablake.streaming.codec import RIDE_COLUMNS
from cablake.streaming.rides import StreamRun
from tests.test_streaming import py_decode


def expected_fact(folder):
    messages = pd.read_parquet(f"{folder}/ride_messages.parquet").sort_values(["timestamp", "partition", "offset"])
    lookup = pd.read_parquet(f"{folder}/taxi_zones.parquet")
    zones = {z.LocationID: (z.Borough, z.Zone) for z in lookup.itertuples() if z.Borough not in (None, "Unknown")}
    last, out = {}, {}
    for m in messages.itertuples(index=False):
        copy, ride = (m.key, bytes(m.value)), py_decode(bytes(m.value))
        resent = copy in last and m.timestamp - last[copy] <= pd.Timedelta(hours=1)
        last[copy] = m.timestamp
        if ride and not resent and ride["pu_location_id"] in zones and ride["do_location_id"] in zones:
            ends = (*zones[ride["pu_location_id"]], *zones[ride["do_location_id"]])
            out[m.partition, m.offset] = (*(ride[c] for c in RIDE_COLUMNS), *ends, ride["tpep_pickup_datetime"].date())
    return out


def rows(fact):
    found = [tuple(r) for r in fact.collect()]
    by_place = {r[:2]: r[2:] for r in found}
    assert len(by_place) == len(found)
    return by_place


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_whole_topic(spark, request, tables):
    folder = request.getfixturevalue(tables)
    fact = ride_fact.ride_stream_to_fact(spark, folder)
    assert fact.columns == ["partition", "offset", *RIDE_COLUMNS, *ride_fact.ZONE_COLUMNS, "pickup_date"]
    assert rows(fact) == expected_fact(folder)


def test_later_messages_first_and_restarts(spark, small_dir, tmp_path):
    """Copies that arrive before the message they repeat are taken back."""
    source = spark.read.parquet(f"{small_dir}/ride_messages.parquet")
    middle = source.selectExpr("percentile_approx(unix_micros(cast(timestamp AS timestamp)), 0.5)").first()[0]
    late = f"unix_micros(cast(timestamp AS timestamp)) >= {middle}"
    command = ["ride-fact", "--topic-folder", str(tmp_path / "topic"), "--tables", small_dir, "--work", str(tmp_path / "run")]
    # Messages with an odd offset of the later half, the earlier half, then the rest.
    for part in (f"{late} AND offset % 2 = 1", f"NOT ({late})", f"{late} AND offset % 2 = 0"):
        source.where(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        assert cli.main(command) == 0
    assert cli.main(command) == 0
    run = StreamRun.under(str(tmp_path / "run"))
    assert rows(ride_fact.ride_fact(spark, run)) == expected_fact(small_dir)
    bad = {(r.partition, r.offset): bytes(r.value) for r in spark.read.parquet(run.output + "/quarantine").collect()}
    assert bad and bad == {(m.partition, m.offset): bytes(m.value) for m in source.collect() if py_decode(bytes(m.value)) is None}
