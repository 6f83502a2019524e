"""The trip fact after months are released again."""

from __future__ import annotations

import datetime as dt
import os

from cablake.plans import fact_update
from cablake.plans.fact_update import CABS, update_fact, write_fact
from cablake.schemas import YELLOW
from cablake.sources.tables import trips, zones
from tests.oracle import assert_same_rows


def test_update_matches_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(fact_update.fact_trips_incremental(spark, tables), tables, fact_update.FACT_TRIPS_INCREMENTAL_SQL)


def files_by_month(path: str) -> dict[str, set[str]]:
    return {d: set(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("pickup_month=")}


def test_only_changed_months_are_written(spark, tiny_dir, tmp_path):
    path = str(tmp_path / "fact")
    landed = {s.name: trips(spark, tiny_dir, s) for s in CABS}
    zone_df = zones(spark, tiny_dir)
    write_fact(spark, landed, zone_df, path)
    before = files_by_month(path)

    def month(m):
        return landed["yellow"].where(fact_update.in_months(YELLOW.pickup, [dt.date(2020, m, 1)]))

    shuffled = month(1).unionByName(month(1)).orderBy("total_amount")  # the same trips, repeated
    withdrawn = month(2).limit(1).selectExpr(*[f"0 AS {c}" if c == "PULocationID" else c for c in YELLOW.names])
    reissue = {"green": landed["green"].limit(0), "yellow": shuffled.unionByName(withdrawn)}
    landed["green"] = landed["green"].where(~fact_update.in_months("lpep_pickup_datetime", [dt.date(2020, 2, 1)]))
    update = update_fact(spark, landed, reissue, zone_df, path)
    assert update.rebuilt == {dt.date(2020, 2, 1)}
    assert update.fact.where("pickup_month = '2020-02-01'").count() == 0
    after = files_by_month(path)
    changed = {m for m in before if before[m] != after[m]}
    assert changed == {"pickup_month=2020-02-01"}
    again = update_fact(spark, update.cab_trips, reissue, zone_df, path)
    assert again.rebuilt == set() and files_by_month(path) == after
