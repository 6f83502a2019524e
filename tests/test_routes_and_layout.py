"""Routes, month overlaps, trip history and the zone-time layout against plain Python and SQL."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cablake.operators.graph import shortest_routes
from cablake.plans import base_overlap, history, layout, routes
from cablake.schemas import YELLOW
from cablake.sources.tables import trips
from tests.oracle import assert_same_rows


def _all_pairs(legs: dict[tuple[int, int], float]) -> dict[tuple[int, int], float]:
    nodes = sorted({n for pair in legs for n in pair})
    cost = np.full((len(nodes),) * 2, np.inf)
    for (a, b), c in legs.items():
        cost[nodes.index(a), nodes.index(b)] = c
    for k in range(len(nodes)):
        cost = np.minimum(cost, cost[:, k : k + 1] + cost[k])
    return {(a, b): cost[i, j] for i, a in enumerate(nodes) for j, b in enumerate(nodes) if i != j and cost[i, j] < np.inf}


def _check_routes(rows, legs):
    expected = _all_pairs(legs)
    assert {tuple(r[:2]) for r in rows} == set(expected) and len(rows) == len(expected)
    for a, b, cost, route in rows:
        assert cost == pytest.approx(expected[a, b], rel=1e-9) and (route[0], route[-1]) == (a, b)
        assert sum(legs[leg] for leg in zip(route, route[1:])) == pytest.approx(cost, rel=1e-9)


@pytest.mark.parametrize("limit", [200_000, 0])
def test_routes_over_a_long_chain_and_an_island(spark, limit):
    legs = {(k, k + 1): 1.0 + k / 7 for k in range(11)} | {(0, 5): 3.0, (11, 0): 2.0, (50, 51): 1.0}
    frame = spark.createDataFrame([(*pair, cost) for pair, cost in legs.items()], "src int, dst int, cost double")
    _check_routes([tuple(r) for r in shortest_routes(frame, limit).collect()], legs)


def test_fastest_zone_routes(spark, tiny_dir):
    times, listed = defaultdict(list), {r.LocationID for r in spark.read.parquet(f"{tiny_dir}/taxi_zones.parquet").where("Borough <> 'Unknown'").collect()}
    for name, prefix in (("green", "lpep_"), ("yellow", "tpep_"), ("fhv", "")):
        for r in spark.read.parquet(f"{tiny_dir}/{name}_trips.parquet").collect():
            seconds = (r[f"{prefix}dropoff_datetime"] - r[f"{prefix}pickup_datetime"]).total_seconds()
            if 0 < seconds <= 86400 and {r.PULocationID, r.DOLocationID} <= listed and r.PULocationID != r.DOLocationID:
                times[r.PULocationID, r.DOLocationID].append(seconds / 60)
    found = routes.fastest_zone_routes(spark, tiny_dir)
    assert found.columns == ["from_zone", "to_zone", "minutes", "route"]
    _check_routes([tuple(r) for r in found.collect()], {pair: float(np.mean(m)) for pair, m in times.items()})


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_bases_in_both_months(spark, request, tables):
    folder = request.getfixturevalue(tables)
    months = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/fhv_trips.parquet").where("pickup_datetime IS NOT NULL").collect():
        months[r.pickup_datetime.strftime("%Y-%m")].add((r.dispatching_base_num or "").strip().upper())
    months = {month: bases - {""} for month, bases in months.items()}
    found = {(r[0].strftime("%Y-%m"), r[1].strftime("%Y-%m")): r[2] for r in base_overlap.bases_active_in_both_months(spark, folder).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a < b}
    assert all(abs(n - len(months[a] & months[b])) <= 0.05 * len(months[a] | months[b]) for (a, b), n in found.items())


def test_overlap_of_many_bases(spark):
    rows = spark.range(200_000).selectExpr(
        "concat(' b', id % 100000, if(id % 3 = 0, ' ', '')) AS dispatching_base_num",
        "if(id < 100000, TIMESTAMP_NTZ '2020-01-05 00:00:00', TIMESTAMP_NTZ '2020-02-05 00:00:00') AS pickup_datetime", "id")
    rows = rows.where("id < 100000 OR id % 4 = 0")
    found = base_overlap.bases_in_both(base_overlap.monthly_summaries(rows)).collect()
    assert len(found) == 1 and abs(found[0].bases_in_both - 25_000) < 5_000


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_trip_history(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(history.yellow_trip_history(spark, folder), folder, history.YELLOW_TRIP_HISTORY_SQL)


def test_merging_again_changes_nothing_and_records_can_return(spark, tiny_dir, tmp_path):
    path, first = str(tmp_path / "history"), trips(spark, tiny_dir, YELLOW)
    delivery = first.where("tpep_pickup_datetime >= '2020-03-01' AND tpep_pickup_datetime < '2020-04-01' AND VendorID = 1")

    def state():
        return sorted((str(r[:-1]) for r in history.read_history(spark, path, YELLOW).collect()))

    history.start_history(first, path, YELLOW)
    before = state()
    history.merge_delivery(spark, delivery, 2, path, str(tmp_path / "a"), YELLOW)
    after = state()
    assert len(after) == len(before) and after != before
    history.merge_delivery(spark, delivery, 2, path, str(tmp_path / "b"), YELLOW)
    assert state() == after
    history.merge_delivery(spark, first, 3, path, str(tmp_path / "c"), YELLOW)
    saved = history.read_history(spark, path, YELLOW)
    assert saved.where("valid_to IS NULL").count() == len(before)
    assert saved.where("valid_from = 3").count() == saved.where("valid_to = 1").count() > 0


def test_zone_bands():
    assert layout.zone_bands([(k, 10) for k in range(64)], 64) == [(8 * k + 7, 8) for k in range(8)]
    for counts in ([(1, 1)], [(1, 1000), (2, 1), (3, 1)], [(k, 1 + 900 * (k == 40)) for k in range(90)]):
        bands = layout.zone_bands(counts, 64)
        assert sum(n for _, n in bands) == 64 and min(n for _, n in bands) > 0 and bands[-1][0] == counts[-1][0]


def test_zone_time_table(spark, small_dir):
    found = layout.zone_time_clustered_table(spark, small_dir).toPandas()
    table = trips(spark, small_dir, YELLOW)
    zones = {str(r[0]): r[1] for r in table.groupBy("PULocationID").count().collect()}
    months = {r[0]: r[1] for r in table.groupBy(F.date_format("tpep_pickup_datetime", "yyyy-MM")).count().collect()}
    for name, counts in (("zone", zones), ("month", months)):
        part = found[found.filtered_by == name]
        assert dict(zip(part.filter_value, part.trips)) == counts
        assert set(part.files_read + part.files_skipped) == {64} and part.files_read.mean() <= 22
    name = "zone_time_check"
    layout.write_zone_time_table(table, name, "PULocationID", YELLOW.pickup)
    try:
        saved = spark.table(name).drop("slice")
        assert saved.exceptAll(table).isEmpty() and saved.count() == table.count()
    finally:
        spark.sql(f"DROP TABLE {name}")
