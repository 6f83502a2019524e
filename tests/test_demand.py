"""Trips under way at once, and forecasts of pickups."""

from __future__ import annotations

import datetime as dt

from cablake.plans import demand
from tests.oracle import assert_same_rows

T = dt.datetime


def test_peak_by_hand(spark):
    rides = [  # made up for the test
        ("green", T(2021, 1, 1, 8), T(2021, 1, 1, 9)),
        ("green", T(2021, 1, 1, 9), T(2021, 1, 1, 10)),  # starts as the first one ends: no overlap
        ("green", T(2021, 1, 1, 23), T(2021, 1, 2, 1)),  # over midnight: counts on both days
        ("green", T(2021, 1, 2, 5), T(2021, 1, 3)),  # ends at midnight: only the first day
        ("yellow", T(2021, 1, 1, 8), T(2021, 1, 1, 9)),
        ("yellow", T(2021, 1, 1, 8), T(2021, 1, 1, 9)),  # a repeat counts again
        ("yellow", T(2021, 1, 5, 8), T(2021, 1, 5, 8)),  # no duration
        ("yellow", T(2021, 1, 5, 8), T(2021, 1, 6, 8, 0, 1)),  # a second over a day
        ("fhv", T(2021, 1, 5, 8), T(2021, 1, 6, 8)),  # a day exactly
        ("fhv", None, T(2021, 1, 6, 8)),
        ("fhv", T(2021, 1, 6, 8), None),
    ]
    df = spark.createDataFrame(rides, "service_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r.service_type, str(r.day)): (r.peak_trips, r.peak_at) for r in demand.peak_in_progress(df).collect()}
    assert found == {
        ("green", "2021-01-01"): (1, T(2021, 1, 1, 8)),
        ("green", "2021-01-02"): (1, T(2021, 1, 2)),
        ("yellow", "2021-01-01"): (2, T(2021, 1, 1, 8)),
        ("fhv", "2021-01-05"): (1, T(2021, 1, 5, 8)),
        ("fhv", "2021-01-06"): (1, T(2021, 1, 6)),
    }


def test_peak_matches_sql(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(demand.peak_trips_in_progress(spark, tables), tables, demand.PEAK_TRIPS_IN_PROGRESS_SQL)


def test_forecast_beats_repeating_old_hours(spark, small_dir):
    found = demand.zone_demand_forecast(spark, small_dir).toPandas()
    assert len(found) == 265 * 744 and not found.duplicated(["zone", "hour"]).any()
    assert found.forecast.min() >= 0 and found.forecast.notna().all()
    yellow = spark.read.parquet(f"{small_dir}/yellow_trips.parquet").select("PULocationID", "tpep_pickup_datetime").toPandas()
    yellow["hour"] = yellow.tpep_pickup_datetime.dt.floor("h").astype("datetime64[us]")
    counts = yellow.groupby(["PULocationID", "hour"]).size()
    found["hour"] = found.hour.astype("datetime64[us]")

    def trips_at(hours):
        keys = list(zip(found.zone, hours))
        return counts.reindex(keys, fill_value=0).to_numpy()

    assert (trips_at(found.hour) == found.trips).all()
    old = trips_at(found.hour - dt.timedelta(days=35))
    error = ((found.forecast - found.trips) ** 2).mean() ** 0.5
    assert error <= 0.85 * ((old - found.trips) ** 2).mean() ** 0.5
    assert 0.5 <= found.forecast.sum() / found.trips.sum() <= 1.5


def test_forecast_ignores_later_trips(spark):
    pickups = [(1, T(2021, 5, 31, 8)), (1, T(2021, 6, 7, 8)), (2, T(2021, 7, 1, 8)), (None, T(2021, 6, 7, 9)), (3, None)]
    zone_ids = spark.createDataFrame([(1,), (2,), (2,), (None,)], "zone int")
    schema = "zone int, pickup timestamp_ntz"

    def forecasts(rows):
        found = demand.forecast_pickups(spark.createDataFrame(rows, schema), zone_ids, dt.date(2021, 7, 1)).collect()
        assert len(found) == 2 * 744
        return {(r.zone, r.hour): r.forecast for r in found}

    base = forecasts(pickups)
    assert base == forecasts([*pickups, (1, T(2021, 7, 1)), (1, T(2022, 1, 1))])
    assert base[(2, T(2021, 7, 1, 8))] == 0 and base[(1, T(2021, 7, 5, 8))] > 0
