"""Sessions, sequences and encounters against SQL and plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cablake.operators.timeline import sessions
from cablake.plans import behaviour, encounters
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_user_sessions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(behaviour.user_sessions(spark, folder), folder, behaviour.USER_SESSIONS_SQL)


def test_sessions_at_exactly_the_idle_time_and_over_midnight(spark):
    day = dt.datetime(2024, 3, 1, 23, 0)
    minutes = [0, 30, 60, 90, 90, 121, 500, 529, 531]
    rows = [(7, day + dt.timedelta(minutes=m), k // 2) for k, m in enumerate(minutes)] + [(8, day, 1), (None, day, 1), (8, None, 1)]
    frame = spark.createDataFrame(rows, "u long, t timestamp_ntz, e long")
    found = {(r.u, r.session_start): (r.session_end, r.events) for r in sessions(frame, "u", "t", "e").collect()}

    def at(m):
        return day + dt.timedelta(minutes=m)

    assert found == {(7, at(0)): (at(90), 3), (7, at(121)): (at(121), 1), (7, at(500)): (at(531), 2), (8, day): (day, 1)}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_last_yellow_before_green(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(encounters.last_yellow_before_green(spark, folder), folder, encounters.LAST_YELLOW_BEFORE_GREEN_SQL)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_cabs_busy_at_for_hire_starts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(encounters.cabs_busy_at_for_hire_starts(spark, folder), folder, encounters.CABS_BUSY_AT_FOR_HIRE_STARTS_SQL)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_frequent_sequences_match_counting_all(spark, request, tables):
    folder = request.getfixturevalue(tables)
    days = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/events.parquet").collect():
        if None not in (r.user_id, r.ts, r.event_type):
            days[r.user_id, r.ts.date()].add((r.ts, -1 if r.event_id is None else r.event_id, r.event_type))
    counts = Counter()
    for events in days.values():
        types = [e[-1] for e in sorted(events)]
        counts.update({s for n in range(1, len(types) + 1) for s in combinations(types, n)})
    expected = {s: n for s, n in counts.items() if 100 * n >= len(days)}
    found = behaviour.frequent_event_sequences(spark, folder).collect()
    assert {tuple(r.sequence): r.user_days for r in found} == expected and len(found) == len(expected)
