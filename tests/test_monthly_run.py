"""Raw files to the revenue report, and the list of lines that cannot be loaded."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cablake.plans import ingest, monthly_run
from cablake.schemas import GREEN, SERVICES
from cablake.sources.raw_lines import HeaderMismatch
from tests.oracle import assert_same_rows


def test_revenue_from_raw_files(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        assert_same_rows(monthly_run.raw_files_to_revenue(spark, tables), tables, monthly_run.RAW_FILES_TO_REVENUE_SQL)


def test_run_with_one_service_only(spark, tmp_path):
    path = "raw/green/2021/01/a.csv"
    lines = spark.createDataFrame([(path, 1, GREEN.header), (path, 2, "junk")], "file_path string, line_no long, line string")
    assert monthly_run.revenue_from_files(spark, lines, str(tmp_path / "a")).count() == 0
    assert [r.line for r in spark.read.parquet(str(tmp_path / "a" / "rejects")).collect()] == ["junk"]
    with pytest.raises(HeaderMismatch):
        monthly_run.revenue_from_files(spark, lines.where("line_no = 2"), str(tmp_path / "b"))


def test_files_outside_month_folders_count(spark, tmp_path):
    trip = "2,2021-01-05 10:00:00,2021-01-05 10:10:00,N,1,7,8,1,2.5,2.5" + "," * 10
    lines = [(path, k + 1, text) for path in ("raw/green/2021/01/a.csv", "raw/green/extra.csv", "raw/green/x/y/z/b.csv") for k, text in enumerate([GREEN.header, trip])]
    frame = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    for _ in range(2):
        assert [r.revenue_monthly_fare for r in monthly_run.revenue_from_files(spark, frame, str(tmp_path)).collect()] == [7.5]


def problem_of(service, line_no: int, text: str) -> str | None:
    """What is wrong with a line, in plain Python."""
    if line_no == 1:
        return None if text == service.header else "header"
    fields = text.split(",")
    if text == "":
        return None
    if len(fields) != len(service.columns):
        return "field count"
    for field, (name, dtype) in zip(fields, service.columns):
        kind = dtype.simpleString()
        try:
            if field == "" or kind == "string":
                continue
            if kind == "int" and not re.fullmatch(r"-?\d+(\.0+)?", field):
                return name
            if kind == "timestamp_ntz":
                dt.datetime.strptime(field, "%Y-%m-%d %H:%M:%S")
            float(field) if kind == "double" else None
        except ValueError:
            return name
    return None


def test_rejected_lines(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        expected = []
        for r in spark.read.parquet(f"{tables}/trip_file_lines.parquet").collect():
            text = (r.line or "").removesuffix("\r")
            problem = problem_of(SERVICES[r.file_path.split("/")[1]], r.line_no, text)
            if problem:
                expected.append((r.file_path, r.line_no, text, problem))
        found = [tuple(r) for r in ingest.rejected_file_lines(spark, tables).collect()]
        assert sorted(found) == sorted(expected) and expected


def test_rejected_lines_by_hand(spark):
    path = "raw/fhv/2021/01/a.csv"
    rows = [  # made up for the test
        (path, 1, "wrong"),
        (path, 2, "HV0003,B00001,2021-01-01 08:00:00,2021-01-01 09:00:00,1.0,2,"),
        (path, 3, "HV0003,B00001,2021-02-30 08:00:00,never,x,2,\r"),
        (path, 4, "HV0003,B00001,2021-01-01 08:00:00,2021-01-01 09:00:00,1.5,2,"),
        (path, 5, ",,,"),
        (path, 5, ",,,"),
        (path, 6, "\r"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    found = sorted((r.line_no, r.problem) for r in ingest.bad_lines(lines, SERVICES["fhv"]).collect())
    assert found == [(1, "header"), (3, "pickup_datetime"), (4, "PULocationID"), (5, "field count"), (5, "field count")]
