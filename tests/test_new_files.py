"""Loading of compressed files, on small files made up here."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from cablake.plans.new_files import load_arrived, loaded_trips
from cablake.schemas import FHV, GREEN, YELLOW

TRIP = "HV0003,B00001,2021-01-01 00:10:00,2021-01-01 00:20:00,1,2,"


def _put(root: Path, path: str, *lines: str) -> None:
    file = root / f"{path}.gz"
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(gzip.compress("".join(f"{x}\n" for x in lines).encode()))


def _report(frame) -> dict:
    rows = frame.collect()
    assert len({r.file_path for r in rows}) == len(rows)
    return {r.file_path: (r.service, r.loaded_trips, r.rejected_lines) for r in rows}


def test_each_file_is_loaded_once(spark, tmp_path):
    root, lake = tmp_path / "in+coming dir", str(tmp_path / "lake")
    _put(root, "raw/fhv/2021/01/a b+c.csv", FHV.header, TRIP, TRIP, "junk", "", TRIP + "\r")
    _put(root, "raw/green/empty.csv", GREEN.header + "\r")
    expected = {"raw/fhv/2021/01/a b+c.csv": ("fhv", 3, 1), "raw/green/empty.csv": ("green", 0, 0)}
    for _ in range(2):
        assert _report(load_arrived(spark, str(root), lake)) == expected
    _put(root, "raw/fhv/extra/deep/er/b.csv", FHV.header, "x," + TRIP, TRIP)
    expected["raw/fhv/extra/deep/er/b.csv"] = ("fhv", 1, 1)
    for _ in range(2):
        assert _report(load_arrived(spark, str(root), lake)) == expected
    assert loaded_trips(spark, lake, "fhv").count() == 4 and loaded_trips(spark, lake, "yellow").count() == 0
    rejected = spark.read.parquet(f"{lake}/rejected").collect()
    assert {(r.file_path, r.line_no, r.line) for r in rejected} == {("raw/fhv/2021/01/a b+c.csv", 4, "junk"), ("raw/fhv/extra/deep/er/b.csv", 2, "x," + TRIP)}


def test_wrong_header_fails_and_is_tried_again(spark, tmp_path):
    root, lake = tmp_path / "incoming", str(tmp_path / "lake")
    _put(root, "raw/yellow/a.csv", "VendorID,other")
    with pytest.raises(Exception, match="header mismatch"):
        load_arrived(spark, str(root), lake)
    _put(root, "raw/yellow/a.csv", YELLOW.header)
    assert _report(load_arrived(spark, str(root), lake)) == {"raw/yellow/a.csv": ("yellow", 0, 0)}
