"""Command-line jobs, driven in-process on small made-up input files."""

from __future__ import annotations

import bz2
import json
from pathlib import Path

import pytest
from meteorank.plans import station_jobs


def _write_yearly(folder: Path) -> None:
    # Made-up yearly files; one line holds two records, one value is not an integer.
    folder.mkdir()
    (folder / "1880.csv").write_text("S1,18800101,TMAX,10\nS1,18800101,TMIN,-3 S1,18800102,TMIN,-4\n\n")
    (folder / "1881.csv").write_text("S1,18810101,TMAX,20,,,X,\nS1,18810101,TMIN,5\nS2,18810101,TMAX,7.5\n")


def test_station_jobs_from_the_command_line(spark, tmp_path):
    _write_yearly(tmp_path / "in")
    station_jobs.main(["min-max", str(tmp_path / "in"), str(tmp_path / "report")])
    lines = {line for path in (tmp_path / "report").glob("part-*")
             for line in path.read_text().splitlines() if line}
    assert lines == {"S1, 0.0, 15.0"}
    station_jobs.main(["series", str(tmp_path / "in" / "1880.csv"), str(tmp_path / "in" / "1881.csv"),
                       str(tmp_path / "series")])
    lines = {line for path in (tmp_path / "series").glob("part-*")
             for line in path.read_text().splitlines() if line}
    assert lines == {"S1, [(1880, -3.0, 10.0), (1881, 5.0, 20.0)]"}
    station_jobs.main(["tmax-means", str(tmp_path / "in"), str(tmp_path / "tmax")])
    means = {r.station_id: r.mean_tmax for r in spark.read.parquet(str(tmp_path / "tmax")).collect()}
    assert means == {"S1": 15.0, "S2": 7.5}
