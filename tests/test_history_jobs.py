"""Archive completeness, the merged bulletin history and filled weather against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import Counter

import pytest

from epispark.plans import history, weather
from tests import ingest_brute as brute
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, root):
    return f"{root}/{request.param}"


def zipped(names) -> bytearray:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, content in names:
            archive.writestr(name, content)
    return bytearray(out.getvalue())


def test_archive_completeness(spark, tables_dir):
    stored = brute.table(tables_dir, "archive_files").dropna(subset="path")
    members: dict = {path: None for path in stored.path}
    for path, member, _, ok in brute.archive_members(stored):
        if ok:
            members[path] = (members[path] or set()) | {member.rsplit("/", 1)[-1]}
    want = []
    for folder in {p.rpartition("/")[0] for p in members}:
        for year in range(2013, 2025):
            path = f"{folder}/{year}.zip"
            weeks = range(1, dt.date(year, 12, 28).isocalendar().week + 1)
            missing = tuple(w for w in weeks if f"{year}_{w:02}.csv" not in (members.get(path) or ()))
            status = "missing" if path not in members else "unreadable" if members[path] is None else "incomplete" if missing else "complete"
            want.append((folder, year, status, missing))
    got = history.archive_completeness(spark, tables_dir).collect()
    assert Counter((r.folder, r.year, r.status, tuple(r.missing_weeks)) for r in got) == Counter(want)


def test_archives_with_odd_members(spark, tmp_path):
    # Made-up archives: empty, with names that only resemble a bulletin's, and with one in another folder.
    weeks = [(f"x/y/2015_{w:02}.csv", b"") for w in range(1, 54)]
    rows = [("a/2013.zip", zipped([])), ("a/2014.zip", zipped([("n2014_01.csv", b""), ("2013_02.csv", b""), ("2014_03.CSV", b""), ("2014_04.csv", b"")])),
            ("a/2015.zip", zipped(weeks)), ("a/2016.zip", bytearray(b"PK")), ("a/2017.ZIP", zipped([]))]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(f"{tmp_path}/archive_files.parquet")
    found = {r.year: (r.status, len(r.missing_weeks)) for r in history.archive_completeness(spark, str(tmp_path), last_year=2017).collect()}
    assert found == {2013: ("incomplete", 52), 2014: ("incomplete", 51), 2015: ("complete", 0), 2016: ("unreadable", 52), 2017: ("missing", 52)}


def test_bulletin_history(spark, tables_dir, tmp_path):
    candidates = [(r.path, None, r.modification_time, r.content) for r in brute.table(tables_dir, "bulletin_files").itertuples()]
    rejected = []
    for r in brute.table(tables_dir, "archive_files").itertuples():
        try:
            archive = zipfile.ZipFile(io.BytesIO(r.content))
        except zipfile.BadZipFile:
            rejected.append((r.path, None, "archive"))
            continue
        candidates += [(r.path, name, r.modification_time, archive.read(name)) for name in archive.namelist() if name.endswith(".csv")]
    best: dict = {}
    for path, member, time, content in sorted(candidates, key=lambda c: (-c[2].value, c[1] is not None, c[0], c[1] or "")):
        grid = brute.grid_of(content)
        if brute.reason(grid):
            rejected.append((path, member, brute.reason(grid)))
        else:
            system = re.search("([^/]*)/[^/]*$", path)[1]
            best.setdefault((system, *brute.header(grid)[1:3]), (grid, path, member))
    want = [(system, *row) for (system, _, _), (grid, path, member) in best.items() for row in brute.tidy_rows(grid, (path, member))]
    got = history.bulletin_history(spark, tables_dir, str(tmp_path / "out"))
    assert got.columns == history.HISTORY_COLUMNS and Counter(map(tuple, got.collect())) == Counter(want)
    assert Counter(map(tuple, spark.read.parquet(f"{tmp_path}/out/rejected").collect())) == Counter(rejected)


def test_history_needs_a_good_bulletin(spark, tmp_path):
    row = [("s/a.csv", dt.datetime(2020, 1, 1), bytearray(b"no bulletin"))]
    for name in ("bulletin_files", "archive_files"):
        spark.createDataFrame(row, "path string, modification_time timestamp, content binary").write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(ValueError, match="could be converted"):
        history.bulletin_history(spark, str(tmp_path), str(tmp_path / "out"))


def test_weather_gap_fill(spark, tables_dir):
    assert_same(weather.weather_gap_fill(spark, tables_dir), duck(tables_dir), weather.WEATHER_GAP_FILL_SQL)
