"""Ingestion jobs against plain-Python statements of their rules."""

from __future__ import annotations

import datetime as dt
import io
import os
import re
import zipfile
from collections import Counter

import pandas as pd
import pytest

from epispark.plans import ingest
from epispark.streaming import incremental
from tests import ingest_brute as brute
from tests.oracle import assert_same, duck


def rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(r[c] for c in columns) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, root):
    return f"{root}/{request.param}"


def test_bulletin_ingest_matches_rules(spark, tables_dir, tmp_path):
    files = brute.current(brute.table(tables_dir, "bulletin_files"))
    want_tidy, want_bad = brute.convert(files)
    got = ingest.bulletin_ingest(spark, tables_dir, output_dir=str(tmp_path / "out"))
    assert got.columns == ingest.TIDY_OUTPUT
    assert rows(got) == Counter(want_tidy)
    stored = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(stored, ["path", "error"]) == Counter(want_bad)
    assert rows(ingest.ingest_quarantine(spark, tables_dir)) == Counter(want_bad)
    assert os.path.isdir(tmp_path / "out" / "tidy" / "year=2015")


def test_week_headers(spark, tables_dir):
    files = brute.current(brute.table(tables_dir, "bulletin_files"))
    want = []
    for path, content in zip(files["path"], files["content"]):
        grid = brute.grid_of(content)
        matched, y, w, s, e = brute.header(grid) if grid is not None else (False,) + (None,) * 4
        fs, fe = s, e
        if s and e and s > e:
            if w == 1:
                fs = s.replace(year=s.year - 1)
            else:
                fe = e.replace(year=e.year + 1)
        want.append((path, y, w, s, e, fs, fe))
    assert rows(ingest.week_headers(spark, tables_dir)) == Counter(want)


def test_bulletin_profile(spark, tables_dir):
    files = brute.current(brute.table(tables_dir, "bulletin_files"))
    want = []
    for path, content in zip(files["path"], files["content"]):
        grid = brute.grid_of(content, "cp932")
        if not grid:
            want.append((path, None, None, None))
        else:
            want.append((path, len(grid) - 1, len(grid[0]), grid[0][0]))
    assert rows(ingest.bulletin_profile(spark, tables_dir)) == Counter(want)


def test_archives(spark, tables_dir, tmp_path):
    archives = brute.table(tables_dir, "archive_files")
    assert rows(ingest.archive_expand(spark, tables_dir)) == Counter(
        brute.archive_members(archives))
    got = ingest.archive_ingest(spark, tables_dir, output_dir=str(tmp_path / "arch"))
    assert rows(got) == Counter(brute.archive_tidy(archives))


def test_missing_bulletins(spark, tables_dir):
    paths = brute.table(tables_dir, "bulletin_files")["path"]
    folders = {p.rsplit("/", 1)[0] for p in paths}
    landed = set()
    for p in paths:
        m = re.search(r"/(\d{4})_(\d{2})\.csv$", p)
        if m:
            landed.add((p.rsplit("/", 1)[0], int(m.group(1)), int(m.group(2))))
    want = Counter((f, y, w) for f in folders for y in range(2013, 2026)
                   for w in range(1, dt.date(y, 12, 28).isocalendar()[1] + 1)
                   if (f, y, w) not in landed)
    assert rows(ingest.missing_bulletins(spark, tables_dir)) == want


def test_ingest_log_jobs(spark, tables_dir):
    log = brute.table(tables_dir, "ingest_log")
    rank = {"error": 3, "exists": 2, "success": 1}
    latest = {}
    for r in log.itertuples():
        key = (r.source, r.year, r.week)
        order = (r.logged_at, rank.get(r.status, 0))
        if key not in latest or order > latest[key][0]:
            latest[key] = (order, r.status)
    want = Counter((k[0], v[1]) for k, v in latest.items())
    got = ingest.ingest_status_audit(spark, tables_dir).collect()
    assert {(r.source, r.status): r.n_weeks for r in got} == dict(want)
    errors = log[log["status"] == "error"]
    want_fail = Counter((r.source, r.year, r.week, r.logged_at.to_pydatetime().replace(
        tzinfo=None), None if pd.isna(r.info) else r.info) for r in errors.itertuples())
    assert rows(ingest.ingest_failures(spark, tables_dir)) == want_fail


def test_link_extract(spark, tables_dir):
    pages = brute.table(tables_dir, "index_pages")
    anchor = re.compile(r"""<a\s[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*')""", re.I)
    want = []
    for url, html in zip(pages["url"], pages["html"]):
        links = [m.group(1)[1:-1] for m in anchor.finditer(html)]
        links = [h for h in links if h.endswith(".csv")]
        folder = url.rsplit("/", 1)[0] + "/"
        parent = folder[:-1].rsplit("/", 1)[0] + "/"
        for pos, h in enumerate(links):
            if h.startswith("./"):
                h = folder + h[2:]
            elif h.startswith("../"):
                h = parent + h[3:]
            want.append((url, pos, h))
    assert rows(ingest.link_extract(spark, tables_dir)) == Counter(want)


def _store(pdf: pd.DataFrame, path) -> None:
    """Write a test table with microsecond timestamps, as Spark reads them."""
    pdf.to_parquet(path, coerce_timestamps="us", allow_truncated_timestamps=True)


def _odd_bulletin(lines: list[str], encoding="shift_jis") -> bytes:
    return "\r\n".join(lines).encode(encoding)


def test_cell_and_label_rules(spark, tmp_path):
    # Made-up bulletins for the test: odd cells, labels and headers.
    good = _odd_bulletin([
        "定点報告,,,",
        "2021年01週(12月28日〜01月03日),,,",
        ",インフルエンザ,,　咳 ",
        ",報告,定当, 累積",
        "総数,\"1,234\",０１２,-",
        "　北町 ,1.5, +7 ,",
        "   ,-3,1_000,x",
        "",
        ",,,",
    ])
    bad_date = _odd_bulletin(["t", "2019年09週(02月30日〜03月05日)", ",a", ",報告", "総数,1"])
    bad_header = _odd_bulletin(["t", "2019年09週", ",a", ",報告", "総数,1"])
    bad_bytes = b"\x87\x40" + _odd_bulletin(["t", "2019年09週(02月25日〜03月03日)"])
    t0 = dt.datetime(2021, 1, 5)
    pdf = pd.DataFrame({
        "path": ["/l/a/2021_01.csv", "/l/a/2019_09.csv", "/l/a/2019_10.csv", "/l/a/2019_11.csv",
                 "/l/a/2021_01.csv"],
        "modification_time": [t0, t0, t0, t0, t0 - dt.timedelta(days=1)],
        "length": [1, 1, 1, 1, 1],
        "content": [good, bad_date, bad_header, bad_bytes, bad_header],
    })
    folder = tmp_path / "tables"
    folder.mkdir()
    _store(pdf, folder / "bulletin_files.parquet")
    got = ingest.bulletin_ingest(spark, str(folder), output_dir=str(tmp_path / "out"))
    start, end = dt.date(2021, 12, 28), dt.date(2021, 1, 3)
    base = (2021, 1, start, end)
    expect = [
        ("全国", "インフルエンザ", "報告", 0), ("全国", "不明", "不明", 12), ("全国", "咳", "累積", 0),
        ("北町", "インフルエンザ", "報告", 0), ("北町", "不明", "不明", 7), ("北町", "咳", "累積", 0),
        ("", "インフルエンザ", "報告", -3), ("", "不明", "不明", 1000), ("", "咳", "累積", 0),
        ("不明", "インフルエンザ", "報告", 0), ("不明", "不明", "不明", 0), ("不明", "咳", "累積", 0),
    ]
    assert rows(got) == Counter(base + e + ("/l/a/2021_01.csv",) for e in expect)
    assert rows(ingest.ingest_quarantine(spark, str(folder))) == Counter([
        ("/l/a/2019_09.csv", "date"), ("/l/a/2019_10.csv", "header"),
        ("/l/a/2019_11.csv", "decode")])
    headers = {r.path: r for r in ingest.week_headers(spark, str(folder)).collect()}
    assert headers["/l/a/2021_01.csv"].fixed_start == dt.date(2020, 12, 28)
    assert headers["/l/a/2019_09.csv"].week == 9 and headers["/l/a/2019_09.csv"].start_date is None
    assert headers["/l/a/2019_11.csv"].year is None
    profile = {r.path: r for r in ingest.bulletin_profile(spark, str(folder)).collect()}
    assert profile["/l/a/2019_11.csv"].n_rows == 1  # CP932 reads the vendor byte pair


def test_no_good_file_fails(spark, tmp_path):
    # Made-up bulletins for the test: none has a readable week header.
    pdf = pd.DataFrame({"path": ["/l/x.csv"], "modification_time": [dt.datetime(2020, 1, 1)],
                        "length": [3], "content": [b"a\r\nb\r\n"]})
    folder = tmp_path / "tables"
    folder.mkdir()
    _store(pdf, folder / "bulletin_files.parquet")
    with pytest.raises(ValueError):
        ingest.bulletin_ingest(spark, str(folder), output_dir=str(tmp_path / "out"))


def test_bad_archive_is_reported(spark, tmp_path):
    # Made-up archives for the test: one good, one truncated.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("2020/2020_01.csv", _odd_bulletin(
            ["t", "2020年01週(12月30日〜01月05日)", ",a", ",報告", "総数,5"]))
        z.writestr("2020/readme.txt", b"notes")
        z.writestr("2020/2020_02.CSV", b"ignored")
    blob = buf.getvalue()
    pdf = pd.DataFrame({"path": ["/a/2020.zip", "/a/2021.zip"],
                        "modification_time": [dt.datetime(2021, 1, 1)] * 2,
                        "length": [len(blob), 40], "content": [blob, blob[:40]]})
    folder = tmp_path / "tables"
    folder.mkdir()
    _store(pdf, folder / "archive_files.parquet")
    listing = rows(ingest.archive_expand(spark, str(folder)), ["path", "member", "ok"])
    assert listing == Counter([("/a/2020.zip", "2020/2020_01.csv", True),
                               ("/a/2020.zip", "2020/readme.txt", True),
                               ("/a/2020.zip", "2020/2020_02.CSV", True),
                               ("/a/2021.zip", None, False)])
    got = ingest.archive_ingest(spark, str(folder), output_dir=str(tmp_path / "out"))
    assert rows(got, ["prefecture", "disease", "value", "member"]) == Counter(
        [("全国", "a", 5, "2020/2020_01.csv")])
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert rows(rejected, ["path", "error"]) == Counter([("/a/2021.zip", "archive")])


def test_incremental_ingest_takes_first_landings_once(spark, root, tmp_path):
    tables_dir = f"{root}/sf0.01"
    files = brute.table(tables_dir, "bulletin_files").sort_values("modification_time")
    want, _ = brute.convert(brute.current(files, keep="first"))
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    chunks = [files.iloc[i:i + 200] for i in range(0, len(files), 200)]
    # Land the first half, ingest, then land the rest and restart from the checkpoint.
    for i, chunk in enumerate(chunks[:2]):
        _store(chunk, landing / f"part-{i}.parquet")
    q = incremental.start_ingest(spark, str(landing), out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    for i, chunk in enumerate(chunks[2:], start=2):
        _store(chunk, landing / f"part-{i}.parquet")
    q = incremental.start_ingest(spark, str(landing), out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert rows(incremental.ingested(spark, out)) == Counter(want)
    # Forget the last commit, as after a crash before it: the batch is replayed
    # and rewrites its own output, adding nothing twice.
    commits = sorted(os.listdir(os.path.join(ckpt, "commits")), key=lambda n: (len(n), n))
    last = [n for n in commits if n.isdigit()][-1]
    os.remove(os.path.join(ckpt, "commits", last))
    crc = os.path.join(ckpt, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    q = incremental.start_ingest(spark, str(landing), out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    assert rows(incremental.ingested(spark, out)) == Counter(want)
    # A rerun with nothing new adds nothing.
    q = incremental.start_ingest(spark, str(landing), out, ckpt)
    q.awaitTermination()
    assert rows(incremental.ingested(spark, out)) == Counter(want)
    assert rows(incremental.quarantined(spark, out)) == Counter(
        brute.convert(brute.current(files, keep="first"))[1])


@pytest.mark.parametrize("job,sql", [
    (ingest.missing_bulletins, ingest.MISSING_BULLETINS_SQL),
    (ingest.ingest_status_audit, ingest.INGEST_STATUS_AUDIT_SQL),
    (ingest.ingest_failures, ingest.INGEST_FAILURES_SQL),
    (ingest.link_extract, ingest.LINK_EXTRACT_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_matches_reference_sql(spark, tables_dir, job, sql):
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_sample_bulletin_counts(spark, tmp_path):
    # A made-up bulletin for the test, with a merged disease header, a rate
    # column, dashes, a padded place name and an all-empty trailing row.
    content = _odd_bulletin([
        "定点報告,,,,",
        "2024年01週(01月01日〜01月07日),,,,",
        ",インフルエンザ,,感染性胃腸炎,",
        ",報告,累積,報告,定当",
        "総数,30,30,7,0.35",
        "北海道,10,10,-,-",
        " 東京都 ,20,20,7,1.40",
        ",,,,",
    ])
    pdf = pd.DataFrame({"path": ["/l/b/2024_01.csv"],
                        "modification_time": [dt.datetime(2024, 1, 9)],
                        "length": [len(content)], "content": [content]})
    folder = tmp_path / "tables"
    folder.mkdir()
    _store(pdf, folder / "bulletin_files.parquet")
    got = ingest.bulletin_ingest(spark, str(folder), output_dir=str(tmp_path / "out")).collect()
    assert len(got) == 16
    assert sum(r.value for r in got) == 134
    assert sum(r.value == 0 for r in got) == 8
    assert sum(r.disease == "不明" for r in got) == 8
    assert sum(r.metric == "不明" for r in got) == 4
    assert sum(r.prefecture == "不明" for r in got) == 4
    assert {r.prefecture for r in got} == {"全国", "北海道", "東京都", "不明"}
    assert {(r.start_date, r.end_date) for r in got} == {(dt.date(2024, 1, 1), dt.date(2024, 1, 7))}


def test_revision_changes(spark, tables_dir):
    files = brute.table(tables_dir, "bulletin_files").sort_values("modification_time")
    want = []
    for path, group in files.groupby("path"):
        if group["modification_time"].nunique() < 2:
            continue
        sides = []
        for content in (group["content"].iloc[0], group["content"].iloc[-1]):
            grid = brute.grid_of(content)
            cells = {}
            if brute.reason(grid) is None:
                width = max(len(r) for r in grid)
                for r, row in enumerate(grid[4:]):
                    for c, rec in enumerate(brute.tidy_rows([grid[0], grid[1], grid[2], grid[3], row],
                                                            ())):
                        cells[(r, c + 1)] = rec[4:8]
                assert all(k[1] < width for k in cells)
            sides.append(cells)
        first, latest = sides
        for pos in set(first) | set(latest):
            a, b = first.get(pos), latest.get(pos)
            if a != b:
                want.append((path, *pos, *(a or (None,) * 4), *(b or (None,) * 4)))
    got = ingest.revision_changes(spark, tables_dir)
    assert rows(got) == Counter(want)
