"""Plain-Python statements of the ingestion rules, used to check the Spark jobs.

Each function reads the stored tables with pandas and applies the rules row by
row, the slow obvious way.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import unicodedata
import zipfile

import pandas as pd

HEADER = re.compile(r"(\d{4})年(\d{1,2})週\((\d{1,2})月(\d{1,2})日[〜～](\d{1,2})月(\d{1,2})日\)")


def table(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def current(files: pd.DataFrame, keep: str = "latest") -> pd.DataFrame:
    files = files.sort_values(["path", "modification_time"])
    return files.drop_duplicates("path", keep="last" if keep == "latest" else "first")


def grid_of(content: bytes, encoding: str = "shift_jis"):
    try:
        text = bytes(content).decode(encoding)
    except UnicodeDecodeError:
        return None
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


def _date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def header(grid):
    """(matched, year, week, start, end) of a grid's week header."""
    try:
        text = grid[1][0]
    except (IndexError, TypeError):
        return False, None, None, None, None
    m = HEADER.search(text)
    if not m:
        return False, None, None, None, None
    y, w, m1, d1, m2, d2 = (int(g) for g in m.groups())
    return True, y, w, _date(y, m1, d1), _date(y, m2, d2)


def reason(grid):
    if grid is None:
        return "decode"
    matched, _, _, start, end = header(grid)
    if not matched:
        return "header"
    if start is None or end is None:
        return "date"
    return None


def _strip(s: str) -> str:
    i, j = 0, len(s)
    while i < j and (s[i].isspace() or unicodedata.category(s[i]) == "Zs"):
        i += 1
    while j > i and (s[j - 1].isspace() or unicodedata.category(s[j - 1]) == "Zs"):
        j -= 1
    return s[i:j]


def prefecture(cell):
    if cell is None or cell == "":
        return "不明"
    s = _strip(cell)
    return "全国" if s == "総数" else s


def disease(cell):
    return "不明" if cell is None or cell == "" else _strip(cell)


def metric(cell):
    s = _strip(cell) if cell is not None else None
    return s if s in ("報告", "累積") else "不明"


def value(cell) -> int:
    if cell is None:
        return 0
    s = _strip(cell)
    s = s.translate(str.maketrans("０１２３４５６７８９", "0123456789"))
    if not re.fullmatch(r"[+-]?[0-9]+(_[0-9]+)*", s):
        return 0
    return int(s.replace("_", ""))


def tidy_rows(grid, extra: tuple):
    _, y, w, start, end = header(grid)
    width = max(len(r) for r in grid)

    def cell(row, i):
        return row[i] if i < len(row) else None

    out = []
    for row in grid[4:]:
        place = prefecture(cell(row, 0))
        for i in range(1, width):
            out.append((y, w, start, end, place, disease(cell(grid[2], i)),
                        metric(cell(grid[3], i)), value(cell(row, i))) + extra)
    return out


def convert(files: pd.DataFrame):
    """(tidy rows + path, rejected (path, error)) of the given file versions."""
    tidy, bad = [], []
    for path, content in zip(files["path"], files["content"]):
        grid = grid_of(content)
        why = reason(grid)
        if why:
            bad.append((path, why))
        else:
            tidy.extend(tidy_rows(grid, (path,)))
    return tidy, bad


def archive_members(archives: pd.DataFrame):
    rows = []
    for path, content in zip(archives["path"], archives["content"]):
        try:
            z = zipfile.ZipFile(io.BytesIO(bytes(content)))
            infos = [i for i in z.infolist() if not i.is_dir()]
        except (zipfile.BadZipFile, OSError, EOFError, ValueError):
            rows.append((path, None, None, False))
            continue
        rows.extend((path, i.filename, i.file_size, True) for i in infos)
    return rows


def archive_tidy(archives: pd.DataFrame):
    tidy = []
    for path, content in zip(archives["path"], archives["content"]):
        try:
            z = zipfile.ZipFile(io.BytesIO(bytes(content)))
            names = [i.filename for i in z.infolist()
                     if not i.is_dir() and i.filename.endswith(".csv")]
        except (zipfile.BadZipFile, OSError, EOFError, ValueError):
            continue
        for name in names:
            try:
                blob = z.read(name)
            except (zipfile.BadZipFile, OSError, EOFError, ValueError):
                continue
            grid = grid_of(blob)
            if reason(grid) is None:
                tidy.extend(tidy_rows(grid, (path, name)))
    return tidy
