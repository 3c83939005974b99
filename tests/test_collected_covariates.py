"""Search histories and CSV folders of covariates."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from epispark.plans import collected
from epispark.sources.csv_files import read_headed_csv, write_named_csv
from tests.oracle import assert_same, duck




def test_search_history_equals_its_sql_and_stores_ordered_files(spark, medium, tmp_path):
    assert_same(collected.search_history(spark, medium, str(tmp_path)), duck(medium), collected.SEARCH_HISTORY_SQL)
    files = sorted((tmp_path / "history").glob("search_trends_*.csv"))
    assert len(files) > 1 and not list((tmp_path / "history").glob("_staged*"))
    for file in files:
        lines = file.read_text().splitlines()
        assert lines[0].startswith("prefecture_code,date,pos,") and [x.split(",")[2] for x in lines[1:]] == [str(i + 1) for i in range(len(lines) - 1)]
    missing = spark.read.parquet(f"{tmp_path}/without_data")
    assert {r.reason for r in missing.select("reason").distinct().collect()} <= {"unreadable", "empty"}


def stored_response(*points):
    """A made-up search response."""
    data = [{"time": str(int(dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc).timestamp())), "value": value} for day, value in points]
    return ")]}',\n" + json.dumps({"default": {"timelineData": data}})


def test_newest_response_wins_and_a_repeated_fetch_changes_nothing(spark, tmp_path):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    rows = [(1, "01", "風邪", "multiline", at(1), stored_response((5, [10]), (12, [20]))),
            (2, "01", "風邪", "multiline", at(2), stored_response((12, [77]), (12, [78]), (19, []))),
            (3, "01", "熱", "multiline", at(0), stored_response((19, [5]))),
            (4, "", "咳", "multiline", at(0), stored_response((5, [1]))),
            (5, "01", "頭痛", "multiline", at(0), stored_response((26, [5]))),
            (6, "01", "熱", "multiline", at(0), ")]}'\n{\"default\": {\"timelineData\": []}}"), (7, "01", "熱", "multiline", at(0), ")]}'\n{\"def")]
    places = spark.createDataFrame([("01", "北")], "prefecture_code string, prefecture string")
    found = []
    for name, extra in (("once", []), ("again", [(8, *rows[1][1:])])):
        places.write.parquet(f"{tmp_path}/{name}/places.parquet")
        spark.createDataFrame(rows + extra, "payload_id long, prefecture_code string, keyword string, endpoint string, fetched_at timestamp, body string"
                              ).write.parquet(f"{tmp_path}/{name}/search_payloads.parquet")
        found.append(sorted(map(tuple, collected.search_history(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}/out").collect())))
    day = lambda d: dt.date(2020, 1, d)
    assert found[0] == found[1] == [("", day(5), 1, "JP", None, None, None, 1), ("01", day(5), 1, "北", None, 10, None, None),
                                    ("01", day(12), 2, "北", None, 78, None, None), ("01", day(19), 3, "北", None, None, 5, None)]
    report = spark.read.parquet(f"{tmp_path}/once/out/without_data").select("payload_id", "reason").collect()
    assert sorted(map(tuple, report)) == [(6, "empty"), (7, "unreadable")]


def test_columns_go_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "weather_01.csv").write_text("date,temperature,humidity,precipitation,prefecture_code,prefecture\n2020-01-06,1.5,,3,01,北\n")
    (tmp_path / "weather_02.csv").write_text("﻿prefecture_code,precipitation,date,note,temperature\n02,4.0,2020-01-06,\"a, b\",2.5\n02,4.0,2020-01-13,,\n")
    (tmp_path / "search_trends_.csv").write_text("cough,date,influenza,prefecture_code\n7,2020-01-05,9,\"\"\n8,2020-01-05,,\"\"\n")
    (tmp_path / "other_03.csv").write_text("date\n2020-01-06\n")
    places = spark.createDataFrame([("01", "北"), ("02", "南")], "prefecture_code string, prefecture string")
    day = dt.date(2020, 1, 6)
    assert sorted(map(tuple, collected.csv_panel(spark, str(tmp_path), places).collect())) == [
        ("", day, "JP", None, None, None, 9.0, None, None, 7.5), ("01", day, "北", 1.5, None, 3.0, None, None, None, None),
        ("02", day, "南", 2.5, None, 4.0, None, None, None, None), ("02", dt.date(2020, 1, 13), "南", None, None, 4.0, None, None, None, None)]


def test_named_files_never_replace_others(spark, tmp_path):
    rows = spark.createDataFrame([("a b", 2), ("a b", 1), ("é%", 3)], "k string, v int")
    write_named_csv(rows, rows["k"], str(tmp_path), ["v"])
    assert (tmp_path / "a b").read_text() == "k,v\na b,1\na b,2\n" and (tmp_path / "é%").exists()
    with pytest.raises(FileExistsError):
        write_named_csv(rows, rows["k"], str(tmp_path), ["v"])
    assert read_headed_csv(spark, str(tmp_path), "none_*.csv", {"x": "int"}).collect() == []
