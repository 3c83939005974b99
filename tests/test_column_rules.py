"""Worked cases for the column expressions and per-series window operators."""

from __future__ import annotations

import datetime as dt
import math

from epispark.functions.calendar import (
    calendar_features, correlation_class, epidemic_season, season_week, week_header,
)
from epispark.functions.labels import normalize_prefecture, normalize_value


def test_label_and_value_cells(spark):
    cells = [None, "総数", "　東京都　", " "]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r.p for r in df.select(normalize_prefecture("c").alias("p")).collect()] == \
        ["不明", "全国", "東京都", ""]
    values = [None, "-", "－", "1.5", "1,234", "-3", "+5", "１２"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    assert [r.v for r in df.select(normalize_value("c").alias("v")).collect()] == \
        [0, 0, 0, 0, 0, -3, 5, 12]


def test_week_header_new_year(spark):
    df = spark.createDataFrame([("2013年01週(12月31日〜01月06日)",), ("2015年53週(12月28日～01月03日)",)],
                               "h string")
    rows = df.select(week_header("h").alias("w")).select("w.*").collect()
    assert (rows[0].start_date, rows[0].fixed_start) == (dt.date(2013, 12, 31), dt.date(2012, 12, 31))
    assert (rows[1].end_date, rows[1].fixed_end) == (dt.date(2015, 1, 3), dt.date(2016, 1, 3))


def test_calendar_season_and_class(spark):
    cal = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date").select(
        *calendar_features("d")).collect()[0]
    assert (cal.year, cal.month, cal.week, cal.dayofweek) == (2021, 1, 53, 6)
    weeks = spark.createDataFrame([(2020, w) for w in (20, 21, 39, 40)], "y int, w int")
    assert [r.s for r in weeks.select(epidemic_season("y", "w").alias("s")).collect()] == \
        ["2019/2020", None, None, "2020/2021"]
    axis = spark.createDataFrame([(w,) for w in (40, 52, 53, 1, 20)], "w int")
    assert [r.sw for r in axis.select(season_week("w").alias("sw")).collect()] == [1, 13, 14, 15, 34]
    rs = spark.createDataFrame([(r,) for r in (-0.101, -0.1, 0.1, 0.101)], "r double")
    assert [r.c for r in rs.select(correlation_class("r").alias("c")).collect()] == \
        ["negative", "weak", "weak", "positive"]
