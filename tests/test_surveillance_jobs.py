"""Alerts, reconciliation, backtest and the ingest options."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from epispark.plans import covariates, forecast, ingest, surveillance, trends
from tests import ingest_brute as brute
from tests.oracle import assert_same, duck

CASES = [
    (trends.mean_season_week, trends.MEAN_SEASON_WEEK_SQL),
    (surveillance.outbreak_alerts, surveillance.OUTBREAK_ALERTS_SQL),
    (surveillance.count_reconciliation, surveillance.COUNT_RECONCILIATION_SQL),
    (forecast.forecast_backtest, forecast.FORECAST_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium, job, sql):
    assert_same(job(spark, medium), duck(medium), sql)


def _bulletin_table(spark, folder, week_line, diseases):
    """One made-up bulletin with the given week line and disease headers."""
    n = len(diseases)
    lines = ["title", week_line, "," + ",".join(diseases), "," + ",".join(["報告"] * n), "東京都," + ",".join(map(str, range(n)))]
    row = ("a/2013_01.csv", dt.datetime(2013, 1, 9), 1, bytearray("\r\n".join(lines).encode("shift_jis")))
    (spark.createDataFrame([row], "path string, modification_time timestamp, length long, content binary")
     .write.parquet(f"{folder}/bulletin_files.parquet"))


def test_blank_headers_are_carried_and_dates_repaired(spark, tmp_path):
    _bulletin_table(spark, tmp_path, '"2013年01週(12月31日〜01月06日)"', ["", "はしか", "", " ", "", "不明", ""])
    filled = ingest.ingest_filled_headers(spark, str(tmp_path)).collect()
    assert [r.disease for r in sorted(filled, key=lambda r: r.value)] == ["不明", "はしか", "はしか", "", "", "不明", "不明"]
    assert {r.start_date for r in filled} == {dt.date(2013, 12, 31)}
    fixed = ingest.bulletin_ingest(spark, str(tmp_path), fix_rollover=True).collect()
    assert {(r.start_date, r.end_date) for r in fixed} == {(dt.date(2012, 12, 31), dt.date(2013, 1, 6))}


def test_filled_headers_change_only_diseases(spark, medium):
    want, _ = brute.convert(brute.current(brute.table(medium, "bulletin_files")))
    got = ingest.ingest_filled_headers(spark, medium).drop("disease").collect()
    assert Counter(map(tuple, got)) == Counter(r[:5] + r[6:] for r in want)


def test_panel_from_bulletins_has_one_row_per_key(spark, medium):
    panel = covariates.bulletin_panel(spark, medium).toPandas()
    assert len(panel) and not panel.duplicated(["disease", "prefecture", "date"]).any()
    assert panel[panel.date == dt.date(2012, 12, 31)].temperature.notna().any()
