"""What storing jobs leave behind, on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from epispark.plans import forecast, ingest, trends
from epispark.streaming import incremental


def bulletin(count: int, header: str = "2020年02週(01月06日〜01月12日)") -> bytearray:
    # A made-up bulletin with one disease and one row.
    return bytearray("\r\n".join(["t", header, ",a", ",報告", f"総数,{count}"]).encode("shift_jis"))


def land(spark, folder, rows) -> None:
    files = [(path, dt.datetime(2020, 1, day), len(content), content) for path, day, content in rows]
    spark.createDataFrame(files, incremental.FILES_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


def test_true_first_landing_replaces_a_revision_that_came_before_it(spark, tmp_path):
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def take(rows):
        land(spark, landing, rows)
        incremental.start_ingest(spark, str(landing), out, checkpoint).awaitTermination()
        return sorted((r.path, r.value) for r in incremental.ingested(spark, out).collect())

    assert take([("/l/bad.csv", 5, bulletin(1, "no week"))]) == []
    assert take([("/l/a.csv", 9, bulletin(90)), ("/l/b.csv", 9, bulletin(7))]) == [("/l/a.csv", 90), ("/l/b.csv", 7)]
    assert take([("/l/a.csv", 3, bulletin(30)), ("/l/b.csv", 20, bulletin(8))]) == [("/l/a.csv", 30), ("/l/b.csv", 7)]
    assert take([("/l/bad.csv", 2, bulletin(4)), ("/l/b.csv", 1, bulletin(1, "no week"))]) == [("/l/a.csv", 30), ("/l/bad.csv", 4)]
    assert [tuple(r) for r in incremental.quarantined(spark, out).collect()] == [("/l/b.csv", "header")]


def test_planning_the_week_headers_runs_only_the_key_list(spark, small):
    spark.sparkContext.setJobGroup("plan-headers", "")
    try:
        ingest.week_headers(spark, small)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("plan-headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # Reading the schema, and measuring the list of superseded files with its shuffles.
    assert len(jobs) <= 4


def test_windows_without_a_model_are_stored_apart(spark, small, tmp_path, monkeypatch):
    windows = forecast.sequence_windows(spark, small).limit(40).persist()
    every = forecast.models
    gone = windows.first().prefecture_code
    monkeypatch.setattr(forecast, "sequence_windows", lambda *_: windows)
    monkeypatch.setattr(forecast, "models", lambda *a: every(*a).where(f"prefecture_code <> '{gone}'"))
    out = str(tmp_path / "forecasts")
    scored = forecast.batch_forecast(spark, small, output_dir=out)
    assert scored.columns == ["prefecture_code", "origin", "horizon", "forecast"]
    assert scored.count() == windows.where(f"prefecture_code <> '{gone}'").count()
    missing = forecast.unscored_windows(spark, out)
    assert {r.prefecture_code for r in missing.collect()} == {gone}
    assert missing.count() + scored.count() == windows.count()
    windows.unpersist()


@pytest.fixture
def labelled(spark, tmp_path):
    day = dt.date(2020, 1, 12)
    rows = [(2020, 2, day, day, "全国", disease, "報告", 5) for disease in (" ", "", "12", "a b")]
    schema = ("year int, week int, start_date date, end_date date, prefecture string, disease string, "
              "metric string, value bigint")
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "case_reports.parquet"))
    return str(tmp_path)


def test_any_disease_label_is_read_back_and_calls_keep_apart(spark, labelled):
    first = trends.series_json(spark, labelled)
    trends.series_json(spark, labelled)
    assert sorted(r.disease for r in first.collect()) == ["", " ", "12", "a b"]
