"""What a task holds at once, and how often rows move between tasks, on large tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re
import tracemalloc
import zipfile

import pandas as pd
import pyarrow as pa
import pytest

from epispark.operators import panels
from epispark.plans import covariates, ingest, surveillance
from epispark.sources import archives
from epispark.streaming import incremental
from tests.test_plans import plan_text

ROWS = 60


@pytest.fixture(scope="module")
def tables_dir(spark, small, tmp_path_factory):
    """Made-up weekly counts of two places; the other tables are empty."""
    folder = str(tmp_path_factory.mktemp("tables"))
    monday = dt.date(2020, 1, 6)
    rows = [(2020, i // 2 + 2, monday + dt.timedelta(7 * (i // 2)), monday + dt.timedelta(7 * (i // 2) + 6), "ab"[i % 2], "flu", "報告", i) for i in range(ROWS)]
    schema = "year int, week int, start_date date, end_date date, prefecture string, disease string, metric string, value bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/case_reports.parquet")
    for name in ("weather_daily", "search_weekly", "places"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def shuffles(df) -> list[str]:
    return re.findall(r"Arguments: ((?:hash|range)partitioning\(.*\)), ", re.sub(r"#\d+L?", "", plan_text(df)))


def test_tasks_follow_the_rows(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(panels, "TASK_ROWS", 2)
    assert f"hashpartitioning(prefecture, start_date, {ROWS // 2})" in shuffles(covariates.covariate_join(spark, tables_dir))


def test_alerts_shuffle_reports_once_and_weeks_once(spark, tables_dir):
    alerts = surveillance.outbreak_alerts(spark, tables_dir)
    assert len(shuffles(alerts)) == 2 and "collect_list" not in plan_text(alerts)


def test_reconciliation_shuffles_by_disease_and_year_only(spark, tables_dir):
    plan = shuffles(surveillance.count_reconciliation(spark, tables_dir))
    assert len(set(plan)) == 1 and plan[0].startswith("hashpartitioning(disease, year"), plan


def test_archive_members_are_handed_on_in_small_parts():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        for i in range(30):
            archive.writestr(f"{i}.csv", b"1" * 100_000)
    parts = [len(part) for part in archives._extractor(".csv", [])([pd.DataFrame({"path": ["a"], "content": [packed.getvalue()]})])]
    assert sum(parts) == 30 and max(parts) * 100_000 < 2 << 20


def held_at_most(parts) -> int:
    """Largest number of bytes of Python objects while ``parts`` are made and dropped."""
    tracemalloc.start()
    try:
        for _ in parts:
            pass
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_decoded_bulletins_are_not_kept_between_outputs(spark, small, monkeypatch):
    def persist(*args):
        raise AssertionError("decoded bulletins were stored")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert not ingest.bulletin_ingest(spark, small).isEmpty()
    assert not incremental.bulletin_incremental_ingest(spark, small).isEmpty()


def test_archives_are_read_without_a_copy():
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for i in range(30):
            archive.writestr(f"{i}.csv", random.Random(i).randbytes(1 << 20))
    stored = pa.record_batch({"path": ["a"], "content": [packed.getvalue()]})
    members = [row for part in archives._extractor(".csv", [])([stored]) for row in part["content"]]
    assert members[29].as_py() == random.Random(29).randbytes(1 << 20) and len(members) == 30
    assert held_at_most(archives._extractor(".csv", [])([stored])) < 8 << 20
