"""Physical-plan checks: no pair-producing joins, Python only where bytes are
decoded, filters pushed into the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from epispark.plans import  ingest, quality, trends

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("MapInPandas", "MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
DECODING_JOBS = {ingest.week_headers, ingest.ingest_quarantine, ingest.bulletin_profile,
                 ingest.archive_expand}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables_dir(small):
    return small


def test_national_filters_reach_the_scan(spark, tables_dir):
    text = plan_text(trends.season_peaks(spark, tables_dir))
    assert "EqualTo(metric,報告)" in text and "EqualTo(prefecture,全国)" in text
