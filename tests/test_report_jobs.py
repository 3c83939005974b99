"""The report jobs agree with the single-purpose jobs they bring together."""

from __future__ import annotations

import json
import math

import pytest

from epispark.plans import covariates, quality, regional, reports, trends


@pytest.fixture(scope="module")
def tables_dir(root):
    return f"{root}/sf0.01"


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_quality_report_matches_profile_jobs(spark, tables_dir):
    lines = [r.asDict() for r in reports.quality_report(spark, tables_dir).collect()]
    by = {}
    for line in lines:
        by.setdefault((line["section"], line["item"]), []).append(line)

    for dim, job in (("prefecture", quality.prefecture_stats), ("disease", quality.disease_stats)):
        want = {r[dim]: r for r in job(spark, tables_dir).collect()}
        got = {line["label"]: line for line in by[(dim, "label")]}
        assert set(got) == set(want)
        for label, line in got.items():
            assert line["n"] == want[label].record_count
            assert line["total"] == want[label].total_value
            assert _close(line["mean"], want[label].mean_value)
        has_unknown = "不明" in want
        assert ((dim, "warning") in by) == has_unknown

    domains = {r.dimension: r for r in quality.dimension_domains(spark, tables_dir).collect()}
    for dim in ("prefecture", "disease", "metric"):
        assert by[(dim, "distinct_count")][0]["n"] == domains[dim].n_distinct

    profile = quality.value_profile(spark, tables_dir).collect()[0]
    assert by[("values", "min")][0]["n"] == profile.min_value
    assert by[("values", "max")][0]["n"] == profile.max_value
    assert _close(by[("values", "mean")][0]["mean"], profile.mean_value)
    assert _close(by[("values", "median")][0]["mean"], profile.median_value)
    assert by[("values", "zero_count")][0]["n"] == profile.n_zero
    assert by[("values", "null_count")][0]["n"] == profile.n_null

    extent = quality.dataset_extent(spark, tables_dir).collect()[0]
    assert by[("overview", "total_rows")][0]["n"] == extent.n_rows
    assert by[("overview", "first_start_date")][0]["text"] == str(extent.min_start_date)

    weekly = {f"{r.year}-{r.week:02d}": r for r in quality.weekly_stats(spark, tables_dir).collect()}
    got_weekly = {line["label"]: line for line in by[("weekly", "week")]}
    assert set(got_weekly) == set(weekly)
    for label, line in got_weekly.items():
        assert line["n"] == weekly[label].records_per_week
        assert line["max"] == weekly[label].max_value

    differs = quality.metric_domain_check(spark, tables_dir).count() > 0
    assert (("metric", "warning") in by) == differs


@pytest.fixture(scope="module")
def trend_docs(spark, tables_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("trend"))
    docs = {}
    for r in reports.trend_report(spark, tables_dir, output_dir=out).collect():
        docs.setdefault(r.dataset, {})[r.disease] = r
    return docs


def _plain(v):
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _doc_rows(doc, columns):
    return sorted(tuple(_plain(item.get(c)) for c in columns) for item in json.loads(doc))


@pytest.mark.parametrize("dataset,job", [
    ("season_peaks", trends.season_peaks),
    ("annual_totals", trends.annual_totals),
    ("prefecture_ranking", regional.prefecture_ranking),
    ("heatmap_cells", regional.heatmap_cells),
    ("weather_correlation", covariates.weather_correlation),
    ("search_correlation", covariates.search_correlation),
    ("summary_kpis", trends.summary_kpis),
])
def test_trend_report_datasets_match_jobs(spark, tables_dir, trend_docs, dataset, job):
    docs = trend_docs[dataset]
    single = job(spark, tables_dir)
    columns = [c for c in single.columns if c != "disease"]
    want = {}
    for r in single.collect():
        want.setdefault(r["disease"], []).append(tuple(_plain(r[c]) for c in columns))
    assert set(docs) == set(want)
    for disease, rows in want.items():
        assert docs[disease].rows == len(rows)
        assert _doc_rows(docs[disease].json, columns) == sorted(rows)
