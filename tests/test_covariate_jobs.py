"""Covariate jobs against their reference SQL."""

from __future__ import annotations

import pytest

from epispark.plans import covariates as cv
from tests.oracle import assert_same, duck

CASES = [
    (cv.weekly_resample, cv.WEEKLY_WEATHER_SQL, ()),
    (cv.weather_national_mean, cv.WEATHER_NATIONAL_MEAN_SQL, ()),
    (cv.search_conform, cv.SEARCH_CONFORM_SQL, ()),
    (cv.search_national_mean, cv.SEARCH_NATIONAL_MEAN_SQL, ()),
    (cv.timeline_flatten, cv.TIMELINE_FLATTEN_SQL, ()),
    (cv.widget_select, cv.WIDGET_SELECT_SQL, ("request",)),
    (cv.search_chunk_plan, cv.SEARCH_CHUNK_PLAN_SQL, ()),
    (cv.weather_asof_match, cv.WEATHER_ASOF_MATCH_SQL, ()),
    (cv.search_asof_match, cv.SEARCH_ASOF_MATCH_SQL, ()),
    (cv.weather_correlation, cv.WEATHER_CORRELATION_SQL, ()),
    (cv.search_correlation, cv.SEARCH_CORRELATION_SQL, ()),
    (cv.scatter_points, cv.SCATTER_POINTS_SQL, ()),
    (cv.covariate_join, cv.COVARIATE_JOIN_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, job, sql, json_cols, folder):
    tables_dir = f"{root}/{folder}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, json_cols)


def test_weekly_resample_for_chosen_places_appends_only_new_codes(spark, root, tmp_path):
    tables_dir = f"{root}/sf0.01"
    out = str(tmp_path / "weekly")
    first = cv.weekly_resample(spark, tables_dir, output_dir=out, codes=["01", "02"])
    assert {r.prefecture_code for r in first.select("prefecture_code").distinct().collect()} \
        == {"01", "02"}
    n_first = first.count()
    # A second run for all places adds the missing codes and leaves 01 and 02 alone.
    both = cv.weekly_resample(spark, tables_dir, output_dir=out, codes=["all"])
    full = cv.weekly_weather(spark, tables_dir)
    assert both.count() == full.count()
    assert both.where("prefecture_code IN ('01', '02')").count() == n_first
