"""Trend, regional and quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from epispark.plans import quality, regional, trends
from tests.oracle import assert_same, duck

CASES = [
    (trends.season_peaks, trends.SEASON_PEAKS_SQL, ()),
    (trends.annual_totals, trends.ANNUAL_TOTALS_SQL, ()),
    (trends.monthly_mean, trends.MONTHLY_MEAN_SQL, ()),
    (trends.summary_kpis, trends.SUMMARY_KPIS_SQL, ()),
    (trends.baseline_comparison, trends.BASELINE_COMPARISON_SQL, ()),
    (trends.mean_peak_week, trends.MEAN_PEAK_WEEK_SQL, ()),
    (trends.largest_season, trends.LARGEST_SEASON_SQL, ()),
    (trends.first_threshold_crossing, trends.FIRST_THRESHOLD_CROSSING_SQL, ()),
    (trends.weekly_series, trends.WEEKLY_SERIES_SQL, ()),
    (trends.season_overlay, trends.SEASON_OVERLAY_SQL, ()),
    (trends.year_overlay, trends.YEAR_OVERLAY_SQL, ()),
    (trends.series_json, trends.SERIES_JSON_SQL, ("json",)),
    (quality.dataset_extent, quality.DATASET_EXTENT_SQL, ()),
    (quality.dimension_domains, quality.DIMENSION_DOMAINS_SQL, ()),
    (quality.prefecture_stats, quality.PREFECTURE_STATS_SQL, ()),
    (quality.disease_stats, quality.DISEASE_STATS_SQL, ()),
    (quality.unknown_stats, quality.UNKNOWN_STATS_SQL, ()),
    (quality.value_profile, quality.VALUE_PROFILE_SQL, ()),
    (quality.weekly_stats, quality.WEEKLY_STATS_SQL, ()),
    (quality.metric_domain_check, quality.METRIC_DOMAIN_CHECK_SQL, ()),
    (regional.prefecture_ranking, regional.PREFECTURE_RANKING_SQL, ()),
    (regional.top_share, regional.TOP_SHARE_SQL, ()),
    (regional.region_year_totals, regional.REGION_YEAR_TOTALS_SQL, ()),
    (regional.heatmap_pivot, regional.HEATMAP_PIVOT_SQL, ()),
    (regional.heatmap_cells, regional.HEATMAP_CELLS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, root, job, sql, json_cols, folder):
    tables_dir = f"{root}/{folder}"
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, json_cols)
