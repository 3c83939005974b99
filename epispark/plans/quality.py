"""Quality-profile jobs over the whole tidy fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark import tables
from epispark.operators import profile


def _tidy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.case_reports(spark, tables_dir)


def dataset_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dataset_extent(_tidy(spark, tables_dir))


def dimension_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dimension_domains(_tidy(spark, tables_dir))


def prefecture_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.label_stats(_tidy(spark, tables_dir), "prefecture")


def disease_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.label_stats(_tidy(spark, tables_dir), "disease")


def unknown_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.unknown_stats(_tidy(spark, tables_dir))


def value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_profile(_tidy(spark, tables_dir))


def weekly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.weekly_stats(_tidy(spark, tables_dir))


def metric_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.metric_domain_check(spark, _tidy(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

DATASET_EXTENT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(start_date) AS min_start_date,
       max(end_date) AS max_end_date
FROM case_reports
"""

DIMENSION_DOMAINS_SQL = """
WITH l AS (
    SELECT 'prefecture' AS dimension, prefecture AS label FROM case_reports
    UNION ALL SELECT 'disease', disease FROM case_reports
    UNION ALL SELECT 'metric', metric FROM case_reports),
d AS (SELECT DISTINCT dimension, label FROM l)
SELECT dimension,
       CAST(count(label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_distinct,
       list_sort(list(label) FILTER (WHERE label IS NOT NULL)) AS "values",
       coalesce(bool_or(label = '不明'), false) AS has_unknown
FROM d GROUP BY dimension
"""

PREFECTURE_STATS_SQL = """
SELECT prefecture, CAST(count(*) AS BIGINT) AS record_count,
       CAST(sum(value) AS BIGINT) AS total_value, avg(CAST(value AS DOUBLE)) AS mean_value
FROM case_reports GROUP BY prefecture
"""

DISEASE_STATS_SQL = """
SELECT disease, CAST(count(*) AS BIGINT) AS record_count,
       CAST(sum(value) AS BIGINT) AS total_value, avg(CAST(value AS DOUBLE)) AS mean_value
FROM case_reports GROUP BY disease
"""

UNKNOWN_STATS_SQL = """
SELECT 'prefecture' AS dimension, CAST(count(*) AS BIGINT) AS record_count,
       CAST(sum(value) AS BIGINT) AS total_value, avg(CAST(value AS DOUBLE)) AS mean_value
FROM case_reports WHERE prefecture = '不明' HAVING count(*) > 0
UNION ALL
SELECT 'disease', CAST(count(*) AS BIGINT), CAST(sum(value) AS BIGINT), avg(CAST(value AS DOUBLE))
FROM case_reports WHERE disease = '不明' HAVING count(*) > 0
"""

VALUE_PROFILE_SQL = """
SELECT CAST(min(value) AS BIGINT) AS min_value, CAST(max(value) AS BIGINT) AS max_value,
       avg(CAST(value AS DOUBLE)) AS mean_value,
       CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median_value,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS n_zero,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null
FROM case_reports
"""

WEEKLY_STATS_SQL = """
SELECT year, week, CAST(count(*) AS BIGINT) AS records_per_week,
       avg(CAST(value AS DOUBLE)) AS mean_value, CAST(max(value) AS BIGINT) AS max_value
FROM case_reports GROUP BY year, week
"""

METRIC_DOMAIN_CHECK_SQL = """
WITH o AS (SELECT DISTINCT metric FROM case_reports),
e AS (SELECT * FROM (VALUES ('報告'), ('累積')) t(metric))
SELECT 'extra' AS kind, metric FROM (SELECT metric FROM o EXCEPT SELECT metric FROM e)
UNION ALL
SELECT 'missing', metric FROM (SELECT metric FROM e EXCEPT SELECT metric FROM o)
"""
