"""Trend jobs over each disease's national weekly series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import tables
from epispark.operators import seasonal
from epispark.operators.panels import national_rows, rank_by_order
from epispark.session import output_location
from epispark.sources.sinks import folder_label, label_of_folder

NATIONAL_COLUMNS = ("disease", "year", "week", "start_date", "end_date", "value")


def national(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nationwide reported rows of every disease (only the columns used later)."""
    return national_rows(tables.case_reports(spark, tables_dir)).select(*NATIONAL_COLUMNS)


def season_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each epidemic season peaked, how high, and the season's total."""
    return seasonal.season_peaks(national(spark, tables_dir))


def annual_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.annual_totals(national(spark, tables_dir))


def monthly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.monthly_mean(national(spark, tables_dir))


def summary_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.summary_kpis(national(spark, tables_dir))


def baseline_comparison(spark: SparkSession, tables_dir: str,
                        baseline_years=seasonal.BASELINE_YEARS, compared=None) -> DataFrame:
    return seasonal.baseline_comparison(national(spark, tables_dir), baseline_years, compared)


def mean_peak_week(spark: SparkSession, tables_dir: str, cutoff_year: int = 2019) -> DataFrame:
    return seasonal.mean_peak_week(season_peaks(spark, tables_dir), cutoff_year)


def mean_season_week(spark: SparkSession, tables_dir: str, cutoff_year: int = 2019) -> DataFrame:
    return seasonal.mean_season_week(season_peaks(spark, tables_dir), cutoff_year)


def largest_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.largest_season(season_peaks(spark, tables_dir))


def first_threshold_crossing(spark: SparkSession, tables_dir: str,
                             since=_dt.date(2022, 1, 1), threshold: int = 10000) -> DataFrame:
    return seasonal.first_threshold_crossing(national(spark, tables_dir), since, threshold)


def weekly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National series with ``pos``, the 1-based rank of end_date per disease."""
    ranked = rank_by_order(national(spark, tables_dir), ["disease"], "end_date", "pos")
    return ranked.select("disease", "pos", "year", "week", "end_date", "value")


def season_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal.season_overlay(national(spark, tables_dir))


def year_overlay(spark: SparkSession, tables_dir: str, years=(2019, 2023)) -> DataFrame:
    return seasonal.year_overlay(national(spark, tables_dir), years)


def series_json(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each disease's national series as one JSON document.

    The documents are written as text, one folder per disease
    (``disease=_<name>_/part-*.txt``), and read back.
    """
    docs = seasonal.series_documents(national(spark, tables_dir))
    out = output_location(spark, "series_json", output_dir)
    docs.withColumn("disease", folder_label("disease")).write.mode("overwrite").partitionBy("disease").text(out)
    stored = spark.read.schema("value string, disease string").text(out)
    return stored.select(label_of_folder("disease").alias("disease"), F.col("value").alias("json"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the test suite compares each job with it.

NATIONAL_ROWS_SQL = """
    SELECT disease, year, week, start_date, end_date, value
    FROM case_reports WHERE prefecture = '全国' AND metric = '報告'"""

SEASON_PEAKS_SQL = f"""
WITH n AS ({NATIONAL_ROWS_SQL}),
s AS (
    SELECT *, CASE WHEN week >= 40 THEN CAST(year AS VARCHAR) || '/' || CAST(year + 1 AS VARCHAR)
                   WHEN week <= 20 THEN CAST(year - 1 AS VARCHAR) || '/' || CAST(year AS VARCHAR)
              END AS season
    FROM n),
r AS (
    SELECT *, row_number() OVER (PARTITION BY disease, season
                                 ORDER BY value DESC, end_date ASC, week ASC) AS rn,
           sum(value) OVER (PARTITION BY disease, season) AS total
    FROM s WHERE season IS NOT NULL)
SELECT disease, season, CAST(week AS INTEGER) AS peak_week, end_date AS peak_date,
       CAST(value AS BIGINT) AS peak_value, CAST(total AS BIGINT) AS total
FROM r WHERE rn = 1
"""

ANNUAL_TOTALS_SQL = f"""
SELECT disease, year, CAST(sum(value) AS BIGINT) AS value
FROM ({NATIONAL_ROWS_SQL}) GROUP BY disease, year
"""

MONTHLY_MEAN_SQL = f"""
SELECT disease, CAST(month(end_date) AS INTEGER) AS month, avg(CAST(value AS DOUBLE)) AS value
FROM ({NATIONAL_ROWS_SQL}) GROUP BY ALL
"""

SUMMARY_KPIS_SQL = f"""
WITH n AS ({NATIONAL_ROWS_SQL})
SELECT disease, min(end_date) AS first_date, max(end_date) AS last_date,
       CAST(year(min(end_date)) AS INTEGER) AS first_year,
       CAST(year(max(end_date)) AS INTEGER) AS last_year,
       CAST(sum(value) AS BIGINT) AS total,
       CAST(trunc(sum(value) / count(*)) AS BIGINT) AS mean_value,
       CAST(max(value) AS BIGINT) AS max_value,
       arg_min(end_date, (-value, end_date)) AS max_date,
       CAST(count(*) AS BIGINT) AS n_rows
FROM n GROUP BY disease
"""

BASELINE_COMPARISON_SQL = f"""
WITH y AS (SELECT disease, year, sum(value) AS total FROM ({NATIONAL_ROWS_SQL}) GROUP BY ALL),
b AS (
    SELECT disease,
           CAST(trunc(sum(total) FILTER (WHERE year BETWEEN 2013 AND 2019)
                / count(*) FILTER (WHERE year BETWEEN 2013 AND 2019)) AS BIGINT) AS baseline,
           max(total) FILTER (WHERE year = 2020) AS t2020,
           max(total) FILTER (WHERE year = 2021) AS t2021,
           max(total) FILTER (WHERE year = 2023) AS t2023
    FROM y GROUP BY disease)
SELECT disease, baseline,
       CASE WHEN baseline <> 0 THEN t2020 / baseline * 100 END AS pct_2020,
       CASE WHEN baseline <> 0 THEN (1 - t2021 / baseline) * 100 END AS drop_pct_2021,
       CASE WHEN baseline <> 0 THEN t2023 / baseline * 100 END AS pct_2023
FROM b
"""

MEAN_PEAK_WEEK_SQL = f"""
SELECT disease, avg(CAST(peak_week AS DOUBLE)) AS mean_peak_week,
       CAST(count(*) AS BIGINT) AS n_seasons
FROM ({SEASON_PEAKS_SQL}) WHERE CAST(left(season, 4) AS INTEGER) < 2019
GROUP BY disease
"""

LARGEST_SEASON_SQL = f"""
SELECT disease, arg_min(season, (-total, season)) AS season, CAST(max(total) AS BIGINT) AS total
FROM ({SEASON_PEAKS_SQL}) GROUP BY disease
"""

FIRST_THRESHOLD_CROSSING_SQL = f"""
WITH c AS (
    SELECT disease, min(end_date) FILTER (WHERE end_date >= DATE '2022-01-01' AND value > 10000)
           AS crossing_date
    FROM ({NATIONAL_ROWS_SQL}) GROUP BY disease)
SELECT disease, crossing_date,
       coalesce(strftime(crossing_date, '%Y年%m月'), 'N/A') AS label
FROM c
"""

WEEKLY_SERIES_SQL = f"""
SELECT disease, CAST(rank() OVER (PARTITION BY disease ORDER BY end_date) AS INTEGER) AS pos,
       year, week, end_date, value
FROM ({NATIONAL_ROWS_SQL})
"""

SEASON_OVERLAY_SQL = f"""
SELECT disease,
       CASE WHEN week >= 40 THEN CAST(year AS VARCHAR) || '/' || CAST(year + 1 AS VARCHAR)
            ELSE CAST(year - 1 AS VARCHAR) || '/' || CAST(year AS VARCHAR) END AS season,
       CAST(CASE WHEN week >= 40 THEN week - 39 ELSE week + 14 END AS INTEGER) AS sw,
       end_date, value
FROM ({NATIONAL_ROWS_SQL}) WHERE week >= 40 OR week <= 20
"""

YEAR_OVERLAY_SQL = f"""
SELECT disease, year, week, value FROM ({NATIONAL_ROWS_SQL}) WHERE year BETWEEN 2019 AND 2023
"""

SERIES_JSON_SQL = f"""
SELECT disease,
       CAST(to_json(list({{'date': strftime(end_date, '%Y-%m-%d'), 'value': value}}
                         ORDER BY end_date, week)) AS VARCHAR) AS json
FROM ({NATIONAL_ROWS_SQL}) GROUP BY disease
"""

MEAN_SEASON_WEEK_SQL = f"""
SELECT disease, avg(CASE WHEN peak_week >= 40 THEN peak_week - 39 ELSE peak_week + 14 END) AS mean_season_week,
       count(*) AS n_seasons
FROM ({SEASON_PEAKS_SQL}) WHERE CAST(left(season, 4) AS INTEGER) < 2019 GROUP BY disease
"""
