"""Covariate jobs: weekly weather, search interest, nearest-date alignment with
the national case series, correlations and the prefectural covariate panel."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import tables
from epispark.functions.calendar import correlation_class
from epispark.operators.asof import asof_nearest
from epispark.operators.panels import prefectural_rows, select_keys, task_count
from epispark.operators.resample import weekly_from_daily
from epispark.operators.stats import exact_avg, pearson
from epispark.plans.ingest import bulletin_ingest
from epispark.plans.trends import national
from epispark.session import fresh_location
from epispark.sources import payloads as payload_source
from epispark.sources.sinks import write_keyed_csv

# Search terms of the four keyword columns of the weekly search table, in
# column order: influenza, cold, fever, cough.
SEARCH_KEYWORDS = {"influenza": "インフルエンザ", "cold": "風邪", "fever": "熱", "cough": "咳"}
COUNTRY_GEO = "JP"
WEATHER_TOLERANCE_DAYS = 7
SEARCH_TOLERANCE_DAYS = 35
MIN_CORRELATION_ROWS = 10

WEEKLY_WEATHER_SCHEMA = ("date date, temperature double, humidity double, "
                         "precipitation double, prefecture_code string, prefecture string")


def place_name(codes: DataFrame, places: DataFrame, code: str = "prefecture_code") -> DataFrame:
    """Add ``prefecture`` from the places dimension; unknown or empty codes get 'JP'."""
    dim = places.select(F.col("prefecture_code").alias("_code"), F.col("prefecture").alias("_name"))
    joined = codes.join(dim, codes[code] == dim["_code"], "left")
    return joined.withColumn("prefecture", F.coalesce("_name", F.lit(COUNTRY_GEO))).drop("_code", "_name")


def weekly_weather(spark: SparkSession, tables_dir: str, codes=None) -> DataFrame:
    """Daily weather per code -> Monday-labelled weeks with the place name.

    ``codes`` restricts the places (``None`` or 'all' keeps every place).
    """
    daily = select_keys(tables.read_table(spark, tables_dir, "weather_daily"),
                        "prefecture_code", codes)
    weekly = weekly_from_daily(daily, "prefecture_code", "time",
                               means={"temperature": "tavg", "humidity": "rhum"},
                               sums={"precipitation": "prcp"})
    named = place_name(weekly, tables.places(spark, tables_dir))
    return named.select("date", "temperature", "humidity", "precipitation",
                        "prefecture_code", "prefecture")


def weekly_resample(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    codes=None) -> DataFrame:
    """Weekly weather, stored as one headed CSV per prefecture code.

    Codes already present in the output folder are skipped and codes without
    rows write nothing.  Without an explicit folder each run writes to a new
    folder in the shared location.  Returns a reader over the stored files.
    """
    out = output_dir or fresh_location(spark, "weekly_weather")
    write_keyed_csv(spark, weekly_weather(spark, tables_dir, codes), "prefecture_code", out,
                    WEEKLY_WEATHER_SCHEMA)
    return (spark.read.schema(WEEKLY_WEATHER_SCHEMA).option("header", True).csv(out)
            .select("date", "temperature", "humidity", "precipitation",
                    "prefecture_code", "prefecture"))


def weather_national_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unweighted mean of weekly temperature and precipitation across places per week."""
    return (weekly_weather(spark, tables_dir).groupBy("date")
            .agg(exact_avg("temperature").alias("avg_temp"),
                 exact_avg("precipitation").alias("avg_precip")))


def search_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly search table in long form: one row per row and keyword column."""
    wide = tables.read_table(spark, tables_dir, "search_weekly")
    pairs = F.explode(F.array(*[
        F.struct(F.lit(term).alias("keyword"), F.col(column).cast("int").alias("hits"))
        for column, term in SEARCH_KEYWORDS.items()])).alias("_k")
    return wide.select("date", "prefecture_code", "prefecture", pairs).select(
        "date", "prefecture_code", "prefecture", "_k.keyword", "_k.hits")


def search_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long search interest with keyword, stored place name and geo id."""
    geo = F.when(F.col("prefecture_code") == "", F.lit(COUNTRY_GEO)).otherwise(
        F.concat(F.lit(COUNTRY_GEO + "-"), F.col("prefecture_code")))
    return search_long(spark, tables_dir).select(
        "date", "prefecture_code", "prefecture", geo.alias("geo"), "keyword", "hits")


def search_national_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean interest across places (the country-wide series excluded) per Sunday and keyword."""
    return (search_long(spark, tables_dir).where(F.col("prefecture_code") != "")
            .groupBy("date", "keyword")
            .agg(F.avg(F.col("hits").cast("double")).alias("hits")))


def timeline_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored timeline responses as one row per time point, with the place name."""
    stored = (tables.read_table(spark, tables_dir, "search_payloads")
              .where(F.col("endpoint") == "multiline")
              .select("payload_id", "prefecture_code", "keyword", "body"))
    points = payload_source.timeline_points(stored)
    named = place_name(points, tables.places(spark, tables_dir))
    return named.select("payload_id", "pos", "prefecture_code", "prefecture", "keyword",
                        "date", "hits")


def widget_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-series widget token and request of every stored explore response."""
    stored = (tables.read_table(spark, tables_dir, "search_payloads")
              .where(F.col("endpoint") == "explore")
              .select("payload_id", "prefecture_code", "keyword", "body"))
    return payload_source.timeseries_widget(stored)


def search_chunk_plan(spark: SparkSession, tables_dir: str, start=_dt.date(2013, 1, 1),
                      end=_dt.date(2025, 12, 31), years: int = 5) -> DataFrame:
    """Adjacent inclusive request windows of ``years`` years per place, the last clipped."""
    months = 12 * years
    start_c, end_c = F.lit(start), F.lit(end)
    n_chunks = F.floor(F.months_between(end_c, start_c) / months).cast("int")
    plan = tables.places(spark, tables_dir).select(
        "prefecture_code", F.explode(F.sequence(F.lit(0), n_chunks)).alias("chunk"))
    chunk_start = F.add_months(start_c, F.col("chunk") * months)
    chunk_end = F.least(F.date_sub(F.add_months(start_c, (F.col("chunk") + 1) * months), 1), end_c)
    plan = plan.select("prefecture_code", F.col("chunk").cast("int"),
                       chunk_start.alias("chunk_start"), chunk_end.alias("chunk_end"))
    return plan.where(F.col("chunk_start") <= end_c).withColumn(
        "time_range", F.concat_ws(" ", F.date_format("chunk_start", "yyyy-MM-dd"),
                                  F.date_format("chunk_end", "yyyy-MM-dd")))


def _cases(spark: SparkSession, tables_dir: str, cases: DataFrame | None) -> DataFrame:
    """The national case rows: given by the caller (already selected) or read."""
    return cases if cases is not None else national(spark, tables_dir)


def weather_asof_match(spark: SparkSession, tables_dir: str,
                       tolerance_days: int = WEATHER_TOLERANCE_DAYS,
                       cases: DataFrame | None = None) -> DataFrame:
    """Each national row with the nearest national weekly weather within the tolerance."""
    left = _cases(spark, tables_dir, cases).select("disease", "year", "week", "end_date", "value")
    right = weather_national_mean(spark, tables_dir).withColumnRenamed("date", "weather_date")
    return asof_nearest(left, right, "end_date", "weather_date", tolerance_days,
                        right_columns=["avg_temp", "avg_precip"])


def search_asof_match(spark: SparkSession, tables_dir: str,
                      tolerance_days: int = SEARCH_TOLERANCE_DAYS,
                      cases: DataFrame | None = None) -> DataFrame:
    """Each national row and keyword with the nearest national search interest."""
    keywords = F.explode(F.array(*[F.lit(k) for k in SEARCH_KEYWORDS.values()])).alias("keyword")
    left = _cases(spark, tables_dir, cases).select("disease", keywords, "year", "week",
                                              "end_date", "value")
    right = search_national_mean(spark, tables_dir).withColumnRenamed("date", "search_date")
    return asof_nearest(left, right, "end_date", "search_date", tolerance_days,
                        by=["keyword"], right_columns=["hits"])


def weather_correlation(spark: SparkSession, tables_dir: str,
                        min_rows: int = MIN_CORRELATION_ROWS,
                        cases: DataFrame | None = None) -> DataFrame:
    """Pearson r of national cases with temperature and precipitation, and its class."""
    matched = weather_asof_match(spark, tables_dir, cases=cases).where(F.col("avg_temp").isNotNull())
    stats = matched.groupBy("disease").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        pearson(F.col("value").cast("double"), "avg_temp").alias("r_temp"),
        pearson(F.col("value").cast("double"), "avg_precip").alias("r_precip"))
    return stats.where(F.col("n") > min_rows).select(
        "disease", "n", "r_temp", "r_precip",
        correlation_class("r_temp").alias("temp_class"),
        correlation_class("r_precip").alias("precip_class"))


def search_correlation(spark: SparkSession, tables_dir: str,
                       min_rows: int = MIN_CORRELATION_ROWS,
                       cases: DataFrame | None = None) -> DataFrame:
    """Pearson r of national cases with national search interest per keyword."""
    matched = search_asof_match(spark, tables_dir, cases=cases).where(F.col("hits").isNotNull())
    stats = matched.groupBy("disease", "keyword").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        pearson(F.col("value").cast("double"), "hits").alias("r"))
    return stats.where(F.col("n") > min_rows).select(
        "disease", "keyword", "n", "r", correlation_class("r").alias("class"))


def scatter_points(spark: SparkSession, tables_dir: str,
                   cases: DataFrame | None = None) -> DataFrame:
    """Case-versus-weather points of matched national weeks, x rounded to 1 decimal."""
    matched = weather_asof_match(spark, tables_dir, cases=cases).where(F.col("avg_temp").isNotNull())
    point = F.explode(F.array(
        F.struct(F.lit("temperature").alias("measure"), F.col("avg_temp").alias("x")),
        F.struct(F.lit("precipitation").alias("measure"), F.col("avg_precip").alias("x"))))
    return matched.select("disease", "end_date", "value", point.alias("_p")).select(
        "disease", F.col("_p.measure").alias("measure"), "end_date",
        F.round(F.col("_p.x"), 1).alias("x"), F.col("value").cast("bigint").alias("y"))


PANEL_MEASURES = ("reported_cases", "temperature", "humidity", "precipitation",
                  "influenza_search", "cold_search", "fever_search", "cough_search")


def covariate_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly prefectural cases with same-week weather and search interest.

    Cases are dated by their start Monday; search Sundays move one day later
    to meet them.  Both covariates are reduced to one row per (prefecture,
    date) before the left joins, so a case row is never multiplied.  Case
    rows are hash-partitioned once on (prefecture, date): their
    deduplication and the weather join both reuse that partitioning.
    """
    tidy = tables.case_reports(spark, tables_dir)
    # Repeated rows are dropped after a shuffle on the join keys, so the
    # deduplication and the join with the weather weeks share one exchange.
    # Both hold a task's rows in memory, so the number of tasks follows the rows.
    cases = (prefectural_rows(tidy).repartition(task_count(tidy), "prefecture", "start_date").distinct()
             .select("disease", "prefecture", F.col("start_date").alias("date"),
                     F.col("value").cast("double").alias("reported_cases")))
    return with_covariates(spark, tables_dir, cases)


def bulletin_panel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The covariate panel straight from the landed bulletins, with New Year dates repaired.

    Stores the tidy table and the quarantine as ``bulletin_ingest`` does.  Where
    rows share disease, place and date, the largest value counts.
    """
    tidy = bulletin_ingest(spark, tables_dir, output_dir, fix_rollover=True)
    cases = (prefectural_rows(tidy).groupBy("disease", "prefecture", F.col("start_date").alias("date"))
             .agg(F.max("value").cast("double").alias("reported_cases")))
    return with_covariates(spark, tables_dir, cases)


def with_covariates(spark: SparkSession, tables_dir: str, cases: DataFrame) -> DataFrame:
    """Case rows (disease, prefecture, date, reported_cases) with the weather and search interest of their week."""
    weather = (weekly_weather(spark, tables_dir).groupBy("prefecture", "date")
               .agg(exact_avg("temperature").alias("temperature"),
                    exact_avg("humidity").alias("humidity"),
                    exact_avg("precipitation").alias("precipitation")))
    wide = tables.read_table(spark, tables_dir, "search_weekly")
    search = (wide.select("prefecture", F.date_add("date", 1).alias("date"),
                          *[F.col(c).cast("double").alias(f"{c}_search") for c in SEARCH_KEYWORDS])
              .groupBy("prefecture", "date")
              .agg(*[F.avg(f"{c}_search").alias(f"{c}_search") for c in SEARCH_KEYWORDS]))
    panel = (cases.join(weather, ["prefecture", "date"], "left")
             .join(search, ["prefecture", "date"], "left"))
    return panel.select("disease", "prefecture", "date",
                        *[F.col(m).cast("double").alias(m) for m in PANEL_MEASURES])


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the jobs above return; the test suite compares each job with it.

WEEKLY_WEATHER_SQL = """
WITH d AS (
    SELECT prefecture_code, CAST(date_trunc('week', time) AS DATE) AS date,
           CASE WHEN NOT isnan(tavg) THEN tavg END AS tavg,
           CASE WHEN NOT isnan(rhum) THEN rhum END AS rhum,
           CASE WHEN NOT isnan(prcp) THEN prcp END AS prcp
    FROM weather_daily),
w AS (SELECT prefecture_code, date, CAST(avg(CAST(tavg AS DECIMAL(30,10))) AS DOUBLE) AS t,
             CAST(avg(CAST(rhum AS DECIMAL(30,10))) AS DOUBLE) AS h,
             CAST(sum(CAST(prcp AS DECIMAL(30,10))) AS DOUBLE) AS p
      FROM d GROUP BY ALL),
b AS (SELECT prefecture_code, min(date) AS lo, max(date) AS hi FROM w GROUP BY prefecture_code),
s AS (SELECT prefecture_code,
             CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM b)
SELECT s.date, w.t AS temperature, w.h AS humidity,
       CAST(coalesce(w.p, 0) AS DOUBLE) AS precipitation, s.prefecture_code,
       coalesce(pl.prefecture, 'JP') AS prefecture
FROM s LEFT JOIN w ON w.prefecture_code = s.prefecture_code AND w.date = s.date
LEFT JOIN places pl ON pl.prefecture_code = s.prefecture_code
"""

WEATHER_NATIONAL_MEAN_SQL = f"""
SELECT date, CAST(avg(CAST(temperature AS DECIMAL(30,10))) AS DOUBLE) AS avg_temp,
       CAST(avg(CAST(precipitation AS DECIMAL(30,10))) AS DOUBLE) AS avg_precip
FROM ({WEEKLY_WEATHER_SQL}) GROUP BY date
"""

SEARCH_LONG_SQL = """
    SELECT date, prefecture_code, prefecture, 'インフルエンザ' AS keyword, influenza AS hits FROM search_weekly
    UNION ALL SELECT date, prefecture_code, prefecture, '風邪', cold FROM search_weekly
    UNION ALL SELECT date, prefecture_code, prefecture, '熱', fever FROM search_weekly
    UNION ALL SELECT date, prefecture_code, prefecture, '咳', cough FROM search_weekly"""

SEARCH_CONFORM_SQL = f"""
SELECT date, prefecture_code, prefecture,
       CASE WHEN prefecture_code = '' THEN 'JP' ELSE 'JP-' || prefecture_code END AS geo,
       keyword, CAST(hits AS INTEGER) AS hits
FROM ({SEARCH_LONG_SQL})
"""

SEARCH_NATIONAL_MEAN_SQL = f"""
SELECT date, keyword, avg(CAST(hits AS DOUBLE)) AS hits
FROM ({SEARCH_LONG_SQL}) WHERE prefecture_code <> '' GROUP BY date, keyword
"""

TIMELINE_FLATTEN_SQL = """
WITH p AS (
    SELECT payload_id, prefecture_code, keyword,
           regexp_replace(body, '^\\)\\]\\}'',?\\r?\\n?', '') AS j
    FROM search_payloads WHERE endpoint = 'multiline'),
t AS (SELECT payload_id, prefecture_code, keyword,
             CAST(json_extract(j, '$.default.timelineData') AS JSON[]) AS pts
      FROM p WHERE json_valid(j)),
e AS (SELECT payload_id, prefecture_code, keyword, unnest(pts) AS pt,
             generate_subscripts(pts, 1) - 1 AS pos FROM t)
SELECT payload_id, CAST(pos AS INTEGER) AS pos, e.prefecture_code,
       coalesce(pl.prefecture, 'JP') AS prefecture, keyword,
       make_timestamp(CAST(pt ->> 'time' AS BIGINT) * 1000000) AS date,
       CAST(pt -> 'value' ->> 0 AS INTEGER) AS hits
FROM e LEFT JOIN places pl ON pl.prefecture_code = e.prefecture_code
"""

WIDGET_SELECT_SQL = """
WITH p AS (
    SELECT payload_id, prefecture_code, keyword,
           regexp_replace(body, '^\\)\\]\\}'',?\\r?\\n?', '') AS j
    FROM search_payloads WHERE endpoint = 'explore'),
w AS (SELECT payload_id, prefecture_code, keyword,
             CASE WHEN json_valid(j) THEN
                 list_filter(CAST(json_extract(j, '$.widgets') AS JSON[]),
                             lambda x: x ->> 'id' = 'TIMESERIES')[1] END AS ts
      FROM p)
SELECT payload_id, prefecture_code, keyword, ts ->> 'token' AS token,
       CAST(ts -> 'request' AS VARCHAR) AS request
FROM w
"""

SEARCH_CHUNK_PLAN_SQL = """
WITH c AS (
    SELECT prefecture_code, CAST(k AS INTEGER) AS chunk,
           CAST(DATE '2013-01-01' + INTERVAL (5 * k) YEAR AS DATE) AS chunk_start,
           CAST(least(DATE '2013-01-01' + INTERVAL (5 * (k + 1)) YEAR - INTERVAL 1 DAY,
                      DATE '2025-12-31') AS DATE) AS chunk_end
    FROM places, range(0, 40) r(k))
SELECT prefecture_code, chunk, chunk_start, chunk_end,
       strftime(chunk_start, '%Y-%m-%d') || ' ' || strftime(chunk_end, '%Y-%m-%d') AS time_range
FROM c WHERE chunk_start <= DATE '2025-12-31'
"""

_NATIONAL_SQL = """
    SELECT disease, year, week, end_date, value FROM case_reports
    WHERE prefecture = '全国' AND metric = '報告'"""

WEATHER_ASOF_MATCH_SQL = f"""
WITH n AS (SELECT *, row_number() OVER () AS rid FROM ({_NATIONAL_SQL})),
w AS ({WEATHER_NATIONAL_MEAN_SQL}),
c AS (SELECT n.*, w.date AS weather_date, w.avg_temp, w.avg_precip,
             row_number() OVER (PARTITION BY n.rid
                                ORDER BY abs(date_diff('day', w.date, n.end_date)), w.date) AS rn
      FROM n LEFT JOIN w ON abs(date_diff('day', w.date, n.end_date)) <= 7)
SELECT disease, year, week, end_date, value, weather_date, avg_temp, avg_precip
FROM c WHERE rn = 1
"""

SEARCH_ASOF_MATCH_SQL = f"""
WITH n AS (SELECT *, row_number() OVER () AS rid
           FROM ({_NATIONAL_SQL}),
                (VALUES ('インフルエンザ'), ('風邪'), ('熱'), ('咳')) k(keyword)),
s AS ({SEARCH_NATIONAL_MEAN_SQL}),
c AS (SELECT n.*, s.date AS search_date, s.hits,
             row_number() OVER (PARTITION BY n.rid
                                ORDER BY abs(date_diff('day', s.date, n.end_date)), s.date) AS rn
      FROM n LEFT JOIN s ON s.keyword = n.keyword
                        AND abs(date_diff('day', s.date, n.end_date)) <= 35)
SELECT disease, keyword, year, week, end_date, value, search_date, hits FROM c WHERE rn = 1
"""


def _class_sql(r: str) -> str:
    return (f"CASE WHEN {r} IS NULL THEN NULL WHEN round({r}, 3) < -0.1 THEN 'negative' "
            f"WHEN round({r}, 3) > 0.1 THEN 'positive' ELSE 'weak' END")


def _corr_sql(y: str, x: str) -> str:
    return (f"CASE WHEN var_pop(CASE WHEN {y} IS NOT NULL THEN {x} END) > 0 "
            f"AND var_pop(CASE WHEN {x} IS NOT NULL THEN {y} END) > 0 "
            f"THEN corr({y}, {x}) END")


WEATHER_CORRELATION_SQL = f"""
WITH m AS (SELECT * FROM ({WEATHER_ASOF_MATCH_SQL}) WHERE avg_temp IS NOT NULL),
s AS (SELECT disease, CAST(count(*) AS BIGINT) AS n,
             {_corr_sql('CAST(value AS DOUBLE)', 'avg_temp')} AS r_temp,
             {_corr_sql('CAST(value AS DOUBLE)', 'avg_precip')} AS r_precip
      FROM m GROUP BY disease)
SELECT disease, n, r_temp, r_precip, {_class_sql('r_temp')} AS temp_class,
       {_class_sql('r_precip')} AS precip_class
FROM s WHERE n > 10
"""

SEARCH_CORRELATION_SQL = f"""
WITH m AS (SELECT * FROM ({SEARCH_ASOF_MATCH_SQL}) WHERE hits IS NOT NULL),
s AS (SELECT disease, keyword, CAST(count(*) AS BIGINT) AS n,
             {_corr_sql('CAST(value AS DOUBLE)', 'hits')} AS r
      FROM m GROUP BY disease, keyword)
SELECT disease, keyword, n, r, {_class_sql('r')} AS class FROM s WHERE n > 10
"""

SCATTER_POINTS_SQL = f"""
WITH m AS (SELECT * FROM ({WEATHER_ASOF_MATCH_SQL}) WHERE avg_temp IS NOT NULL)
SELECT disease, 'temperature' AS measure, end_date, round(avg_temp, 1) AS x,
       CAST(value AS BIGINT) AS y FROM m
UNION ALL
SELECT disease, 'precipitation', end_date, round(avg_precip, 1), CAST(value AS BIGINT) FROM m
"""

COVARIATE_JOIN_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM case_reports
           WHERE metric = '報告' AND prefecture NOT IN ('全国', '不明')),
w AS (SELECT prefecture, date, CAST(avg(CAST(temperature AS DECIMAL(30,10))) AS DOUBLE) AS temperature,
             CAST(avg(CAST(humidity AS DECIMAL(30,10))) AS DOUBLE) AS humidity,
             CAST(avg(CAST(precipitation AS DECIMAL(30,10))) AS DOUBLE) AS precipitation
      FROM ({WEEKLY_WEATHER_SQL}) GROUP BY ALL),
s AS (SELECT prefecture, CAST(date + INTERVAL 1 DAY AS DATE) AS date,
             avg(CAST(influenza AS DOUBLE)) AS influenza_search,
             avg(CAST(cold AS DOUBLE)) AS cold_search,
             avg(CAST(fever AS DOUBLE)) AS fever_search,
             avg(CAST(cough AS DOUBLE)) AS cough_search
      FROM search_weekly GROUP BY ALL)
SELECT c.disease, c.prefecture, c.start_date AS date, CAST(c.value AS DOUBLE) AS reported_cases,
       w.temperature, w.humidity, w.precipitation,
       s.influenza_search, s.cold_search, s.fever_search, s.cough_search
FROM c LEFT JOIN w ON w.prefecture = c.prefecture AND w.date = c.start_date
LEFT JOIN s ON s.prefecture = c.prefecture AND s.date = c.start_date
"""
