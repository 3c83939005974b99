"""Regional jobs over prefectural rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epispark import tables
from epispark.operators import regional
from epispark.operators.panels import prefectural_rows

PREFECTURAL_COLUMNS = ("disease", "prefecture", "year", "value")


def prefectural(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prefectural_rows(tables.case_reports(spark, tables_dir)).select(*PREFECTURAL_COLUMNS)


def prefecture_ranking(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return regional.prefecture_ranking(prefectural(spark, tables_dir), k)


def top_share(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return regional.top_share(prefectural(spark, tables_dir), k)


def region_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional.region_year_totals(prefectural(spark, tables_dir),
                                       tables.places(spark, tables_dir))


def heatmap_pivot(spark: SparkSession, tables_dir: str, years=regional.HEATMAP_YEARS) -> DataFrame:
    return regional.heatmap_pivot(prefectural(spark, tables_dir),
                                  tables.places(spark, tables_dir), years)


def heatmap_cells(spark: SparkSession, tables_dir: str, years=regional.HEATMAP_YEARS) -> DataFrame:
    return regional.heatmap_cells(heatmap_pivot(spark, tables_dir, years), years)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

PREFECTURAL_ROWS_SQL = """
    SELECT disease, prefecture, year, value FROM case_reports
    WHERE metric = '報告' AND prefecture NOT IN ('全国', '不明')"""

RANKED_PREFECTURES_SQL = f"""
    SELECT disease, prefecture, CAST(sum(value) AS BIGINT) AS total,
           CAST(row_number() OVER (PARTITION BY disease ORDER BY sum(value) DESC, prefecture)
                AS INTEGER) AS rank
    FROM ({PREFECTURAL_ROWS_SQL}) GROUP BY disease, prefecture"""

PREFECTURE_RANKING_SQL = f"""
SELECT disease, rank, prefecture, total FROM ({RANKED_PREFECTURES_SQL}) WHERE rank <= 20
"""

TOP_SHARE_SQL = f"""
SELECT disease,
       string_agg(prefecture, '・' ORDER BY rank) FILTER (WHERE rank <= 5) AS names,
       CASE WHEN sum(total) <> 0
            THEN sum(total) FILTER (WHERE rank <= 5) / sum(total) * 100 END AS share_pct
FROM ({RANKED_PREFECTURES_SQL}) GROUP BY disease
"""

REGION_YEAR_TOTALS_SQL = f"""
SELECT r.disease, p.region, r.year, CAST(sum(r.value) AS BIGINT) AS value
FROM ({PREFECTURAL_ROWS_SQL}) r JOIN places p ON p.prefecture = r.prefecture
GROUP BY ALL
"""

HEATMAP_PIVOT_SQL = f"""
WITH r AS ({PREFECTURAL_ROWS_SQL}),
t AS (SELECT disease, prefecture, year, sum(value) AS v FROM r GROUP BY ALL),
g AS (SELECT d.disease, p.ordinal, p.prefecture
      FROM (SELECT DISTINCT disease FROM r) d, places p)
SELECT g.disease, g.ordinal, g.prefecture,
""" + ",\n".join(
    f"       CAST(coalesce(sum(t.v) FILTER (WHERE t.year = {y}), 0) AS BIGINT) AS y{y}"
    for y in range(2013, 2026)) + """
FROM g LEFT JOIN t ON t.disease = g.disease AND t.prefecture = g.prefecture
GROUP BY g.disease, g.ordinal, g.prefecture
"""

HEATMAP_CELLS_SQL = f"""
WITH p AS ({HEATMAP_PIVOT_SQL}),
c AS (UNPIVOT p ON {", ".join(f"y{y}" for y in range(2013, 2026))} INTO NAME ycol VALUE v),
m AS (SELECT *, max(v) OVER (PARTITION BY disease) AS mx FROM c)
SELECT disease, CAST(CAST(substr(ycol, 2) AS INTEGER) - 2013 AS INTEGER) AS x,
       CAST(ordinal - 1 AS INTEGER) AS y, CAST(v AS BIGINT) AS v,
       CASE WHEN mx <> 0 THEN round(least(2.0 * v / mx, 1.0), 2) END AS intensity
FROM m
"""
