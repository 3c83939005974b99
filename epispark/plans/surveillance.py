"""Surveillance jobs over the tidy table: unusual weeks, and counts that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark import tables
from epispark.functions.labels import CUMULATIVE, NATIONWIDE, REPORTED, UNKNOWN
from epispark.operators.panels import prefectural_rows, task_count

BASELINE_YEARS = 5
DEVIATIONS = 2


def outbreak_alerts(spark: SparkSession, tables_dir: str, years: int = BASELINE_YEARS,
                    deviations: float = DEVIATIONS) -> DataFrame:
    """Weeks in which a place reported unusually many cases for the time of year.

    A week is compared with the same week of each of the earlier ``years`` and its
    two neighbours: it is listed when its cases exceed their mean by more than
    ``deviations`` sample standard deviations.  Weeks lacking any of these are
    not judged.  Repeated rows count once.
    """
    monday = F.date_add(F.trunc(F.make_date("year", F.lit(1), F.lit(4)), "week"), 7 * (F.col("week") - 1))
    key = ["disease", "prefecture", "week_start"]
    # One shuffle serves both the removal of repeated rows and the sums.
    tidy = tables.case_reports(spark, tables_dir)
    reports = prefectural_rows(tidy).withColumn("week_start", monday.cast("date"))
    weekly = (reports.repartition(task_count(tidy), *key).distinct().groupBy(*key)
              .agg(F.sum("value").cast("bigint").alias("cases")))
    # 1970-01-05 was a Monday, so whole weeks since then number the weeks.
    number = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    series = Window.partitionBy("disease", "prefecture").orderBy("number")
    past = [column for k in range(1, years + 1) for column in (
        pick("cases").over(series.rangeBetween(-52 * k - 1, -52 * k + 1)).alias(f"{name}{k}")
        for name, pick in (("weeks", F.count), ("sum", F.sum), ("spread", F.var_pop)))]

    def total(term):
        return sum((term(k) for k in range(2, years + 1)), term(1))

    judged = (weekly.withColumn("number", number).select("*", *past).where(total(lambda k: F.col(f"weeks{k}")) == 3 * years)
              .withColumn("expected", total(lambda k: F.col(f"sum{k}")) / (3 * years)))
    # Squared distances from the mean of all: those within each year's three weeks, and those of the years' means.
    squares = total(lambda k: 3 * (F.col(f"spread{k}") + F.pow(F.col(f"sum{k}") / 3 - F.col("expected"), F.lit(2))))
    judged = judged.withColumn("upper_limit", F.col("expected") + deviations * F.sqrt(squares / (3 * years - 1)))
    return (judged.where(F.col("cases") > F.round("upper_limit", 6))
            .select("disease", "prefecture", "week_start", "cases", "expected", "upper_limit"))


def count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported counts that contradict each other, one row per failed check.

    ``national``: the nationwide count differs from the sum over places.
    ``cumulative``: the cumulative count did not grow by the week's count since
    the week before (since 0 in week 1).  A check is made only where all its
    figures exist.  Repeated rows count once; unknown diseases and places are
    left out.
    """
    stored = tables.case_reports(spark, tables_dir)
    tidy = stored.where(
        (F.col("disease") != UNKNOWN) & (F.col("prefecture") != UNKNOWN) & F.col("metric").isin(REPORTED, CUMULATIVE))
    # Everything below groups by disease and year, so that the reports are shuffled once.
    counts = (tidy.repartition(task_count(stored), "disease", "year").distinct().groupBy("disease", "prefecture", "year", "week")
              .agg(*[F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias(name)
                     for name, metric in (("reported", REPORTED), ("total", CUMULATIVE))]))
    is_national = F.col("prefecture") == NATIONWIDE
    national = (counts.groupBy("disease", "year", "week")
                .agg(F.sum(F.when(~is_national, F.col("reported"))).alias("expected"),
                     F.sum(F.when(is_national, F.col("reported"))).alias("found"))
                .select(F.lit("national").alias("check"), "disease", F.lit(NATIONWIDE).alias("prefecture"),
                        "year", "week", "expected", "found"))
    week_before = Window.partitionBy("disease", "prefecture", "year").orderBy("week").rangeBetween(-1, -1)
    before = F.when(F.col("week") == 1, F.lit(0)).otherwise(F.max("total").over(week_before))
    cumulative = counts.select(F.lit("cumulative").alias("check"), "disease", "prefecture", "year", "week",
                               F.col("reported").alias("expected"), (F.col("total") - before).alias("found"))
    return (national.union(cumulative).where(F.col("expected") != F.col("found"))
            .select("check", "disease", "prefecture", F.col("year").cast("int").alias("year"),
                    F.col("week").cast("int").alias("week"), F.col("expected").cast("bigint").alias("expected"),
                    F.col("found").cast("bigint").alias("found")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

OUTBREAK_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM case_reports WHERE metric = '報告' AND prefecture NOT IN ('全国', '不明')),
w AS (SELECT disease, prefecture,
             CAST(date_trunc('week', make_date(CAST(year AS INTEGER), 1, 4)) AS DATE) + 7 * (CAST(week AS INTEGER) - 1) AS week_start,
             CAST(sum(value) AS BIGINT) AS cases FROM d GROUP BY ALL),
b AS (SELECT w.disease, w.prefecture, w.week_start, w.cases, avg(p.cases) AS expected,
             avg(p.cases) + 2 * stddev_samp(p.cases) AS upper_limit
      FROM w, (SELECT 52 * k + s AS back FROM range(1, 6) a(k), range(-1, 2) b(s)) o, w p
      WHERE p.disease = w.disease AND p.prefecture = w.prefecture AND p.week_start = w.week_start - CAST(7 * o.back AS INTEGER)
      GROUP BY ALL HAVING count(*) = 15)
SELECT * FROM b WHERE cases > round(upper_limit, 6)
"""

COUNT_RECONCILIATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM case_reports WHERE disease <> '不明' AND prefecture <> '不明'),
c AS (SELECT disease, prefecture, metric, year, week, sum(value) AS v FROM d GROUP BY ALL),
r AS (SELECT * FROM c WHERE metric = '報告'), t AS (SELECT * FROM c WHERE metric = '累積'),
a AS (SELECT 'national' AS "check", n.disease, n.prefecture, n.year, n.week, sum(p.v) AS expected, n.v AS found
      FROM r n JOIN r p ON p.disease = n.disease AND p.year = n.year AND p.week = n.week AND p.prefecture <> '全国'
      WHERE n.prefecture = '全国' GROUP BY ALL
      UNION ALL
      SELECT 'cumulative', r.disease, r.prefecture, r.year, r.week, r.v, t.v - CASE WHEN r.week = 1 THEN 0 ELSE b.v END
      FROM r JOIN t ON t.disease = r.disease AND t.prefecture = r.prefecture AND t.year = r.year AND t.week = r.week
      LEFT JOIN t b ON b.disease = r.disease AND b.prefecture = r.prefecture AND b.year = r.year AND b.week = r.week - 1)
SELECT "check", disease, prefecture, CAST(year AS INTEGER) AS year, CAST(week AS INTEGER) AS week,
       CAST(expected AS BIGINT) AS expected, CAST(found AS BIGINT) AS found
FROM a WHERE expected <> found
"""
