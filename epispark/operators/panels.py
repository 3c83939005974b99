"""Selecting weekly panels out of the tidy fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epispark.functions.labels import NATIONWIDE, REPORTED, UNKNOWN


def national_rows(tidy: DataFrame, metric: str = REPORTED,
                  disease: str | None = None) -> DataFrame:
    """The bulletin's own nationwide rows (not a sum over places) of one metric.

    Optionally restricted to one disease; repeated rows are kept.
    """
    cond = (F.col("prefecture") == NATIONWIDE) & (F.col("metric") == metric)
    if disease is not None:
        cond = cond & (F.col("disease") == disease)
    return tidy.where(cond)


def prefectural_rows(tidy: DataFrame, metric: str = REPORTED,
                     disease: str | None = None) -> DataFrame:
    """Rows of individual places: neither the nationwide nor the unknown row."""
    cond = (F.col("metric") == metric) & ~F.col("prefecture").isin(NATIONWIDE, UNKNOWN)
    if disease is not None:
        cond = cond & (F.col("disease") == disease)
    return tidy.where(cond)


# Rows that a task holds at once, to sort them or to find repeated ones.
TASK_ROWS = 500_000


def task_count(df: DataFrame) -> int:
    """Tasks for the rows of ``df``: one per core, or more so that none gets over ``TASK_ROWS`` on average.

    Of a stored table, only the row counts in its files' footers are read.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // TASK_ROWS))


def rank_by_order(df: DataFrame, by: list[str], order: str, name: str = "pos") -> DataFrame:
    """SQL ``rank()`` of ``order`` within ``by``, without a window over raw rows.

    Rows are first counted per (by, order) value, which is a partial
    aggregation; the running count runs over those few distinct values; the
    rank is joined back on (by, order).  A group holding a large share of all
    rows therefore never lands in a single task.
    """
    counts = df.groupBy(*by, order).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(order)
    ranks = counts.select(
        *by, order,
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    ranks = ranks.select(*by, order,
                         (F.coalesce(F.col("_before"), F.lit(0)) + 1).cast("int").alias(name))
    return df.join(ranks, on=[*by, order], how="inner")


ALL_KEYS = "all"


def select_keys(df: DataFrame, key: str, wanted=None) -> DataFrame:
    """Rows whose ``key`` is in ``wanted``; ``None`` or a list holding 'all' keeps every row.

    The wanted list is supplied by the caller (a handful of codes), so it is
    matched as a literal ``IN`` predicate, which Parquet scans push down.
    """
    if wanted is None:
        return df
    wanted = [str(w) for w in wanted]
    if ALL_KEYS in wanted:
        return df
    return df.where(F.col(key).isin(*wanted))
