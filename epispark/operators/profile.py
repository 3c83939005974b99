"""Quality profile of the tidy fact table.

All figures are single-pass partial aggregations over the whole table; the
exact median is taken over a count per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.functions.labels import KNOWN_METRICS, UNKNOWN

DIMENSIONS = ("prefecture", "disease", "metric")


def dataset_extent(tidy: DataFrame) -> DataFrame:
    return tidy.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                    F.min("start_date").alias("min_start_date"),
                    F.max("end_date").alias("max_end_date"))


def dimension_domains(tidy: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Distinct values per label dimension, with a count and an unknown flag.

    A null label would count as one more distinct value but is not listed.
    Values are sorted by code point (UTF-8 byte order).
    """
    long = tidy.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("label"))
        for d in dimensions])).alias("d")).select("d.*")
    distinct = long.distinct()
    return distinct.groupBy("dimension").agg(
        (F.count("label") + F.max(F.col("label").isNull().cast("int"))).cast("bigint")
        .alias("n_distinct"),
        F.sort_array(F.collect_list("label")).alias("values"),
        F.coalesce(F.bool_or(F.col("label") == UNKNOWN), F.lit(False)).alias("has_unknown"))


def label_stats(tidy: DataFrame, dimension: str) -> DataFrame:
    """Row count, sum and mean of values per label of one dimension."""
    return tidy.groupBy(dimension).agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.sum("value").cast("bigint").alias("total_value"),
        F.avg(F.col("value").cast("double")).alias("mean_value"))


def unknown_stats(tidy: DataFrame) -> DataFrame:
    """The unknown bucket of the prefecture and disease dimensions."""
    parts = []
    for dim in ("prefecture", "disease"):
        parts.append(label_stats(tidy.where(F.col(dim) == UNKNOWN), dim)
                     .select(F.lit(dim).alias("dimension"), "record_count",
                             "total_value", "mean_value"))
    return parts[0].unionByName(parts[1])


def value_profile(tidy: DataFrame) -> DataFrame:
    """Min, max, mean, exact median, zero count and null count of ``value``."""
    v, n = F.col("value"), F.col("n")
    counted = tidy.groupBy("value").agg(F.count(F.lit(1)).alias("n"))

    def rows(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0)).cast("bigint")

    return counted.agg(
        F.min(v).cast("bigint").alias("min_value"), F.max(v).cast("bigint").alias("max_value"),
        F.try_divide(F.sum(v.cast("double") * n), rows(v.isNotNull())).alias("mean_value"),
        F.percentile(v, F.lit(0.5), n).cast("double").alias("median_value"),
        rows(v == 0).alias("n_zero"), rows(v.isNull()).alias("n_null"))


def weekly_stats(tidy: DataFrame) -> DataFrame:
    return tidy.groupBy("year", "week").agg(
        F.count(F.lit(1)).cast("bigint").alias("records_per_week"),
        F.avg(F.col("value").cast("double")).alias("mean_value"),
        F.max("value").cast("bigint").alias("max_value"))


def metric_domain_check(spark: SparkSession, tidy: DataFrame,
                        expected=KNOWN_METRICS) -> DataFrame:
    """Metric labels outside the expected set ('extra') and expected ones absent ('missing')."""
    observed = tidy.select(F.col("metric").cast("string").alias("metric")).distinct()
    wanted = spark.createDataFrame([(m,) for m in expected], "metric string")
    extra = observed.subtract(wanted).select(F.lit("extra").alias("kind"), "metric")
    missing = wanted.subtract(observed).select(F.lit("missing").alias("kind"), "metric")
    return extra.unionByName(missing)
