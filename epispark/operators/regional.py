"""Analytics over prefectural rows: rankings, regional totals, heatmaps.

Raw rows are first reduced to totals per (disease, prefecture[, year]) with a
partial aggregation; every later step (windows, joins with the places
dimension) runs on those totals, whose size is bounded by diseases x places x
years however many rows the fact table holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HEATMAP_YEARS = (2013, 2025)


def prefecture_totals(prefectural: DataFrame) -> DataFrame:
    return (prefectural.groupBy("disease", "prefecture")
            .agg(F.sum("value").cast("bigint").alias("total")))


def ranked_prefectures(prefectural: DataFrame) -> DataFrame:
    """Totals with ``rank``: total descending, then name in code-point order."""
    totals = prefecture_totals(prefectural)
    w = Window.partitionBy("disease").orderBy(F.desc("total"), F.asc("prefecture"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def prefecture_ranking(prefectural: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` prefectures per disease by all-time total."""
    return (ranked_prefectures(prefectural).where(F.col("rank") <= k)
            .select("disease", "rank", "prefecture", "total"))


def top_share(prefectural: DataFrame, k: int = 5) -> DataFrame:
    """Share (percent) of the top ``k`` prefectures in the prefectural total.

    ``names`` joins the top names with '・' in rank order.
    """
    ranked = ranked_prefectures(prefectural)
    top = F.col("rank") <= k
    agg = ranked.groupBy("disease").agg(
        F.sum("total").alias("_all"),
        F.sum(F.when(top, F.col("total"))).alias("_top"),
        F.sort_array(F.collect_list(F.when(top, F.struct("rank", "prefecture")))).alias("_names"))
    share = F.when(F.col("_all") != 0,
                   F.try_divide(F.col("_top").cast("double"), F.col("_all").cast("double")) * 100)
    return agg.select(
        "disease",
        F.array_join(F.transform("_names", lambda x: x["prefecture"]), "・").alias("names"),
        share.alias("share_pct"))


def region_year_totals(prefectural: DataFrame, places: DataFrame) -> DataFrame:
    """Totals per disease, region and bulletin year; unmatched places drop out."""
    per_place = (prefectural.groupBy("disease", "prefecture", "year")
                 .agg(F.sum("value").alias("value")))
    dim = places.select("prefecture", "region")
    return (per_place.join(dim, "prefecture", "inner")
            .groupBy("disease", "region", "year")
            .agg(F.sum("value").cast("bigint").alias("value")))


def heatmap_pivot(prefectural: DataFrame, places: DataFrame,
                  years=HEATMAP_YEARS) -> DataFrame:
    """Prefecture x year matrix of totals, one row per disease and places row.

    Every place of the dimension appears for every disease that has
    prefectural rows, with 0 where it reported nothing; labels that are not in
    the dimension are left out.  The year columns come from the given range,
    so the pivot needs no pass over the data to find them.
    """
    lo, hi = years
    year_list = list(range(lo, hi + 1))
    totals = (prefectural.where(F.col("year").between(lo, hi))
              .groupBy("disease", "prefecture")
              .pivot("year", year_list)
              .agg(F.sum("value")))
    diseases = prefectural.select("disease").distinct()
    dim = places.select("ordinal", "prefecture")
    # Every (disease, place) cell: each disease expands to the dimension's
    # ordinal range, which is then matched to the places rows by ordinal.
    grid = diseases.select(
        "disease",
        F.explode(F.sequence(places.select(F.min("ordinal")).scalar(),
                             places.select(F.max("ordinal")).scalar())).alias("ordinal"))
    grid = grid.join(dim, "ordinal", "inner")
    cells = grid.join(totals, ["disease", "prefecture"], "left")
    return cells.select(
        "disease", F.col("ordinal").cast("int").alias("ordinal"), "prefecture",
        *[F.coalesce(F.col(str(y)), F.lit(0)).cast("bigint").alias(f"y{y}") for y in year_list])


def heatmap_cells(pivot: DataFrame, years=HEATMAP_YEARS) -> DataFrame:
    """Long form of the matrix with 0-based positions and a display intensity.

    ``intensity = round(least(2 v / max v, 1), 2)`` with the maximum over the
    disease's cells; null when that maximum is 0.
    """
    lo, hi = years
    year_cols = [f"y{y}" for y in range(lo, hi + 1)]
    long = pivot.unpivot(["disease", "ordinal", "prefecture"], year_cols, "ycol", "v")
    long = long.select(
        "disease",
        (F.substring("ycol", 2, 4).cast("int") - lo).alias("x"),
        (F.col("ordinal") - 1).cast("int").alias("y"),
        F.col("v").cast("bigint").alias("v"))
    peak = long.groupBy("disease").agg(F.max("v").alias("_max"))
    ratio = F.try_divide(2 * F.col("v").cast("double"), F.col("_max").cast("double"))
    return (long.join(peak, "disease", "inner")
            .select("disease", "x", "y", "v",
                    F.when(F.col("_max") != 0, F.round(F.least(ratio, F.lit(1.0)), 2))
                    .alias("intensity")))
