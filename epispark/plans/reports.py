"""Report jobs: the tidy table's validation report and the trend report's datasets.

Both read their inputs once.  The validation report computes every figure in
a single grouping-sets aggregation over the tidy table (one scan, one
shuffle).  The trend report selects the reported rows once, cuts their
lineage into the shared checkpoint folder and builds all of its datasets
from that much smaller panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import tables
from epispark.functions.display import fixed2, grouped
from epispark.functions.labels import KNOWN_METRICS, NATIONWIDE, REPORTED, UNKNOWN
from epispark.operators import regional, seasonal
from epispark.operators.panels import rank_by_order
from epispark.plans import covariates
from epispark.plans.trends import NATIONAL_COLUMNS
from epispark.session import output_location

REPORT_COLUMNS = ("section", "item", "label", "n", "total", "mean", "max", "text", "warning",
                  "display")

_SETS = {  # grouping-set id -> what it groups
    "prefecture": ["prefecture"],
    "disease": ["disease"],
    "metric": ["metric"],
    "weekly": ["year", "week"],
    "overview": [],
}


def quality_figures(tidy: DataFrame) -> DataFrame:
    """All grouped figures of the validation report in one aggregation.

    One row per prefecture, disease, metric, (year, week) and one overall row,
    told apart by ``section``.  Only hash-aggregatable functions are used so
    partial aggregation runs map-side in fixed-size buffers; the exact median
    is a separate aggregation (see ``median_line``).
    """
    keys = ["prefecture", "disease", "metric", "year", "week"]
    gid = F.grouping_id(*keys)
    value = F.col("value")
    sets = [[F.col(k) for k in cols] for cols in _SETS.values()]
    figures = tidy.groupingSets(sets, *keys).agg(
        gid.alias("_gid"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.sum(value).cast("bigint").alias("total"),
        F.avg(value.cast("double")).alias("mean"),
        F.max(value).cast("bigint").alias("max"),
        F.min(value).cast("bigint").alias("min"),
        F.count_if(value == 0).cast("bigint").alias("n_zero"),
        F.count_if(value.isNull()).cast("bigint").alias("n_null"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"))
    section = F.lit(None).cast("string")
    # grouping_id sets bit (n-1-i) for each key i that is *not* grouped.
    for name, cols in _SETS.items():
        bits = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in cols)
        section = F.when(F.col("_gid") == bits, F.lit(name)).otherwise(section)
    return figures.withColumn("section", section)


def _line(section, item, label=None, n=None, total=None, mean=None, mx=None, text=None,
          warning=None) -> list:
    def lit(v, t):
        return v if isinstance(v, F.Column) else F.lit(v).cast(t)
    return [lit(section, "string").alias("section"), lit(item, "string").alias("item"),
            lit(label, "string").alias("label"), lit(n, "bigint").alias("n"),
            lit(total, "bigint").alias("total"), lit(mean, "double").alias("mean"),
            lit(mx, "bigint").alias("max"), lit(text, "string").alias("text"),
            lit(warning, "string").alias("warning")]


def quality_report(spark: SparkSession, tables_dir: str,
                   expected_metrics=KNOWN_METRICS) -> DataFrame:
    """The validation report of the tidy table as report lines.

    Sections: ``overview`` (row count, first start and last end date),
    ``prefecture`` / ``disease`` / ``metric`` (distinct count, one line per
    label with its row count, sum and mean, and a warning line when the
    unknown label occurs or the metric set differs from the expected pair),
    ``values`` (min, max, mean, median, zero and null counts) and ``weekly``
    (rows, mean and maximum per bulletin week).  ``warning`` is null on
    ordinary lines; ``display`` joins the line's figures as report text
    (grouped integers, two-decimal means).
    """
    tidy = tables.case_reports(spark, tables_dir)
    figures = quality_figures(tidy).persist()
    try:
        figures.count()
        lines = [_overview_lines(figures), _weekly_lines(figures), median_line(tidy)]
        for dim in ("prefecture", "disease", "metric"):
            lines.append(_label_lines(figures, dim))
            lines.append(_count_line(figures, dim))
        lines.append(_unknown_warnings(figures))
        lines.append(_metric_warning(figures, expected_metrics))
        report = lines[0]
        for part in lines[1:]:
            report = report.unionByName(part)
        report = report.withColumn("display", F.concat_ws(
            " | ", grouped("n"), grouped("total"), fixed2("mean"), grouped("max"), F.col("text")))
        out = output_location(spark, "quality_report")
        report.write.mode("overwrite").parquet(out)
    finally:
        figures.unpersist()
    return spark.read.parquet(out).select(*REPORT_COLUMNS)


def _overview_lines(figures: DataFrame) -> DataFrame:
    o = figures.where(F.col("section") == "overview")
    items = F.explode(F.array(
        F.struct(*_line("overview", "total_rows", n=F.col("n"))),
        F.struct(*_line("overview", "first_start_date",
                        text=F.col("first_start").cast("string"))),
        F.struct(*_line("overview", "last_end_date", text=F.col("last_end").cast("string"))),
        F.struct(*_line("values", "min", n=F.col("min"))),
        F.struct(*_line("values", "max", n=F.col("max"))),
        F.struct(*_line("values", "mean", mean=F.col("mean"))),
        F.struct(*_line("values", "zero_count", n=F.col("n_zero"))),
        F.struct(*_line("values", "null_count", n=F.col("n_null"))),
    ))
    return o.select(items.alias("l")).select("l.*")


def median_line(tidy: DataFrame) -> DataFrame:
    """Exact (interpolated) median of ``value``.

    Values are first counted per distinct value (a hash aggregation with a
    map-side combine), and the median is taken over that weighted histogram,
    so the exact percentile never buffers every row of the table.
    """
    histogram = tidy.groupBy("value").agg(F.count(F.lit(1)).alias("_n"))
    return histogram.agg(F.percentile("value", F.lit(0.5), F.col("_n")).alias("_m")).select(
        *_line("values", "median", mean=F.col("_m")))


def _weekly_lines(figures: DataFrame) -> DataFrame:
    w = figures.where(F.col("section") == "weekly")
    label = F.format_string("%d-%02d", F.col("year"), F.col("week"))
    return w.select(*_line("weekly", "week", label=label, n=F.col("n"),
                           mean=F.col("mean"), mx=F.col("max")))


def _label_lines(figures: DataFrame, dim: str) -> DataFrame:
    g = figures.where(F.col("section") == dim)
    return g.select(*_line(dim, "label", label=F.col(dim), n=F.col("n"), total=F.col("total"),
                           mean=F.col("mean")))


def _count_line(figures: DataFrame, dim: str) -> DataFrame:
    g = figures.where(F.col("section") == dim)
    return g.agg(F.count(F.lit(1)).cast("bigint").alias("_n")).select(
        *_line(dim, "distinct_count", n=F.col("_n")))


def _unknown_warnings(figures: DataFrame) -> DataFrame:
    parts = []
    for dim in ("prefecture", "disease"):
        g = figures.where((F.col("section") == dim) & (F.col(dim) == UNKNOWN))
        parts.append(g.select(*_line(dim, "warning", label=F.col(dim), n=F.col("n"),
                                     total=F.col("total"), mean=F.col("mean"),
                                     warning=f"unknown {dim} present")))
    return parts[0].unionByName(parts[1])


def _metric_warning(figures: DataFrame, expected) -> DataFrame:
    observed = figures.where(F.col("section") == "metric").agg(
        F.array_sort(F.collect_list(F.col("metric").cast("string"))).alias("seen"))
    wanted = F.array(*[F.lit(m) for m in sorted(expected)])
    extra = F.array_except("seen", wanted)
    missing = F.array_except(wanted, "seen")
    differs = (F.size(extra) > 0) | (F.size(missing) > 0)
    text = F.concat(F.lit("extra: "), F.array_join(extra, ","),
                    F.lit("; missing: "), F.array_join(missing, ","))
    return observed.where(differs).select(
        *_line("metric", "warning", text=text, warning="unexpected metric set"))


# --- trend report -----------------------------------------------------------

TREND_COLUMNS = ("dataset", "disease", "rows", "json")


def _as_documents(name: str, df: DataFrame) -> DataFrame:
    """One JSON array per disease of a dataset, ordered by its leading columns."""
    cols = [c for c in df.columns if c != "disease"]
    disease = F.col("disease") if "disease" in df.columns else F.lit(None).cast("string")
    grouped = df.select(disease.alias("disease"), F.struct(*cols).alias("_r"))
    return grouped.groupBy("disease").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.to_json(F.array_sort(F.collect_list("_r")), {"ignoreNullFields": "false"})
        .alias("json")).select(F.lit(name).alias("dataset"), "disease", "rows", "json")


def trend_datasets(spark: SparkSession, tables_dir: str, reported: DataFrame) -> dict:
    """Every dataset and headline figure of the trend report, from the reported rows."""
    national = reported.where(F.col("prefecture") == NATIONWIDE).select(*NATIONAL_COLUMNS)
    prefs = reported.where(~F.col("prefecture").isin(NATIONWIDE, UNKNOWN)).select(
        "disease", "prefecture", "year", "value")
    places = tables.places(spark, tables_dir)
    peaks = seasonal.season_peaks(national)
    pivot = regional.heatmap_pivot(prefs, places)
    return {
        "weekly_series": rank_by_order(national, ["disease"], "end_date", "pos").select(
            "disease", "pos", "year", "week", "end_date", "value"),
        "season_overlay": seasonal.season_overlay(national),
        "year_overlay": seasonal.year_overlay(national),
        "annual_totals": seasonal.annual_totals(national),
        "monthly_mean": seasonal.monthly_mean(national),
        "season_peaks": peaks,
        "prefecture_ranking": regional.prefecture_ranking(prefs),
        "region_year_totals": regional.region_year_totals(prefs, places),
        "heatmap_cells": regional.heatmap_cells(pivot),
        "scatter_points": covariates.scatter_points(spark, tables_dir, cases=national),
        "weather_correlation": covariates.weather_correlation(spark, tables_dir, cases=national),
        "search_correlation": covariates.search_correlation(spark, tables_dir, cases=national),
        "summary_kpis": seasonal.summary_kpis(national),
        "baseline_comparison": seasonal.baseline_comparison(national),
        "largest_season": seasonal.largest_season(peaks),
        "mean_peak_week": seasonal.mean_peak_week(peaks),
        "first_threshold_crossing": seasonal.first_threshold_crossing(national),
        "top_share": regional.top_share(prefs),
    }


def trend_report(spark: SparkSession, tables_dir: str,
                 output_dir: str | None = None) -> DataFrame:
    """Build every trend-report dataset in one run and store them as JSON documents.

    The reported rows (metric 報告, all places but the unknown one) are
    selected once and checkpointed; the datasets are then built from them
    and written as one table of (dataset, disease, rows, json), one folder
    per dataset.  Returns a reader over that table.
    """
    tidy = tables.case_reports(spark, tables_dir)
    reported = tidy.where((F.col("metric") == REPORTED) & (F.col("prefecture") != UNKNOWN)) \
        .select("disease", "prefecture", "year", "week", "start_date", "end_date", "value")
    reported = reported.checkpoint(eager=True)
    docs = None
    for name, df in trend_datasets(spark, tables_dir, reported).items():
        part = _as_documents(name, df)
        docs = part if docs is None else docs.unionByName(part)
    out = output_location(spark, "trend_report", output_dir)
    docs.write.mode("overwrite").partitionBy("dataset").parquet(out)
    return spark.read.parquet(out).select(*TREND_COLUMNS)
