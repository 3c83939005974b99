"""Forecast jobs: model-input windows, their normalised and patched forms,
tuned-parameter lookup and batch scoring with per-prefecture linear models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import tables
from epispark.operators.tensors import channel_patches as patch_expr
from epispark.operators.tensors import layer_norm_steps, linear_score
from epispark.operators.timeseries import trailing_windows
from epispark.plans.features import FEATURE_TABLE_SQL as _FEATURES_SQL
from epispark.plans.features import feature_frame
from epispark.session import output_location

DEFAULT_DISEASE = "インフルエンザ"   # influenza
SEQ_LEN = 64
HORIZONS = (1, 2, 3, 4)
MODEL_FEATURES = ["reported_cases", "temperature", "humidity", "precipitation", "influenza_search"]
FORECAST_SCHEMA = "prefecture_code string, origin date, horizon int, forecast double, scored boolean"
# Keys of a tuned-parameter object that configure the model; all other keys
# are training settings.
MODEL_KEYS = ("d_model", "n_heads", "patch_len", "dropout", "revin", "input_norm", "output_norm")


def windows_of(features: DataFrame, places: DataFrame, seq_len: int = SEQ_LEN,
               horizons=HORIZONS) -> DataFrame:
    """Model-input windows per prefecture code, one row per horizon."""
    dim = places.select("prefecture", "prefecture_code")
    coded = features.join(dim, "prefecture", "inner")
    windows = trailing_windows(coded, ["prefecture_code"], ["date", "reported_cases"],
                               MODEL_FEATURES, seq_len)
    return windows.select(
        "prefecture_code", "origin",
        F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"), "x")


def sequence_windows(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE,
                     seq_len: int = SEQ_LEN) -> DataFrame:
    """Every run of ``seq_len`` consecutive weekly feature vectors per prefecture,
    for each forecast horizon."""
    features = feature_frame(spark, tables_dir).where(F.col("disease") == disease)
    return windows_of(features, tables.places(spark, tables_dir), seq_len)


def feature_layer_norm(spark: SparkSession, tables_dir: str,
                       disease: str = DEFAULT_DISEASE) -> DataFrame:
    """Windows with every step normalised across its five features."""
    w = sequence_windows(spark, tables_dir, disease)
    return w.select("prefecture_code", "origin", "horizon", layer_norm_steps(F.col("x")).alias("x"))


def channel_patches(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE,
                    revin: bool = True, patch_len: int = 16, stride: int = 8) -> DataFrame:
    """Windows as per-channel patches, optionally instance-normalised."""
    w = sequence_windows(spark, tables_dir, disease)
    return w.select("prefecture_code", "origin", "horizon",
                    patch_expr(F.col("x"), len(MODEL_FEATURES), patch_len, stride, revin)
                    .alias("patches"))


def models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One linear model per (prefecture_code, horizon); stored copies collapse."""
    return (tables.read_table(spark, tables_dir, "model_weights")
            .groupBy("prefecture_code", "horizon")
            .agg(F.first("bias").alias("bias"), F.first("weights").alias("weights")))


def best_params_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tuned parameters of every (prefecture, horizon) that has a model.

    The first row (smallest row_id) of each pair is used.  Its JSON object is
    split into model settings and training settings; pairs without a row get
    ``found = false`` and null settings.
    """
    requested = (tables.read_table(spark, tables_dir, "model_weights")
                 .select(F.col("prefecture_code").try_cast("int").alias("prefecture_code"),
                         "horizon").distinct())
    first = (tables.read_table(spark, tables_dir, "tuned_params")
             .groupBy("prefecture_code", "horizon")
             .agg(F.min_by("best_params", "row_id").alias("best_params")))
    joined = requested.join(first, ["prefecture_code", "horizon"], "left")
    params = F.from_json(F.col("best_params"), "map<string,variant>")
    model_keys = F.array(*[F.lit(k) for k in MODEL_KEYS])
    model = F.map_filter(params, lambda k, v: F.array_contains(model_keys, k))
    train = F.map_filter(params, lambda k, v: ~F.array_contains(model_keys, k))
    return joined.select(
        "prefecture_code", "horizon", F.col("best_params").isNotNull().alias("found"),
        F.to_json(model).alias("model_kwargs"), F.to_json(train).alias("train_meta"))


def missing_best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested (prefecture, horizon) pairs that have no tuned parameters."""
    return (best_params_lookup(spark, tables_dir).where(~F.col("found"))
            .select("prefecture_code", "horizon"))


def forecasts_of(windows: DataFrame, model_table: DataFrame) -> DataFrame:
    """Every window with its forecast; ``scored`` is false where no model exists."""
    found = model_table.withColumn("scored", F.lit(True))
    return windows.join(found, ["prefecture_code", "horizon"], "left").select(
        "prefecture_code", "origin", "horizon",
        linear_score(F.col("x"), F.col("weights"), F.col("bias")).alias("forecast"),
        F.coalesce("scored", F.lit(False)).alias("scored"))


def unscored_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Windows that a stored ``batch_forecast`` could not score, as their (prefecture, horizon) has no model."""
    return (spark.read.schema(FORECAST_SCHEMA).parquet(output_dir).where("not scored")
            .select("prefecture_code", "origin", "horizon"))


def batch_forecast(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE,
                   output_dir: str | None = None) -> DataFrame:
    """Score every window with its prefecture's and horizon's linear model.

    The result replaces the stored copy (Parquet) and a reader over its forecasts
    is returned.  Windows without a model are stored beside them, under
    ``scored=false``; ``unscored_windows`` reads them.
    """
    out = output_location(spark, "batch_forecast", output_dir)
    result = forecasts_of(sequence_windows(spark, tables_dir, disease), models(spark, tables_dir))
    result.write.mode("overwrite").partitionBy("scored").parquet(out)
    return spark.read.schema(FORECAST_SCHEMA).parquet(out).where("scored").drop("scored")


def forecast_backtest(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE) -> DataFrame:
    """Errors of the stored models against later reports, and of repeating the last count.

    One row per prefecture code and horizon with a forecast whose target week was
    reported.  ``skill`` is the share of the naive error that the model saves,
    null when the naive forecast was never wrong.  Where a place reported a week
    more than once, the largest count is taken.
    """
    reported = (feature_frame(spark, tables_dir).where(F.col("disease") == disease)
                .join(tables.places(spark, tables_dir).select("prefecture", "prefecture_code"), "prefecture")
                .groupBy("prefecture_code", "date").agg(F.max("reported_cases").alias("cases")))
    later = reported.select("prefecture_code", F.col("date").alias("target"), F.col("cases").alias("actual"))
    at_origin = reported.select("prefecture_code", F.col("date").alias("origin"), F.col("cases").alias("naive"))
    matched = (batch_forecast(spark, tables_dir, disease)
               .withColumn("target", F.date_add("origin", 7 * F.col("horizon")))
               .join(later, ["prefecture_code", "target"]).join(at_origin, ["prefecture_code", "origin"]))
    error = F.col("forecast") - F.col("actual")
    return (matched.groupBy("prefecture_code", "horizon")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mae"))
            .withColumn("skill", F.when(F.col("naive_mae") != 0, 1 - F.try_divide("mae", "naive_mae"))))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

def _windows_sql() -> str:
    feats = ", ".join(MODEL_FEATURES)
    return f"""
WITH f AS (SELECT * FROM ({_FEATURES_SQL}) WHERE disease = '{DEFAULT_DISEASE}'),
c AS (SELECT pl.prefecture_code, f.* FROM f JOIN places pl ON pl.prefecture = f.prefecture),
w AS (SELECT prefecture_code, date AS origin,
             list([{feats}]) OVER (PARTITION BY prefecture_code ORDER BY date, reported_cases
                                   ROWS BETWEEN {SEQ_LEN - 1} PRECEDING AND CURRENT ROW) AS x
      FROM c)
SELECT prefecture_code, origin, CAST(h AS INTEGER) AS horizon, x
FROM w, (VALUES (1), (2), (3), (4)) t(h) WHERE len(x) = {SEQ_LEN}
"""


SEQUENCE_WINDOWS_SQL = _windows_sql()

FEATURE_LAYER_NORM_SQL = f"""
WITH w AS ({SEQUENCE_WINDOWS_SQL})
SELECT prefecture_code, origin, horizon,
       list_transform(x, lambda s: list_transform(s, lambda v:
           (v - list_avg(s)) / sqrt(list_aggregate(s, 'var_pop') + 1e-5))) AS x
FROM w
"""

CHANNEL_PATCHES_SQL = f"""
WITH w AS ({SEQUENCE_WINDOWS_SQL}),
c AS (SELECT prefecture_code, origin, horizon,
             list_transform(range(5), lambda ci: list_transform(x, lambda s: s[ci + 1])) AS ch
      FROM w),
n AS (SELECT prefecture_code, origin, horizon,
             list_transform(ch, lambda v: list_transform(v, lambda e:
                 (e - list_avg(v)) / sqrt(list_aggregate(v, 'var_pop') + 1e-5))) AS ch
      FROM c),
p AS (SELECT prefecture_code, origin, horizon,
             list_transform(ch, lambda v: list_concat(v, list_transform(range(8), lambda i: v[-1])))
             AS ext FROM n)
SELECT prefecture_code, origin, horizon,
       list_transform(ext, lambda e: list_transform(range(0, 57, 8), lambda s: e[s + 1:s + 16]))
       AS patches
FROM p
"""

_MODEL_KEY_LIST = ", ".join(f"'{k}'" for k in MODEL_KEYS)

BEST_PARAMS_LOOKUP_SQL = f"""
WITH r AS (SELECT DISTINCT TRY_CAST(prefecture_code AS INTEGER) AS prefecture_code, horizon
           FROM model_weights),
t AS (SELECT prefecture_code, horizon, arg_min(best_params, row_id) AS bp
      FROM tuned_params GROUP BY ALL),
j AS (SELECT r.prefecture_code, r.horizon, t.bp FROM r LEFT JOIN t USING (prefecture_code, horizon))
SELECT prefecture_code, horizon, bp IS NOT NULL AS found,
       CASE WHEN bp IS NOT NULL THEN CAST((SELECT coalesce(json_group_object(k, bp -> ('$."' || k || '"')), '{{}}')
              FROM unnest(json_keys(bp)) u(k) WHERE k IN ({_MODEL_KEY_LIST})) AS VARCHAR) END AS model_kwargs,
       CASE WHEN bp IS NOT NULL THEN CAST((SELECT coalesce(json_group_object(k, bp -> ('$."' || k || '"')), '{{}}')
              FROM unnest(json_keys(bp)) u(k) WHERE k NOT IN ({_MODEL_KEY_LIST})) AS VARCHAR) END AS train_meta
FROM j
"""

BATCH_FORECAST_SQL = f"""
WITH w AS ({SEQUENCE_WINDOWS_SQL}),
m AS (SELECT DISTINCT prefecture_code, horizon, bias, weights FROM model_weights)
SELECT w.prefecture_code, w.origin, w.horizon,
       m.bias + list_sum(list_transform(range(len(flatten(w.x))),
                                        lambda i: flatten(w.x)[i + 1] * m.weights[i + 1])) AS forecast
FROM w JOIN m ON m.prefecture_code = w.prefecture_code AND m.horizon = w.horizon
"""

FORECAST_BACKTEST_SQL = f"""
WITH r AS (SELECT pl.prefecture_code, f.date, max(f.reported_cases) AS cases
           FROM ({_FEATURES_SQL}) f JOIN places pl ON pl.prefecture = f.prefecture
           WHERE f.disease = '{DEFAULT_DISEASE}' GROUP BY ALL),
e AS (SELECT b.prefecture_code, b.horizon, b.forecast - a.cases AS e, abs(o.cases - a.cases) AS naive
      FROM ({BATCH_FORECAST_SQL}) b
      JOIN r a ON a.prefecture_code = b.prefecture_code AND a.date = b.origin + 7 * b.horizon
      JOIN r o ON o.prefecture_code = b.prefecture_code AND o.date = b.origin)
SELECT prefecture_code, horizon, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(naive) AS naive_mae,
       CASE WHEN avg(naive) <> 0 THEN 1 - avg(abs(e)) / avg(naive) END AS skill
FROM e GROUP BY ALL
"""
