"""Training the linear forecasters, and forecasting the next weeks straight from landed bulletins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark import tables
from epispark.operators.panels import prefectural_rows
from epispark.operators.regression import fit_ridge, fit_ridge_on_earlier
from epispark.operators.tensors import linear_score
from epispark.operators.timeseries import trailing_windows
from epispark.plans.covariates import bulletin_panel
from epispark.plans.features import feature_frame, features_of, write_features
from epispark.plans.forecast import DEFAULT_DISEASE, HORIZONS, MODEL_FEATURES, SEQ_LEN, models
from epispark.session import output_location

SPLIT_DATE = dt.date(2024, 1, 1)
PENALTY = 1000.0
# Penalties tried by the tuning job, and the years it forecasts from those before them.
TRIED_PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
TRIED_YEARS = (2019, 2020, 2021, 2022, 2023)


def labelled_windows(features: DataFrame, places: DataFrame, horizons=HORIZONS, seq_len: int = SEQ_LEN) -> DataFrame:
    """Model inputs with what was reported later: ``prefecture_code, horizon, origin, target_date, x, y``.

    ``x`` holds the window's values step by step.  Windows whose target week has
    no row are left out; where a place reported a week more than once, the
    largest count is the target.
    """
    coded = features.join(places.select("prefecture", "prefecture_code"), "prefecture")
    windows = trailing_windows(coded, ["prefecture_code"], ["date", "reported_cases"], MODEL_FEATURES, seq_len)
    reported = coded.groupBy("prefecture_code", F.col("date").alias("target_date")).agg(F.max("reported_cases").alias("y"))
    targets = reported.select("*", F.explode(F.array(*map(F.lit, horizons))).alias("horizon"))
    targets = targets.withColumn("origin", F.date_sub("target_date", 7 * F.col("horizon")))
    return (windows.join(targets, ["prefecture_code", "origin"])
            .select("prefecture_code", "horizon", "origin", "target_date", F.flatten("x").alias("x"), "y"))


def flat_score() -> Column:
    """The forecast of a joined model for the flat inputs ``x``."""
    return F.col("bias") + F.aggregate(F.zip_with("x", "weights", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)


def train_forecasters(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE, split_date: dt.date = SPLIT_DATE,
                      penalty: float = PENALTY, output_dir: str | None = None) -> DataFrame:
    """A linear forecaster per prefecture and horizon, and its mean error on later weeks.

    Targets before ``split_date`` train, the others test.  The models are stored
    as Parquet with the columns of ``model_weights`` and their figures, and a
    reader over them is returned; ``test_mae`` is null without test windows.
    """
    out = output_location(spark, "forecaster_training", output_dir)
    key = ["prefecture_code", "horizon"]
    stored = labelled_windows(feature_frame(spark, tables_dir).where(F.col("disease") == disease), tables.places(spark, tables_dir))
    # Written once, as both the fit and the test read them.
    stored.write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    trained = fit_ridge(windows.where(F.col("target_date") < split_date), key, "x", "y", penalty)
    trained.write.mode("overwrite").parquet(f"{out}/fitted")
    fitted = spark.read.parquet(f"{out}/fitted")
    tested = (windows.where(F.col("target_date") >= split_date).join(fitted, key)
              .groupBy(*key).agg(F.count("*").alias("n_test"), F.avg(F.abs(flat_score() - F.col("y"))).alias("test_mae")))
    result = fitted.join(tested, key, "left").select(*key, "n_train", F.coalesce("n_test", F.lit(0)).alias("n_test"), "bias", "weights", "test_mae")
    result.write.mode("overwrite").parquet(f"{out}/models")
    return spark.read.parquet(f"{out}/models")


def tune_forecasters(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE, split_date: dt.date = SPLIT_DATE,
                     penalties=TRIED_PENALTIES, years=TRIED_YEARS, output_dir: str | None = None) -> DataFrame:
    """How well each penalty forecasts past years from the years before them, per prefecture and horizon.

    ``mae`` is the mean error over all ``years`` together; ``chosen`` marks the
    penalty with the smallest one (the larger penalty at equal errors to six
    decimals).  Targets from ``split_date`` on take no part.  Writes
    ``<out>/tried`` (the result) and ``<out>/penalties`` (the chosen ones).
    """
    out = output_location(spark, "forecaster_tuning", output_dir)
    key = ["prefecture_code", "horizon"]
    stored = labelled_windows(feature_frame(spark, tables_dir).where(F.col("disease") == disease), tables.places(spark, tables_dir))
    stored.where(F.col("target_date") < split_date).withColumn("year", F.year("target_date")).write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    fit_ridge_on_earlier(windows, key, "year", "x", "y", list(years), list(penalties)).write.mode("overwrite").parquet(f"{out}/fitted")
    tried = (windows.join(spark.read.parquet(f"{out}/fitted"), [*key, "year"]).groupBy(*key, "penalty")
             .agg(F.count("*").alias("n"), F.avg(F.abs(flat_score() - F.col("y"))).alias("mae")))
    best = Window.partitionBy(*key).orderBy(F.round("mae", 6), F.desc("penalty"))
    tried.withColumn("chosen", F.row_number().over(best) == 1).write.mode("overwrite").parquet(f"{out}/tried")
    result = spark.read.parquet(f"{out}/tried")
    result.where("chosen").select(*key, "penalty").write.mode("overwrite").parquet(f"{out}/penalties")
    return result


def newest_windows(features: DataFrame, places: DataFrame, seq_len: int = SEQ_LEN) -> DataFrame:
    """The newest rows of every prefecture as one model input: ``prefecture_code, n_rows, origin, x``.

    The ranking stops at ``seq_len`` rows in every task, so older history is
    never sorted together.  Prefectures with fewer rows have a shorter ``x``.
    """
    coded = features.join(places.select("prefecture", "prefecture_code"), "prefecture")
    newest = Window.partitionBy("prefecture_code").orderBy(F.desc("date"), F.desc("reported_cases"))
    step = F.array(*[F.col(f).cast("double") for f in MODEL_FEATURES])
    rows = (coded.select("prefecture_code", "date", "reported_cases", step.alias("step"), F.row_number().over(newest).alias("age"))
            .where(F.col("age") <= seq_len))
    return (rows.groupBy("prefecture_code")
            .agg(F.count("*").alias("n_rows"), F.max("date").alias("origin"), F.sort_array(F.collect_list(F.struct(-F.col("age"), "step"))).alias("x"))
            .withColumn("x", F.transform("x", lambda s: s["step"])))


def refresh_forecasts(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE, output_dir: str | None = None) -> DataFrame:
    """From the landed bulletins to the next weeks' forecasts of every prefecture in one run.

    Writes below the output folder: ``bulletins/tidy`` and ``bulletins/quarantine``
    (see ``bulletin_ingest``), ``features`` (one folder per disease), ``forecasts``
    and ``not_forecast``: prefectures without a model (``no model``) or without
    enough weeks (``short history``).  Returns a reader over the forecasts.
    """
    out = output_location(spark, "forecast_refresh", output_dir)
    panel = bulletin_panel(spark, tables_dir, f"{out}/bulletins")
    reports = prefectural_rows(spark.read.parquet(f"{out}/bulletins/tidy")).withColumnRenamed("start_date", "date")
    features = features_of(panel, counted=reports)
    write_features(features, f"{out}/features")
    chosen = spark.read.schema(features.schema).parquet(f"{out}/features").where(F.col("disease") == disease)
    windows = newest_windows(chosen, tables.places(spark, tables_dir)).checkpoint()
    model_table = models(spark, tables_dir)
    whole = F.col("n_rows") == SEQ_LEN
    forecasts = (windows.where(whole).join(model_table, "prefecture_code")
                 .select("prefecture_code", "horizon", "origin", F.date_add("origin", 7 * F.col("horizon")).alias("target_date"),
                         linear_score(F.col("x"), F.col("weights"), F.col("bias")).alias("forecast")))
    forecasts.write.mode("overwrite").parquet(f"{out}/forecasts")
    known = model_table.select("prefecture_code", F.lit(True).alias("known")).distinct()
    reason = F.when(~whole, "short history").when(F.col("known").isNull(), "no model")
    (windows.join(known, "prefecture_code", "left").select("prefecture_code", "n_rows", reason.alias("reason")).where("reason is not null")
     .write.mode("overwrite").parquet(f"{out}/not_forecast"))
    return spark.read.parquet(f"{out}/forecasts")
