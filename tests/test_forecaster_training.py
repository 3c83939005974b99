"""Trained forecasters against direct solutions, and forecasts straight from bulletins."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epispark import tables
from epispark.operators import regression
from epispark.plans import forecast, training
from epispark.plans.covariates import bulletin_panel


def direct(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Ridge with an unpenalised bias as one least-squares problem over standardised inputs."""
    used = x.min(axis=0) < x.max(axis=0)
    z = (x[:, used] - x[:, used].mean(axis=0)) / x[:, used].std(axis=0)
    rows = np.vstack([np.column_stack([np.ones(len(z)), z]), np.column_stack([np.zeros(z.shape[1]), np.sqrt(penalty) * np.eye(z.shape[1])])])
    solved = np.linalg.lstsq(rows, np.append(y, np.zeros(z.shape[1])), rcond=None)[0]
    weights = np.zeros(x.shape[1])
    weights[used] = solved[1:] / x[:, used].std(axis=0)
    return solved[0] - weights @ x.mean(axis=0), weights


@pytest.mark.parametrize("chunk_rows", [7, 2048])
def test_ridge_equals_a_direct_solution(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(regression, "CHUNK_ROWS", chunk_rows)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 6)) * [1, 50, 1e4, 1, 1, 1] + 1000
    x[:, 3], x[:60, 4] = 0.1, 7.0
    y = x @ rng.normal(size=6) + rng.normal(size=120)
    group = np.where(np.arange(120) < 60, "a", "b")
    rows = spark.createDataFrame([(g, v.tolist(), float(t)) for g, v, t in zip(group, x, y)], "g string, x array<double>, y double")
    for r in regression.fit_ridge(rows, ["g"], "x", "y", 3.0).collect():
        bias, weights = direct(x[group == r.g], y[group == r.g], 3.0)
        assert r.n_train == 60 and np.allclose(r.weights, weights, rtol=1e-7, atol=1e-10) and np.isclose(r.bias, bias, rtol=1e-7)
        assert r.weights[3] == 0 and (r.weights[4] == 0) == (r.g == "a")


def test_training_on_the_stored_tables(spark, medium, tmp_path):
    trained = training.train_forecasters(spark, medium, output_dir=str(tmp_path)).toPandas().set_index(["prefecture_code", "horizon"])
    windows = forecast.sequence_windows(spark, medium).toPandas()
    reported = forecast.feature_frame(spark, medium).where(F.col("disease") == forecast.DEFAULT_DISEASE).join(
        tables.places(spark, medium), "prefecture").groupBy("prefecture_code", "date").agg(F.max("reported_cases").alias("y")).toPandas()
    later = {(r.prefecture_code, r.date): r.y for r in reported.itertuples()}
    assert len(trained) == len(windows.groupby(["prefecture_code", "horizon"]))
    for key in trained.index[::17]:
        own = windows[(windows.prefecture_code == key[0]) & (windows.horizon == key[1])]
        due = [o + np.timedelta64(7 * key[1], "D").astype(object) for o in own.origin]
        pairs = [(d, np.concatenate([list(s) for s in x]), later[key[0], d]) for d, x in zip(due, own.x) if (key[0], d) in later]
        x, y = np.stack([p[1] for p in pairs]), np.array([p[2] for p in pairs])
        first = np.array([p[0] < training.SPLIT_DATE for p in pairs])
        bias, weights = direct(x[first], y[first], training.PENALTY)
        row = trained.loc[key]
        assert (row.n_train, row.n_test) == (first.sum(), (~first).sum())
        assert np.allclose(row.weights, weights, rtol=1e-5, atol=1e-8) and np.isclose(row.bias, bias, rtol=1e-5)
        assert np.isclose(row.test_mae, np.abs(x[~first] @ weights + bias - y[~first]).mean(), rtol=1e-6)
    # The stored models score windows as supplied ones do.
    scored = forecast.forecasts_of(forecast.sequence_windows(spark, medium), spark.read.parquet(f"{tmp_path}/models").select(
        "prefecture_code", "horizon", "bias", "weights"))
    assert scored.where("scored and forecast is null").isEmpty() and not scored.where("scored").isEmpty()


def test_newest_windows_of_short_histories(spark):
    rows = [("北", f"2020-01-{d:02}", float(d)) for d in range(1, 8)] + [("南", "2020-01-01", 1.0), ("知らず", "2020-01-01", 1.0)]
    features = spark.createDataFrame(rows, "prefecture string, date string, reported_cases double").select(
        "prefecture", F.to_date("date").alias("date"), "reported_cases", *[F.lit(0.0).alias(f) for f in forecast.MODEL_FEATURES[1:]])
    places = spark.createDataFrame([("01", "北"), ("02", "南")], "prefecture_code string, prefecture string")
    found = {r.prefecture_code: (r.n_rows, [s[0] for s in r.x]) for r in training.newest_windows(features, places, 3).collect()}
    assert found == {"01": (3, [5.0, 6.0, 7.0]), "02": (1, [1.0])}


def test_penalties_are_tried_on_the_years_before(spark, medium, tmp_path):
    tried = training.tune_forecasters(spark, medium, output_dir=str(tmp_path)).toPandas()
    windows = spark.read.parquet(f"{tmp_path}/windows").toPandas()
    assert windows.target_date.max() < training.SPLIT_DATE
    groups = list(tried.groupby(["prefecture_code", "horizon"]))
    assert groups and len(groups) == len(spark.read.parquet(f"{tmp_path}/penalties").collect())
    for key, found in groups[::23]:
        own = windows[(windows.prefecture_code == key[0]) & (windows.horizon == key[1])]
        x, y, year = np.stack(own.x.to_numpy()), own.y.to_numpy(), own.year.to_numpy()
        for row in found.itertuples():
            errors = []
            for due in training.TRIED_YEARS:
                if (year < due).any() and (year == due).any():
                    bias, weights = direct(x[year < due], y[year < due], row.penalty)
                    errors.extend(np.abs(x[year == due] @ weights + bias - y[year == due]))
            assert row.n == len(errors) and np.isclose(row.mae, np.mean(errors), rtol=1e-5)
        best = found.assign(mae=found.mae.round(6)).sort_values(["mae", "penalty"], ascending=[True, False]).iloc[0]
        assert list(found.penalty[found.chosen]) == [best.penalty]
