"""Ridge regression of many groups at once, from sums that can be added up.

Rows are summed in chunks: their number, means, smallest and largest values and
the products of their deviations from the chunk's means.  Chunks of one group are
then merged without loss of precision, so no task needs all rows of a group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.session import ship_package

# Rows of a group that are summed in one task.
CHUNK_ROWS = 2048


class Moments:
    """Sums over rows of inputs with the target as their last column."""

    def __init__(self, n: int, mean: np.ndarray, low: np.ndarray, high: np.ndarray, products: np.ndarray):
        self.n, self.mean, self.low, self.high, self.products = n, mean, low, high, products

    @classmethod
    def of(cls, rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        apart = rows - mean
        return cls(len(rows), mean, rows.min(axis=0), rows.max(axis=0), apart.T @ apart)

    def __add__(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n), np.minimum(self.low, other.low), np.maximum(self.high, other.high),
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))

    def packed(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.low, self.high, self.products.ravel()]).tobytes()

    @classmethod
    def unpacked(cls, data: bytes) -> Moments:
        values = np.frombuffer(data)
        # n + 3 k + k * k values in all.
        k = int((-3 + (9 + 4 * (len(values) - 1)) ** 0.5) / 2 + 0.5)
        mean, low, high = values[1:1 + 3 * k].reshape(3, k)
        return cls(int(values[0]), mean, low, high, values[1 + 3 * k:].reshape(k, k))

    def ridge(self, penalty: float) -> tuple[float, np.ndarray]:
        """Bias and weights for raw inputs that minimise the squared error and ``penalty`` times the squared standardised weights."""
        varies = (self.low < self.high)[:-1]
        scale = np.sqrt(np.diag(self.products)[:-1][varies] / self.n)
        inner = self.products[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale)
        weights = np.zeros(len(varies))
        weights[varies] = np.linalg.solve(inner + penalty * np.eye(len(scale)), self.products[:-1, -1][varies] / scale) / scale
        return float(self.mean[-1] - weights @ self.mean[:-1]), weights


def _fields(rows: DataFrame, keys: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema.fields)


def chunk_moments(rows: DataFrame, keys: list[str], inputs: str, target: str) -> DataFrame:
    """``keys`` and packed ``moments`` of every chunk of a group.

    Rows are dealt to chunks by a hash, so equal runs give equal sums.
    """
    ship_package(rows.sparkSession)
    chunks = rows.groupBy(*keys).agg(F.ceil(F.count("*") / CHUNK_ROWS).alias("_chunks"))
    dealt = rows.join(chunks, keys).withColumn("_chunk", F.pmod(F.xxhash64(inputs, target), F.col("_chunks")))

    def add_rows(group: pd.DataFrame) -> pd.DataFrame:
        table = np.column_stack([np.stack(group[inputs].to_numpy()), group[target].to_numpy(float)])
        return group[keys].head(1).assign(moments=Moments.of(table[np.lexsort(table.T[::-1])]).packed())

    return (dealt.select(*keys, "_chunk", inputs, target).groupBy(*keys, "_chunk")
            .applyInPandas(add_rows, f"{_fields(rows, keys)}, moments binary"))


def _merged(packed: pd.Series) -> Moments:
    total, *others = [Moments.unpacked(data) for data in sorted(packed)]
    for other in others:
        total = total + other
    return total


def fit_ridge(rows: DataFrame, keys: list[str], inputs: str, target: str, penalty: float) -> DataFrame:
    """``keys``, ``n_train``, ``bias`` and ``weights`` of one model per group.

    Inputs are standardised inside each group; those that never change there get
    weight 0.
    """
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        total = _merged(group["moments"])
        bias, weights = total.ridge(penalty)
        return group[keys].head(1).assign(n_train=total.n, bias=bias, weights=[weights.tolist()])

    return (chunk_moments(rows, keys, inputs, target).groupBy(*keys)
            .applyInPandas(solve, f"{_fields(rows, keys)}, n_train long, bias double, weights array<double>"))


def fit_ridge_on_earlier(rows: DataFrame, keys: list[str], year: str, inputs: str, target: str, years: list[int],
                         penalties: list[float]) -> DataFrame:
    """A model per group, year and penalty, fitted to the rows of all earlier years: ``keys, year, penalty, bias, weights``.

    Each row is summed once; the sums of a year serve all later ones and every
    penalty.  Years without earlier rows have no model.
    """
    def solve(group: pd.DataFrame) -> pd.DataFrame:
        models, total = [], None
        by_year = {y: _merged(part["moments"]) for y, part in group.groupby(year)}
        waiting = sorted(by_year)
        for y in sorted(years):
            while waiting and waiting[0] < y:
                more = by_year[waiting.pop(0)]
                total = more if total is None else total + more
            if total is not None:
                models += [(*group[keys].iloc[0], y, penalty, *total.ridge(penalty)) for penalty in penalties]
        return pd.DataFrame(models, columns=[*keys, year, "penalty", "bias", "weights"])

    return (chunk_moments(rows, [*keys, year], inputs, target).groupBy(*keys)
            .applyInPandas(solve, f"{_fields(rows, [*keys, year])}, penalty double, bias double, weights array<double>"))
