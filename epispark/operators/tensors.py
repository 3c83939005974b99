"""Model-input tensors as array columns: normalisation, channels, patches, scoring.

A window ``x`` is ``array<array<double>>`` of shape (steps, features).  All
operations are higher-order array functions evaluated in the JVM row by row,
so they need no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-5


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once per row and apply ``fn`` to it.

    Column expressions referenced inside a lambda are re-evaluated for every
    element; binding a derived value (a mean, a padded array) to a lambda
    variable first keeps each array operation linear in the array's length.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def _moments(arr: Column, eps: float) -> Column:
    """struct(a = arr, mean, scale = sqrt(population variance + eps))."""
    n = F.size(arr).cast("double")
    with_mean = F.struct(arr.alias("a"),
                         (F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v) / n).alias("mean"))
    return bind(with_mean, lambda m: F.struct(
        m["a"].alias("a"), m["mean"].alias("mean"),
        F.sqrt(F.aggregate(m["a"], F.lit(0.0),
                           lambda acc, v: acc + (v - m["mean"]) * (v - m["mean"])) / n
               + F.lit(eps)).alias("scale")))


def standardize(arr: Column, eps: float = EPS) -> Column:
    """``(v - mean) / sqrt(var + eps)`` with the array's own mean and population variance."""
    return bind(_moments(arr, eps),
                lambda m: F.transform(m["a"], lambda v: (v - m["mean"]) / m["scale"]))


def layer_norm_steps(x: Column, eps: float = EPS) -> Column:
    """Normalise each time step across its features (scale 1, shift 0)."""
    return F.transform(x, lambda step: standardize(step, eps))


def channels(x: Column, n_features: int) -> Column:
    """(steps, features) -> (features, steps)."""
    return F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)),
                       lambda c: F.transform(x, lambda step: F.get(step, c)))


def patches(series: Column, patch_len: int, stride: int) -> Column:
    """End-pad a series with ``stride`` copies of its last value and cut it into
    patches of ``patch_len`` starting every ``stride`` values."""
    padded = F.concat(series, F.array_repeat(F.element_at(series, -1), stride))
    return bind(padded, lambda s: F.transform(
        F.sequence(F.lit(0), F.size(s) - patch_len, F.lit(stride)),
        lambda p: F.slice(s, p + 1, patch_len)))


def channel_patches(x: Column, n_features: int, patch_len: int = 16, stride: int = 8,
                    revin: bool = True, eps: float = EPS) -> Column:
    """patches[c][p]: patch p of channel c, each channel optionally standardised first."""
    def cut(ch):
        return patches(standardize(ch, eps) if revin else ch, patch_len, stride)
    return bind(channels(x, n_features), lambda chans: F.transform(chans, cut))


def linear_score(x: Column, weights: Column, bias: Column) -> Column:
    """``bias + sum_i sum_f weights[n_features * i + f] * x[i][f]``."""
    flat = F.flatten(x)
    products = F.zip_with(flat, weights, lambda a, b: a * b)
    return bias + F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
