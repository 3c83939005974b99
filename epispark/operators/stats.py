"""Correlation and order-independent mean/sum aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(y, x) -> Column:
    """Pearson r over rows where both sides are non-null; null when a side is constant.

    Built from the ``regr_*`` sums of squares, so a constant column gives a
    zero denominator (null) instead of an error.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    sxy = F.regr_sxy(y, x)
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(denom > 0, F.try_divide(sxy, denom))


# Measurement values are summed as decimals with this many fractional digits:
# decimal addition is exact, so a mean or total does not depend on the order
# in which partitions and rows are combined.
EXACT_SCALE = 10
EXACT_TYPE = f"decimal(30,{EXACT_SCALE})"


def exact_avg(c) -> Column:
    """Mean of non-null values, summed exactly, returned as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.avg(c.cast(EXACT_TYPE)).cast("double")


def exact_sum(c) -> Column:
    """Sum of non-null values, added exactly, returned as a double (null when none)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT_TYPE)).cast("double")
