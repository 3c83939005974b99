"""Text forms of figures for reports: grouped integers, fixed decimals, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped(c) -> Column:
    """An integer with thousands separators: 1234567 -> '1,234,567'."""
    return F.format_number(_col(c), 0)


def fixed2(c) -> Column:
    """A number with two decimals and no separators: 5378.687 -> '5378.69'."""
    return F.format_string("%.2f", _col(c).cast("double"))


def month_number_label(month) -> Column:
    """'N月' (month N) for a month number."""
    return F.concat(_col(month).cast("string"), F.lit("月"))


def week_number_label(week) -> Column:
    """'第N週' (week N) for a week number."""
    return F.concat(F.lit("第"), _col(week).cast("string"), F.lit("週"))
