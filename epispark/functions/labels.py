"""Normalisation of the labels and cells of a weekly bulletin.

Bulletins name places, diseases and metrics in Japanese.  The literal labels the
rules depend on are kept here together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels used by the bulletins and the tidy table:
NATIONWIDE = "全国"   # nationwide (the bulletin's own total row, renamed)
TOTAL_ROW = "総数"    # "total", the label of that row in a bulletin
UNKNOWN = "不明"      # unknown / unlabeled
REPORTED = "報告"     # reported cases this week
CUMULATIVE = "累積"   # cumulative cases this year
KNOWN_METRICS = (REPORTED, CUMULATIVE)

# Full-width digits and their ASCII counterparts, in order.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c) -> Column:
    """Trim leading and trailing Unicode white space (including U+3000)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def to_ascii_digits(c) -> Column:
    return F.translate(_col(c), FULL_WIDTH_DIGITS, ASCII_DIGITS)


def normalize_prefecture(c) -> Column:
    """Null or empty cell -> unknown; trimmed; the total row -> nationwide.

    A cell holding only white space trims to the empty string, which stays
    empty rather than becoming unknown.
    """
    c = _col(c)
    trimmed = strip_unicode_space(c)
    return (F.when(c.isNull() | (c == ""), F.lit(UNKNOWN))
             .when(trimmed == TOTAL_ROW, F.lit(NATIONWIDE))
             .otherwise(trimmed))


def normalize_disease(c) -> Column:
    """Null or empty cell -> unknown, otherwise trimmed."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(UNKNOWN)).otherwise(strip_unicode_space(c))


def normalize_metric(c) -> Column:
    """Trimmed; anything but the reported or cumulative label -> unknown."""
    trimmed = strip_unicode_space(_col(c))
    return F.when(trimmed.isin(*KNOWN_METRICS), trimmed).otherwise(F.lit(UNKNOWN))


def normalize_value(c) -> Column:
    """A cell as a whole signed integer, 0 for anything else.

    Full-width digits are accepted, as are underscores between digits (as
    Python's ``int`` does); dashes, blanks, decimals such as ``1.5`` and
    grouped numbers such as ``1,234`` all give 0.  Plain ASCII integers, empty
    cells and lone dashes -- nearly every cell -- take a fast path without
    the Unicode trimming.
    """
    c = _col(c)
    text = to_ascii_digits(strip_unicode_space(c))
    is_int = text.rlike(r"^[+-]?[0-9]+(_[0-9]+)*$")
    digits = F.regexp_replace(text, "_", "")
    slow = F.coalesce(F.when(is_int, digits.try_cast("bigint")), F.lit(0).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    return (F.when(c.isNull() | c.isin("", "-"), zero)
             .when(c.rlike(r"^[+-]?[0-9]+$"), F.coalesce(c.try_cast("bigint"), zero))
             .otherwise(slow))
