"""Calendar, epidemic-season and week-header expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from epispark.functions.labels import to_ascii_digits

# A bulletin's week header, e.g. 2024年01週(01月01日〜01月07日): year, week,
# then month/day of the first and last day.  The wave dash is U+301C in
# Shift_JIS and U+FF5E in its Windows variant; both are accepted.
WEEK_HEADER_PATTERN = r"(\d{4})年(\d{1,2})週\((\d{1,2})月(\d{1,2})日[〜～](\d{1,2})月(\d{1,2})日\)"

# Epidemic seasons run from ISO week 40 of one year to week 20 of the next.
SEASON_FIRST_WEEK = 40
SEASON_LAST_WEEK = 20


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _try_date(y: Column, m: Column, d: Column) -> Column:
    text = F.concat_ws("-", y.cast("string"), F.lpad(m.cast("string"), 2, "0"),
                       F.lpad(d.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def week_header(c) -> Column:
    """Parse a week header into a struct.

    Fields: ``matched`` (the pattern was found), ``year``, ``week``,
    ``start_date`` and ``end_date`` (both taking the header's year; null for
    an impossible calendar date such as 02月30日), and ``fixed_start`` /
    ``fixed_end`` with the New Year correction: when start > end, week 1 moves
    the start back a year, any other week moves the end forward a year.
    """
    text = to_ascii_digits(_col(c))
    matched = F.coalesce(text.rlike(WEEK_HEADER_PATTERN), F.lit(False))
    part = [F.regexp_extract(text, WEEK_HEADER_PATTERN, i).try_cast("int") for i in range(1, 7)]
    year, week, m1, d1, m2, d2 = part
    start = _try_date(year, m1, d1)
    end = _try_date(year, m2, d2)
    rollover = start > end
    fixed_start = F.when(rollover & (week == 1), F.add_months(start, -12)).otherwise(start)
    fixed_end = F.when(rollover & (week != 1), F.add_months(end, 12)).otherwise(end)
    nothing = F.lit(None)
    return F.struct(
        matched.alias("matched"),
        F.when(matched, year).otherwise(nothing.cast("int")).alias("year"),
        F.when(matched, week).otherwise(nothing.cast("int")).alias("week"),
        F.when(matched, start).alias("start_date"),
        F.when(matched, end).alias("end_date"),
        F.when(matched, fixed_start).alias("fixed_start"),
        F.when(matched, fixed_end).alias("fixed_end"),
    )


def epidemic_season(year, week, first_week: int = SEASON_FIRST_WEEK,
                    last_week: int = SEASON_LAST_WEEK) -> Column:
    """'Y/Y+1' from week 40, 'Y-1/Y' up to week 20, null in between."""
    y, w = _col(year), _col(week)
    return (F.when(w >= first_week, F.concat_ws("/", y.cast("string"), (y + 1).cast("string")))
             .when(w <= last_week, F.concat_ws("/", (y - 1).cast("string"), y.cast("string"))))


def season_week(week, first_week: int = SEASON_FIRST_WEEK) -> Column:
    """Position on a common season axis: week 40 -> 1 ... week 20 -> 34.

    Week 53 takes slot 14, so that slot is empty in 52-week years.
    """
    w = _col(week)
    return F.when(w >= first_week, w - (first_week - 1)).otherwise(w + (53 - first_week + 1))


def season_start_year(season) -> Column:
    return F.substring(_col(season), 1, 4).try_cast("int")


def iso_weeks_in_year(year) -> Column:
    """52 or 53: the ISO week number of 28 December."""
    return F.weekofyear(F.make_date(_col(year), F.lit(12), F.lit(28)))


def calendar_features(date) -> list[Column]:
    """Calendar year, month, ISO week and weekday (Monday 0)."""
    d = _col(date)
    return [F.year(d).alias("year"), F.month(d).alias("month"),
            F.weekofyear(d).alias("week"), F.weekday(d).alias("dayofweek")]


def season_flags(month) -> list[Column]:
    """0/1 flags: winter Dec-Feb, spring Mar-May, summer Jun-Aug, autumn Sep-Nov."""
    m = _col(month)
    return [m.isin(12, 1, 2).cast("int").alias("is_winter"),
            m.isin(3, 4, 5).cast("int").alias("is_spring"),
            m.isin(6, 7, 8).cast("int").alias("is_summer"),
            m.isin(9, 10, 11).cast("int").alias("is_autumn")]


def correlation_class(r, bound: float = 0.1) -> Column:
    """'negative' / 'positive' beyond +-bound on r rounded to 3 decimals, else 'weak'."""
    rounded = F.round(_col(r), 3)
    return (F.when(rounded.isNull(), F.lit(None).cast("string"))
             .when(rounded < -bound, F.lit("negative"))
             .when(rounded > bound, F.lit("positive"))
             .otherwise(F.lit("weak")))


def month_label(date) -> Column:
    """'yyyy年MM月' (year and month) for a date."""
    return F.date_format(_col(date), "yyyy年MM月")
