"""Daily to weekly resampling on a dense Monday-labelled spine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epispark.operators.stats import exact_avg, exact_sum


def missing_as_null(c: str) -> F.Column:
    """NaN is treated as missing."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def weekly_from_daily(daily: DataFrame, key: str, day: str,
                      means: dict[str, str], sums: dict[str, str]) -> DataFrame:
    """Monday-to-Sunday weeks labelled by their Monday (``date``).

    ``means`` maps output -> input columns averaged over non-missing days
    (null when none); ``sums`` maps output -> input columns summed over
    non-missing days (0 when none).  Every week from a key's first to its last
    day appears, empty weeks included.  Repeated rows all count.  Sums are
    exact (decimal), so results do not depend on row order.
    """
    week = F.date_trunc("week", F.col(day)).cast("date")
    cleaned = daily.select(key, week.alias("date"),
                           *[missing_as_null(c).alias(c)
                             for c in sorted(set(means.values()) | set(sums.values()))])
    weekly = cleaned.groupBy(key, "date").agg(
        *[exact_avg(src).alias(out) for out, src in means.items()],
        *[exact_sum(src).alias(out) for out, src in sums.items()])
    spine = (weekly.groupBy(key).agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
             .select(key, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 7 DAYS"))).alias("date")))
    dense = spine.join(weekly, [key, "date"], "left")
    return dense.select(
        key, "date",
        *[F.col(out).cast("double").alias(out) for out in means],
        *[F.coalesce(F.col(out), F.lit(0.0)).cast("double").alias(out) for out in sums])
