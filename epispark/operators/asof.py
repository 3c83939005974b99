"""Nearest-date ("as-of") join in either direction, within a tolerance.

Spark has no as-of join on DataFrames, and a window over the union of both
sides would put every row of a key (or, without keys, of the whole table) into
one task.  Instead both sides are cut into time buckets of ``tolerance`` days:
a right row can only match a left date in the same or an adjacent bucket, so
each right row is copied to three buckets and the sides are equi-joined on
(keys, bucket).  The nearest candidate is picked per distinct left (keys,
date), which keeps every group as small as the right side's density within
the tolerance; the choice is then joined back to all left rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_nearest(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                 tolerance_days: int, by: list[str] | tuple = (),
                 right_columns: list[str] | None = None) -> DataFrame:
    """Attach to each left row the right row nearest to ``left_on``.

    Matches lie at most ``tolerance_days`` away (inclusive) in either
    direction; at equal distance the earlier right date wins.  ``by`` columns
    must match exactly.  Unmatched left rows keep nulls.  Returns the left
    columns followed by ``right_on`` and ``right_columns``.
    """
    by = list(by)
    payload = list(right_columns if right_columns is not None else
                   [c for c in right.columns if c not in by and c != right_on])
    width = max(int(tolerance_days), 1)

    keys = (left.select(*by, left_on).distinct()
            .withColumn("_bucket", F.floor(F.unix_date(left_on) / width)))
    home = F.floor(F.unix_date(right_on) / width)
    spread = (right.select(*by, right_on, *payload)
              .withColumn("_bucket", F.explode(F.array(home - 1, home, home + 1))))
    distance = F.abs(F.datediff(F.col(left_on), F.col(right_on)))
    candidates = (keys.join(spread, [*by, "_bucket"], "inner")
                  .where(distance <= tolerance_days)
                  .withColumn("_distance", distance))
    best = (candidates.groupBy(*by, left_on)
            .agg(F.min_by(F.struct(right_on, *payload),
                          F.struct("_distance", right_on)).alias("_m"))
            .select(*by, left_on, *[F.col(f"_m.{c}").alias(c) for c in [right_on, *payload]]))
    return left.join(best, [*by, left_on], "left").select(
        *left.columns, *[c for c in [right_on, *payload] if c not in left.columns])
