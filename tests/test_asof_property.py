"""The nearest-date join against a brute-force statement, on generated tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from epispark.operators.asof import asof_nearest

BASE = dt.date(2020, 1, 1)

days = st.integers(min_value=0, max_value=60)
left_rows = st.lists(st.tuples(st.sampled_from(["a", "b"]), days), min_size=1, max_size=25)
right_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), days,
                                st.integers(min_value=-5, max_value=5)),
                      min_size=0, max_size=25, unique_by=lambda r: (r[0], r[1]))


def brute(left, right, tolerance):
    out = []
    for key, d in left:
        best = None
        for rkey, rd, v in right:
            if rkey != key or abs(rd - d) > tolerance:
                continue
            rank = (abs(rd - d), rd)
            if best is None or rank < best[0]:
                best = (rank, rd, v)
        out.append((key, d, None if best is None else best[1], None if best is None else best[2]))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows, tolerance=st.sampled_from([0, 1, 3, 7]))
def test_asof_nearest_matches_brute_force(spark, left, right, tolerance):
    ldf = spark.createDataFrame([(k, BASE + dt.timedelta(days=d)) for k, d in left],
                                "key string, day date")
    rdf = spark.createDataFrame([(k, BASE + dt.timedelta(days=d), v) for k, d, v in right],
                                "key string, rday date, v int")
    got = asof_nearest(ldf, rdf, "day", "rday", tolerance, by=["key"], right_columns=["v"])
    rows = sorted(((r.key, (r.day - BASE).days,
                    None if r.rday is None else (r.rday - BASE).days, r.v)
                   for r in got.collect()), key=repr)
    assert rows == brute(left, right, tolerance)
