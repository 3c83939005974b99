"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols, col):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if col in json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, (), None) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns, json_cols=()):
    return sorted((tuple(_norm(r[c], json_cols, c) for c in columns) for r in records),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, con, sql, json_cols=(), rel=1e-6):
    """The Spark rows equal the SQL rows as multisets (floats to 6 places)."""
    got_cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], got_cols, json_cols)
    cur = con.execute(sql)
    exp_cols = [d[0] for d in cur.description]
    assert exp_cols == got_cols, (exp_cols, got_cols)
    exp = rows_of([dict(zip(exp_cols, r)) for r in cur.fetchall()], got_cols, json_cols)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b, c in zip(g, e, got_cols):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, e)
            else:
                assert a == b, (c, g, e)
