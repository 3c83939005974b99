"""Helpers shared by the corpus operators: row identity, column clashes, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BROADCAST_BYTES = 32 * 1024 * 1024


def column(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def other_columns(df: DataFrame, results: list[str]) -> list[str]:
    """Input columns that stay: those whose names the results do not take (case is ignored)."""
    taken = {name.lower() for name in results}
    return [c for c in df.columns if c.lower() not in taken]


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, equal only for rows that agree in every column."""
    parts = [F.to_json(F.struct(column(f.name))) if "map<" in f.dataType.simpleString()
             else column(f.name) for f in df.schema.fields]
    return F.xxhash64(*parts)


def byte_size(df: DataFrame) -> int:
    """Measured size of a table's values in bytes (strings and arrays by content)."""
    width = F.lit(16)
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            width = width + F.coalesce(F.octet_length(column(field.name)), F.lit(0))
        elif isinstance(field.dataType, T.ArrayType):
            width = width + 16 * F.greatest(F.size(column(field.name)), F.lit(0))
        else:
            width = width + 8
    return df.agg(F.sum(width.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast a side whose measured size is under the limit; else leave a shuffle join."""
    return F.broadcast(df) if byte_size(df) <= limit else df
