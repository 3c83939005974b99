"""Stored search-service responses: time-series widgets and timelines.

Responses start with an anti-hijacking prefix ``)]}'`` (sometimes followed
by a comma) and a newline before the JSON.  Parsing is ``from_json`` with a
declared schema, so only the fields used are materialised and a body that
does not parse (for example a truncated one) gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_PATTERN = r"^\)\]\}',?\r?\n?"

TIMELINE_SCHEMA = ("struct<default: struct<timelineData: array<struct<"
                   "time: string, value: array<bigint>>>>>")
# ``request`` is declared as text, which keeps the object's JSON as compact text.
WIDGETS_SCHEMA = "struct<widgets: array<struct<id: string, token: string, request: string>>>"


def strip_prefix(body) -> F.Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(body, PREFIX_PATTERN, "")


def timeline_points(payloads: DataFrame) -> DataFrame:
    """One row per timeline point: ``pos``, ``date`` (UTC) and ``hits`` (first value)."""
    parsed = payloads.withColumn(
        "_doc", F.from_json(strip_prefix("body"), TIMELINE_SCHEMA, {"mode": "PERMISSIVE"}))
    points = parsed.select(
        *[c for c in payloads.columns if c != "body"],
        F.posexplode(F.col("_doc.default.timelineData")).alias("pos", "_p"))
    return points.select(
        *[c for c in payloads.columns if c != "body"],
        F.col("pos").cast("int").alias("pos"),
        F.timestamp_seconds(F.col("_p.time").try_cast("bigint")).alias("date"),
        F.get(F.col("_p.value"), 0).cast("int").alias("hits"))


def timeseries_widget(payloads: DataFrame, widget_id: str = "TIMESERIES") -> DataFrame:
    """Token and request (compact JSON) of the first widget with the given id."""
    parsed = payloads.withColumn(
        "_doc", F.from_json(strip_prefix("body"), WIDGETS_SCHEMA, {"mode": "PERMISSIVE"}))
    first = F.get(F.filter(F.col("_doc.widgets"), lambda w: w["id"] == widget_id), 0)
    return parsed.select(*[c for c in payloads.columns if c != "body"],
                         first["token"].alias("token"), first["request"].alias("request"))
