"""Collected covariates: stored search responses joined into histories, and folders of CSV files per place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark import tables
from epispark.operators.stats import exact_avg
from epispark.plans.covariates import SEARCH_KEYWORDS, place_name
from epispark.session import output_location
from epispark.sources import payloads
from epispark.sources.csv_files import read_headed_csv, write_named_csv

WEATHER_TYPES = {"date": "date", "temperature": "double", "humidity": "double", "precipitation": "double",
                 "prefecture_code": "string", "prefecture": "string"}
SEARCH_TYPES = {"date": "date", **dict.fromkeys(SEARCH_KEYWORDS, "int"), "prefecture_code": "string", "prefecture": "string"}
HISTORY_TYPES = {"prefecture_code": "string", "date": "date", "pos": "int", "prefecture": "string", **dict.fromkeys(SEARCH_KEYWORDS, "int")}


def stitched_history(points: DataFrame) -> DataFrame:
    """Timeline points of overlapping fetches as one row per place and date, a column per search term.

    Where fetches overlap, the newest response wins for each place, term and
    date, whether or not it has a value; of equally new ones the larger
    ``payload_id``, and inside a response the later point.
    """
    version = F.struct("fetched_at", "payload_id", "pos")
    newest = [F.max_by("hits", F.when(F.col("keyword") == term, version)).cast("int").alias(name) for name, term in SEARCH_KEYWORDS.items()]
    dated = points.select("*", F.to_date("date").alias("day")).where(F.col("day").isNotNull() & F.col("keyword").isin(*SEARCH_KEYWORDS.values()))
    history = dated.groupBy("prefecture_code", F.col("day").alias("date")).agg(*newest)
    return history.withColumn("pos", F.row_number().over(Window.partitionBy("prefecture_code").orderBy("date")))


def search_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Join every place's stored search responses into one weekly history in date order.

    Writes ``<out>/history/search_trends_<code>.csv`` for every place, and
    ``<out>/without_data``: the responses that added nothing, as their body does
    not parse (``unreadable``) or holds no point (``empty``).  Returns a reader
    over the history files.
    """
    out = output_location(spark, "search_history", output_dir)
    columns = ["payload_id", "prefecture_code", "keyword", "fetched_at"]
    stored = tables.read_table(spark, tables_dir, "search_payloads").where(F.col("endpoint") == "multiline").select(*columns, "body")
    points = payloads.timeline_points(stored)
    named = place_name(stitched_history(points), tables.places(spark, tables_dir)).select(*HISTORY_TYPES)
    write_named_csv(named, F.concat(F.lit("search_trends_"), "prefecture_code", F.lit(".csv")), f"{out}/history", ["date"])
    reason = F.when(F.try_parse_json(payloads.strip_prefix("body")).isNull(), "unreadable").otherwise("empty")
    (stored.join(points.select("payload_id").distinct(), "payload_id", "left_anti").select(*columns, reason.alias("reason"))
     .write.mode("overwrite").parquet(f"{out}/without_data"))
    return read_headed_csv(spark, f"{out}/history", "search_trends_*.csv", HISTORY_TYPES)


def csv_panel(spark: SparkSession, folder: str, places: DataFrame) -> DataFrame:
    """Weekly covariates of every place from a folder's ``weather_*.csv`` and ``search_trends_*.csv`` files.

    One row per code and Monday found in either kind; search weeks, dated by
    their Sunday, move one day on.  Rows that share both count as one with their
    mean.  Codes stay text, the empty one of the country-wide series included.
    """
    key = ["prefecture_code", "date"]
    weather = read_headed_csv(spark, folder, "weather_*.csv", WEATHER_TYPES)
    weather = weather.groupBy(*key).agg(*[exact_avg(m).alias(m) for m in ("temperature", "humidity", "precipitation")])
    search = read_headed_csv(spark, folder, "search_trends_*.csv", SEARCH_TYPES).withColumn("date", F.date_add("date", 1))
    search = search.groupBy(*key).agg(*[F.avg(m).alias(f"{m}_search") for m in SEARCH_KEYWORDS])
    panel = place_name(weather.join(search, key, "full_outer"), places)
    return panel.select(*key, "prefecture", "temperature", "humidity", "precipitation", *[f"{m}_search" for m in SEARCH_KEYWORDS])


# Reference SQL (DuckDB dialect) stating what ``search_history`` returns.

SEARCH_HISTORY_SQL = r"""
WITH p AS (SELECT payload_id, prefecture_code, keyword, fetched_at, regexp_replace(body, '^\)\]\}'',?\r?\n?', '') AS j
           FROM search_payloads WHERE endpoint = 'multiline'),
t AS (SELECT * EXCLUDE j, CAST(json_extract(j, '$.default.timelineData') AS JSON[]) AS pts FROM p WHERE json_valid(j)),
e AS (SELECT * EXCLUDE pts, unnest(pts) AS pt, generate_subscripts(pts, 1) AS n FROM t),
v AS (SELECT prefecture_code, keyword, CAST(make_timestamp(CAST(pt ->> 'time' AS BIGINT) * 1000000) AS DATE) AS date,
             CAST(pt -> 'value' ->> 0 AS INTEGER) AS hits,
             row_number() OVER (PARTITION BY prefecture_code, keyword, date ORDER BY fetched_at DESC, payload_id DESC, n DESC) AS rank
      FROM e WHERE keyword IN ('インフルエンザ', '風邪', '熱', '咳')),
h AS (SELECT prefecture_code, date, any_value(hits) FILTER (keyword = 'インフルエンザ') AS influenza,
             any_value(hits) FILTER (keyword = '風邪') AS cold, any_value(hits) FILTER (keyword = '熱') AS fever,
             any_value(hits) FILTER (keyword = '咳') AS cough
      FROM v WHERE rank = 1 GROUP BY ALL)
SELECT prefecture_code, date, CAST(row_number() OVER (PARTITION BY prefecture_code ORDER BY date) AS INTEGER) AS pos,
       coalesce(prefecture, 'JP') AS prefecture, influenza, cold, fever, cough
FROM h LEFT JOIN places USING (prefecture_code)
"""
