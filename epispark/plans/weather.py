"""Daily weather for every place, gaps filled from the nearest place that measured."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import tables

MEASURES = ("tavg", "rhum", "prcp")
EARTH_RADIUS_KM = 6371.0
# Up to this many places, the table of their neighbours (a short code for each pair) is broadcast.
BROADCAST_PLACES = 1500


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance on a sphere, to the millimetre, so that equal distances compare as equal."""
    half_lat, half_lon = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(half_lon), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))), 6)


def weather_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, humidity and rain of every place on every date with weather.

    A place's own value is the mean of what it measured that day.  Where it has
    none, the measure takes the own value of the nearest place that has one, the
    smaller code at equal distances; ``<measure>_from`` names the place.  Filled
    values are never passed on.  Null and NaN are missing.  Codes that are not in
    the table of places lend nothing.
    """
    code = "prefecture_code"
    places = tables.places(spark, tables_dir).select(code, "lat", "lon")
    known = places.where(F.col(code).isNotNull()).groupBy(code).agg(F.min_by(F.struct("lat", "lon"), F.struct("lat", "lon")).alias("at"))
    # The dimension table paired with itself: each place's codes from the nearest on, its own first.
    distance = F.when(F.col(f"a.{code}") == F.col(f"b.{code}"), -1.0).otherwise(great_circle_km(*[F.col(f"{s}.at.{c}") for s in "ab" for c in ("lat", "lon")]))
    near = (known.alias("a").crossJoin(known.alias("b")).select(F.col(f"a.{code}").alias(code), distance.alias("km"), F.col(f"b.{code}").alias("other"))
            .where("km is not null").groupBy(code).agg(F.array_sort(F.collect_list(F.struct("km", "other")))["other"].alias("near")))
    targets = places.select(code).join(near, code, "left")

    weather = tables.read_table(spark, tables_dir, "weather_daily").where("time is not null")
    own = weather.groupBy(code, F.col("time").cast("date").alias("date")).agg(*[F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in MEASURES])
    # One row per date, with a value per place.
    days = own.groupBy("date").agg(*[F.map_from_entries(F.collect_list(F.when(
        F.col(code).isNotNull() & F.col(m).isNotNull(), F.struct(code, m)))).alias(f"by_{m}") for m in MEASURES])
    if known.count() <= BROADCAST_PLACES:
        targets = F.broadcast(targets)

    # Every place on every date is the result itself, not an intermediate product.
    grid = days.crossJoin(targets)

    def lender(values: str) -> Column:
        here = F.col(values)
        return F.when(F.map_contains_key(here, F.col(code)), F.col(code)).otherwise(
            F.get(F.filter("near", lambda c: F.map_contains_key(here, c)), F.lit(0)))

    filled = grid.select(code, "date", *[f"by_{m}" for m in MEASURES], *[lender(f"by_{m}").alias(f"{m}_from") for m in MEASURES])
    return filled.select(code, "date", *[F.try_element_at(f"by_{m}", f"{m}_from").alias(m) for m in MEASURES], *[f"{m}_from" for m in MEASURES])


# Reference SQL (DuckDB dialect) stating what the job returns.

WEATHER_GAP_FILL_SQL = """
WITH w AS (SELECT prefecture_code AS code, CAST(time AS DATE) AS date, m AS measure,
                  avg(CASE WHEN isnan(v) THEN NULL ELSE v END) AS v
           FROM (SELECT prefecture_code, time, unnest(['tavg', 'rhum', 'prcp']) AS m, unnest([tavg, rhum, prcp]) AS v FROM weather_daily)
           WHERE time IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT prefecture_code AS code, lat, lon FROM places),
d AS (SELECT a.code, b.code AS other,
             CASE WHEN a.code = b.code THEN -1 ELSE round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
                 + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))), 6) END AS km
      FROM p a CROSS JOIN p b),
f AS (SELECT d.code, w.date, w.measure, arg_min(struct_pack(v := w.v, c := d.other), struct_pack(km := d.km, c := d.other)) AS x
      FROM d JOIN w ON w.code = d.other WHERE w.v IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT CAST(time AS DATE) AS date FROM weather_daily WHERE time IS NOT NULL)
SELECT places.prefecture_code, t.date, a.x.v AS tavg, b.x.v AS rhum, c.x.v AS prcp,
       a.x.c AS tavg_from, b.x.c AS rhum_from, c.x.c AS prcp_from
FROM places CROSS JOIN t
LEFT JOIN f a ON a.code = prefecture_code AND a.date = t.date AND a.measure = 'tavg'
LEFT JOIN f b ON b.code = prefecture_code AND b.date = t.date AND b.measure = 'rhum'
LEFT JOIN f c ON c.code = prefecture_code AND c.date = t.date AND c.measure = 'prcp'
"""
