"""Ingestion jobs: landed bulletins and yearly archives into the tidy fact table,
with the audits around them (rejected files, missing weeks, download log,
archive index links).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark import tables
from epispark.functions.calendar import iso_weeks_in_year
from epispark.operators import bulletin
from epispark.session import output_location
from epispark.sources import archives, bulletins
from epispark.sources.sinks import write_parquet

TIDY_OUTPUT = list(bulletin.TIDY_COLUMNS) + ["path"]

# Calendar span of the weekly bulletins checked for gaps (ISO years).
FIRST_YEAR = 2013
LAST_YEAR = 2025

# A week's status is its latest attempt's; equal times rank error first.
STATUS_RANK = {"error": 3, "exists": 2, "success": 1}


def _bulletin_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "bulletin_files")


def parsed_bulletins(files: DataFrame, keys: list[str] | None = None,
                     encoding: str = "shift_jis", scan: DataFrame | None = None) -> DataFrame:
    """Decoded grids with the parsed header ``_h`` and rejection reason ``reject``.

    ``scan`` is the stored table that ``files`` is made from, if not itself one.
    """
    return bulletin.with_header(bulletins.decode_grids(files, keys or ["path"], encoding, scan))


def convert_bulletins(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tidy facts + path, rejected path + error) of the current version of every path."""
    parsed = parsed_bulletins(bulletins.current_files(files), scan=files)
    return bulletin.unpivot(parsed, ["path"]), bulletin.rejected(parsed, ["path"])


def week_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed week header of each path's latest version.

    Undecodable files and headers without the week pattern give nulls; an
    impossible calendar date gives null dates.  ``fixed_start`` and
    ``fixed_end`` carry the New Year correction.
    """
    files = _bulletin_files(spark, tables_dir)
    parsed = parsed_bulletins(bulletins.current_files(files), scan=files)
    h = F.col("_h")
    return parsed.select(
        "path",
        *[h[name].alias(name) for name in
          ("year", "week", "start_date", "end_date", "fixed_start", "fixed_end")])


def ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected bulletin (current version per path) with its reason class."""
    return convert_bulletins(_bulletin_files(spark, tables_dir))[1]


def bulletin_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    fill_headers: bool = False, fix_rollover: bool = False) -> DataFrame:
    """Convert every landed bulletin into the tidy table and store it.

    Writes ``<out>/tidy`` (Parquet, one folder per year, replaced) and
    ``<out>/quarantine`` (path, error).  Fails when there is no file or no
    file that converts.  Each output decodes the files anew: that takes far less
    than the conversion, while stored grids of wide bulletins would fill the
    executors' memory.  For ``fill_headers`` and ``fix_rollover`` see ``bulletin.unpivot``.
    """
    out = output_location(spark, "bulletin_ingest", output_dir)
    files = _bulletin_files(spark, tables_dir)
    if files.select("path").isEmpty():
        raise ValueError(f"no bulletin files in {tables_dir}")
    parsed = parsed_bulletins(bulletins.current_files(files), scan=files)
    if parsed.where(F.col("reject").isNull()).select("path").isEmpty():
        raise ValueError("no bulletin file could be converted")
    tidy = bulletin.unpivot(parsed, ["path"], fill_headers=fill_headers, fix_rollover=fix_rollover)
    write_parquet(tidy, f"{out}/tidy", partition_by=["year"])
    write_parquet(bulletin.rejected(parsed, ["path"]), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/tidy").select(*TIDY_OUTPUT)


def ingest_filled_headers(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """``bulletin_ingest`` with blank disease headers carried from the left instead of unknown."""
    return bulletin_ingest(spark, tables_dir, output_dir, fill_headers=True)


def revision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that differ between a bulletin's first landing and its latest revision.

    Only paths landed more than once take part.  Both versions are converted as
    in ``bulletin_ingest`` and matched cell by cell on (path, data row, column);
    a cell whose place, disease, metric or value differs, or that exists in one
    version only (for example because that version was rejected), gives a row
    with both sides.  The list of revised (path, time) pairs is short and is
    broadcast only under a counted bound, so file contents are not shuffled to
    pick the two versions.
    """
    files = _bulletin_files(spark, tables_dir)
    spans = (files.groupBy("path")
             .agg(F.min("modification_time").alias("_first"),
                  F.max("modification_time").alias("_latest"))
             .where(F.col("_first") < F.col("_latest")))
    picks = spans.select("path", F.explode(F.array(
        F.struct(F.lit("first").alias("version"), F.col("_first").alias("modification_time")),
        F.struct(F.lit("latest").alias("version"), F.col("_latest").alias("modification_time")),
    )).alias("_v")).select("path", "_v.version", "_v.modification_time")
    chosen = bulletins.join_key_list(files, picks, ["path", "modification_time"], "inner")
    keys = ["path", "version"]
    cells = bulletin.unpivot(parsed_bulletins(chosen, keys, scan=files), keys, positions=True)
    at = ["path", "row_pos", "col_pos"]
    shown = ["prefecture", "disease", "metric", "value"]

    def side(name: str) -> DataFrame:
        return cells.where(F.col("version") == name).select(
            *at, *[F.col(c).alias(f"{name}_{c}") for c in shown])

    both = side("first").join(side("latest"), at, "full_outer")
    differs = ~F.struct(*[F.col(f"first_{c}") for c in shown]).eqNullSafe(
        F.struct(*[F.col(f"latest_{c}") for c in shown]))
    return both.where(differs).select(
        *at, *[F.col(f"{v}_{c}") for v in ("first", "latest") for c in shown])


def bulletin_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows after the header line, header width and first header cell of each file.

    Files are read in the Windows superset of Shift_JIS; one that still fails
    to decode gives nulls.
    """
    files = _bulletin_files(spark, tables_dir)
    grids = bulletins.decode_grids(bulletins.current_files(files), ["path"], "cp932", scan=files)
    has_header = F.size("grid") > 0
    header = F.get(F.col("grid"), 0)
    return grids.select(
        "path",
        F.when(has_header, F.size("grid") - 1).cast("bigint").alias("n_rows"),
        F.when(has_header, F.size(header)).cast("int").alias("n_columns"),
        F.when(has_header, F.get(header, 0)).alias("first_cell"))


def archive_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members (name and uncompressed size) of every archive; bad archives flagged."""
    return archives.list_members(tables.read_table(spark, tables_dir, "archive_files"))


def archive_ingest(spark: SparkSession, tables_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """Convert the bulletins inside the yearly archives into tidy facts.

    Writes ``<out>/tidy`` (by year) and ``<out>/rejected`` (path, member,
    error: 'archive' for an unreadable archive, 'member', 'decode', 'header'
    or 'date' for a member), and returns a reader over the tidy rows.
    """
    out = output_location(spark, "archive_ingest", output_dir)
    keys = ["path", "member"]
    stored = tables.read_table(spark, tables_dir, "archive_files")
    # Members that cannot be read go through the same pass, so that every archive is unpacked once.
    members = archives.extract_members(stored).withColumnRenamed("error", "unread")
    parsed = parsed_bulletins(members, [*keys, "unread"], scan=stored)
    parsed = parsed.withColumn("reject", F.coalesce("unread", "reject")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tidy = bulletin.unpivot(parsed, keys)
        write_parquet(tidy, f"{out}/tidy", partition_by=["year"])
        write_parquet(bulletin.rejected(parsed, keys), f"{out}/rejected")
    finally:
        parsed.unpersist()
    # With the schema given, a table without any accepted row reads back empty.
    return spark.read.schema(tidy.schema).parquet(f"{out}/tidy").select(*TIDY_OUTPUT, "member")


def missing_bulletins(spark: SparkSession, tables_dir: str, first_year: int = FIRST_YEAR,
                      last_year: int = LAST_YEAR) -> DataFrame:
    """Expected ISO weeks that have no file in a landing folder.

    Folders are the distinct path prefixes; every folder expects weeks 1 to
    the week of 28 December of each year.  A file counts as landed whether or
    not it converts.  The calendar is generated per folder (no cross join) and
    the landed weeks are removed with an anti-join on (folder, year, week).
    """
    paths = _bulletin_files(spark, tables_dir).select("path")
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    found = F.regexp_extract("path", r"/([0-9]{4})_([0-9]{2})\.csv$", 0) != ""
    landed = paths.where(found).select(
        folder.alias("folder"),
        F.regexp_extract("path", r"/([0-9]{4})_([0-9]{2})\.csv$", 1).cast("int").alias("year"),
        F.regexp_extract("path", r"/([0-9]{4})_([0-9]{2})\.csv$", 2).cast("int").alias("week"),
    ).distinct()
    folders = paths.select(folder.alias("folder")).distinct()
    years = folders.select("folder", F.explode(
        F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    expected = years.select("folder", "year", F.explode(
        F.sequence(F.lit(1), iso_weeks_in_year(F.col("year")))).alias("week"))
    return expected.join(landed, ["folder", "year", "week"], "left_anti")


def ingest_status_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks per (source, latest status): a week's status is its latest attempt's."""
    log = tables.read_table(spark, tables_dir, "ingest_log")
    rank = F.lit(0)
    for status, value in STATUS_RANK.items():
        rank = F.when(F.col("status") == status, F.lit(value)).otherwise(rank)
    weeks = log.groupBy("source", "year", "week").agg(
        F.max_by("status", F.struct("logged_at", rank)).alias("status"))
    return weeks.groupBy("source", "status").agg(F.count(F.lit(1)).alias("n_weeks"))


def ingest_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged attempt whose status is 'error', with its message."""
    log = tables.read_table(spark, tables_dir, "ingest_log")
    return log.where(F.col("status") == "error").select(
        "source", "year", "week", "logged_at", "info")


ANCHOR_PATTERN = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*')"""


def link_extract(spark: SparkSession, tables_dir: str, suffix: str = ".csv") -> DataFrame:
    """CSV links of stored index pages, relative ones resolved against the page URL.

    Anchors are taken in document order; hrefs ending in ``suffix`` (case
    sensitive) are kept.  './x' resolves to the page's folder plus x, a
    leading '../' to the parent folder plus the rest; other hrefs stay as
    they are.  ``pos`` numbers the kept links of a page from 0.
    """
    pages = tables.read_table(spark, tables_dir, "index_pages")
    quoted = F.regexp_extract_all("html", F.lit(ANCHOR_PATTERN), 1)
    hrefs = F.transform(quoted, lambda q: F.regexp_replace(q, r"^.|.$", ""))
    kept = F.filter(hrefs, lambda h: h.endswith(suffix))
    links = pages.select("url", F.posexplode(kept).alias("pos", "href"))
    folder = F.regexp_replace("url", r"[^/]*$", "")
    parent = F.regexp_replace("url", r"[^/]*/[^/]*$", "")
    href = F.col("href")
    link = (F.when(href.startswith("./"), F.concat(folder, F.substring(href, 3, 1 << 30)))
             .when(href.startswith("../"), F.concat(parent, F.substring(href, 4, 1 << 30)))
             .otherwise(href))
    return links.select("url", F.col("pos").cast("int").alias("pos"), link.alias("link"))


# Reference SQL (DuckDB dialect) stating what the log, calendar and link jobs return.

MISSING_BULLETINS_SQL = r"""
WITH p AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM bulletin_files),
f AS (SELECT DISTINCT folder FROM p),
y AS (SELECT folder, CAST(t.y AS INTEGER) AS year FROM f CROSS JOIN range(2013, 2026) AS t(y)),
e AS (SELECT folder, year, CAST(unnest(generate_series(1,
             CAST(weekofyear(make_date(year, 12, 28)) AS BIGINT))) AS INTEGER) AS week FROM y),
l AS (SELECT DISTINCT folder,
             CAST(regexp_extract(path, '/([0-9]{4})_([0-9]{2})\.csv$', 1) AS INTEGER) AS year,
             CAST(regexp_extract(path, '/([0-9]{4})_([0-9]{2})\.csv$', 2) AS INTEGER) AS week
      FROM p WHERE regexp_matches(path, '/[0-9]{4}_[0-9]{2}\.csv$'))
SELECT folder, year, week FROM e
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.folder = e.folder AND l.year = e.year
                  AND l.week = e.week)
"""

INGEST_STATUS_AUDIT_SQL = """
WITH r AS (SELECT source, year, week, status,
                  row_number() OVER (PARTITION BY source, year, week ORDER BY logged_at DESC,
                      CASE status WHEN 'error' THEN 3 WHEN 'exists' THEN 2
                                  WHEN 'success' THEN 1 ELSE 0 END DESC) AS rn
           FROM ingest_log)
SELECT source, status, CAST(count(*) AS BIGINT) AS n_weeks FROM r WHERE rn = 1
GROUP BY source, status
"""

INGEST_FAILURES_SQL = """
SELECT source, CAST(year AS INTEGER) AS year, CAST(week AS INTEGER) AS week,
       CAST(logged_at AS TIMESTAMP) AS logged_at, info
FROM ingest_log WHERE status = 'error'
"""

LINK_EXTRACT_SQL = r"""
WITH a AS (SELECT url, regexp_extract_all(html,
               '(?i)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|''[^'']*'')', 1) AS q FROM index_pages),
h AS (SELECT url, list_filter(list_transform(q, lambda x: x[2:-2]),
                              lambda x: ends_with(x, '.csv')) AS hs
      FROM a),
e AS (SELECT url, unnest(hs) AS href, unnest(generate_series(0, len(hs) - 1)) AS pos
      FROM h WHERE len(hs) > 0)
SELECT url, CAST(pos AS INTEGER) AS pos,
       CASE WHEN starts_with(href, './') THEN regexp_replace(url, '[^/]*$', '') || href[3:]
            WHEN starts_with(href, '../') THEN regexp_replace(url, '[^/]*/[^/]*$', '') || href[4:]
            ELSE href END AS link
FROM e
"""
