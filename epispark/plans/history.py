"""Jobs over both stores of bulletins, the landed files and the yearly archives: what is there, and one history of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epispark import tables
from epispark.functions.calendar import iso_weeks_in_year
from epispark.operators import bulletin
from epispark.plans.ingest import parsed_bulletins
from epispark.session import output_location
from epispark.sources import archives, bulletins
from epispark.sources.sinks import write_parquet

FIRST_ARCHIVE_YEAR, LAST_ARCHIVE_YEAR = 2013, 2024

HISTORY_COLUMNS = ["system", *bulletin.TIDY_COLUMNS, "path", "member"]


def archive_completeness(spark: SparkSession, tables_dir: str, first_year: int = FIRST_ARCHIVE_YEAR,
                         last_year: int = LAST_ARCHIVE_YEAR) -> DataFrame:
    """Per folder and year, whether the yearly archive is there and holds every week.

    ``status`` is 'missing' (no such path), 'unreadable', 'incomplete' or
    'complete'; ``missing_weeks`` lists the weeks without a bulletin.  Members count
    by file name, in whatever folder inside the archive.  Of a path stored more
    than once, every readable copy counts.
    """
    stored = tables.read_table(spark, tables_dir, "archive_files").where(F.col("path").isNotNull())
    week = r"(?:^|/)([0-9]{4})_([0-9]{2})\.csv\z"
    year_of_path = F.regexp_extract("path", r"/([0-9]{4})\.zip\z", 1)
    in_year = F.regexp_extract("member", week, 1) == year_of_path
    listed = (archives.list_members(stored.where(year_of_path != "")).groupBy("path")
              .agg(F.max("ok").alias("ok"), F.collect_set(F.when(in_year, F.regexp_extract("member", week, 2).cast("int"))).alias("weeks")))
    # An archive without any member is not listed, but it has landed.
    landed = stored.select("path").distinct().join(listed, "path", "left").withColumn("landed", F.lit(True))
    folders = stored.select(F.regexp_extract("path", r"(?s)^(.*)/", 1).alias("folder")).distinct()
    expected = (folders.select("folder", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
                .withColumn("path", F.concat("folder", F.lit("/"), F.col("year").cast("string"), F.lit(".zip"))))
    weeks = F.sequence(F.lit(1), iso_weeks_in_year(F.col("year")))
    missing = F.array_except(weeks, F.coalesce("weeks", F.array().cast("array<int>")))
    status = (F.when(F.col("landed").isNull(), "missing").when(~F.col("ok"), "unreadable")
              .when(F.size("missing_weeks") > 0, "incomplete").otherwise("complete"))
    return (expected.join(landed, "path", "left").withColumn("missing_weeks", missing)
            .select("folder", "year", status.alias("status"), "missing_weeks"))


def bulletin_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One tidy history of the landed bulletins and the yearly archives, with the newest usable version of every week.

    Every landing and every archived member is a candidate for its system (the
    last folder of its path) and the year and week in its header.  The latest one
    that converts counts; at equal times a landed file goes before an archived one,
    then the smaller path and member.  A rejected revision thus never displaces an
    older version.

    Writes ``<out>/candidates`` (every decoded file, read again by the next steps,
    so that nothing is unpacked or decoded twice), ``<out>/tidy`` by year and
    ``<out>/rejected`` (path, member, error; 'archive' marks an unreadable archive).
    Fails when no bulletin converts.
    """
    out = output_location(spark, "bulletin_history", output_dir)
    keys = ["path", "member", "modification_time"]
    files = tables.read_table(spark, tables_dir, "bulletin_files")
    zipped = tables.read_table(spark, tables_dir, "archive_files")
    landed = parsed_bulletins(files.withColumn("member", F.lit(None).cast("string")), keys, scan=files).withColumn("unread", F.lit(None).cast("string"))
    members = archives.extract_members(zipped, carried=["modification_time"]).withColumnRenamed("error", "unread")
    parsed = landed.unionByName(parsed_bulletins(members, [*keys, "unread"], scan=zipped))
    write_parquet(parsed.withColumn("reject", F.coalesce("unread", "reject"))
                  .withColumn("system", F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1))
                  .withColumn("candidate", F.monotonically_increasing_id()), f"{out}/candidates")
    candidates = spark.read.parquet(f"{out}/candidates")

    # Versions are compared on narrow columns; only the list of those that count meets the decoded files.
    newest_first = Window.partitionBy("system", "_h.year", "_h.week").orderBy(
        F.desc("modification_time"), F.col("member").isNotNull(), "path", "member", "candidate")
    counting = (candidates.where("reject is null").withColumn("version", F.row_number().over(newest_first))
                .where("version = 1").select("candidate"))
    if counting.isEmpty():
        raise ValueError(f"no bulletin in {tables_dir} could be converted")
    chosen = bulletins.join_key_list(candidates, counting, ["candidate"], "inner")
    tidy = bulletin.unpivot(chosen, ["system", "path", "member"]).select(*HISTORY_COLUMNS)
    write_parquet(tidy, f"{out}/tidy", partition_by=["year"])
    write_parquet(bulletin.rejected(candidates, ["path", "member"]), f"{out}/rejected")
    return spark.read.schema(tidy.schema).parquet(f"{out}/tidy").select(*HISTORY_COLUMNS)
