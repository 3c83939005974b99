"""Take newly landed bulletin files into the tidy table, each path once.

The landed-file table is read as a file stream, so every file of it is
processed exactly once per checkpoint.  Each micro-batch:

1. finds the first landing of every path in the batch (a later landing under
   the same name is a revision and is ignored),
2. leaves out paths of which an earlier batch took the same or an earlier
   landing, looked up in a ledger of (path, modification_time) that the job keeps
   next to its output; both steps read these two columns only, and the short
   list that remains picks the files,
3. decodes and converts the rest exactly as the batch job does, and
4. writes tidy rows, rejected files and the ledger under ``batch_id=<n>``.

Step 4 replaces the batch's own folders, and step 2 only reads ledger
entries of earlier batches, so a micro-batch replayed after a crash or an
executor loss rewrites the same result: a restart neither duplicates nor
loses rows.  When the true first landing of a path arrives after a revision of
it, readers see the rows of the batch that took the path last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epispark.operators import bulletin
from epispark.plans.ingest import TIDY_OUTPUT, parsed_bulletins
from epispark.sources import bulletins
from epispark.sources.sinks import is_directory, path_exists

FILES_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
TAKEN_SCHEMA = "path string, modification_time timestamp, batch_id bigint"
QUARANTINE_SCHEMA = "path string, error string, batch_id bigint"
TIDY_SCHEMA = ("week int, start_date date, end_date date, prefecture string, disease string, metric string, "
               "value bigint, path string, batch_id bigint, year int")


def _to_take(batch: DataFrame, ledger: str, batch_id: int) -> DataFrame:
    """(path, modification_time) of the batch's first landings that no earlier batch took."""
    first = batch.groupBy("path").agg(F.min("modification_time").alias("modification_time"))
    if not path_exists(batch.sparkSession, ledger):
        return first
    taken = (batch.sparkSession.read.schema(TAKEN_SCHEMA).parquet(ledger).where(F.col("batch_id") < batch_id)
             .groupBy("path").agg(F.min("modification_time").alias("taken")))
    return (first.join(taken, "path", "left").where("taken is null or modification_time < taken")
            .select("path", "modification_time"))


def batch_writer(out: str):
    """The ``foreachBatch`` function that converts one micro-batch into ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.select("path").isEmpty():
            return
        keys = ["path", "modification_time"]
        first = bulletins.join_key_list(batch, _to_take(batch, f"{out}/taken", batch_id), keys, "inner")
        # Decoded anew for each output, as stored grids of wide bulletins would fill the executors' memory.
        parsed = parsed_bulletins(first, keys, scan=batch)
        part = f"batch_id={batch_id}"
        (bulletin.unpivot(parsed, ["path"]).write.mode("overwrite").partitionBy("year")
         .parquet(f"{out}/tidy/{part}"))
        (bulletin.rejected(parsed, ["path"]).write.mode("overwrite")
         .parquet(f"{out}/quarantine/{part}"))
        first.select(*keys).write.mode("overwrite").parquet(f"{out}/taken/{part}")
    return write


def start_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Start the stream from a folder (or file) of landed-file Parquet records.

    A file stream watches a folder; a table stored as a single file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(FILES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    landing = landing.rstrip("/")
    if not is_directory(spark, landing):
        folder, name = landing.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        landing = folder
    writer = (reader.parquet(landing).writeStream.foreachBatch(batch_writer(out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def _as_taken_last(spark: SparkSession, out: str, part: str, schema: str) -> DataFrame:
    """Stored rows without those of paths that a later batch took again."""
    stored = spark.read.schema(schema).parquet(f"{out}/{part}")
    batches = (spark.read.schema(TAKEN_SCHEMA).parquet(f"{out}/taken").groupBy("path")
               .agg(F.max("batch_id").alias("last"), F.collect_set("batch_id").alias("batch_ids")))
    replaced = (batches.where(F.size("batch_ids") > 1)
                .select("path", "last", F.explode("batch_ids").alias("batch_id"))
                .where("batch_id < last").drop("last"))
    return bulletins.join_key_list(stored, replaced, ["path", "batch_id"], "left_anti")


def ingested(spark: SparkSession, out: str) -> DataFrame:
    """The tidy rows taken so far (all batches)."""
    return _as_taken_last(spark, out, "tidy", TIDY_SCHEMA).select(*TIDY_OUTPUT)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The rejected files so far (all batches)."""
    return _as_taken_last(spark, out, "quarantine", QUARANTINE_SCHEMA).select("path", "error")


def bulletin_incremental_ingest(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Run the incremental ingest over the landed-file table until it is drained.

    With no ``output_dir`` each call takes a new folder in the shared
    location, so the result is the whole table's first landings.  Given the
    same ``output_dir`` and ``checkpoint`` again, a run adds only files that
    landed since.
    """
    from epispark.session import fresh_location
    from epispark.tables import table_path

    out = output_dir.rstrip("/") if output_dir else fresh_location(
        spark, "bulletin_incremental_ingest")
    query = start_ingest(spark, table_path(tables_dir, "bulletin_files"), out,
                         checkpoint or f"{out}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ingested(spark, out)
