"""Headed CSV files, one per place: written under chosen names, read by column name."""

from __future__ import annotations

import csv
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_named_csv(df: DataFrame, file_name: Column, out: str, order: list[str]) -> None:
    """One headed CSV file for every ``file_name``, its rows in the given order.

    Spark writes each file's rows in one task into a folder of this run; the
    finished files then move to ``out``.  A file that is there already is an error.
    """
    spark = df.sparkSession
    staged = f"{out}/_staged-{uuid.uuid4().hex}"
    (df.withColumn("_file", file_name).repartition("_file").sortWithinPartitions("_file", *order)
     .write.partitionBy("_file").option("header", True).csv(staged))
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    for part in files.globStatus(hadoop.Path(f"{staged}/_file=*/*.csv")) or []:
        name = unquote(part.getPath().getParent().getName().removeprefix("_file="))
        if not files.rename(part.getPath(), hadoop.Path(out, name)):
            raise FileExistsError(f"{out}/{name}")
    files.delete(hadoop.Path(staged), True)


def read_headed_csv(spark: SparkSession, folder: str, pattern: str, types: dict[str, str]) -> DataFrame:
    """Every file of a folder that matches ``pattern``, as one table with the columns of ``types``.

    Columns go by the names in each file's own first line, so their order may
    differ between files.  Columns that a file lacks are null, others are left
    out; a quoted empty text stays one.  Without any file the table is empty.  Files are read once for their
    first lines and once for each of the few different headers.
    """
    source = F.col("_metadata.file_path")
    lines = (spark.read.option("pathGlobFilter", pattern).text(folder)
             .where(F.col("_metadata.file_block_start") == 0).select(source.alias("file"), F.monotonically_increasing_id().alias("line"), "value"))
    headers: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "line").alias("header")).collect():
        headers.setdefault(row["header"], []).append(row["file"])
    batches = [spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in types.items()))]
    for header, files in headers.items():
        names = next(csv.reader([header.removeprefix("﻿")]), [])
        schema = ", ".join(f"`{i}` {types.get(name, 'string')}" for i, name in enumerate(names))
        # A null mark that no file holds keeps quoted empty fields apart from missing ones.
        reader = spark.read.schema(schema).options(header=True, pathGlobFilter=pattern, nullValue="\0")
        rows = reader.csv(folder).where(source.isin(files))
        batches.append(rows.select(*[F.col(f"`{names.index(name)}`").alias(name) for name in types if name in names]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
