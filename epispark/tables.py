"""Readers for the input tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside a tables
folder given by the caller.  Reads are lazy, so only the columns and rows a job
uses are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "case_reports", "bulletin_files", "archive_files", "ingest_log", "places",
    "weather_daily", "search_weekly", "search_payloads", "index_pages",
    "tuned_params", "model_weights",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def places(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "places")
