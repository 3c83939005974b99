"""The training-corpus pipeline: filter, deduplicate, decontaminate, redact and mix documents.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  ``run``
writes every stage's result as Parquet in the session's shared folder and reads
it back for the next one, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm import decontamination, jaccard_join, mixing, personal_data, quality
from epispark.session import fresh_location
from epispark.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the text statistics or score below the quality threshold."""
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares most of its word shingles."""
    return jaccard_join.keep_one_per_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_contamination(docs, read_table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a marker in the place of personal data; ``n_chars`` follows the new text."""
    redacted = personal_data.find_personal_data(docs, redact=True)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("personal_data", redact_personal_data),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed training corpus made from the stored documents."""
    folder = fresh_location(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
