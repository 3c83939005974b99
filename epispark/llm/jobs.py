"""The corpus jobs over stored tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epispark.llm import (decontamination, html_text, jaccard_join, mixing, personal_data, quality,
                          repeated_text, token_alignment, toxicity, url_rules, vector_search)
from epispark.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and contamination of every document against the benchmark."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return decontamination.contamination_report(marked)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = url_rules.rule_table(spark, url_rules.HOST_RULES + url_rules.SPAM_PATTERNS)
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_quality(docs, model).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return personal_data.span_report(personal_data.find_personal_data(docs))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, by checksum, never trains the model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every stored page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "html")).select("page_id", "text")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without text that an earlier one holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                           F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document; TOKENIZER_DIR names their folder."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    names = {"n_first": "n_a", "n_second": "n_b"}
    return token_alignment.align_tokenizers(docs).withColumnsRenamed(names)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return vector_search.nearest_neighbours(vectors, "id % 100 = 0")
