"""The chained pipeline on tables with nulls and repeated rows: what each stage promises holds for what it passes on."""

from __future__ import annotations

import re

import corpus_pipeline
from epispark.tables import read_table

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_stages_build_on_each_other(spark, root, tmp_path):
    tables_dir = f"{root}/odd"
    docs = read_table(spark, tables_dir, "documents")
    columns, passed = docs.columns, {"documents": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "mixing" or docs.columns == columns
        passed[name] = docs.collect()
    sizes = [len(rows) for rows in passed.values()]
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0 and sizes[5] > 0

    ids = [{r.doc_id for r in rows} for rows in passed.values()]
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert all(len(r.text.split()) >= 10 for r in passed["quality"])
    texts = [r.text for r in passed["near_duplicates"]]
    assert len(set(texts)) == len(texts)
    assert any(EMAIL.search(r.text) for r in passed["decontamination"])
    assert not any(EMAIL.search(r.text) for r in passed["personal_data"])
    assert all(r.n_chars == len(r.text) for r in passed["personal_data"])
