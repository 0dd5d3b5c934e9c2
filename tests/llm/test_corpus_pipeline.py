"""Stages of the corpus pipeline on built rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from ledgerloom.llm.token_ids import read_ranks
from ledgerloom.session import written_table


def test_near_copies_are_dropped_by_id_and_text(spark):
    # Made-up texts; id 2 stands for a near copy of document 1 and for a text of its own.
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text), (2, text + " more"), (2, "a text of its own that no other document has"), (3, None), (None, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, df, "").collect()}
    assert got == {rows[0], *rows[2:]}


def test_stages_in_a_row(spark, small_dir, tokenizer_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written_table(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids and ids <= before, name
        before = ids
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    ranks = read_ranks(f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")
    token = {i: t for t, i in ranks.items()}
    assert {(r.doc_id, b"".join(token[i] for i in np.frombuffer(r.ids, "<u4").tolist()).decode()) for r in ids.collect()} == texts


def test_no_documents(spark, small_dir, tmp_path, tokenizer_dir):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
