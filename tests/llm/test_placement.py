"""Shard placement: even shares, little movement, odd keys."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.queries import document_shards
from ledgerloom.llm.sharding import place_rows, slot_owners, write_shards


def test_even_and_stable():
    shards = [f"s{i}" for i in range(10)]
    owners = slot_owners(shards, 10007)
    assert np.ptp(np.bincount(owners)) <= 1
    assert (np.array(shards)[owners] == np.array(shards[::-1])[slot_owners(shards[::-1], 10007)]).all()
    fewer = np.array(shards[:-1])[slot_owners(shards[:-1], 10007)]
    moved = (np.array(shards)[owners] != fewer).mean()
    assert 0.1 <= moved < 0.2


def test_rows(spark, tmp_path):
    rows = [(i, "x") for i in range(2000)] + [(None, "x"), (None, "y"), (7, "z")]
    df = spark.createDataFrame(rows, "doc_id long, shard string")
    placed = place_rows(df, ["doc_id"], ["a", "b", "c"], 101)
    got = placed.collect()
    assert len(got) == len(rows) and placed.columns == ["doc_id", "slot", "shard"]
    by_key = {}
    for r in got:
        by_key.setdefault(r.doc_id, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_key.values())
    write_shards(df, ["doc_id"], ["a", "b", "c"], str(tmp_path / "out"), 101)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert place_rows(df.limit(0), ["doc_id"], ["a"], 101).collect() == []


def test_documents_are_written_to_their_shards(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    placed = document_shards(spark, str(tmp_path))
    shard = {r.doc_id: r.shard for r in placed.collect()}
    files = {name: spark.read.parquet(name).select("doc_id", "text").collect() for name in placed.inputFiles()}
    assert sorted((r.doc_id, r.text) for rows in files.values() for r in rows) == [(i, f"text {i}") for i in range(500)]
    assert all(f"/shard={shard[r.doc_id]}/" in name for name, rows in files.items() for r in rows)
