"""Word-piece ids against the library, code lengths, and a round trip through the files."""

from __future__ import annotations

import heapq
import os
import random

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm import token_files


def _texts(n):
    """Made-up strings of words, digits, quotes, accents and several kinds of space."""
    rng = random.Random(8)
    parts = ["a", "S", "re", "'", "É", "é", "中", "12", "½", " ", "  ", "\n", " ", ".", "!!", "😀", "hello", "\x00"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 30))) for _ in range(n)]


def _huffman_cost(counts):
    heap, cost = [c for c in counts if c], 0
    heapq.heapify(heap)
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths():
    rng = np.random.default_rng(1)
    counts = rng.integers(0, 50, 300)
    lengths = token_files.code_lengths(counts)
    assert (counts * lengths).sum() == _huffman_cost(counts.tolist())
    steep = 3 ** np.arange(30)
    short = token_files.code_lengths(steep, 8)
    assert short.max() <= 8 and (2.0 ** -short.astype(float)).sum() <= 1
    ids = rng.choice(np.flatnonzero(counts), 5000)
    codes = token_files.canonical_codes(lengths)
    assert (token_files.from_bits(*token_files.to_bits(ids, lengths, codes), len(ids), lengths, codes) == ids).all()


def test_codes_of_many_ids():
    rng = np.random.default_rng(2)
    for kinds in (1, 2, 65_536, 70_000, 300_000):
        ids = np.concatenate((rng.permutation(kinds), rng.integers(0, 1 + kinds // 100, 50_000)))
        lengths = token_files.code_lengths(np.bincount(ids))
        codes = token_files.canonical_codes(lengths)
        assert (token_files.from_bits(*token_files.to_bits(ids, lengths, codes), len(ids), lengths, codes) == ids).all()


def test_round_trip(spark, tokenizer_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 700)
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    own = Tokenizer.from_str(vocabulary)
    own.encode_special_tokens = True
    rows = [(i, t) for i, t in enumerate([*_texts(300), "It'S İx. éa <|endoftext|>", "Word " * 3000, None, ""])]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    token_files.write_tokens(token_files.encode_words(df, vocabulary), str(tmp_path / "t"), end_id=1)
    got, start = {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "t")).collect()}, 0
    for doc, text in sorted(rows):
        want = [*own.encode(text or "", add_special_tokens=False).ids, 1]
        assert (np.frombuffer(got[doc].ids, "<u4").tolist(), got[doc].start) == (want, start), (doc, text)
        start += len(want)
    # Packing the ids where they are made gives the same files.
    packed = token_files.encode_words(df, vocabulary, token_files.packed_with_end(1))
    token_files.write_tokens(packed, str(tmp_path / "p"), end_id=None)
    assert {r.doc_id: r for r in token_files.read_tokens(spark, str(tmp_path / "p")).collect()} == got
    token_files.write_tokens(token_files.encode_words(df.limit(0), vocabulary), str(tmp_path / "e"), end_id=1)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).collect() == []
