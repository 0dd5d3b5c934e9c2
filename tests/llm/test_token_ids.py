"""Byte-level token ids against the library on whole texts, and their decoding."""

from __future__ import annotations

import os
import random

import numpy as np
import regex
import tiktoken

from ledgerloom.llm.pieces import pieces_with_spaces, pieces_without_spaces
from ledgerloom.llm.token_ids import SPLIT_PATTERN, decode_bytes, encode_bytes_bpe, read_ranks

ALPHABET = ["a", "s", "t", "re", "ve", "ll", "D", "é", "ß", "中", "'", "'", " ", " ", "  ", "\n", "\t", " ", "　", "1", "½", "७", ".", "!!", "-", "😀", "é", "\x00"]


def _texts(n):
    """Made-up strings of troublesome characters."""
    rng = random.Random(4)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 30))) for _ in range(n)]


def _split(texts, split):
    raw = [t.encode() for t in texts]
    at = np.concatenate(([0], np.cumsum([len(r) for r in raw])))
    data = b"".join(raw)
    starts, ends = split(np.frombuffer(data, np.uint8), at)
    return [data[i:j].decode() for i, j in zip(starts, ends)]


def test_pieces_equal_the_patterns():
    texts = _texts(4000)
    assert _split(texts, pieces_with_spaces) == [p for t in texts for p in regex.findall(SPLIT_PATTERN, t)]
    lower = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    assert _split(texts, pieces_without_spaces) == [p for t in texts for p in regex.findall(lower, t)]


def test_ids_equal_the_library(spark, tokenizer_dir):
    ranks = read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, 1) for i, t in enumerate([*_texts(300), "word " * 30000, None, ""])] + [(None, "a b", 1), (3, "a b", 1), (3, "a b", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    got = decode_bytes(encode_bytes_bpe(df, ranks), ranks).collect()
    want = [(i, np.array(own.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, _ in rows]
    assert sorted(map(str, ((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got))) == sorted(map(str, want))
    assert encode_bytes_bpe(df.limit(0), ranks).collect() == []
