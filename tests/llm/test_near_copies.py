"""Near copies by tensored MinHash against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import matching
from ledgerloom.llm.near_copies import minhashes, near_copies, table_keys


def _runs(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _expected(rows, width, num, den):
    sets, low = [_runs(t, width) for _, t in rows], [doc for doc, _ in rows]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and den * len(a & sets[j]) >= num * len(a | sets[j]):
                joined = {low[i], low[j]}
                low = [min(joined) if x in joined else x for x in low]
    return sorted((doc, len(s), x, x == doc) for (doc, _), s, x in zip(rows, sets, low))


def _texts(seed):
    """Made-up texts: copies, copies with some words changed, short, empty and very long texts."""
    rng = random.Random(seed)
    texts = ["", None, " \n", "One", "one", "one two", "a b c d e f g h", "A b\tc d e  f g h i", " ".join(f"long{i}" for i in range(60_000))]
    texts.append(texts[-1] + " end")
    for n in (8, 30, 60, 120, 250, 700):
        for _ in range(4):
            base = [f"W{rng.randrange(500)}" for _ in range(n)]
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randrange(2 + n // 30)):
                    copy[rng.randrange(n)] = f"W{rng.randrange(500)}"
                texts.append(" ".join(copy))
    texts += [texts[30]] * 9
    rng.shuffle(texts)
    return [(3 * i - 50, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile", [1000, 7])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(matching, "TILE", tile)
    rows = _texts(tile)
    df = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, digest string, first int").repartition(5)
    assert sorted(tuple(r) for r in near_copies(df, width=4).collect()) == _expected(rows, 4, 80, 100)


def test_sets_at_the_limit_share_a_key():
    rng, missed = np.random.default_rng(8), 0
    for _ in range(3000):
        n = int(rng.integers(5, 300))
        shared = rng.integers(0, 2**64 - 1, 4 * n, dtype=np.uint64)
        own = rng.integers(0, 2**64 - 1, n, dtype=np.uint64)
        cut = int(rng.integers(0, n + 1))
        both = np.stack([minhashes(np.concatenate((shared, part))) for part in (own[:cut], own[cut:])])
        missed += not len(np.intersect1d(*table_keys(both)))
    assert missed <= 2


def test_ids_missing_or_repeated(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (None, "alone"), (7, text), (7, text), (9, text + " more"), (9, "something else")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted((tuple(r) for r in got), key=key) == [
        (None, 1, None, True), (None, 36, 7, False), (7, 36, 7, True), (7, 36, 7, True), (9, 1, 7, False), (9, 37, 7, False)]


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
