"""The parity-sketch join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerloom.llm import matching
from ledgerloom.llm.document_join import join_similar, sketch_keys
from ledgerloom.operators.graph import connected_components


def _grams(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < width:
        return {tuple(words)}
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def _expected(rows, width, num, den):
    sets = [_grams(t, width) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and den * len(a & sets[j]) >= num * len(a | sets[j]) and root[i] != root[j]:
                root = [root[j] if r == root[i] else r for r in root]
    low = {}
    for (doc, _), r in zip(rows, root):
        low[r] = min(low.get(r, doc), doc)
    return sorted((doc, len(s), low[r]) for (doc, _), s, r in zip(rows, sets, root))


def _texts(seed):
    """Made-up texts: copies, edited copies, short and empty texts."""
    rng = random.Random(seed)
    words = [f"W{i}" for i in range(400)]
    texts = ["", None, " \n", "One", "one", "one two", "a b c d e f g h", "A b\tc d e  f g i"]
    for n in (7, 12, 30, 60, 120, 250, 700):
        for _ in range(3):
            base = [rng.choice(words) for _ in range(n)]
            for _ in range(6):
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + n // 25)):
                    at = rng.randrange(len(copy))
                    copy[at:at + rng.randrange(2)] = [rng.choice(words)]
                texts.append(" ".join(copy))
    texts += [texts[20]] * 5
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("tile", [1000, 7])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(matching, "TILE", tile)
    rows = _texts(tile)
    df = spark.createDataFrame([(d, t, "x", 0) for d, t in rows], "doc_id long, text string, row string, component_id int").repartition(5)
    got = sorted(tuple(r) for r in join_similar(df, width=4, num=85, den=100).collect())
    assert got == _expected(rows, 4, 85, 100)


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(5)
    for _ in range(4000):
        n = int(rng.integers(6, 400))
        a = rng.integers(0, 2**64 - 1, n, dtype=np.uint64)
        drop, add = int(rng.integers(0, 1 + n // 8)), int(rng.integers(0, 1 + n // 8))
        b = np.concatenate((a[drop:], rng.integers(0, 2**64 - 1, add, dtype=np.uint64)))
        a, b = np.unique(a), np.unique(b)
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= 85 * (len(a) + len(b) - shared) and len(b) and not np.array_equal(a, b):
            assert len(np.intersect1d(sketch_keys(a, 85, 100), sketch_keys(b, 85, 100)))


def test_crowded_group_is_split(spark, monkeypatch):
    """Sets that only a common phrase holds together are not compared with each other; similar ones still link."""
    monkeypatch.setattr(matching, "TILE", 50)
    rng = np.random.default_rng(8)
    phrase = rng.integers(0, 2**64 - 1, 40, dtype=np.uint64)
    sets = [np.concatenate((phrase, rng.integers(0, 2**64 - 1, 60, dtype=np.uint64))) for _ in range(300)]
    sets += [np.append(s[1:], np.uint64(i)) for i, s in enumerate(sets[:20])]
    rows = [(i, 0, bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)]
    df = spark.createDataFrame(rows, "id long, group long, members binary").repartition(3)
    split = matching.split_by_rare_members(df, 80, 100)
    assert sorted(r["count"] for r in split.groupBy("group").count().collect()) == [2] * 20
    links = matching.similar_links(df, 80, 100).collect()
    assert sorted(tuple(sorted(link)) for link in links) == [(i, 300 + i) for i in range(20)]


def test_empty_table(spark):
    assert join_similar(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_many_near_copies_are_not_compared_with_each_other(spark, monkeypatch):
    """Made-up sets: 400 near copies of one set and a pair apart from them, in one group of eight blocks."""
    monkeypatch.setattr(matching, "TILE", 50)
    rng = np.random.default_rng(5)
    base, other = (rng.integers(1, 2**63, 100, dtype=np.uint64) for _ in range(2))
    near = lambda members, i: np.sort(np.append(members, np.uint64(i + 1))).tobytes()
    rows = [(i, 0, near(base, i)) for i in range(400)] + [(i, 0, near(other, i)) for i in (400, 401)]
    sent, compared = [], matching._compared
    monkeypatch.setattr(matching, "_compared", lambda tiles, *args: sent.append(tiles.count()) or compared(tiles, *args))
    links = matching.similar_links(spark.createDataFrame(rows, "id long, group long, members binary"), 80, 100)
    component = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert component == {i: 0 if i < 400 else 400 for i in range(402)}
    assert sum(sent) <= 3 * len(rows)  # all pairs of blocks would take nine copies of each set
