"""Nearest vectors against all inner products in whole numbers."""

from __future__ import annotations

import math
import random

import pytest

from ledgerloom.llm import vector_search


@pytest.mark.parametrize("shard_rows", [8192, 9])
def test_equals_all_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-1.5, 0.25, 0.126, -0.3, 2.0]) for _ in range(3)]) for i in range(150)]
    rows += [(200, None), (250, [1.0, None, 2.0]), (300, [math.nan, 1.0, 1.0]), (350, [1e18, -1e18, 3.0]), (360, [1e12, 1.0, 1.0]), (400, []), (450, [1.0, 2.0]), (None, [1.0] * 3), (3, [2.0] * 3)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    got = vector_search.nearest(df.filter("vec_id % 50 = 0"), df, 5).collect()
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, q in good:
        if i % 50 == 0:
            hits = sorted((-max(-2 ** 63 + 1, min(2 ** 63 - 1, sum(a * b for a, b in zip(q, v)))), j) for j, v in good if j != i and len(v) == len(q))[:5]
            want += [(i, r + 1, j, -s) for r, (s, j) in enumerate(hits)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest(df, df, 5).collect() == []
