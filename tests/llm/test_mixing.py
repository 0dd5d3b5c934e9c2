"""Targets against repeated resharing, exact budgets, and the texts of a mix."""

from __future__ import annotations

import random

from ledgerloom.llm.mixing import mix_sources, taken_texts


def _targets(sizes, weights, repeats):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(repeats * sizes[s] for s in full)
        share = {s: repeats * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and share[s] > repeats * sizes[s]}
        if not over:
            return share
        full |= over


def test_targets_and_budgets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(1, 5) for _ in range(rng.choice([0, 3, 50]))) if i % 17 else None,
             rng.choice(["a"] * 9 + ["b", "é", "c", None, ""]), 7) for i in range(900)] + [(5, "a b", "a", 7)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int")
    mixed = mix_sources(df)
    got = mixed.collect()
    sizes = {}
    for _, t, s, _ in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    want = _targets(sizes, (5, 2, 1), 3)
    assert len(got) == len(rows)
    for s, size in sizes.items():
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {size}
        assert all(abs(r.target - want[s]) < 1e-6 for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= 0.5
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    again = mix_sources(df.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    texts = taken_texts(mixed).collect()
    assert sum(len((r.text or "").split()) for r in texts) == sum(r.taken for r in got)


def test_empty_and_wordless(spark):
    schema = "doc_id long, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    rows = mix_sources(spark.createDataFrame([(1, None, "a"), (2, " ", None)], schema)).collect()
    assert [r.taken for r in rows] == [0, 0]


def test_other_columns_keep_their_values(spark):
    """Columns named like those used inside come back as they were."""
    rows = [(i, "a b c " * (i % 4), "s", i, f"p{i}", i * 2, -i) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _key int, _place string, _words int, `a.b` int")
    mixed = mix_sources(df)
    assert sorted(tuple(r)[:7] for r in mixed.collect()) == rows
    assert {tuple(r)[3:7] for r in taken_texts(mixed).collect()} <= {r[3:] for r in rows}
