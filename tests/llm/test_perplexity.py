"""Word counts and base scores against plain Python; the model against the base on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import perplexity
from ledgerloom.llm.perplexity import score_texts


@pytest.fixture(autouse=True)
def many_parts(monkeypatch):
    """Small tables, too, are dealt over several parts and homes."""
    monkeypatch.setattr(perplexity, "PART_WORDS", 300)
    monkeypatch.setattr(perplexity, "HOME_WORDS", 500)


def test_scores(spark):
    # Made-up texts in which each word favours a few followers, with new words now and then.
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = []
    for d in range(600):
        words = [rng.choice(vocabulary)]
        for _ in range(rng.randrange(0, 80)):
            follow = (vocabulary.index(words[-1]) * 7 + rng.randrange(3)) % 60 if words[-1] in vocabulary else rng.randrange(60)
            words.append(vocabulary[follow] if rng.random() < 0.9 else f"new{rng.randrange(10**6)}")
        rows.append((d, " ".join(words).replace("w1", "W1"), 0))
    rows += [(600, None, 0), (601, "", 0), (None, "w1", 0), (5, "w1\x0bw2", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)
    got = score_texts(df, F.col("doc_id") % 5 == 1).collect()
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    c = Counter(w for d, t, _ in rows if d is None or d % 5 != 1 for w in tokens(t))
    n, half = sum(c.values()), sum(c.values()) + 0.5 * (len(c) + 1)
    want = sorted(str((d, len(tokens(t)), sum(w in c for w in tokens(t)))) for d, t, _ in rows)
    assert sorted(str((r.doc_id, r.n_tokens, r.n_known)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    base = {d: sum(math.log10((c[w] + 0.5) / half) for w in tokens(t)) for d, t, _ in rows if d != 5}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) for r in got if r.doc_id != 5)
    held = [r for r in got if r.held_out]
    assert {r.doc_id % 5 for r in held} == {1}
    per_word = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    assert per_word > 0.6, per_word


def test_rare_contexts_count(spark):
    perplexity.PART_WORDS, perplexity.HOME_WORDS = 10_000, 20_000
    # Made-up texts of 2000 words, each with one fixed follower.
    rng = random.Random(6)
    rows = []
    for d in range(1500):
        word = rng.randrange(2000)
        words = [word := (word * 7 + 3) % 2000 for _ in range(60)]
        rows.append((d, " ".join(f"w{w}" for w in words)))
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1).filter("held_out").collect()
    per_word = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert per_word > 2, per_word


def _plain_model(texts: list[list], rng: random.Random, sweeps: int = 60):
    """Chinese restaurants with one customer moved at a time; the mean probability of a word after another."""
    pairs = [(u, w) for t in texts for u, w in zip([None, *t], [*t, None])]
    n = Counter(pairs)
    once, twice = sum(c == 1 for c in n.values()), sum(c == 2 for c in n.values())
    d = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    types = Counter(w for _, w in n)
    once, twice = sum(c == 1 for c in types.values()), sum(c == 2 for c in types.values())
    d0 = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    sizes = {p: [c] for p, c in n.items()}
    contexts = Counter(u for u, _ in pairs)
    tables, customers = Counter(u for u, _ in n), Counter(types)

    def parent(w):
        return (customers[w] - d0 if customers[w] else 1 + d0 * len(types)) / (1 + sum(customers.values()))

    means = Counter()
    for sweep in range(sweeps):
        for u, w in pairs:
            own = sizes[u, w]
            at = rng.choices(range(len(own)), own)[0]
            own[at] -= 1
            if not own[at]:
                del own[at]
                tables[u] -= 1
                customers[w] -= 1
            new = (1 + d * tables[u]) * parent(w) if own else 1
            at = rng.choices(range(len(own) + 1), [*(s - d for s in own), new])[0]
            if at < len(own):
                own[at] += 1
            else:
                own.append(1)
                tables[u] += 1
                customers[w] += 1
        if sweep >= sweeps // 2:
            for u in [*contexts]:
                for w in [*types]:
                    own = sizes.get((u, w), [])
                    means[u, w] += (sum(own) - d * len(own) + (1 + d * tables[u]) * parent(w)) / (1 + contexts[u]) / (sweeps - sweeps // 2)
    return means


def test_scores_near_plain_sampler(spark):
    # Made-up texts of 12 words; each favours two followers.
    rng = random.Random(8)
    rows = []
    for d in range(60):
        words = [rng.randrange(12)]
        for _ in range(rng.randrange(5, 30)):
            words.append((words[-1] * 5 + rng.randrange(2)) % 12 if rng.random() < 0.8 else rng.randrange(12))
        rows.append((d, " ".join(f"w{w}" for w in words)))
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1).collect()
    chance = _plain_model([t.split() for d, t in rows if d % 5 != 1], rng)
    for r in got:
        words = rows[r.doc_id][1].split()
        want = sum(math.log10(chance[u, w]) for u, w in zip([None, *words], [*words, None]))
        assert r.score / r.n_tokens == pytest.approx(want / r.n_tokens, abs=0.03)


def test_nothing_to_learn(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(df, F.lit(True)).first().n_known == 0
    assert score_texts(df.limit(0), F.lit(True)).collect() == []
