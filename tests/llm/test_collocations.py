"""Collocation mining against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import collocations as mining
from ledgerloom.llm.collocations import collocations


def _expected(rows, top, least, longest):
    total, counts = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = {(lang, p[i:j]) for (lang, p), f in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and 100 * f >= 100 * counts[lang, p[i:j]]}
    scored = {}
    for (lang, p), a in candidates.items():
        if (lang, p) not in inside:
            cuts = [(1000 * a * total[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang in sorted(scored)
            for rank, (score, a, p, left, right) in enumerate(sorted(scored[lang])[:top], 1)]


def _rows(seed):
    """Made-up texts of few words, with set phrases, odd separators, nulls and a very long text."""
    rng = random.Random(seed)
    words = ["The", "of", "é", "#1", "Ü", "a b", *[f"w{i}" for i in range(60)]]
    fixed = [" ".join(rng.choices(words, k=k)) for k in (2, 3, 3, 4, 5, 5, 7)]
    rows = [(None, None), ("en", ""), ("en", " \t\n"), ("", "x y x y"), ("de", "of the " * 20_000)]
    for _ in range(250):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else words[min(int(rng.expovariate(0.1)), 65)] for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "de", "und", None]), "".join(p + rng.choice([" ", " ", " ", "\t ", ", ", "\r\n", "?"]) for p in parts)))
    return rows + [rows[9]] * 5


@pytest.mark.parametrize("top, least, longest, slots", [(15, 3, 5, 2**16), (10_000, 4, 3, 2**6)])
def test_equals_counting_every_phrase(spark, monkeypatch, top, least, longest, slots):
    """Also with a bit map so small that it tells hardly any keys apart."""
    monkeypatch.setattr(mining, "SLOTS", slots)
    rows = _rows(top)
    docs = spark.createDataFrame([(*row, "x", 0) for row in rows], "lang string, text string, phrase string, n int").repartition(4)
    got = collocations(docs, top, least, longest).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in got] == _expected(rows, top, least, longest)


def test_tables_without_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert collocations(spark.createDataFrame([("en", "too few words")], "lang string, text string")).collect() == []


def test_phrases_are_written_in_parts_of_limited_size():
    """Made-up words; building all phrases of a text at once took many times the text's own memory."""
    data = " ".join(["one", "x" * 500, *[f"w{i}" for i in range(400)]]).encode()
    words = mining.Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), "en")
    first = np.concatenate([np.arange(402 - k + 1) for k in (2, 3)])
    width = np.repeat([2, 3], [401, 400])
    parts = [words.phrases(first[p], width[p]).to_pylist() for p in words.parts(first, width, 300)]
    plain = data.decode().split(" ")
    assert sum(parts, []) == [" ".join(plain[i:i + k]) for i, k in zip(first.tolist(), width.tolist())]
    assert len(parts) > 20 and all(len(p) == 1 or sum(map(len, p[1:])) <= 300 for p in parts)
