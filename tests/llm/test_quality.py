"""Quality counts against plain Python, and what the adaptive thresholds reject."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerloom.llm.quality import judge_quality


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), failed)


def _texts():
    """Made-up texts; the ones marked junk carry symbols on every word."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randrange(2, 9)))
    rows = [(None, "en", "a", 0), ("", "en", "a", 0), (" \t\n\x0b", None, None, 0), ("a b " * 30, "de", None, 0), ("x\r\ny\n y\ny\n", "en", "a", 0)]
    for k in range(400):
        words = [word() for _ in range(rng.choice([5, 19, 20, 60, 300]))]
        if k % 9 == 0:
            words = words + words[: len(words) // 2] + words[3:14]
        if k % 11 == 0:
            words = [rng.choice("ab") for _ in words]
        junk = k % 13 == 1
        rows.append(("".join(w + ("%%%" if junk else "") + rng.choice([" ", "  ", "\n", " "]) for w in words), rng.choice(["en", "de"]), rng.choice(["a", None]), int(junk)))
    return rows


def test_counts_and_verdicts(spark):
    rows = [(i, *r) for i, r in enumerate(_texts())]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    got = {r.doc_id: r for r in judge_quality(df).collect()}
    assert len(got) == len(rows)
    for doc, text, _, _, junk in rows:
        r, want = got[doc], _counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want, doc
        assert r.kept in ((False,) if want[-1] or junk else (True, False))
    plain = [got[d] for d, t, _, _, junk in rows if not junk and not _counts(t)[-1] and d % 11 != 5]
    assert sum(r.kept for r in plain) > 0.97 * len(plain)


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).collect() == []


def test_other_columns_keep_their_values(spark):
    """Columns named like those used inside come back as they were."""
    rows = [(i, "some words of a text " * (i % 9), "en", "s", -i, f"w{i}", i * 2) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines int, _words string, word_length_low int")
    assert sorted(tuple(r)[:7] for r in judge_quality(df).collect()) == rows
