"""The audit of filter orders against applying every order to every document."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerloom.llm.filter_audit import audit_filters, failed_filters, removal_intervals

DOCS = "doc_id long, text string, lang string, mask int, part string, good string"


def _failures(rows):
    """Made-up documents' failed filters, by the definition of each."""
    out = {}
    for doc, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        capitals = len(re.findall("[A-Z]", text or ""))
        out[doc] = {name for name, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * capitals > 3 * len(text or ""),
            "D": bool(re.search(r"[#$%&*|]", text or "")),
            "E": any((other or "") == (text or "") and d < doc for d, other, _ in rows)}.items() if failed}
    return out


def _expected(rows, good, toxic):
    failed, out = _failures(rows), {}
    for part in {lang or "" for _, _, lang in rows}:
        docs = {doc for doc, _, lang in rows if (lang or "") == part}
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(docs)
            for step, name in enumerate(order, 1):
                gone = {d for d in left if name in failed[d]}
                late = {d for d in docs - left if name in failed[d]}
                left -= gone
                total[name] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), len(late), sum(failed[d] == {name} for d in docs), len(gone & good), len(gone & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return sorted((*key, *row) for key, row in out.items())


def _texts(seed):
    """Made-up texts around the limit of each filter, with copies, nulls and a very long text."""
    rng = random.Random(seed)
    texts = ["", None, " \n", "one", "A#", "É é", "word " * 300_000]
    for n in (1, 99, 199, 200, 201, 400):
        for kinds in (n // 2, n // 2 + 1, 3 * n):
            words = [f"w{rng.randrange(kinds + 1)}" for _ in range(n)]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(n)] = rng.choice(["ABCDEFGHIJKLMNOPQRST", "10%", "é|", "X"])
            texts.append(rng.choice([" ", "\t", "\r\n"]).join(words))
    return texts + rng.choices(texts, k=25)


def test_equals_every_order_applied(spark):
    rng = random.Random(3)
    rows = [(7 * i + 1, text, rng.choice(["en", "en", "de", "", None])) for i, text in enumerate(_texts(3))]
    rows.append((5000, "x", "only one"))
    rng.shuffle(rows)
    ids = [doc for doc, _, _ in rows]
    labels = [(doc, rng.choice([0, 1, None]), rng.choice([0, 1])) for doc in rng.sample(ids, 30)] + [(99_999, 1, 1)]
    docs = spark.createDataFrame([(*row, 0, "x", "x") for row in rows], DOCS).repartition(5)
    got = audit_filters(failed_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")), "ABCDE")
    expected = _expected(rows, {d for d, q, _ in labels if q}, {d for d, _, t in labels if t})
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_every_order_removes_a_failing_document_once():
    for mask in range(1, 16):
        covered = sorted(rank for m, _, start, stop in removal_intervals(4) if m == mask for rank in range(start, stop))
        assert covered == list(range(24))


def test_ids_missing_or_repeated(spark):
    """Rows without an id never count as later copies; equal rows are copies of each other's id, not later ones."""
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (4, "a", "en"), (4, "a", "en"), (5, "a", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(4, 0, 1), (4, 1, 0)], "doc_id long, quality int, toxic int")
    got = sorted((r["doc_id"] or 0, r["mask"], r["good"], r["toxic"]) for r in failed_filters(docs, labels).collect())
    assert got == [(0, 1, False, False), (0, 1, False, False), (4, 1, True, True), (4, 1, True, True), (5, 17, False, False)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(failed_filters(docs, labels), "ABCDE").collect() == []
