"""Hierarchical Pitman-Yor model of words, and the probability it gives to texts.

Every word of the training texts is a customer in the restaurant of the word before it. All context
restaurants share one parent: each table of theirs is a customer there. Gibbs sweeps seat the
customers of every restaurant anew, given the tables that the last sweep left, and the predictive
probabilities under the later sweeps are averaged. The parent draws new words from an open
vocabulary: a word it never served has the probability of a new table.

Nothing of the model is gathered in one place. Pairs of words are counted in parts, chosen by their
first word and for frequent ones by the second too; what is known of a single word (its count, its
customers at the parent, its tables as a context) lies at its home. Parts and blocks of texts send
the words they need to the homes and get the figures back in the same order. The numbers of parts
and homes follow the number of words alone. A part sends one message to each home that it needs,
so there are never more messages than words in them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.token_ids import pack, unpack
from ledgerloom.llm.words import mix, text_groups, word_hashes
from ledgerloom.session import written_table

STRENGTH = 1.0
# Gibbs sweeps, and how many of the last ones are averaged.
SWEEPS, KEPT = 3, 2
# Words of a block of texts; words of all texts for each part of the pairs and for each home.
BLOCK_WORDS, PART_WORDS, HOME_WORDS = 1_200_000, 1_500_000, 5_000_000
# Contexts are looked at for spreading if they make up this share of some group of texts.
HEAVY_SHARE = 1e-5
END = np.uint64(0xE0F0E0F0E0F0E0F1)  # stands for the end of a text, also before its first word

# Messages: numbers for the ids of some words, from one part, home or block (``source``) to another (``place``).
MESSAGE = "kind int, place long, source long, total long, once long, twice long, ids binary, data binary"
ANSWER, SEATS, COUNTS, ASKED = range(4)
_ARROW = pa.schema([("kind", pa.int32()), *[(c, pa.int64()) for c in ("place", "source", "total", "once", "twice")], ("ids", pa.binary()), ("data", pa.binary())])


def _message(kind: int, place: int, source: int, ids: np.ndarray | None, columns: Iterable[np.ndarray], total=0, once=0, twice=0) -> tuple:
    """``ids`` are sorted, so their differences are sent."""
    columns = [np.asarray(c).astype(np.int64) for c in columns]
    return (kind, int(place), int(source), int(total), int(once), int(twice), None if ids is None else pack(np.diff(ids, prepend=np.uint64(0))),
            pack(np.concatenate(columns)) if columns else None)


def _ids(message) -> np.ndarray:
    return np.cumsum(unpack(message.ids, np.uint64), dtype=np.uint64)


def _columns(message, n: int) -> np.ndarray:
    return unpack(message.data, np.int64).reshape(n, -1)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=_ARROW.names)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def _by_home(ids: np.ndarray, homes: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each home of the sorted words ``ids``, and the places of its words among them."""
    home = (ids % np.uint64(homes)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    own, first = np.unique(home[order], return_index=True)
    return zip(own.tolist(), np.split(order, first[1:]))


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of texts: the first one's number, the words of all with END after each, and the text of each word."""
    for row, data, at in text_groups(texts, 4_000_000):
        words, first = word_hashes(data, at)
        yield row, np.insert(words, first[1:], END), np.repeat(np.arange(len(at) - 1), np.diff(first) + 1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number of each block, its words and their texts, and per text its id, whether that is missing, and whether it is held out."""
    block, held, size = None, [], 0

    def joined() -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        words, text, docs = zip(*held)
        before = np.cumsum([0, *[d.shape[1] for d in docs[:-1]]])
        return block, np.concatenate(words), np.concatenate([t + b for t, b in zip(text, before)]), np.concatenate(docs, axis=1)

    for batch in batches:
        if block is None and len(batch):
            block = batch.column("slice")[0].as_py() << 32
        for row, words, text in _tokens(batch.column("text")):
            docs = batch.slice(row, int(text[-1]) + 1)
            ids = docs.column("doc_id")
            held.append((words, text, np.stack([np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), np.asarray(docs.column("held_out"))]).astype(np.int64)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield joined()
                block, held, size = block + 1, [], 0
    if held:
        yield joined()


def _pairs(ids: np.ndarray, word: np.ndarray, heavy: np.ndarray, fan: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """Distinct pairs in a block by part: part, context, word, and for each word of the block the place of its pair."""
    context = np.append(np.searchsorted(ids, END), word[:-1])
    pair, place = np.unique(context * len(ids) + word, return_inverse=True)
    context, word = pair // len(ids), pair % len(ids)
    spread = np.ones(len(ids), np.uint64)
    if len(heavy):
        at = np.minimum(np.searchsorted(heavy, ids), len(heavy) - 1)
        spread = np.where(heavy[at] == ids, fan[at], spread)
    part = (mix(ids[context] + mix(ids[word]) % spread[context]) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return part[order], context[order], word[order], back[place]


def seat(customers: np.ndarray, chance: np.ndarray, discount: float, key: np.ndarray) -> np.ndarray:
    """Tables of each dish after all its customers were seated anew, one after another.

    ``chance`` is the weight of opening a table for the dish; ``key`` gives its random numbers.
    Customers sit down in groups of a sixteenth of those seated, at least one.
    """
    tables, seated = np.minimum(customers, 1), 1
    at = np.flatnonzero(customers > 1)
    while len(at):
        step = max(1, seated // 16)
        new = np.minimum(step, customers[at] - seated) * chance[at] / (seated - discount * tables[at] + chance[at])
        tables[at] += (new + (mix(key[at] + np.uint64(seated)) >> np.uint64(11)) * 2.0**-53).astype(np.int64)
        seated += step
        at = at[customers[at] > seated]
    return tables


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def count_pairs(pdf: pd.DataFrame, homes: int) -> pd.DataFrame:
    """Counts of one part's pairs: answers to the blocks, pairs seen repeatedly, and what their words add at home."""
    rows, part = list(pdf.itertuples(index=False)), int(pdf["place"].iloc[0])
    own = [_ids(r) for r in rows]
    ids = np.unique(np.concatenate(own))
    keys, times = [], []
    for r, words in zip(rows, own):
        context, word, n = _columns(r, 3)
        at = np.searchsorted(ids, words)
        keys.append(at[np.cumsum(context)] * len(ids) + at[word])
        times.append(n)
    pair, place = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.bincount(place, np.concatenate(times)).astype(np.int64)
    out = [_message(ANSWER, r.source, part, None, [a]) for r, a in zip(rows, np.split(n[place], np.cumsum([len(k) for k in keys])[:-1]))]
    pair, n = pair[n > 0], n[n > 0]
    context, word = pair // len(ids), pair % len(ids)
    figures = np.stack([np.bincount(word, n, len(ids)), np.bincount(word, minlength=len(ids)), np.bincount(context, minlength=len(ids))])
    seen = np.flatnonzero(figures.any(axis=0))
    out += [_message(COUNTS, home, part, ids[seen[at]], figures[:, seen[at]]) for home, at in _by_home(ids[seen], homes)]
    more = n > 1
    used, place = np.unique(np.concatenate([context[more], word[more]]), return_inverse=True)
    if len(used):
        out.append(_message(SEATS, part, part, ids[used], [*np.split(place, 2), n[more]]))
        out += [_message(ASKED, home, part, ids[used[at]], np.zeros((2, len(at)))) for home, at in _by_home(ids[used], homes)]
    out[0] = (*out[0][:3], len(n), int((n == 1).sum()), int((n == 2).sum()), *out[0][6:])
    return _frame(out)


def add_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """One home's words: count, contexts they follow, words that follow them."""
    rows = list(pdf.itertuples(index=False))
    ids, place = np.unique(np.concatenate([_ids(r) for r in rows]), return_inverse=True)
    figures = np.stack([np.bincount(place, c) for c in np.concatenate([_columns(r, 3) for r in rows], axis=1)]).astype(np.int64)
    return _frame([_message(COUNTS, rows[0].place, len(ids), ids, figures, figures[0].sum(), (figures[1] == 1).sum(), (figures[1] == 2).sum())])


def answer(known: pd.DataFrame, asked: pd.DataFrame, sweeps: list[int]) -> pd.DataFrame:
    """For the words asked of a home: their count, then for each sweep their customers at the parent and tables as a context."""
    counts = list(known[known["kind"] == COUNTS].itertuples(index=False))
    ids = _ids(counts[0]) if counts else np.zeros(1, np.uint64)
    count, *single = _columns(counts[0], 3) if counts else np.zeros((3, 1), np.int64)
    figures = np.stack([count, *single * len(sweeps)])
    for r in known[known["kind"] == ASKED].itertuples(index=False):
        at = 1 + 2 * sweeps.index(r.once)
        figures[at: at + 2, np.searchsorted(ids, _ids(r))] += _columns(r, 2)
    out = []
    for r in asked.itertuples(index=False):
        words = _ids(r)
        at = np.minimum(np.searchsorted(ids, words), len(ids) - 1)
        out.append(_message(ASKED, r.source, r.place, None, np.where(ids[at] == words, figures[:, at], 0)))
    return _frame(out)


def _figures(ids: np.ndarray, answers: pd.DataFrame, homes: int, n: int) -> np.ndarray:
    """What the homes answered, in the order of ``ids``."""
    sent = {r.source: r for r in answers[answers["kind"] == ASKED].itertuples(index=False)}
    out = np.zeros((n, len(ids)), np.int64)
    for home, at in _by_home(ids, homes):
        out[:, at] = _columns(sent[home], n)
    return out


def _keys(ids: np.ndarray, context: np.ndarray, word: np.ndarray, sweep: int) -> np.ndarray:
    return mix(mix(ids[context] + np.uint64(sweep)) + ids[word])


def sit_down(state: pd.DataFrame, answers: pd.DataFrame, homes: int, sweep: int, discount: float, root_discount: float, root: int) -> pd.DataFrame:
    """Seat the customers of one part's repeated pairs, and tell the homes of the tables beyond the first of each pair.

    A pair seen once always has one table.
    """
    row = next(state.itertuples(index=False))
    ids, (context, word, n) = _ids(row), _columns(row, 3)
    _, customers, tables = _figures(ids, answers, homes, 3)
    chance = (STRENGTH + discount * tables[context]) * (customers[word] - root_discount) / (STRENGTH + root)
    more = seat(n, chance, discount, _keys(ids, context, word, sweep)) - 1
    more = np.stack([np.bincount(word, more, len(ids)), np.bincount(context, more, len(ids))])
    return _frame([_message(ASKED, home, row.place, ids[at], more[:, at], more[0, at].sum(), sweep) for home, at in _by_home(ids, homes)])


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its counts and two log10 probabilities: ``base_score`` and the model's ``score``.

    The model learns from the documents for which ``held_out`` is not true. Words have A-Z
    lower-cased; each text has one end after its words, which counts as a word. ``base_score``
    adds half a count to every word and to one unknown word. A null or empty text is just an end;
    a very long one is a block of its own. With nothing to learn from, every word is new. Equal rows
    are scored separately. ``docs`` is read several times and should be a stored table.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.spark_partition_id().alias("slice"))  # unlike a task's number, the same in a union

    def frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, _ in _tokens(batch.column("text")):
                word, n = np.unique(words, return_counts=True)
                often = (n >= max(2, HEAVY_SHARE * len(words))) | (word == END)
                yield pa.RecordBatch.from_pydict({"word": word[often].view(np.int64), "n": n[often], "total": np.where(word[often] == END, len(words), 0)})

    counts = written_table(texts.mapInArrow(frequent_words, "word long, n long, total long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "frequent-words")
    total = counts.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    parts, homes = total // PART_WORDS + 1, total // HOME_WORDS + 1
    # Contexts with more than a quarter of a part's words: fewer than 1 / HEAVY_SHARE.
    spread = counts.filter(F.col("n") * 4 * parts > total).filter(F.col("n") > total * HEAVY_SHARE).select("word", "n").toPandas()
    heavy = spread["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(heavy)
    heavy, fan = heavy[order], np.ceil(spread["n"].to_numpy(float)[order] * 4 * parts / max(1, total)).astype(np.uint64)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, text, about in _blocks(batches):
            ids, word = np.unique(words, return_inverse=True)
            part, context, follower, place = _pairs(ids, word, heavy, fan, parts)
            n = np.bincount(place, about[2][text] == 0, len(part))
            own, first = np.unique(part, return_index=True)
            rows = []
            for p, i, j in zip(own, first, [*first[1:], len(part)]):
                used, at = np.unique(np.concatenate([context[i:j], follower[i:j]]), return_inverse=True)
                rows.append(_message(COUNTS, p, block, ids[used], [np.diff(at[:j - i], prepend=0), at[j - i:], n[i:j]]))
            yield _batch(rows)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, _, _ in _blocks(batches):
            ids = np.unique(words)
            yield _batch([_message(ASKED, home, block, ids[at], []) for home, at in _by_home(ids, homes)])

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, words, text, about in _blocks(batches):
            ids, word = np.unique(words, return_inverse=True)
            yield _batch([_message(SEATS, block, 0, ids, [word]), _message(COUNTS, block, 0, None, [*about, np.bincount(text)])])

    counted = written_table(texts.mapInArrow(ask_pairs, MESSAGE).groupBy("place").applyInPandas(partial(count_pairs, homes=homes), MESSAGE), "pair-counts")
    figures = written_table(counted.filter(F.col("kind") == COUNTS).groupBy("place").applyInPandas(add_counts, MESSAGE), "word-counts")
    sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "once", "twice", "source")]
    pairs, once, twice, _ = counted.filter(F.col("kind") == ANSWER).agg(*sums).first()
    discount = _discount(once, twice)
    trained, once, twice, distinct = figures.agg(*sums).first()
    root_discount = _discount(once, twice)

    states, told = counted.filter(F.col("kind") == SEATS), counted.filter(F.col("kind") == ASKED)
    kept, roots = [], []
    for sweep in range(1, SWEEPS + 1):
        root = pairs + (told.agg(sums[0]).first()[0] if sweep > 1 else 0)
        answers = figures.unionAll(told).groupBy("place").cogroup(told.groupBy("place")).applyInPandas(partial(answer, sweeps=[sweep - 1]), MESSAGE)
        told = written_table(states.groupBy("place").cogroup(answers.groupBy("place")).applyInPandas(
            partial(sit_down, homes=homes, sweep=sweep, discount=discount, root_discount=root_discount, root=root), MESSAGE), "seating")
        if sweep > SWEEPS - KEPT:
            kept.append(told)
            roots.append(pairs + told.agg(sums[0]).first()[0])

    def score(sent: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows = {r.kind: r for r in sent.itertuples(index=False)}
        ids, word = _ids(rows[SEATS]), _columns(rows[SEATS], 1)[0]
        doc, missing, held, size = _columns(rows[COUNTS], 4)
        part, context, follower, place = _pairs(ids, word, heavy, fan, parts)
        seen = [_columns(r, 1)[0] for r in answers[answers["kind"] == ANSWER].sort_values("source").itertuples(index=False)]
        if [len(s) for s in seen] != np.unique(part, return_counts=True)[1].tolist():
            raise ValueError("the texts changed their order between two reads; write them to a table first")
        n = np.concatenate(seen)
        count, *kept_figures = _figures(ids, answers, homes, 1 + 2 * KEPT)
        chance = np.zeros(len(n))
        for k, root in enumerate(roots):
            customers, tables = kept_figures[2 * k], kept_figures[2 * k + 1]
            parent = np.where(count > 0, customers - root_discount, STRENGTH + root_discount * distinct)[follower] / (STRENGTH + root)
            back = STRENGTH + discount * tables[context]
            own = n - discount * seat(n, back * parent, discount, _keys(ids, context, follower, SWEEPS + 1 + k))
            chance += np.where(count[context] > 0, (own + back * parent) / (STRENGTH + count[context]), parent) / KEPT
        text = np.repeat(np.arange(len(size)), size)
        base = np.log10((count + 0.5) / (trained + 0.5 * (distinct + 1)))
        ids = pd.array(doc, dtype="Int64")
        ids[missing > 0] = pd.NA
        return pd.DataFrame({"doc_id": ids, "held_out": held > 0, "n_tokens": size, "n_known": np.bincount(text, count[word] > 0).astype(np.int64),
                             "train_tokens": trained, "base_score": np.bincount(text, base[word]), "score": np.bincount(text, np.log10(chance)[place])})

    known = figures
    for told in kept:
        known = known.unionAll(told)
    answers = known.groupBy("place").cogroup(texts.mapInArrow(ask_words, MESSAGE).groupBy("place")).applyInPandas(
        partial(answer, sweeps=list(range(SWEEPS - KEPT + 1, SWEEPS + 1))), MESSAGE)
    answers = answers.unionAll(counted.filter(F.col("kind") == ANSWER))
    return texts.mapInArrow(send_texts, MESSAGE).groupBy("place").cogroup(answers.groupBy("place")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
