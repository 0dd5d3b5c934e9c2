"""Word groups that stand together more often than their parts would by chance.

A phrase scores ``1000 * a * n / (l * r)`` for its weakest cut into two parts, with the counts of the
phrase, of all words and of both parts. The right part is at least as frequent as the phrase, so no
phrase that begins with a word of count f scores over ``1000 * n / f``. That bound gives the order of
growth: phrases are grown from the rarest first words, then from more frequent ones, and a language is
settled as soon as the bound of all first words left lies under the last score of its best list. Common
words, which begin most of the text's phrases, are then never grown.

Phrases grow only through pairs of words that are frequent enough themselves. Tasks know these pairs
and the first words of a round from bit maps of a fixed size. A bit may stand for several keys, which
adds phrases to the count but loses none; everything is counted by its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import LOWER, mix, span_hashes, text_groups
from ledgerloom.session import written_table

# Slots of a bit map; it takes an eighth of that in bytes.
SLOTS = 2**27
# How much more frequent the first words of the next round may be while a list is not full.
GROWTH = 64
# Bytes of phrases that a task writes out at once; building them takes about 30 times as much memory.
PHRASE_BYTES = 2_000_000

_U = np.uint64
_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _BLANK
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK


class Words:
    """The words of some texts in one language: their place, piece and keys of the phrases they begin."""

    def __init__(self, data: np.ndarray, at: np.ndarray, lang: str):
        self.data = LOWER[np.insert(data, at[1:], 0x0A)]  # a text's end is a break
        kind = _KIND[self.data]
        edge = np.diff(np.concatenate(([0], (kind == 0).view(np.int8))))
        self.starts, self.ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.piece = np.cumsum(kind == _BREAK)[self.starts]
        name = np.frombuffer(lang.encode(), np.uint8)
        salt = span_hashes(name, np.array([0]), np.array([len(name)]))
        self.keys = [mix(span_hashes(self.data, self.starts, self.ends) + salt)]

    def phrase_keys(self, width: int) -> np.ndarray:
        """Keys of the runs of ``width`` words from each word on, as far as they fit in the texts."""
        while len(self.keys) < width:
            k, last = len(self.keys), self.keys[-1]
            self.keys.append(mix(last[:max(0, len(self.starts) - k)] + self.keys[0][k:] * _U(2 * k + 1)))
        return self.keys[width - 1]

    def in_piece(self, width: int) -> np.ndarray:
        """Whether the runs of ``width`` words stay in one piece."""
        n = max(0, len(self.starts) - width + 1)
        return self.piece[:n] == self.piece[width - 1:]

    def neighbours(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the words before and after each run in its piece, 0 where there is none."""
        n, key = max(0, len(self.starts) - width + 1), self.keys[0].view(np.int64)
        before, after = np.zeros(n, np.int64), np.zeros(n, np.int64)
        before[1:] = np.where(self.piece[1:n] == self.piece[:max(0, n - 1)], key[:max(0, n - 1)], 0)
        after[:-1] = np.where(self.piece[width:] == self.piece[:max(0, n - 1)], key[width:], 0)
        return before, after

    def parts(self, first: np.ndarray, width: np.ndarray, size: int = PHRASE_BYTES) -> Iterator[slice]:
        """Cut runs of words into parts whose texts take about ``size`` bytes; a longer run is a part of its own."""
        part = np.cumsum(self.ends[first + width - 1] - self.starts[first]) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(first)]
        return (slice(i, j) for i, j in zip(cuts[:-1], cuts[1:]) if j > i)

    def phrases(self, first: np.ndarray, width: np.ndarray) -> pa.Array:
        """The text of runs of words, with one space between words."""
        word = _ranges(first, width)
        size = self.ends[word] - self.starts[word] + 1
        text = self.data[_ranges(self.starts[word], size)]
        text[np.cumsum(size) - 1] = 0x20
        sizes = np.add.reduceat(size, np.cumsum(width) - width) if len(width) else size
        text = np.delete(text, np.cumsum(sizes) - 1)
        offsets = np.concatenate(([0], np.cumsum(sizes - 1))).astype(np.int64)
        return pa.LargeStringArray.from_buffers(len(width), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of some ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _by_language(batches: Iterator[pa.RecordBatch], texts: str = "text") -> Iterator[tuple[str, Words]]:
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            own = batch.filter(pc.equal(langs, lang)).column(texts)
            for _, data, at in text_groups(own):
                yield lang, Words(data, at, lang)


def _tally(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """One place and the count of each key, and of each column the common value of its rows or else 0."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    out = [order[new], np.diff(np.append(new, len(keys)))]
    for column in columns:
        column = column[order]
        least, most = (np.minimum.reduceat(column, new), np.maximum.reduceat(column, new)) if len(new) else (column, column)
        out.append(np.where(least == most, least, 0))
    return tuple(out)


class KeyFilter:
    """A bit map of keys that tasks ask about; it never misses a key that it was given."""

    def __init__(self, keys: DataFrame):
        self.last_slot = _U(SLOTS - 1)
        slot = keys.select(F.expr(f"pmod(key, {SLOTS}) + 1").alias("slot"))
        rows = (slot.groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
                    .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect())
        bits = np.zeros((-(-SLOTS // 2**15), 2**12), np.uint8)
        for row in rows:
            bits[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
        self.bits = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    def has(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & self.last_slot
        return (self.bits.value[slot >> _U(3)] >> (slot & _U(7)).astype(np.uint8) & 1).astype(bool)


def _keys_of(phrases: DataFrame) -> DataFrame:
    """The keys of phrases given by ``lang`` and ``phrase``."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_language(batches, "phrase"):
            first = np.flatnonzero(np.diff(words.piece, prepend=-1))
            width = np.diff(np.append(first, len(words.starts)))
            out = [words.phrase_keys(k)[first[width == k]] for k in np.unique(width).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out).view(np.int64))], ["key"])

    return phrases.select("lang", "phrase").mapInArrow(keys, "key long")


def _count(texts: DataFrame, pick: Callable[[Words, int], np.ndarray], widths: range) -> DataFrame:
    """Counts ``n`` per ``lang`` and ``phrase`` of the runs of words that ``pick`` chooses for each width.

    ``before`` and ``after`` hold the key of the only word that ever precedes or follows the phrase.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            found = []
            for width in widths:
                at = np.flatnonzero(pick(words, width))
                sides = [side[at] for side in words.neighbours(width)]
                place, n, before, after = _tally(words.phrase_keys(width)[at], *sides)
                found.append((at[place], np.full(len(place), width), n, before, after))
            first, width, *counts = (np.concatenate(c) for c in zip(*found))
            for part in words.parts(first, width):
                columns = [pa.array(c[part]) for c in counts]
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(columns[0])), words.phrases(first[part], width[part]), *columns],
                                                 ["lang", "phrase", "n", "before", "after"])

    def only(side: str):
        return F.when(F.min(side) == F.max(side), F.min(side)).otherwise(0).alias(side)

    rows = texts.mapInArrow(count, "lang string, phrase string, n long, before long, after long")
    return rows.groupBy("lang", "phrase").agg(F.sum("n").alias("n"), only("before"), only("after"))


def _frequent_pairs(texts: DataFrame, frequent: KeyFilter, least: int) -> DataFrame:
    """Keys of two neighbouring words that stand together at least ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _by_language(batches):
            known = frequent.has(words.phrase_keys(1))
            keys = words.phrase_keys(2)[words.in_piece(2) & known[:-1] & known[1:]]
            place, n = _tally(keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys[place].view(np.int64)), pa.array(n)], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _scored(phrases: DataFrame, lefts: DataFrame, rights: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases with the counts and score of their weakest cut, the earliest of equally weak ones."""
    words = F.split("phrase", " ")
    cuts = (phrases.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
                   .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
                   .select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
                           F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ").alias("right")))
    left = lefts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = rights.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Products may pass 64 bits, so they are decimals of up to 37 digits.
    exact = "cast(1000 * a as decimal(18)) * cast(total as decimal(18)) div (cast(l as decimal(18)) * cast(r as decimal(18)))"
    return (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals.select("lang", "total"), "lang")
                .groupBy("lang", "phrase", "a", F.col("total").alias("n"))
                .agg(F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("w"))
                .select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 100, longest: int = 5) -> DataFrame:
    """Per ``lang`` the ``top`` phrases of 2 to ``longest`` words: ``rank, phrase, a, l, r, n, score``.

    Words are cut at spaces and tabs, A-Z lower-cased; phrases don't cross ``.,;:!?``, line ends or
    texts. Only phrases with ``a``, their count, of at least ``least`` take part, and none that always
    stands inside the same longer phrase of up to ``longest`` words. ``n`` counts the language's words,
    ``l`` and ``r`` both parts of the weakest cut. Equal scores are ranked by ``a``, then by phrase in
    byte order. A null language is ``und``, a null text is empty, and repeated rows count again. An empty
    table gives no rows. A text is held whole by one task. Other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = written_table(_count(texts, lambda w, k: w.in_piece(k), range(1, 2)), "words")
    frequent = words.filter(F.col("n") >= least)
    pairs = KeyFilter(_frequent_pairs(texts, KeyFilter(_keys_of(frequent)), least))
    # First words with a count over ``grown`` and up to ``limit`` are next.
    langs = written_table(words.groupBy("lang").agg(F.sum("n").alias("total"), F.max("n").alias("most"))
                               .withColumns({"grown": F.lit(least - 1).cast("long"), "limit": F.lit(least * GROWTH).cast("long")}), "languages")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = None
    while best is None or not langs.filter("grown < least(limit, most)").isEmpty():
        starts = KeyFilter(_keys_of(frequent.join(langs, "lang").filter("n > grown and n <= limit")))

        def grown(w: Words, width: int) -> np.ndarray:
            linked = pairs.has(w.phrase_keys(2))
            out = w.in_piece(width) & starts.has(w.phrase_keys(1)[:max(0, len(w.starts) - width + 1)])
            for k in range(width - 1):
                out &= linked[k: k + len(out)]
            return out

        phrases = written_table(_count(texts, grown, range(2, longest + 1)).filter(F.col("n") >= least), "phrases")
        size = F.size(F.split("phrase", " "))
        lone = phrases.filter((size == longest) | ((F.col("before") == 0) & (F.col("after") == 0)))
        tails = lone.filter(size > 2).withColumn("start", F.explode(F.sequence(F.lit(2), size - 1))).select(
            "lang", F.array_join(F.slice(F.split("phrase", " "), F.col("start"), size), " ").alias("phrase"))
        wanted = KeyFilter(_keys_of(tails.distinct()))
        rights = written_table(_count(texts, lambda w, k: w.in_piece(k) & wanted.has(w.phrase_keys(k)), range(2, longest)), "right-parts")
        scored = _scored(lone, frequent.unionByName(phrases), frequent.unionByName(rights), langs)
        # A crowded bit map may have let a phrase through in an earlier round.
        ranked = (scored if best is None else scored.unionByName(best).distinct()).withColumn("rank", F.row_number().over(order))
        best = written_table(ranked.filter(F.col("rank") <= top).drop("rank"), "best")

        # A full list needs only first words whose bound reaches its last score.
        last = best.groupBy("lang").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("last"))
        reach = (F.when(F.col("found") < top, F.col("limit") * GROWTH).when(F.col("last") == 0, F.col("most"))
                  .otherwise(F.expr("1000 * total div last")))
        langs = written_table(langs.join(last, "lang", "left").select(
            "lang", "total", "most", F.greatest("grown", "limit").alias("grown"),
            F.coalesce(reach, F.col("limit") * GROWTH).alias("limit")), "languages")
    return best.withColumn("rank", F.row_number().over(order).cast("long")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
