"""Quality rules whose thresholds follow the data of each language and source.

Every measure of a document is compared with the middle half of its group. The quantiles come from
KLL sketches per language and source, which merge into sketches per language and for everything;
a group with few documents uses the next wider one. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import set_apart
from ledgerloom.session import written_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Adaptive measures: the least spread assumed around the median, in the measure's own unit, so
# that a group of nearly equal documents does not reject slight departures.
MEASURES = {"word_length": 0.15, "symbols_per_word": 0.02, "repeated_lines": 0.05}
# A document is rejected beyond this many spreads from the median of its group.
REACH = 8.0
# Documents a group must have for thresholds of its own.
GROUP_LEAST = 200


def _simple_counts(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
                .withColumn("_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
                .withColumn("n_words", F.size("_words").cast("long"))
                .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
                .withColumn("n_symbols", F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"))
                .withColumn("n_lines", F.size("_lines"))
                .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
                .drop("_lines"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words are in a window of 8 words that the text has more than once.

    Window hashes are made by joining neighbours three times: of 1, 2, then 4 words. Only texts
    with equal ones look for their places; the words covered follow from the gaps between them.
    """
    def joined(hashes: Column, width: int) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - width), lambda h, i: F.xxhash64(h, hashes[i + width]))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(ordered, lambda s: _let(places(s), lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(WINDOW)))), F.lit(0), lambda x, y: x + y)))

    def places(s: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(s, i)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda e, i: same(e, i - 1) | same(e, i + 1)), lambda e: e["i"]))

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: _let(joined(one, 1), lambda two: _let(
        joined(two, 2), lambda four: _let(joined(four, 4), lambda eight: F.when(F.size(F.array_distinct(eight)) < F.size(eight), covered(eight))))))
    return F.coalesce(F.when(F.size(words) > WINDOW, windows), F.lit(0)).cast("long")


def _measures() -> dict[str, Column]:
    words = F.when(F.col("n_words") > 0, F.col("n_words"))
    return {"word_length": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / F.when(F.col("n_lines") > 0, F.col("n_lines"))}


def thresholds(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per ``lang`` and ``source``: ``<measure>_low`` and ``<measure>_high`` for each adaptive measure."""
    base = _simple_counts(docs.select("lang", "source", text_col), text_col).filter("n_words >= 20")
    sketches = written_table(base.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(k) for k, m in _measures().items()]), "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in MEASURES]]
    wider = {"l": sketches.groupBy("lang").agg(*merged), "a": sketches.agg(*merged)}
    held = F.struct("n", *MEASURES)
    own = sketches.select("lang", "source", held.alias("own"))
    lang = wider["l"].select(F.col("lang").alias("_lang"), held.alias("by_lang"))
    every = wider["a"].select(held.alias("every"))
    # The table of everything has one row.
    levels = own.join(lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(every), F.lit(True))
    used = F.when(F.col("own.n") >= GROUP_LEAST, F.col("own")).when(F.col("by_lang.n") >= GROUP_LEAST, F.col("by_lang")).otherwise(F.col("every"))
    levels = levels.select("lang", "source", used.alias("used"))
    columns = []
    for name, least in MEASURES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(f"used.{name}", F.lit(q)) for q in (0.25, 0.5, 0.75))
        # The narrower side of the middle half: junk on one side does not widen it.
        spread = F.greatest(F.least(high - middle, middle - low), F.lit(least)) * REACH
        columns += [(middle - spread).alias(f"{name}_low"), (middle + spread).alias(f"{name}_high")]
    return levels.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *columns)


ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]


def judge_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with their counts, ``base_failed`` and ``kept``.

    ``docs`` has ``lang``, ``source`` and the text; columns with the names of added ones are
    replaced. A null text has no words. Under 20 words, or over 30% of the words in repeated
    windows of 8, fails the base rules; the rest is judged by the thresholds of its group. Null
    languages and sources form groups of their own. Repeated rows are judged alike.
    """
    limits = written_table(thresholds(docs, text_col), "quality-limits")
    docs, originals = set_apart(docs.drop(*ADDED), ["lang", "source", text_col])
    counted = (_simple_counts(docs, text_col)
               .withColumn("n_repeat_words", _repeated_words(F.col("_words"))).drop("_words"))
    within = [F.coalesce(m.between(F.col(f"{k}_low"), F.col(f"{k}_high")), F.lit(True)) for k, m in _measures().items()]
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
                   .withColumn("base_failed", failed)
                   .withColumn("kept", ~failed & reduce(Column.__and__, within))
                   .select(*originals, *ADDED))
