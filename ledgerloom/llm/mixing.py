"""Mixing sources to target weights.

Every document gets a hash-random key. Documents are ordered by it within their source, in equal
ranges of the key so that a large source is spread over many tasks; sums per range give each range
its place in the source, and a source is cut where its budget ends. A budget above the source's
size takes all of it once or more before the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import set_apart
from ledgerloom.session import written_table

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """Words to take per source: the total shared by weight, none above ``repeats`` times its size.

    ``sizes`` has one row per source. In code-point order, null last, the sources get the weights
    in turn. What a source cannot take is shared among the rest by weight: with the sources sorted
    by how soon they are full, each is either full or level with the ones after it.
    """
    named = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighed = (named.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                       ((F.col("n") - 1) % len(weights) + 1).cast("int")))
                    .withColumn("most", F.col("source_size") * repeats))
    soonest = Window.orderBy(F.col("most") / F.col("weight"), "n")
    before = F.coalesce(F.sum("most").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    whole = F.sum("source_size").over(Window.partitionBy())
    levels = weighed.withColumn("level", (whole - before) / rest)
    level = F.min(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "n", "level"))
                  ).over(Window.partitionBy())["level"]
    return levels.select("source", "source_size",
                         F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), repeats: int = 3, seed: int = 17) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are kept, but for ones with the
    names added here, which are replaced. Sizes are words; a null text has none. The taken words of
    a source add up to its target, rounded; the document at the cut is taken in part. Equal rows
    are separate documents. The result does not depend on the order or partitioning of the rows.
    """
    added = ["size", "source_size", "target", "taken"]
    docs, originals = set_apart(docs.drop(*added), ["doc_id", "text", "source"])
    sized = (docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
                 .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text")))
    # Key ranges of about the square root of all documents, so that neither the rows of a range
    # nor the ranges of a source become many.
    rows = docs.count()
    ranges = max(1, int(rows ** 0.5))
    sized = sized.withColumn("_range", F.floor((F.col("_key") / 2.0 ** 64 + 0.5) * ranges).cast("int"))
    sums = written_table(sized.groupBy("source", "_range").agg(F.sum("size").alias("_sum")), "mix-ranges")
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, repeats)
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    places = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    placed = written_table(places.join(targets, places["source"].eqNullSafe(targets["source"]))
                          .select(places["source"].alias("_source"), F.col("_range").alias("_place"), "_before", "source_size", "target"), "mix-places")

    within = Window.partitionBy("source", "_range").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.round("target").cast("long")
    turns = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - turns * F.col("source_size") - F.col("_before") - F.col("_inside")
    ordered = sized.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (ordered.join(placed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_place")))
                   .withColumn("taken", (turns * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long"))
                   .select(*originals, *added))


def first_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word, with its own white space."""
    pieces = F.split(F.regexp_replace(text, f"^{SPACE}+", ""), f"(?<={SPACE})(?!{SPACE})")
    return F.regexp_replace(F.array_join(F.slice(pieces, 1, count), ""), f"{SPACE}+$", "")


def taken_texts(mixed: DataFrame) -> DataFrame:
    """The mix as documents: one row per time a document is taken, cut texts last.

    Rows of documents without words are kept once, as they cost no budget.
    """
    turns = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    part = F.when(F.col("size") > 0, F.col("taken") % F.col("size")).otherwise(0).cast("int")
    counts = F.concat(F.array_repeat(F.lit(0), turns), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    mixed, originals = set_apart(mixed, ["text", "size", "taken"])
    return (mixed.withColumn("_words", F.explode(counts))
                 .withColumn("text", F.when(F.col("_words") > 0, first_words(F.col("text"), F.col("_words"))).otherwise(F.col("text")))
                 .select(*originals))
