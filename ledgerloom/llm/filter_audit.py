"""What each of several text filters removes, for every order in which they could be applied.

A document is described by the set of filters it fails, as a bit mask, so that the corpus shrinks to
one count per part and mask. In lexicographic order, all orders that begin with the same filters stand
next to each other. A document with a given mask is removed at the first failing filter of an order,
so each beginning that ends in its first failing filter covers one interval of ranks. Counts are added
at the start of an interval and taken off at its end; running sums over the ranks give the totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import written_table

SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ["docs", "good", "toxic"]


def text_failures() -> dict[str, Column]:
    """The filters that look at one text alone, each true where the text fails it.

    A: fewer than 200 words; B: under half of the words are distinct; C: over 3% capitals A-Z;
    D: it holds a symbol of ``#$%&*|``. ``text`` and ``words`` are columns without nulls.
    """
    words, text = F.size("words"), F.col("text")
    return {
        "A": words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``part``, ``mask``, and the labels ``good`` and ``toxic``.

    Bit k of ``mask`` stands for the k-th filter of ABCDE. A to D are in ``text_failures``; E fails a
    document whose whole text also stands under a smaller id. ``part`` is the language, empty if null.
    A null text is empty. A null id is neither smaller nor larger than another, so it never fails E.
    Several labels of an id count as one that has whatever any of them has. Other columns are ignored.
    """
    texts = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
                 .withColumn("words", F.array_remove(F.split("text", SPACE), "")))
    mask = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures().values())), F.lit(0))
    checked = written_table(texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask")), "checked")
    # Only the first document of a text passes E. It is found by text and id, so copies don't meet in one task.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    known = (labels.filter("quality = 1 or toxic = 1").groupBy("doc_id")
                   .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    copied = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return (checked.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
                   .select("doc_id", "part", (F.col("mask") + F.when(copied, 16).otherwise(0)).alias("mask"),
                           F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def removal_intervals(n: int) -> Iterator[tuple[int, int, int, int]]:
    """``mask, step, start, stop``: from rank ``start`` up to ``stop``, orders of n filters remove ``mask`` at ``step``."""
    for step in range(1, n + 1):
        width = factorial(n - step)
        for place, begun in enumerate(permutations(range(n), step)):
            passed = sum(1 << k for k in begun[:-1])
            for mask in range(1 << n):
                if mask >> begun[-1] & 1 and not mask & passed:
                    yield mask, step, place * width, (place + 1) * width


def audit_filters(failures: DataFrame, names: str) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, for every order of the filters ``names``.

    ``failures`` has ``part``, ``mask`` (bit k: fails the k-th name), ``good`` and ``toxic`` per document.
    Document counts: ``kept`` after this step; ``removed``, ``good_lost`` and ``toxic_lost`` by it;
    ``redundant``: failing its filter, but removed earlier; ``unique_fails``: failing its filter alone;
    ``shapley``: removed by its filter, summed over all orders. An empty input gives no rows.
    """
    spark, n = failures.sparkSession, len(names)
    counts = written_table(failures.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")), "masks")
    orders = spark.createDataFrame([(rank, "".join(o)) for rank, o in enumerate(permutations(names))], "rank int, filter_order string")
    intervals = spark.createDataFrame(list(removal_intervals(n)), "mask int, step int, start int, stop int")

    # Changes at both ends of each interval, and a zero for every step and rank so that none is missing.
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")),
                             F.struct(F.col("stop").alias("rank"), F.lit(-1).alias("sign"))))
    changes = (counts.join(F.broadcast(intervals), "mask").select("*", ends.alias("end"))
                     .select("part", "step", "end.rank", *[(F.col("end.sign") * F.col(c)).alias(c) for c in MEASURES]))
    zeros = (counts.select("part").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
                   .withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))))
                   .select("*", *[F.lit(0).cast("long").alias(c) for c in MEASURES]))
    summed = changes.unionByName(zeros).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in MEASURES])
    by_rank = Window.partitionBy("part", "step").orderBy("rank")
    removed = (summed.select("part", "step", "rank", *[F.sum(c).over(by_rank).alias(c) for c in MEASURES])
                     .join(F.broadcast(orders), "rank").withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))

    fails = F.explode(F.array(*[F.struct(F.lit(name).alias("filter"), F.lit(1 << k).alias("bit")) for k, name in enumerate(names)]))
    per_filter = (counts.select("part", "mask", "docs", fails.alias("f")).groupBy("part", "f.filter").agg(
        F.sum(F.when(F.col("mask").bitwiseAND(F.col("f.bit")) > 0, F.col("docs")).otherwise(0)).alias("failing"),
        F.sum(F.when(F.col("mask") == F.col("f.bit"), F.col("docs")).otherwise(0)).alias("unique_fails"),
        F.sum("docs").alias("all")))
    by_step = Window.partitionBy("part", "rank").orderBy("step")
    return (removed.withColumn("gone", F.sum("docs").over(by_step))
                   .withColumn("shapley", F.sum("docs").over(Window.partitionBy("part", "filter")))
                   .join(per_filter, ["part", "filter"])
                   .select("part", "filter_order", "step", (F.col("all") - F.col("gone")).alias("kept"), F.col("docs").alias("removed"),
                           (F.col("failing") - F.col("docs")).alias("redundant"), "unique_fails",
                           F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley"))
