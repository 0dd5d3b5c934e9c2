"""Joins whose busy keys are spread over many tasks.

A shuffled join sends all rows of a key to one task. ``spread_join`` first finds the keys that own more
than a task's fair share of the rows. There are never more of them than shuffle partitions, so their
table is small whatever the data. Their rows are dealt over several numbered copies of the other side's
row; every other key has a single copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES, COPY = "__copies", "__copy"
# Rows that a task sorts or sums up by key.
ROWS_PER_TASK = 200_000


def dealt_by_key(rows: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """``rows`` dealt by ``key`` over as many tasks as their number asks for, ahead of windows and sums per key.

    Adaptive execution sizes tasks by compressed bytes. Booking rows take up to 60 times as much memory, so
    the tasks of a large table would outgrow their share. ``counted`` is a table of about as many rows.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-counted.count() // ROWS_PER_TASK))
    return rows.repartition(tasks, key)


def busy_keys(rows: DataFrame, key: str, parts: int) -> DataFrame:
    """Keys with more than one ``parts``-th of all rows, and how many tasks they should fill."""
    total = rows.select(F.count(F.lit(1))).scalar()
    share = F.col("__rows") * parts / total
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).filter(share > 1)
                .select(key, F.ceil(share).cast("int").alias(COPIES)))


def spread_join(many: DataFrame, one: DataFrame, key: str, spread_by: str, how: str = "inner",
                counted: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Join ``many`` to ``one`` on ``key``, with the rows of busy keys dealt by ``spread_by``.

    ``how`` is inner, left, left_semi or left_anti. ``counted`` may name a cheaper table with about the
    same spread of keys; it decides how rows are dealt, never which rows match.
    """
    parts = parts or int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    busy = F.broadcast(busy_keys((many if counted is None else counted).select(key), key, parts))
    copies = F.coalesce(F.col(COPIES), F.lit(1))
    dealt = many.join(busy, key, "left").withColumn(COPY, F.pmod(F.xxhash64(spread_by), copies).cast("int")).drop(COPIES)
    copied = one.join(busy, key, "left").withColumn(COPY, F.explode(F.sequence(F.lit(0), copies - 1))).drop(COPIES)
    return dealt.join(copied, [key, COPY], how).drop(COPY)
