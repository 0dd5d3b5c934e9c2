"""Ranks, running totals and carried values within groups of any size.

A window partitioned by the group sends a whole group to one task, so one city or account
holding a third of all rows would run in a single task. Here the rows are range-partitioned on
(group, order) instead -- Spark samples the keys, so a large group is split over several tasks,
and equal keys always land in the same partition. Each task ranks or sums locally; a small table
of per-partition group totals then supplies, for each partition, the offset contributed by the
earlier partitions of the same group.

The partition a row lands in depends on range bounds sampled from the input, whose row order
after a shuffle is not fixed; the split is therefore checkpointed (to the shared checkpoint
folder) so that the local results and the offsets see the same partition of every row, also
when a task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

PID = "__pid"


def _split(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
           partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    split = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
               .withColumn(PID, F.spark_partition_id()))
    return split.checkpoint(eager=True)


def _offsets(split: DataFrame, group_cols: Sequence[str], total: Column, name: str) -> DataFrame:
    """For each (partition, group): the total of the same group's earlier partitions."""
    per_part = split.groupBy(PID, *group_cols).agg(total.alias("__part_total"))
    earlier = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(PID, *group_cols,
                           F.coalesce(F.sum("__part_total").over(earlier), F.lit(0)).alias(name))


def rank_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Competition rank: 1 + number of rows of the same group strictly ahead in ``order``.

    Groups are compared with null-safe equality, so a NULL group is one group.
    """
    split = _split(df, group_cols, order, partitions)
    local = Window.partitionBy(PID, *group_cols).orderBy(*order)
    ranked = split.withColumn("__local_rank", F.rank().over(local))
    offsets = _offsets(split, group_cols, F.count(F.lit(1)), "__offset")
    keys = [PID, *group_cols]
    cond = [ranked[k].eqNullSafe(offsets[k]) for k in keys]
    return (ranked.join(offsets, cond, "inner")
                  .select(*[ranked[c] for c in df.columns],
                          (ranked["__local_rank"] + offsets["__offset"]).cast("int").alias(rank_col)))


def running_sum_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                       value: Column, out_col: str) -> DataFrame:
    """Sum of ``value`` over the group's rows up to and including this one in ``order``.

    ``order`` must be a total order within each group (ties would be summed row by row).
    ``value`` should be exact (a decimal) so the result does not depend on the split.
    """
    split = _split(df.withColumn("__value", value), group_cols, order, None)
    local = (Window.partitionBy(PID, *group_cols).orderBy(*order)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = split.withColumn("__local_sum", F.sum("__value").over(local))
    offsets = _offsets(split, group_cols, F.sum("__value"), "__offset")
    keys = [PID, *group_cols]
    cond = [summed[k].eqNullSafe(offsets[k]) for k in keys]
    return (summed.join(offsets, cond, "inner")
                  .select(*[summed[c] for c in df.columns],
                          (summed["__local_sum"] + offsets["__offset"]).alias(out_col)))


def last_known_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[str], value: str,
                      out_col: str) -> DataFrame:
    """The last non-NULL ``value`` of the group's rows up to and including this one in ``order``.

    With versions and events merged into one table in time order, this gives every event the version
    that held when it happened. A group cut between tasks carries its last value across the cut.
    ``order`` holds columns without NULLs, ascending, and is a total order of the rows with a value.
    """
    split = _split(df, group_cols, [F.col(c) for c in order], None)
    local = (Window.partitionBy(PID, *group_cols).orderBy(*order)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = split.withColumn("__local", F.last(value, ignorenulls=True).over(local))
    place = F.when(F.col(value).isNotNull(), F.struct(*order))
    per_part = split.groupBy(PID, *group_cols).agg(F.max_by(value, place).alias("__end"))
    earlier = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(PID, *group_cols, F.last("__end", ignorenulls=True).over(earlier).alias("__carried"))
    cond = [known[k].eqNullSafe(carried[k]) for k in [PID, *group_cols]]
    return (known.join(carried, cond, "inner")
                 .select(*[known[c] for c in df.columns], F.coalesce("__local", "__carried").alias(out_col)))
