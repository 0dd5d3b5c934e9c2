"""Streaming daily booking totals that drop lines arriving behind an event-time watermark.

The watermark is tracked per delivered file: for a file it is the greatest booking date of all
files that arrived before it, minus the allowed delay. Spark's built-in watermark only advances
between micro-batches, so its drops would depend on how files are grouped into micro-batches;
tracking it per file in ``foreachBatch`` gives the same totals for any grouping, as long as
files arrive in order and each delivered file's lines arrive together.

State per micro-batch is a snapshot: the totals (one row per day and direction, bounded by the
calendar) and the greatest booking date seen, written under ``__batch=<id>``. A micro-batch
starts from the latest snapshot of an earlier batch, so replaying it rewrites the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ledgerloom.functions import money
from ledgerloom.streaming import storage


class WatermarkedDailyTotals:
    """``foreachBatch`` sink: per booking day and direction, count and exact amount of the lines
    not behind the watermark."""

    def __init__(self, root: str, delay_days: int = 30, line_keys=("file_name", "line_no"),
                 order=("file_modified_at", "file_name")):
        self.totals_path = storage.join_path(root, "totals")
        self.state_path = storage.join_path(root, "state")
        self.delay_days = delay_days
        self.line_keys, self.order = list(line_keys), list(order)

    def _previous(self, spark: SparkSession, batch_id: int):
        state_schema = StructType([StructField("max_date", DateType()), StructField("__batch", LongType())])
        state = storage.read_or_empty(spark, self.state_path, state_schema).filter(F.col("__batch") < batch_id)
        last = state.orderBy(F.col("__batch").desc()).limit(1).collect()
        if not last:
            return None, None
        return last[0]["__batch"], last[0]["max_date"]

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_batch, prev_max = self._previous(spark, batch_id)
        lines = batch.dropDuplicates(self.line_keys).persist()
        try:
            per_file = lines.groupBy(*self.order).agg(F.max("txn_date").alias("__file_max"))
            # One row per delivered file of this micro-batch, so ordering them needs no partitioning.
            earlier = Window.orderBy(*self.order).rowsBetween(Window.unboundedPreceding, -1)
            seen = F.max("__file_max").over(earlier)
            if prev_max is not None:
                seen = F.greatest(seen, F.lit(prev_max))
            marks = per_file.select(*self.order, F.date_sub(seen, self.delay_days).alias("__watermark"))
            kept = (lines.join(marks, self.order, "inner")
                         .filter(F.col("__watermark").isNull() | (F.col("txn_date") >= F.col("__watermark"))))
            fresh = kept.groupBy("txn_date", "txn_direction").agg(
                F.count(F.lit(1)).alias("txn_count"), money.exact_sum("txn_amount").alias("__amount"))
            if prev_batch is not None:
                old = (spark.read.parquet(self.totals_path).filter(F.col("__batch") == prev_batch)
                       .select("txn_date", "txn_direction", "txn_count", "__amount"))
                fresh = fresh.unionByName(old)
            totals = (fresh.groupBy("txn_date", "txn_direction")
                           .agg(F.sum("txn_count").alias("txn_count"), F.sum("__amount").alias("__amount"))
                           .withColumn("__batch", F.lit(batch_id).cast("bigint")))
            (totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                   .partitionBy("__batch").parquet(self.totals_path))
            batch_max = lines.agg(F.max("txn_date")).collect()[0][0]
            new_max = max([d for d in (prev_max, batch_max) if d is not None], default=None)
            state = spark.createDataFrame([(new_max, batch_id)], "max_date date, __batch long")
            (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                  .partitionBy("__batch").parquet(self.state_path))
        finally:
            lines.unpersist()

    __call__ = merge

    def read(self, spark: SparkSession) -> DataFrame:
        """Totals as of the latest committed micro-batch."""
        last, _ = self._previous(spark, 2 ** 62)
        if last is None:
            return spark.createDataFrame([], "txn_date date, txn_direction string, txn_count bigint, amount double")
        return (spark.read.parquet(self.totals_path).filter(F.col("__batch") == last)
                .select("txn_date", "txn_direction", F.col("txn_count").cast("bigint"),
                        money.to_money(F.col("__amount")).alias("amount")))
