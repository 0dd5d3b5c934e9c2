"""Restartable streaming upserts into slowly changing dimension tables.

Ranking windows are not allowed on streams, so each micro-batch goes through ``foreachBatch``.
A batch appends its own rows and nothing else; the batch operators
of ``ledgerloom.operators.cdc`` build the dimension from the stored rows when it is read:

* ``KeyedUpsert`` (type 1) gives the row with the greatest sequence per key, so an older row
  arriving late changes nothing.
* ``HistoryMerge`` (type 2) takes one row per key and sequence value and walks them in order, so
  a late row of an earlier sequence splits the version it falls in.

Replaying a micro-batch after a failure leaves the tables unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import cdc
from ledgerloom.streaming import storage


class KeyedUpsert:
    """``foreachBatch`` sink keeping the latest row per key."""

    def __init__(self, root: str, keys: Sequence[str], sequence: Sequence[str], columns: Sequence[str]):
        self.path = root
        self.keys, self.sequence = list(keys), list(sequence)
        self.columns = [c for c in columns if c not in self.keys]
        self.seq_names = [f"__seq{i}" for i in range(len(self.sequence))]

    def _latest(self, rows: DataFrame) -> DataFrame:
        return cdc.latest_per_key(rows, self.keys, self.seq_names)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.keys, *self.columns,
                            *[F.col(c).alias(n) for c, n in zip(self.sequence, self.seq_names)])
        storage.append_batch(self._latest(rows), self.path, batch_id)

    __call__ = merge

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table without the hidden sequence columns."""
        return self._latest(storage.read_batches(spark, self.path)).select(*self.keys, *self.columns)


class HistoryMerge:
    """``foreachBatch`` sink keeping the version history of each key.

    Batches are stored as they come, without a shuffle: rows of one key and sequence value may lie in several
    batches, so the one that counts is picked on reading in any case.
    """

    def __init__(self, root: str, keys: Sequence[str], sequence_value: str,
                 tie_breakers: Sequence[str], value_columns: Sequence[str]):
        self.path = root
        self.keys, self.sequence_value = list(keys), sequence_value
        self.tie_breakers, self.value_columns = list(tie_breakers), list(value_columns)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*self.keys, *self.value_columns, self.sequence_value, *self.tie_breakers)
        storage.append_batch(rows, self.path, batch_id)

    __call__ = merge

    def read(self, spark: SparkSession, value_columns: Sequence[str] | None = None) -> DataFrame:
        """Every version of each key with the interval it was valid in.

        ``value_columns`` may leave out columns that follow from the others.
        """
        return cdc.history(storage.read_batches(spark, self.path), self.keys, self.sequence_value, self.tie_breakers,
                           value_columns or self.value_columns)


def read_table_stream(spark: SparkSession, path: str, schema, max_files: int | None = 1) -> DataFrame:
    """A Parquet table's files as a stream, oldest modification time first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_available(stream: DataFrame, sink, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``sink`` (a foreachBatch function), then stop.

    The checkpoint records which source files were processed, so the next run reads only new
    files and an interrupted micro-batch is replayed with the same input.
    """
    writer = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
                    .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
