"""Streaming forms of the bank dimensions and daily totals.

Each job reads a layer table (a Parquet folder the flow appends to) as a stream, oldest file
first, and merges every micro-batch into its target with a restartable ``foreachBatch`` sink.
Running a job again reads only files added since the last run; a run with no new file changes
nothing. The final tables equal the batch results of ``ledgerloom.plans.layers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans import bank
from ledgerloom.plans.layers import TXN_HISTORY_COLUMNS, BankFlow
from ledgerloom.session import fresh_work_dir
from ledgerloom.streaming import storage
from ledgerloom.streaming.totals import WatermarkedDailyTotals
from ledgerloom.streaming.upserts import HistoryMerge, KeyedUpsert, read_table_stream, run_available

# Allowed booking-date delay of the streaming daily totals.
WATERMARK_DAYS = 30
# Table files that the dimension jobs take in one micro-batch.
FILES_PER_BATCH = 1000


def customer_upsert(work_dir: str) -> KeyedUpsert:
    """The type 1 customer table kept under ``work_dir``."""
    return KeyedUpsert(storage.join_path(work_dir, "customers_scd1"), ["customer_id"], bank.SEQUENCE,
                       bank.CUSTOMER_DIM_COLUMNS)


def customer_history_merge(work_dir: str) -> HistoryMerge:
    """The type 2 customer history kept under ``work_dir``."""
    return HistoryMerge(storage.join_path(work_dir, "customer_history_scd2"), ["customer_id"],
                        "file_modified_at", ["file_name", "line_no"], bank.CUSTOMER_VALUE_COLUMNS)


def transaction_history_merge(work_dir: str) -> HistoryMerge:
    """The type 2 transaction history kept under ``work_dir``."""
    return HistoryMerge(storage.join_path(work_dir, "transactions_scd2"), ["txn_id"],
                        "file_modified_at", ["file_name", "line_no"], bank.TXN_VALUE_COLUMNS)


def upsert_customers_stream(spark: SparkSession, silver_dir: str, work_dir: str,
                            max_files: int | None = 1) -> DataFrame:
    """Merge the silver customer table's new files into the type 1 customer table."""
    schema = spark.read.parquet(silver_dir).schema
    sink = customer_upsert(work_dir)
    run_available(read_table_stream(spark, silver_dir, schema, max_files), sink,
                  storage.join_path(work_dir, "_checkpoints", "customers_scd1"))
    return sink.read(spark).select(*bank.CUSTOMER_DIM_COLUMNS)


def merge_transactions_stream(spark: SparkSession, silver_dir: str, work_dir: str,
                              max_files: int | None = 1) -> DataFrame:
    """Merge the silver transaction table's new files into the transaction history."""
    schema = spark.read.parquet(silver_dir).schema
    sink = transaction_history_merge(work_dir)
    run_available(read_table_stream(spark, silver_dir, schema, max_files), sink,
                  storage.join_path(work_dir, "_checkpoints", "transactions_scd2"))
    return sink.read(spark).select(*TXN_HISTORY_COLUMNS)


def daily_totals_stream(spark: SparkSession, silver_dir: str, work_dir: str,
                        max_files: int | None = 1) -> DataFrame:
    """Daily booking totals of the silver transaction lines, late lines dropped."""
    schema = spark.read.parquet(silver_dir).schema
    sink = WatermarkedDailyTotals(storage.join_path(work_dir, "daily_totals"), WATERMARK_DAYS)
    run_available(read_table_stream(spark, silver_dir, schema, max_files), sink,
                  storage.join_path(work_dir, "_checkpoints", "daily_totals"))
    return sink.read(spark)


# Runnable jobs: (spark, data_dir) -> DataFrame. Each writes the accepted rows of the landed feed as
# a table once, in files of consecutive deliveries, and streams that table into its target.

def _accepted_table(accepted: DataFrame, work_dir: str) -> str:
    path = storage.join_path(work_dir, "accepted")
    accepted.repartitionByRange("file_modified_at", "file_name").write.parquet(path)
    return path


def customers_scd1_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of each customer, kept by a restartable stream over accepted rows."""
    work = fresh_work_dir(spark, "customers-scd1-stream")
    source = _accepted_table(BankFlow(spark, data_dir).silver_customers, work)
    return upsert_customers_stream(spark, source, work, max_files=FILES_PER_BATCH)


def transactions_scd2_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The version history of each transaction, kept by a restartable stream over accepted rows."""
    work = fresh_work_dir(spark, "transactions-scd2-stream")
    source = _accepted_table(BankFlow(spark, data_dir).silver_transactions, work)
    return merge_transactions_stream(spark, source, work, max_files=FILES_PER_BATCH)


def daily_txn_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of accepted transaction lines read as a stream, late lines dropped."""
    work = fresh_work_dir(spark, "daily-totals-stream")
    source = _accepted_table(BankFlow(spark, data_dir).silver_transactions, work)
    # Deliveries share table files here, and the watermark needs each delivery in one micro-batch.
    return daily_totals_stream(spark, source, work, max_files=None)
