"""Erase customers from every table of a written flow.

Tables are written anew without the customers' rows, to a new root; the old root is to be dropped once
readers have moved over. A transaction that was also delivered for another customer keeps that part of
its history, so such transactions, and the gold rows of the customers they belong to, are built again.
They are few, so all other rows are carried over as they are, without being moved between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cdc
from ledgerloom.operators.joins import spread_join
from ledgerloom.plans import audits, bank, dashboard, flow
from ledgerloom.plans.layers import GOLD_JOIN_COLUMNS, TXN_HISTORY_COLUMNS, WrittenFlow, customer_summary
from ledgerloom.session import fresh_work_dir, written_table
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import storage


def shared_transactions(kept: DataFrame, lines: DataFrame, erased: DataFrame) -> DataFrame:
    """Transactions in ``lines`` that were delivered for an erased customer and still have a line in ``kept``."""
    gone = lines.join(erased, "customer_id", "left_semi").select("txn_id")
    return kept.select("txn_id").join(gone, "txn_id", "left_semi").distinct()


def erase_customers(spark: SparkSession, root: str, customers: DataFrame, target: str) -> WrittenFlow:
    """Write the flow at ``root`` to ``target`` as if the customers in ``customer_id`` had never been delivered.

    Rows without a customer id stay. Erasing the same customers again changes nothing.
    """
    old = WrittenFlow(spark, root)
    erased = written_table(customers.select("customer_id").distinct(), "erased-customers")

    def write(df: DataFrame, name: str) -> DataFrame:
        path = storage.join_path(target, name)
        storage.write_table(df, path, mode="error")
        return spark.read.schema(df.schema).parquet(path)

    def without(df: DataFrame) -> DataFrame:
        return df.join(erased, "customer_id", "left_anti").select(*df.columns)

    for name, table in {"customer_landing": old.customer_feed, "customer_bronze": old.bronze_customers,
                        "customer_quarantine": old.quarantine_customers, "customer_silver": old.silver_customers,
                        "customer_scd2": old.customer_history, "txn_landing": old.txn_feed,
                        "txn_bronze": old.bronze_transactions, "txn_quarantine": old.quarantine_transactions}.items():
        write(without(table), name)
    kept = write(without(old.customers_scd1), "customer_scd1")

    silver = write(without(old.silver_transactions), "txn_silver")
    cut = written_table(shared_transactions(silver, old.silver_transactions, erased), "cut-transactions")
    rebuilt = written_table(cdc.history(silver.join(cut, "txn_id", "left_semi"), ["txn_id"], "file_modified_at", ["file_name", "line_no"],
                                        bank.TXN_VALUE_COLUMNS).select(*TXN_HISTORY_COLUMNS), "rebuilt-transactions")
    write(without(old.transactions_scd2).join(cut, "txn_id", "left_anti").select(*TXN_HISTORY_COLUMNS).unionByName(rebuilt), "txn_scd2")

    before = old.gold_customer_transactions
    joined = spread_join(cdc.current(rebuilt), kept, "customer_id", "txn_id").select(*GOLD_JOIN_COLUMNS)
    gold = write(without(before).join(cut, "txn_id", "left_anti").select(*GOLD_JOIN_COLUMNS).unionByName(joined), "gold_join")
    owners = before.join(cut, "txn_id", "left_semi").select("customer_id").unionByName(joined.select("customer_id"))
    changed = written_table(without(owners).distinct(), "changed-customers")
    summary = customer_summary(kept.join(changed, "customer_id", "left_semi"), gold.join(changed, "customer_id", "left_semi"))
    write(without(old.gold_customer_summary).join(changed, "customer_id", "left_anti").select(*summary.columns).unionByName(summary), "gold_summary")
    return WrittenFlow(spark, target)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each table of the flow has before and after all inactive customers are erased."""
    work = fresh_work_dir(spark, "erasure")
    feeds = [read_table(spark, data_dir, name) for name in ("customer_feed", "txn_feed")]
    root = storage.join_path(work, "flow")
    flow.run_full(spark, *feeds, root)
    before = WrittenFlow(spark, root)
    inactive = before.customers_scd1.filter(F.col("status") == dashboard.INACTIVE_STATUS)
    after = erase_customers(spark, root, inactive, storage.join_path(work, "erased"))
    return (audits.row_counts(before).withColumnRenamed("row_count", "rows_before")
            .join(audits.row_counts(after).withColumnRenamed("row_count", "rows_after"), "dataset"))
