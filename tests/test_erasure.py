"""Erasing customers from a written flow against the whole flow over the remaining deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import erasure, erasure_sql, flow
from ledgerloom.plans.layers import BankFlow, WrittenFlow
from tests.rowcompare import assert_same_rows

LAYERS = ["customer_feed", "bronze_customers", "quarantine_customers", "silver_customers", "customers_scd1", "customer_history",
          "txn_feed", "bronze_transactions", "quarantine_transactions", "silver_transactions", "transactions_scd2",
          "gold_customer_transactions", "gold_customer_summary"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_row_counts(spark, duck_factory, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(erasure.customer_erasure(spark, path), duck_factory(path), erasure_sql.CUSTOMER_ERASURE_SQL)


def _differs(a, b) -> bool:
    columns = [c for c in a.columns if c not in ("inserted_at", "transformation_date")]
    a, b = a.select(*columns), b.select(*columns)
    return not (a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty())


def test_tables_equal_a_flow_without_the_customers(spark, small_dir, tmp_path):
    """Some transactions are moved to another customer by a later line, made up for the test."""
    feeds = BankFlow(spark, small_dir)
    moved = (feeds.txn_feed.filter("txn_id % 7 = 0").withColumn("customer_id", F.col("customer_id") + 1)
             .withColumn("file_modified_at", F.col("file_modified_at") + F.expr("interval 1 day")).withColumn("file_name", F.lit("landing/accounts/moved.csv")))
    txns = feeds.txn_feed.unionByName(moved)
    roots = [str(tmp_path / name) for name in ("flow", "erased", "again")]
    flow.run_full(spark, feeds.customer_feed, txns, roots[0])
    gone = feeds.customers_scd1.filter("customer_id % 3 = 0").select("customer_id")
    after = erasure.erase_customers(spark, roots[0], gone, roots[1])
    left = F.col("customer_id").isNull() | (F.col("customer_id") % 3 != 0) | ~F.col("customer_id").isin([r[0] for r in gone.collect()])
    expected = BankFlow(spark, small_dir, customer_feed=feeds.customer_feed.filter(left), txn_feed=txns.filter(left))
    assert [name for name in LAYERS if _differs(getattr(after, name), getattr(expected, name))] == []
    again = erasure.erase_customers(spark, roots[1], gone, roots[2])
    assert [name for name in LAYERS if _differs(getattr(again, name), getattr(WrittenFlow(spark, roots[1]), name))] == []


def test_only_shared_transactions_are_built_again(spark):
    """Transaction 1 was delivered for customer 7 alone, 2 for 7 and 8, 3 for 8 alone."""
    lines = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, 8), (2, 8), (3, 8)], "txn_id long, customer_id long")
    erased = spark.createDataFrame([(7,)], "customer_id long")
    kept = lines.filter("customer_id <> 7")
    assert [r.txn_id for r in erasure.shared_transactions(kept, lines, erased).collect()] == [2]
