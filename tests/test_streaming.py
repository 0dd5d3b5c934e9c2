"""Streaming merges on built rows: late and replayed batches, A-B-A histories, watermarks,
and fail rules that stop a load before anything is written."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import cdc
from ledgerloom.operators.quality import ExpectationFailed
from ledgerloom.plans import flow
from ledgerloom.plans.layers import BankFlow
from ledgerloom.streaming.totals import WatermarkedDailyTotals
from ledgerloom.streaming.upserts import HistoryMerge, KeyedUpsert

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def _at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "k long, v string, file_modified_at timestamp, file_name string, line_no int")


def test_keyed_upsert_ignores_late_older_rows_and_replays(spark):
    work = tempfile.mkdtemp(prefix="ledgerloom-upsert-")
    sink = KeyedUpsert(os.path.join(work, "t"), ["k"],
                       ["file_modified_at", "file_name", "line_no"], ["k", "v"])
    sink(_rows(spark, [(1, "A", _at(1), "f1", 2), (2, "X", _at(1), "f1", 3)]), 0)
    sink(_rows(spark, [(1, "C", _at(3), "f3", 2), (1, "C2", _at(3), "f3", 5)]), 1)
    sink(_rows(spark, [(1, "B", _at(2), "f2", 2), (3, "Y", _at(2), "f2", 3)]), 2)
    sink(_rows(spark, [(1, "B", _at(2), "f2", 2), (3, "Y", _at(2), "f2", 3)]), 2)
    got = {r.k: r.v for r in sink.read(spark).collect()}
    assert got == {1: "C2", 2: "X", 3: "Y"}


def test_history_merge_places_late_rows_in_sequence(spark):
    work = tempfile.mkdtemp(prefix="ledgerloom-history-")
    sink = HistoryMerge(os.path.join(work, "h"), ["k"], "file_modified_at",
                        ["file_name", "line_no"], ["v"])
    sink(_rows(spark, [(1, "A", _at(1), "f1", 2)]), 0)
    sink(_rows(spark, [(1, "A", _at(3), "f3", 2), (1, "A", _at(4), "f4", 2)]), 1)
    sink(_rows(spark, [(1, "B", _at(2), "f2", 2)]), 2)
    sink(_rows(spark, [(1, "B", _at(2), "f2", 2)]), 2)
    got = sorted((r.v, r[cdc.START], r[cdc.END]) for r in sink.read(spark).collect())
    assert got == [("A", _at(1), _at(2)), ("A", _at(3), None), ("B", _at(2), _at(3))]

    # The same rows in one batch give the same history.
    batch = cdc.history(_rows(spark, [(1, "A", _at(1), "f1", 2), (1, "A", _at(3), "f3", 2),
                                      (1, "A", _at(4), "f4", 2), (1, "B", _at(2), "f2", 2)]),
                        ["k"], "file_modified_at", ["file_name", "line_no"], ["v"])
    assert sorted((r.v, r[cdc.START], r[cdc.END]) for r in batch.collect()) == got


def test_a_stopped_batch_is_replaced_by_its_replay(spark):
    work = tempfile.mkdtemp(prefix="ledgerloom-stop-")
    sink = KeyedUpsert(os.path.join(work, "t"), ["k"], ["file_modified_at", "file_name", "line_no"], ["k", "v"])
    sink(_rows(spark, [(1, "A", _at(1), "f1", 2), (2, "B", _at(1), "f1", 3)]), 0)
    second = _rows(spark, [(3, "C", _at(2), "f2", 2), (1, "A2", _at(2), "f2", 3)])
    # The run stops with only some of the batch's rows stored.
    sink(second.limit(1), 1)
    sink(second, 1)
    assert {r.k: r.v for r in sink.read(spark).collect()} == {1: "A2", 2: "B", 3: "C"}


def test_watermark_is_tracked_per_delivered_file(spark):
    root = tempfile.mkdtemp(prefix="ledgerloom-totals-")
    sink = WatermarkedDailyTotals(root, delay_days=30)
    schema = ("txn_date date, txn_direction string, txn_amount double, "
              "file_modified_at timestamp, file_name string, line_no int")
    d = dt.date
    # f1 sets the watermark to 2024-03-01 - 30 days for f2; in one micro-batch with f2.
    batch0 = spark.createDataFrame([
        (d(2024, 3, 1), "IN", 10.0, _at(1), "f1", 2),
        (d(2024, 1, 15), "IN", 5.0, _at(2), "f2", 2),     # behind 2024-01-31: dropped
        (d(2024, 2, 10), "OUT", -3.0, _at(2), "f2", 3),
        (d(2024, 2, 10), "OUT", -3.0, _at(2), "f2", 3),   # a repeated line counts once
    ], schema)
    sink(batch0, 0)
    batch1 = spark.createDataFrame([(d(2024, 1, 31), "IN", 1.25, _at(5), "f3", 2),
                                    (d(2024, 1, 30), "IN", 7.0, _at(5), "f3", 3)], schema)
    sink(batch1, 1)
    sink(batch1, 1)
    got = {(r.txn_date, r.txn_direction): (r.txn_count, r.amount) for r in sink.read(spark).collect()}
    assert got == {(d(2024, 3, 1), "IN"): (1, 10.0), (d(2024, 2, 10), "OUT"): (1, -3.0),
                   (d(2024, 1, 31), "IN"): (1, 1.25)}


def _with_missing_key(spark, data_dir, table, key):
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    # One made-up landed row whose key is missing.
    bad = df.limit(1).withColumn(key, F.lit(None).cast("bigint"))
    return df.unionByName(bad)


def test_missing_customer_id_aborts_before_any_write(spark, small_dir):
    customers = _with_missing_key(spark, small_dir, "customer_feed", "customer_id")
    flow_ = BankFlow(spark, small_dir, customer_feed=customers)
    with pytest.raises(ExpectationFailed, match="valid_customer_id"):
        flow_.bronze_customers.count()
    root = tempfile.mkdtemp(prefix="ledgerloom-fail-")
    with pytest.raises(ExpectationFailed):
        flow.run_full(spark, customers, spark.read.parquet(os.path.join(small_dir, "txn_feed.parquet")),
                      os.path.join(root, "tables"))
    assert not os.path.exists(os.path.join(root, "tables"))


def test_missing_account_id_aborts(spark, small_dir):
    txns = _with_missing_key(spark, small_dir, "txn_feed", "account_id")
    with pytest.raises(ExpectationFailed, match="valid_account_id"):
        BankFlow(spark, small_dir, txn_feed=txns).bronze_transactions.count()
