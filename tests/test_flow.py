"""The incremental flow over deliveries in two runs equals one full pass; a run with no new
file changes nothing; a delivery breaking a fail rule stops the run and writes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import activity, audits, dashboard, flow, layers, runs
from ledgerloom.plans.layers import BankFlow


def _split_by_arrival(df):
    cut = df.select(F.percentile_approx(F.unix_micros("file_modified_at"), 0.5)).first()[0]
    early = df.filter(F.unix_micros("file_modified_at") <= cut)
    late = df.filter(F.unix_micros("file_modified_at") > cut)
    return early, late


def _assert_same(got, want, what=None):
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), what


def _counts(spark, t):
    return {name: spark.read.parquet(getattr(t, name)).count()
            for name in ("customer_bronze", "customer_quarantine", "txn_bronze", "txn_quarantine",
                         "gold_summary")}


def test_incremental_runs_equal_one_pass(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ledgerloom-flow-")
    c_in, x_in = os.path.join(work, "in_c"), os.path.join(work, "in_x")
    root = os.path.join(work, "tables")
    feeds = BankFlow(spark, small_dir)
    c_early, c_late = _split_by_arrival(feeds.customer_feed)
    x_early, x_late = _split_by_arrival(feeds.txn_feed)

    c_early.write.parquet(c_in)
    x_early.write.parquet(x_in)
    flow.run_incremental(spark, c_in, x_in, root, max_files=1)
    c_late.write.mode("append").parquet(c_in)
    x_late.write.mode("append").parquet(x_in)
    t = flow.run_incremental(spark, c_in, x_in, root, max_files=1)

    got = flow.gold_summary_of(spark, t)
    want = feeds.gold_customer_summary
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert spark.read.parquet(t.customer_bronze).count() == feeds.bronze_customers.count()
    assert spark.read.parquet(t.txn_quarantine).count() == feeds.quarantine_transactions.count()

    counts = {r.dataset: r.row_count for r in spark.read.parquet(t.row_counts).collect()}
    assert counts["customer_bronze"] + counts["customer_quarantine"] == counts["customer_landing"]
    assert counts["txn_current"] == feeds.transactions_current.count()
    assert spark.read.parquet(t.expectations).count() == 24

    # The history is written once a run, for the gold tables and reports to read.
    written = spark.read.parquet(t.txn_scd2).select(*layers.TXN_HISTORY_COLUMNS)
    _assert_same(written, feeds.transactions_scd2)

    # The runs reported each month once, also the one in which the first run ended.
    report = spark.read.parquet(os.path.join(root, flow.RUN_REPORT))
    _assert_same(report, runs.run_report(feeds).select(*report.columns))

    # Reports read the root of the incremental runs; saved views lie apart from it.
    for job in (audits.expectation_metrics, audits.flow_row_counts, audits.landing_file_inventory,
                layers.customers_scd1, layers.customer_history_scd2, layers.transactions_scd2,
                dashboard.dashboard_kpis):
        _assert_same(job(spark, root), job(spark, small_dir), job.__name__)
    for job in (dashboard.dashboard_view_kpis, dashboard.filter_facets):
        _assert_same(job(spark, root, views_dir=small_dir), job(spark, small_dir), job.__name__)

    before = _counts(spark, t)
    flow.run_incremental(spark, c_in, x_in, root, max_files=1)
    assert _counts(spark, t) == before

    # A made-up delivery whose customer id is missing: the run stops, nothing of it is written.
    bad = feeds.customer_feed.limit(3).withColumn("customer_id", F.lit(None).cast("bigint")) \
        .withColumn("file_name", F.lit("customers/bad.csv"))
    bad.write.mode("append").parquet(c_in)
    with pytest.raises(Exception, match="valid_customer_id"):
        flow.run_incremental(spark, c_in, x_in, root, max_files=1)
    assert _counts(spark, t) == before


def test_first_delivery_without_accepted_rows(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ledgerloom-rejected-")
    c_in, x_in, root = (os.path.join(work, n) for n in ("in_c", "in_x", "tables"))
    feeds = BankFlow(spark, small_dir)
    # Made-up deliveries in which every line breaks a drop rule.
    lines = ["file_name", "line_no"]
    bad_c = feeds.customer_feed.join(feeds.quarantine_customers.select(*lines).distinct(), lines, "left_semi")
    bad_x = feeds.txn_feed.join(feeds.quarantine_transactions.select(*lines).distinct(), lines, "left_semi")
    columns = feeds.customer_feed.columns, feeds.txn_feed.columns
    bad_c.select(*columns[0]).write.parquet(c_in)
    bad_x.select(*columns[1]).write.parquet(x_in)
    t = flow.run_incremental(spark, c_in, x_in, root)
    assert spark.read.parquet(t.customer_quarantine).count() == bad_c.count() > 0
    assert spark.read.parquet(t.txn_quarantine).count() == bad_x.count() > 0
    assert flow.gold_summary_of(spark, t).isEmpty()

    feeds.customer_feed.join(bad_c, lines, "left_anti").select(*columns[0]).write.mode("append").parquet(c_in)
    feeds.txn_feed.join(bad_x, lines, "left_anti").select(*columns[1]).write.mode("append").parquet(x_in)
    t = flow.run_incremental(spark, c_in, x_in, root)
    _assert_same(flow.gold_summary_of(spark, t), feeds.gold_customer_summary)


def test_a_stopped_run_resumes(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ledgerloom-resume-")
    c_in, x_in, root = (os.path.join(work, n) for n in ("in_c", "in_x", "tables"))
    feeds = BankFlow(spark, small_dir)
    feeds.customer_feed.repartition(3, "file_name").write.parquet(c_in)
    feeds.txn_feed.repartition(3, "file_name").write.parquet(x_in)

    def stop_after_first(sink):
        def step(batch, batch_id):
            sink(batch, batch_id)
            # The batch is stored, but the stream has not recorded it yet.
            raise RuntimeError("stopped")
        return step

    with pytest.raises(Exception, match="stopped"):
        flow.run_incremental(spark, c_in, x_in, root, customer_sink=stop_after_first)
    with pytest.raises(Exception, match="stopped"):
        flow.run_incremental(spark, c_in, x_in, root, txn_sink=stop_after_first)
    t = flow.run_incremental(spark, c_in, x_in, root)
    _assert_same(flow.gold_summary_of(spark, t), feeds.gold_customer_summary)


def test_full_pass_writes_every_layer(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-full-"), "tables")
    feeds = BankFlow(spark, small_dir)
    t = flow.run_full(spark, feeds.customer_feed, feeds.txn_feed, root)
    for name in flow.FlowTables.NAMES:
        assert os.path.isdir(getattr(t, name)), name
    counts = {r.dataset: r.row_count for r in spark.read.parquet(t.row_counts).collect()}
    assert counts["customer_bronze"] + counts["customer_quarantine"] == counts["customer_landing"]
    assert spark.read.parquet(t.expectations).count() == 24


def test_jobs_read_a_written_flow(spark, small_dir):
    root = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-written-"), "tables")
    feeds = BankFlow(spark, small_dir)
    flow.run_full(spark, feeds.customer_feed, feeds.txn_feed, root)
    assert isinstance(layers.flow_for(spark, root), layers.WrittenFlow)
    for job in (dashboard.dashboard_kpis, dashboard.customer_segments_cube,
                activity.running_balance, activity.customer_360, audits.expectation_metrics,
                layers.transactions_current, layers.customers_scd1, audits.flow_row_counts):
        got, want = job(spark, root), job(spark, small_dir)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), job.__name__
