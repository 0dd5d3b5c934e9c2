"""Replaying repaired quarantined lines against the whole flow over repaired deliveries."""

from __future__ import annotations

import pytest

from ledgerloom.plans import dashboard, flow, layers, replay, replay_sql
from ledgerloom.plans.layers import BankFlow
from tests.rowcompare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_repaired_deliveries(spark, duck_factory, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(replay.quarantine_replay(spark, path), duck_factory(path), replay_sql.QUARANTINE_REPLAY_SQL)


def test_second_replay_changes_nothing(spark, small_dir, tmp_path):
    feeds = BankFlow(spark, small_dir)
    roots = [str(tmp_path / name) for name in ("flow", "first", "second")]
    flow.run_full(spark, feeds.customer_feed, feeds.txn_feed, roots[0])
    assert replay.replay_quarantine(spark, *roots[:2]).count() > 0
    assert replay.replay_quarantine(spark, *roots[1:]).count() == 0
    jobs = [layers.bronze_customers, layers.quarantine_customers, layers.silver_customers, layers.customers_scd1,
            layers.customer_history_scd2, layers.transactions_current, layers.gold_customer_transactions, layers.gold_customer_summary]
    for job in jobs:
        first, second = job(spark, roots[1]), job(spark, roots[2])
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty(), job.__name__
    # No customer leaves the summary, and the dashboard reads the replayed tables.
    before = layers.gold_customer_summary(spark, roots[0]).select("customer_id")
    assert before.exceptAll(layers.gold_customer_summary(spark, roots[1]).select("customer_id")).isEmpty()
    assert dashboard.dashboard_kpis(spark, roots[1]).first().total_customers >= before.count()


def test_only_customers_with_a_repaired_line_are_summed_up(spark, small_dir, tmp_path, monkeypatch):
    feeds = BankFlow(spark, small_dir)
    roots = [str(tmp_path / name) for name in ("flow", "replayed")]
    flow.run_full(spark, feeds.customer_feed, feeds.txn_feed, roots[0])
    summed = []
    monkeypatch.setattr(replay, "customer_summary", lambda customers, txns: summed.append(txns) or layers.customer_summary(customers, txns))
    replay.replay_quarantine(spark, *roots)
    repaired = spark.read.parquet(f"{roots[1]}/customer_repaired")
    assert not summed[0].isEmpty() and summed[0].join(repaired, "customer_id", "left_anti").isEmpty()
