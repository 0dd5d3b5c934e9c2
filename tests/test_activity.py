"""Activity analytics against DuckDB, and the approximate summaries against exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import activity, activity_sql
from ledgerloom.plans.layers import BankFlow
from tests.rowcompare import assert_same_rows

QUERIES = {
    "account_monthly_activity": activity_sql.ACCOUNT_MONTHLY_ACTIVITY_SQL,
    "channel_mix_monthly": activity_sql.CHANNEL_MIX_MONTHLY_SQL,
    "daily_txn_totals": activity_sql.DAILY_TXN_TOTALS_SQL,
    "running_balance": activity_sql.RUNNING_BALANCE_SQL,
    "rolling_7day_spend": activity_sql.ROLLING_7DAY_SPEND_SQL,
    "amount_outliers": activity_sql.AMOUNT_OUTLIERS_SQL,
    "dormant_accounts": activity_sql.DORMANT_ACCOUNTS_SQL,
    "account_latest_balance": activity_sql.ACCOUNT_LATEST_BALANCE_SQL,
    "customer_360": activity_sql.CUSTOMER_360_SQL,
    "join_cohort_activity": activity_sql.JOIN_COHORT_ACTIVITY_SQL,
    "new_customers_monthly": activity_sql.NEW_CUSTOMERS_MONTHLY_SQL,
    "orphan_transactions": activity_sql.ORPHAN_TRANSACTIONS_SQL,
    "customers_without_transactions": activity_sql.CUSTOMERS_WITHOUT_TRANSACTIONS_SQL,
    "status_transitions": activity_sql.STATUS_TRANSITIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_activity_query_matches_duckdb(spark, duck_factory, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(activity, name)(spark, data_dir)
    assert_same_rows(df, duck_factory(data_dir), QUERIES[name])


def test_quantiles_within_rank_error(spark, medium_dir):
    got = {r.channel_type: r for r in activity.amount_quantiles_approx(spark, medium_dir).collect()}
    current = BankFlow(spark, medium_dir).transactions_current
    for channel, row in got.items():
        values = sorted(abs(r.txn_amount) for r in
                        current.filter(F.col("channel_type") == channel).select("txn_amount").collect())
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "a returned quantile must be an actual value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_estimates_within_error(spark, medium_dir):
    current = BankFlow(spark, medium_dir).transactions_current
    exact = {r.m: r for r in current.groupBy(F.trunc("txn_date", "month").alias("m")).agg(
        F.count_distinct("account_id").alias("a"), F.count_distinct("customer_id").alias("c")).collect()}
    for r in activity.distinct_accounts_approx(spark, medium_dir).collect():
        e = exact[r.month_start]
        for est, true in ((r.accounts, e.a), (r.customers, e.c)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_heavy_hitters_exact_threshold(spark, medium_dir):
    current = BankFlow(spark, medium_dir).transactions_current
    n = current.count()
    counts = {r.account_id: r["count"] for r in current.groupBy("account_id").count().collect()}
    got = {r.account_id: r.txn_count for r in activity.heavy_hitter_accounts_approx(spark, medium_dir).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[a] >= 0.009 * n and abs(c - counts[a]) <= 0.001 * n for a, c in got.items())


def test_anomaly_scores_cover_every_current_transaction(spark, medium_dir):
    scores = activity.txn_anomaly_scores(spark, medium_dir)
    current = BankFlow(spark, medium_dir).transactions_current
    assert scores.count() == current.count()
    assert scores.filter(F.col("anomaly_score") < 0).isEmpty()
