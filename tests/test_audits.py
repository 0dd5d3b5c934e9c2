"""Landing and rule audits against their DuckDB statements."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import audits, audits_sql
from tests.rowcompare import assert_same_rows

QUERIES = {
    "duplicate_landed_rows": audits_sql.DUPLICATE_LANDED_ROWS_SQL,
    "conflicting_versions_in_file": audits_sql.CONFLICTING_VERSIONS_IN_FILE_SQL,
    "late_transactions": audits_sql.LATE_TRANSACTIONS_SQL,
    "landing_file_inventory": audits_sql.LANDING_FILE_INVENTORY_SQL,
    "email_format_check": audits_sql.EMAIL_FORMAT_CHECK_SQL,
    "expectation_metrics": audits_sql.EXPECTATION_METRICS_SQL,
    "quarantine_reason_combos": audits_sql.QUARANTINE_REASON_COMBOS_SQL,
    "rule_failures_by_file": audits_sql.RULE_FAILURES_BY_FILE_SQL,
    "repair_and_revalidate": audits_sql.REPAIR_AND_REVALIDATE_SQL,
    "range_rule_check": audits_sql.RANGE_RULE_CHECK_SQL,
    "account_attribute_conflicts": audits_sql.ACCOUNT_ATTRIBUTE_CONFLICTS_SQL,
    "flow_row_counts": audits_sql.FLOW_ROW_COUNTS_SQL,
    "raw_warn_rule_counts": audits_sql.RAW_WARN_RULE_COUNTS_SQL,
    "quarantine_trend_daily": audits_sql.QUARANTINE_TREND_DAILY_SQL,
    "landed_line_outcomes": audits_sql.LANDED_LINE_OUTCOMES_SQL,
    "code_drift_monthly": audits_sql.CODE_DRIFT_MONTHLY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_audit_matches_duckdb(spark, duck_factory, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(audits, name)(spark, data_dir)
    assert_same_rows(df, duck_factory(data_dir), QUERIES[name])


def test_metrics_add_up_and_flow_counts_balance(spark, medium_dir):
    metrics = audits.expectation_metrics(spark, medium_dir).collect()
    assert len(metrics) == 24
    counts = {r.dataset: r.row_count for r in audits.flow_row_counts(spark, medium_dir).collect()}
    for m in metrics:
        landed = counts["customer_landing" if m.dataset == "customers" else "txn_landing"]
        assert m.passed + m.failed == landed
    assert counts["customer_bronze"] + counts["customer_quarantine"] == counts["customer_landing"]
    assert counts["txn_bronze"] + counts["txn_quarantine"] == counts["txn_landing"]


def test_every_gold_row_has_one_line(spark, small_dir):
    lines = audits.landed_line_outcomes(spark, small_dir).filter("outcome = 'GOLD'").groupBy("dataset").count().collect()
    counts = {r.dataset: r.row_count for r in audits.flow_row_counts(spark, small_dir).collect()}
    assert {r.dataset: r["count"] for r in lines} == {"customers": counts["gold_summary"], "transactions": counts["gold_join"]}
