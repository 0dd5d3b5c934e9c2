"""The report on incremental runs against tables built anew before and after each run."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.operators import cdc
from ledgerloom.plans import runs, runs_sql
from ledgerloom.plans.layers import BankFlow
from tests.rowcompare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_tables_built_anew(spark, duck_factory, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same_rows(runs.incremental_run_report(spark, path), duck_factory(path), runs_sql.INCREMENTAL_RUN_REPORT_SQL)


def test_report_from_any_month_on_is_the_same(spark, small_dir):
    flow = BankFlow(spark, small_dir)
    whole = runs.run_report(flow).collect()
    since = dt.date(2025, 1, 1)
    assert sorted(runs.run_report(flow, since).collect()) == sorted(r for r in whole if r.run_month >= since)
    for dataset, final in (("customers", flow.customers_scd1), ("transactions", flow.transactions_current)):
        rows = [r for r in whole if r.dataset == dataset]
        assert all(r.accepted + r.quarantined == r.landed for r in rows)
        assert sum(r.inserted for r in rows) == final.count()


def test_changes_marked_in_a_history(spark):
    """Key 1 goes from A to B and back within March, then to C in April; key 2 appears in March and changes there."""
    rows = [(1, "A", "2025-02-03", 1), (1, "B", "2025-03-01", 1), (1, "A", "2025-03-09", 1), (1, "C", "2025-04-02", 1),
            (2, "X", "2025-03-05", 2), (2, "Y", "2025-03-06", 2), (2, "Y", "2025-04-06", 2)]
    lines = (spark.createDataFrame(rows, "k long, v string, day string, line_no int")
                  .selectExpr("k", "v", "timestamp(day) AS file_modified_at", "'f' AS file_name", "line_no"))
    history = cdc.history(lines, ["k"], "file_modified_at", ["file_name", "line_no"], ["v"])
    counted = {str(r.run_month): (r.inserted, r.updated) for r in runs.counted_changes(runs.with_changes(history, "k", ["v"])).collect()}
    assert counted == {"2025-02-01": (1, 0), "2025-03-01": (1, 0), "2025-04-01": (0, 1)}
    plain = {str(r.run_month): (r.inserted, r.updated) for r in runs.key_changes(lines, "k", ["v"], None).collect()}
    assert plain == counted
