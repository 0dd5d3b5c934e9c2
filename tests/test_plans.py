"""Physical plans of the batch jobs: no Python evaluation, no cartesian or nested-loop joins,
and rule filters pushed into the Parquet scan."""

from __future__ import annotations

import inspect
import re

import pytest

from ledgerloom.operators import joins
from ledgerloom.plans import activity, audits, dashboard, landing, layers, timelines
from ledgerloom.plans.layers import BankFlow

MODULES = [timelines, layers, dashboard, activity, audits, landing]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _jobs():
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            needed = [n for n, p in sig.parameters.items() if p.default is p.empty]
            if needed == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                yield f"{module.__name__.split('.')[-1]}.{name}", fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_slow_operators(spark, small_dir, name):
    plan = _plan(JOBS[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_drop_rules_reach_the_scan(spark, small_dir):
    plan = _plan(layers.bronze_transactions(spark, small_dir))
    assert "PushedFilters: [IsNotNull(account_type), IsNotNull(customer_id)" in plan


def test_audit_scan_reads_only_needed_columns(spark, small_dir):
    from ledgerloom.plans import audits as audit_jobs
    plan = _plan(audit_jobs.late_transactions(spark, small_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema and "balance" not in schema[0] and "txn_date" in schema[0]


@pytest.mark.parametrize("key, build", [
    ("txn_id", lambda spark, path: BankFlow(spark, path).transactions_scd2),
    ("account_id", timelines.monthly_average_balances),
    ("customer_id", lambda spark, path: timelines.summary_changes(BankFlow(spark, path)))])
def test_tasks_follow_the_number_of_rows(spark, small_dir, monkeypatch, key, build):
    """Rows sorted by key are dealt over a number of tasks that their compressed size does not lower."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    rows = BankFlow(spark, small_dir).txn_feed.count()
    plan = _plan(build(spark, small_dir))
    assert re.search(rf"hashpartitioning\({key}#\d+L?, {-(-rows // 100)}\), REPARTITION_BY_NUM", plan)
