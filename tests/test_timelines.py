"""Reports on earlier times against plain searches, and the operators that carry and spread rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import ranking
from ledgerloom.operators.joins import busy_keys, spread_join
from ledgerloom.plans import dashboard, flow, timelines, timelines_sql
from ledgerloom.plans.layers import BankFlow
from ledgerloom.sources.tables import read_table
from tests.rowcompare import assert_same_rows

STATEMENTS = {
    "txn_customer_at_booking": timelines_sql.TXN_CUSTOMER_AT_BOOKING_SQL,
    "account_balance_consistency": timelines_sql.ACCOUNT_BALANCE_CONSISTENCY_SQL,
    "monthly_average_balances": timelines_sql.MONTHLY_AVERAGE_BALANCES_SQL,
    "month_close_restatement": timelines_sql.MONTH_CLOSE_RESTATEMENT_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_plain_search(spark, duck_factory, data_root, folder, name):
    path = f"{data_root}/{folder}"
    assert_same_rows(getattr(timelines, name)(spark, path), duck_factory(path), STATEMENTS[name])


def test_last_known_value_is_carried_between_tasks(spark):
    """One group holds most rows, so its versions and events lie in several partitions."""
    rng = random.Random(4)
    rows = [("hot" if rng.random() < 0.8 else rng.choice(["a", "b", None]), i, f"v{i}" if rng.random() < 0.01 else None) for i in range(4000)]
    expected, last = set(), {}
    for group, at, value in rows:
        last[group] = value or last.get(group)
        expected.add((group, at, last[group]))
    df = spark.createDataFrame(random.Random(5).sample(rows, len(rows)), "g string, at int, value string").repartition(6)
    split = ranking._split(df, ["g"], [F.col("at")], None)
    assert split.filter("g = 'hot'").select(ranking.PID).distinct().count() > 4
    got = ranking.last_known_within(df, ["g"], ["at"], "value", "known")
    assert {(r.g, r.at, r.known) for r in got.collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_join(spark, how):
    rows = [(i, 1 if i % 3 else i % 50, f"t{i}") for i in range(3000)] + [(-1, None, "x"), (-2, None, None)]
    many = spark.createDataFrame(rows, "id int, k int, t string")
    one = spark.createDataFrame([(k, f"c{k}") for k in [1, *range(5, 30)]] + [(None, "none")], "k int, c string")
    busy = {r.k: r["__copies"] for r in busy_keys(many, "k", 8).collect()}
    assert busy == {1: 6}
    got, expected = spread_join(many, one, "k", "id", how, parts=8), many.join(one, "k", how)
    assert got.columns == expected.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_history_equals_figures_of_each_month(spark, small_dir):
    """Figures of a month are those of the dashboard over only what was delivered by then."""
    got = {}
    for row in timelines.dashboard_kpi_history(spark, small_dir).collect():
        got.setdefault(row.month_start, {})[row.view_id] = tuple(row)[2:]
    views = read_table(spark, small_dir, "dashboard_views")
    months = sorted(got)
    for month in (months[0], months[7], months[-1]):
        end = F.lit(dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc))
        feeds = {name: read_table(spark, small_dir, name).filter(F.col("file_modified_at") < end) for name in ("customer_feed", "txn_feed")}
        then = BankFlow(spark, small_dir, **feeds).gold_customer_summary.toPandas()
        for view in views.collect():
            mine = then
            for dim in dashboard.FILTER_DIMENSIONS:
                mine = mine if view[dim] is None else mine[mine[dim] == view[dim]]
            expected = (round(float(mine.total_credit.sum()), 2), round(float(mine.total_debit.sum()), 2), float(mine.customer_age.mean()) if len(mine) else None,
                        len(mine), int(mine.status.isin(["ACTIVE", "UNKNOW"]).sum()), int((mine.status == "INACTIVE").sum()))
            assert got[month][view.view_id] == pytest.approx(expected), (month, view.view_id)


def test_history_of_written_tables_has_no_month_twice(spark, small_dir, tmp_path):
    root = str(tmp_path / "bank")
    flow.run_full(spark, read_table(spark, small_dir, "customer_feed"), read_table(spark, small_dir, "txn_feed"), root)
    first = timelines.record_kpi_history(spark, root, str(tmp_path / "history"), views_dir=small_dir).collect()
    again = timelines.record_kpi_history(spark, root, str(tmp_path / "history"), views_dir=small_dir)
    assert sorted(first) == sorted(again.collect())
    last = {r.view_id: tuple(r)[2:] for r in again.collect() if r.month_start == max(r.month_start for r in first)}
    assert last == {r.view_id: tuple(r)[1:] for r in dashboard.dashboard_view_kpis(spark, small_dir).collect()}
