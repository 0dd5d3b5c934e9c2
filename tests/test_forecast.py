"""The activity forecast against what happened, and against a history that ends at the cutoff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.plans import forecast
from ledgerloom.plans.layers import BankFlow


def test_forecast_beats_repeating_the_last_period(spark, medium_dir):
    rows = forecast.account_activity_forecast(spark, medium_dir).collect()
    assert len(rows) == len({r.account_id for r in rows}) > 1000
    assert min(r.expected_txns for r in rows) >= 0
    errors = [sum((r[c] - r.actual_txns) ** 2 for r in rows) for c in ("expected_txns", "last_txns")]
    assert errors[0] <= 0.9 * errors[1], errors


def test_later_lines_change_no_forecast(spark, small_dir):
    everything = BankFlow(spark, small_dir)
    by_then = everything.txn_feed.filter(F.col("file_modified_at") <= dates.utc_instant(forecast.CUTOFF.isoformat()))
    histories = [everything.transactions_scd2, BankFlow(spark, small_dir, txn_feed=by_then).transactions_scd2]
    late, early = ({r.account_id: r.expected_txns for r in forecast.forecast_activity(h).collect()} for h in histories)
    assert late == pytest.approx(early)
    assert forecast.forecast_activity(histories[0].limit(0)).collect() == []
