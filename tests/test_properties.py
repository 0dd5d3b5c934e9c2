"""Properties: streaming merges give the batch answer whatever the batch boundaries and arrival
order; accepted plus quarantined rows are the input."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import cdc, quality
from ledgerloom.operators.quality import Rule
from ledgerloom.streaming.upserts import HistoryMerge, KeyedUpsert

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "k long, v string, file_modified_at timestamp, file_name string, line_no int"

row = st.tuples(st.integers(1, 4), st.sampled_from(["A", "B", None]), st.integers(0, 4),
                st.sampled_from(["f0", "f1"]))
cases = st.tuples(st.lists(row, min_size=1, max_size=14), st.lists(st.integers(0, 3), min_size=14, max_size=14),
                  st.permutations([0, 1, 2, 3]))
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(raw):
    # Line numbers are unique per row, so equal (file, line) pairs never disagree.
    return [(k, v, T0 + dt.timedelta(hours=h), f, i + 2) for i, (k, v, h, f) in enumerate(raw)]


def _batches(rows, cuts, order):
    groups = {}
    for r, c in zip(rows, cuts):
        groups.setdefault(c, []).append(r)
    return [groups[g] for g in order if g in groups]


@SETTINGS
@given(cases)
def test_keyed_upsert_is_order_and_boundary_free(spark, case):
    raw, cuts, order = case
    rows = _rows(raw)
    work = tempfile.mkdtemp(prefix="ledgerloom-prop-")
    sink = KeyedUpsert(os.path.join(work, "t"), ["k"],
                       ["file_modified_at", "file_name", "line_no"], ["k", "v"])
    for i, batch in enumerate(_batches(rows, cuts, order)):
        sink(spark.createDataFrame(batch, SCHEMA), i)
    want = cdc.latest_per_key(spark.createDataFrame(rows, SCHEMA), ["k"],
                              ["file_modified_at", "file_name", "line_no"])
    assert sorted(map(tuple, sink.read(spark).collect())) == sorted(
        map(tuple, want.select("k", "v").collect()))


@SETTINGS
@given(cases)
def test_history_merge_is_order_and_boundary_free(spark, case):
    raw, cuts, order = case
    rows = _rows(raw)
    work = tempfile.mkdtemp(prefix="ledgerloom-prop-")
    sink = HistoryMerge(os.path.join(work, "h"), ["k"], "file_modified_at", ["file_name", "line_no"], ["v"])
    for i, batch in enumerate(_batches(rows, cuts, order)):
        sink(spark.createDataFrame(batch, SCHEMA), i)
    want = cdc.history(spark.createDataFrame(rows, SCHEMA), ["k"], "file_modified_at",
                       ["file_name", "line_no"], ["v"])
    got = sorted(map(tuple, sink.read(spark).select("k", "v", cdc.START, cdc.END).collect()),
                 key=repr)
    assert got == sorted(map(tuple, want.select("k", "v", cdc.START, cdc.END).collect()), key=repr)
    opened = {}
    for k, _, start, end in got:
        opened[k] = opened.get(k, 0) + (end is None)
        assert end is None or end > start
    assert all(n == 1 for n in opened.values())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "", None, " "]), st.integers(-2, 2) | st.none()),
                min_size=1, max_size=20))
def test_accepted_plus_quarantined_is_input(spark, raw):
    rules = [Rule("has_text", lambda: F.col("t") != ""),
             Rule("positive", "n > 0"), Rule("warned", "t IS NOT NULL", quality.WARN)]
    df = spark.createDataFrame(raw, "t string, n int")
    kept = quality.accepted(df, rules).count()
    quarantined = quality.quarantined(df, rules, null_fails=True)
    # With NULL counted as failing, every row lands in exactly one of the outputs or both only
    # when its sole broken rule is a warn rule.
    both = quarantined.filter("array_contains(failed_rules, 'warned') AND size(failed_rules) = 1").count()
    assert kept + quarantined.count() - both == len(raw)
