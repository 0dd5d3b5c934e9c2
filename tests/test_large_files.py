"""CSV files cut into many splits, and fields full of quotes."""

from __future__ import annotations

import csv
import os
import random

from ledgerloom.plans import bank, landing
from ledgerloom.sources import files

HEADER = ",".join(bank.TXN_COLUMNS)


def _archive(folder, month, rows, end="\n"):
    """A made-up archive file."""
    path = os.path.join(folder, f"archive_month={month}")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", newline="") as f:
        f.write(HEADER + end)
        csv.writer(f, lineterminator=end).writerows(rows)


def test_splits_keep_rows_and_line_numbers(spark, tmp_path):
    rng, expected = random.Random(1), []
    for month, n, end in (("2024-01-01", 3000, "\n"), ("2024-02-01", 1, "\n"), ("2024-03-01", 700, "\r\n"), ("2024-04-01", 0, "\n")):
        rows = [(i, 7, rng.choice(["Savings", ' a "b", ', '"q"', "x" * rng.randrange(400)]), 1.5, i, "2024-01-02", "Credit", -2.25, "ATM") for i in range(n)]
        _archive(tmp_path / "in", month, rows, end)
        expected += [(month, i + 2, i, row[2] or None) for i, row in enumerate(rows)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("4k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        try:
            lines = files.read_lines(spark, str(tmp_path / "in"), str(tmp_path / "in"))
            assert (lines.rdd.getNumPartitions() > 50) == (size == "4k")
            assert lines.count() == 3705
            for _ in range(2):
                loaded = landing.load_archives(spark, str(tmp_path / "in"), str(tmp_path / size))
                got = [(str(r.archive_month), r.line_no, r.account_id, r.account_type) for r in loaded.collect()]
                assert sorted(got) == sorted(expected)
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
            spark.conf.unset("spark.sql.files.openCostInBytes")


def test_field_of_many_quotes(spark):
    quotes = '"' * 100_000
    rows = [("landing/accounts/a.csv", None, 2, f'1,2,"{quotes * 2}",3'), ("landing/accounts/a.csv", None, 3, f'1,2,"{quotes}x,3')]
    lines = spark.createDataFrame(rows, "path string, modified_at timestamp, line_no int, line string")
    got = {r.line_no: r for r in landing.land_transactions(lines).collect()}
    assert got[2].account_type == quotes and got[2].balance == 3
    assert got[3].account_type == f'"{quotes}x' and got[3].balance == 3
