"""Landing of delivered CSV lines, checked against a plain-Python parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd

from ledgerloom.functions import text
from ledgerloom.sources import csv_lines
from ledgerloom.plans import bank, landing

TYPE_RE = {"bigint": re.compile(r"-?[0-9]+"), "double": re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)"),
           "date": re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")}


def _value(raw, data_type):
    if raw is None or raw == "":
        return None
    if data_type == "string":
        return raw
    if not TYPE_RE[data_type].fullmatch(raw):
        return None
    if data_type == "bigint":
        v = int(raw)
        return v if -2**63 <= v < 2**63 else None
    if data_type == "double":
        return float(raw)
    try:
        return dt.date.fromisoformat(raw)
    except ValueError:
        return None


def _brute_force(lines, prefix, fields):
    out = []
    for path, modified, line_no, line in lines:
        if not path.startswith(prefix) or line_no == 1:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        raw = next(csv.reader([line]))
        vals = [_value(raw[i] if i < len(raw) else None, t) for i, (_, t) in enumerate(fields)]
        out.append(tuple(vals) + (path, line_no))
    return sorted(out, key=repr)


def _spark(df, fields):
    cols = [n for n, _ in fields] + ["file_name", "line_no"]
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_landing_matches_python_csv(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        pdf = pd.read_parquet(os.path.join(data_dir, "feed_lines.parquet"))
        lines = list(pdf[["path", "modified_at", "line_no", "line"]].itertuples(index=False, name=None))
        got = _spark(landing.land_customer_files(spark, data_dir), bank.CUSTOMER_FIELDS)
        assert got == _brute_force(lines, landing.CUSTOMER_PREFIX, bank.CUSTOMER_FIELDS)
        got = _spark(landing.land_txn_files(spark, data_dir), bank.TXN_FIELDS)
        assert got == _brute_force(lines, landing.ACCOUNT_PREFIX, bank.TXN_FIELDS)


def _built_lines(spark):
    # Made-up delivered lines covering the parsing rules.
    stamp = dt.datetime(2024, 3, 1, 8, 0, 0)
    a, c, e = "landing/accounts/a.csv", "landing/customers/c.csv", "landing/customers/empty.csv"
    rows = [
        (a, 1, "ACCOUNT_ID,CUSTOMER_ID,ACCOUNT_TYPE,BALANCE,TXN_ID,TXN_DATE,TXN_TYPE,TXN_AMOUNT,TXN_CHANNEL"),
        (a, 2, '1,2,"Sav, ings",10.5,7,2024-02-30,Debit,"1,234.50",ATM\r'),
        (a, 3, ""),
        (a, 4, "1,,x,-3,8,2024-02-28, Debit ,-3"),
        (a, 5, "1x,2,x"),
        (a, 6, "1,2,3,4,5,2024-01-01,7,8,9,10"),
        (a, 7, ",2,3,4,5,2024-01-01,7,8,9"),
        (c, 1, "whatever"),
        (c, 2, '5,"A ""B"" C",2000-02-29,M, Town ,2020-01-01,Active,a@b.co,+99 1,Online,Chef,Low,Low'),
        (e, 1, "CUSTOMER_ID,NAME"),
    ]
    return spark.createDataFrame([(p, stamp, n, t) for p, n, t in rows],
                                 "path string, modified_at timestamp, line_no int, line string")


def test_parsing_rules_on_built_lines(spark):
    lines = _built_lines(spark)
    txns = {r.line_no: r for r in landing.land_transactions(lines).collect()}
    assert sorted(txns) == [2, 4, 5, 6, 7]
    assert txns[2].account_type == "Sav, ings" and txns[2].txn_date is None and txns[2].txn_amount is None
    assert txns[4].customer_id is None and txns[4].txn_type == " Debit " and txns[4].txn_channel is None
    assert txns[5].account_id is None and txns[5].customer_id == 2 and txns[5].balance is None
    assert txns[6].txn_channel == "9"
    customers = landing.land_customers(lines).collect()
    assert len(customers) == 1 and customers[0].name == 'A "B" C' and customers[0].city == " Town "
    assert customers[0].dob == dt.date(2000, 2, 29)

    problems = {(r.path, r.line_no): (r.problem, r.bad_column, r.field_count)
                for r in landing.csv_lines.problems(lines, landing.ACCOUNT_PREFIX, bank.TXN_FIELDS).collect()}
    assert problems == {("landing/accounts/a.csv", 2): ("TYPE", "txn_date", 9),
                        ("landing/accounts/a.csv", 4): ("FIELD_COUNT", None, 8),
                        ("landing/accounts/a.csv", 5): ("FIELD_COUNT", None, 3),
                        ("landing/accounts/a.csv", 6): ("FIELD_COUNT", None, 10)}

    outcomes = {r.file_name: (r.data_rows, r.violations, r.outcome)
                for r in landing.key_rule_outcomes(lines).collect()}
    assert outcomes == {"landing/accounts/a.csv": (5, 2, "FAIL"),
                        "landing/customers/c.csv": (1, 0, "PASS"),
                        "landing/customers/empty.csv": (0, 0, "PASS")}


def _fields(line):
    return next(csv.reader([line])) if line else []


def test_malformed_and_fail_rule_match_python(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = os.path.join(data_root, folder)
        pdf = pd.read_parquet(os.path.join(data_dir, "feed_lines.parquet"))
        want_bad, files = {}, {}
        for path, line_no, line in pdf[["path", "line_no", "line"]].itertuples(index=False, name=None):
            for prefix, fields, key in ((landing.CUSTOMER_PREFIX, bank.CUSTOMER_FIELDS, "customer_id"),
                                        (landing.ACCOUNT_PREFIX, bank.TXN_FIELDS, "account_id")):
                if not path.startswith(prefix):
                    continue
                stats = files.setdefault(path, [0, 0])
                text = line[:-1] if line.endswith("\r") else line
                if line_no == 1 or text == "":
                    continue
                raw = _fields(text)
                stats[0] += 1
                idx = [n for n, _ in fields].index(key)
                if _value(raw[idx] if idx < len(raw) else None, "bigint") is None:
                    stats[1] += 1
                if len(raw) != len(fields):
                    want_bad[(path, line_no)] = ("FIELD_COUNT", None, len(raw))
                    continue
                for (name, t), value in zip(fields, raw):
                    if value != "" and t != "string" and _value(value, t) is None:
                        want_bad[(path, line_no)] = ("TYPE", name, len(raw))
                        break
        got_bad = {(r.path, r.line_no): (r.problem, r.bad_column, r.field_count)
                   for r in landing.malformed_lines(spark, data_dir).collect()}
        assert got_bad == want_bad
        got_files = {r.file_name: [r.data_rows, r.violations] for r in landing.fail_rule_check(spark, data_dir).collect()}
        assert got_files == files


def test_quotes_inside_unquoted_fields(spark):
    # Made-up lines: a quote is special only when it encloses the whole field.
    lines = ['1,2,5" pipe,10.5,', '1,a "b" c,"x, y","say ""hi""",z', '"open,2', '', '"",,""']
    want = [["1", "2", '5" pipe', "10.5", ""], ["1", 'a "b" c', "x, y", 'say "hi"', "z"], ['"open', "2"], [""], ["", "", ""]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = df.select("i", csv_lines.split_fields(df["line"]).alias("f")).orderBy("i").collect()
    assert [r.f for r in got] == want


def test_long_amounts_keep_their_digits(spark):
    df = spark.createDataFrame([(12345678.125,), (20000000.0,), (-12345678.5,), (1.25,)], "x double")
    assert [r[0] for r in df.select(text.as_text("x", "double")).collect()] == ["12345678.125", "20000000.0", "-12345678.5", "1.25"]
