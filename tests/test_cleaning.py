"""Cleaning, rules and enrichment on built rows covering each documented edge case."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import quality
from ledgerloom.plans import bank

BASE = dict(customer_id=1, name="Ann Lee", dob=dt.date(1990, 1, 1), gender="F", city="Town",
            join_date=dt.date(2020, 1, 1), status="Active", email="ann@x.io",
            phone_number="+99 1234567890", preferred_channel="Online", occupation="Chef",
            income_range="Low", risk_segment="Low", file_name="f", line_no=2,
            file_modified_at=dt.datetime(2024, 1, 1))
TXN = dict(account_id=1, customer_id=1, account_type="Savings", balance=1.0, txn_id=1,
           txn_date=dt.date(2025, 1, 1), txn_type="Credit", txn_amount=5.0, txn_channel="ATM",
           file_name="f", line_no=2, file_modified_at=dt.datetime(2024, 1, 1))
CUSTOMER_SCHEMA = ", ".join(f"{n} {t}" for n, t in bank.CUSTOMER_FIELDS) + \
    ", file_name string, file_modified_at timestamp, line_no int"
TXN_SCHEMA = ", ".join(f"{n} {t}" for n, t in bank.TXN_FIELDS) + \
    ", file_name string, file_modified_at timestamp, line_no int"


def _customers(spark, **changes_per_row):
    rows = []
    for i, changes in enumerate(changes_per_row.values()):
        row = dict(BASE, line_no=i + 2, **changes)
        rows.append(tuple(row[c] for c in bank.landing_columns(bank.CUSTOMER_FIELDS)))
    df = spark.createDataFrame(rows, CUSTOMER_SCHEMA)
    cleaned = bank.clean_customers(df).withColumn(
        "failed_rules", quality.failed_rules_column(bank.CUSTOMER_RULES))
    out = {r.line_no: r for r in cleaned.collect()}
    return {name: out[i + 2] for i, name in enumerate(changes_per_row)}


def _txns(spark, **changes_per_row):
    rows = []
    for i, changes in enumerate(changes_per_row.values()):
        row = dict(TXN, line_no=i + 2, **changes)
        rows.append(tuple(row[c] for c in bank.landing_columns(bank.TXN_FIELDS)))
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    cleaned = bank.enrich_transactions(bank.clean_transactions(df)).withColumn(
        "failed_rules", quality.failed_rules_column(bank.TXN_RULES))
    out = {r.line_no: r for r in cleaned.collect()}
    return {name: out[i + 2] for i, name in enumerate(changes_per_row)}


def test_customer_cleaning_and_rules(spark):
    r = _customers(
        spark, ok={}, lower_m={"gender": "m"}, x={"gender": "X"}, none={"gender": None},
        male_word={"gender": "MALE"}, blank_status={"status": "  "}, no_status={"status": None},
        padded={"name": " ann", "city": " town "}, sharp={"name": "Straße"},
        phone={"phone_number": "+44 7000000001"}, letters={"phone_number": "+44ABC12345"},
        no_phone={"phone_number": None}, very_high={"income_range": "Very High"},
        very_high_ok={"income_range": "very_high"}, unknown={"risk_segment": "Unknown"},
        unknow_ok={"risk_segment": "unknow"}, localhost={"email": "a@localhost"},
        plus={"email": "a+b@example.com"})
    assert r["ok"].gender == "FEMALE" and r["ok"].failed_rules == []
    assert {r[k].gender for k in ("lower_m", "x", "none", "male_word")} == {"UNKNOW"}
    assert r["blank_status"].status == "UNKNOW" and r["no_status"].status == "UNKNOW"
    assert (r["padded"].name, r["padded"].city) == (" ANN", " TOWN ")
    assert r["sharp"].name == "STRASSE"
    assert (r["phone"].phone_number, r["phone"].phone_number_length, r["phone"].failed_rules) == (
        "+447000000001", 13, [])
    assert (r["letters"].phone_number, r["letters"].phone_number_length) == ("+4412345", 8)
    assert r["letters"].failed_rules == ["valid_phone_number_lenght"]
    assert r["no_phone"].failed_rules == ["valid_phone"]
    assert r["very_high"].failed_rules == ["valid_income_range"] and r["very_high_ok"].failed_rules == []
    assert r["unknown"].failed_rules == ["valid_risk_segment"] and r["unknow_ok"].failed_rules == []
    assert r["localhost"].failed_rules == ["valid_email"]
    assert r["plus"].failed_rules == ["valid_email"]


def test_validator_pattern_is_looser(spark):
    df = spark.createDataFrame([("a+b@example.com",), (".a@example.com",), ("a@localhost",), (None,)], "e string")
    got = [(r.rule, r.udf) for r in df.select(text.matches("e", text.RULE_EMAIL_PATTERN).alias("rule"),
                                              text.email_is_valid("e").alias("udf")).collect()]
    assert got == [(False, True), (False, True), (False, False), (False, False)]


def test_transaction_cleaning_and_rules(spark):
    r = _txns(spark, ok={}, typo={"txn_type": "debitt", "txn_amount": -5.0},
              credit_typo={"txn_type": "CREDIIT"}, padded={"txn_type": "Debit ", "txn_amount": -5.0},
              debit_positive={"txn_type": "Debit", "txn_amount": 5.0},
              credit_negative={"txn_amount": -5.0}, zero={"txn_amount": 0.0},
              null_type={"txn_type": None}, null_type_zero={"txn_type": None, "txn_amount": 0.0},
              transfer={"txn_type": "transfer"}, blank_channel={"txn_channel": " "},
              padded_atm={"txn_channel": "Atm "})
    assert r["ok"].failed_rules == [] and r["ok"].channel_type == "PHYSICAL"
    assert (r["typo"].txn_type, r["typo"].txn_direction, r["typo"].failed_rules) == ("DEBIT", "OUT", [])
    assert r["credit_typo"].txn_type == "CREDIT"
    assert r["padded"].txn_type == "DEBIT " and r["padded"].failed_rules == ["valid_txn_type", "valid_transaction"]
    for k in ("debit_positive", "credit_negative", "zero"):
        assert r[k].failed_rules == ["valid_transaction"], k
    assert r["null_type"].failed_rules == ["valid_txn_type"]
    assert r["null_type_zero"].failed_rules == ["valid_txn_type", "valid_transaction"]
    assert r["transfer"].failed_rules == ["valid_txn_type", "valid_transaction"]
    assert (r["blank_channel"].txn_channel, r["blank_channel"].channel_type) == ("UNKNOW", "DIGITAL")
    assert r["padded_atm"].channel_type == "DIGITAL"


def test_age_and_tenure(spark):
    rows = [(dt.date(2099, 7, 15), dt.date(2024, 9, 27), dt.date(2026, 3, 27)),
            (dt.date(2000, 2, 29), dt.date(2023, 8, 28), dt.date(2025, 2, 28)),
            (dt.date(1800, 1, 1), dt.date(2030, 1, 1), dt.date(2026, 3, 27))]
    df = spark.createDataFrame(rows, "dob date, join_date date, as_of date")
    out = []
    for dob, join, as_of in rows:
        one = df.filter((F.col("dob") == dob)).drop("as_of")
        out.append(bank.enrich_customers(one, as_of).first())
    assert (out[0].customer_age, out[0].dof_out_of_range_date_flag) == (-74, True)
    assert (out[0].tenure_months, out[0].tenure_years) == (18.0, 2.0)
    assert out[1].customer_age == 25 and out[1].dof_out_of_range_date_flag is False
    assert out[1].tenure_days == (dt.date(2025, 2, 28) - dt.date(2023, 8, 28)).days
    assert out[2].dof_out_of_range_date_flag is True and out[2].tenure_days < 0
