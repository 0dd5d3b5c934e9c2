"""The retail-bank data model: feed schemas, cleaning recipes, the 24 quality rules and enrichment.

Everything here is a ``DataFrame -> DataFrame`` function or a constant; the flow that chains
them is in ``ledgerloom.plans.layers``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import dates, text
from ledgerloom.operators.quality import DROP, FAIL, WARN, Rule

# Reporting date used for ages and tenures.
AS_OF = dt.date(2026, 3, 27)
# Sentinel written for unknown codes (spelling kept as the downstream tables expect it).
UNKNOWN = "UNKNOW"

CUSTOMER_FIELDS = [
    ("customer_id", "bigint"), ("name", "string"), ("dob", "date"), ("gender", "string"),
    ("city", "string"), ("join_date", "date"), ("status", "string"), ("email", "string"),
    ("phone_number", "string"), ("preferred_channel", "string"), ("occupation", "string"),
    ("income_range", "string"), ("risk_segment", "string"),
]
TXN_FIELDS = [
    ("account_id", "bigint"), ("customer_id", "bigint"), ("account_type", "string"),
    ("balance", "double"), ("txn_id", "bigint"), ("txn_date", "date"), ("txn_type", "string"),
    ("txn_amount", "double"), ("txn_channel", "string"),
]
FILE_COLUMNS = ["file_name", "file_modified_at", "line_no"]
SEQUENCE = ["file_modified_at", "file_name", "line_no"]

CUSTOMER_COLUMNS = [n for n, _ in CUSTOMER_FIELDS]
TXN_COLUMNS = [n for n, _ in TXN_FIELDS]

CUSTOMER_DERIVED = ["customer_age", "tenure_days", "tenure_months", "tenure_years",
                    "dof_out_of_range_date_flag"]
TXN_DERIVED = ["channel_type", "txn_year", "txn_month", "txn_day", "txn_direction"]

# Columns of the keyed customer table and of the transaction history (besides the intervals).
CUSTOMER_DIM_COLUMNS = CUSTOMER_COLUMNS + ["phone_number_length"] + CUSTOMER_DERIVED
TXN_DIM_COLUMNS = TXN_COLUMNS + TXN_DERIVED
# What a delivered transaction line says; TXN_DERIVED follows from it.
TXN_BOOKED_COLUMNS = [c for c in TXN_COLUMNS if c != "txn_id"]
CUSTOMER_VALUE_COLUMNS = [c for c in CUSTOMER_DIM_COLUMNS if c != "customer_id"]
TXN_VALUE_COLUMNS = [c for c in TXN_DIM_COLUMNS if c != "txn_id"]

# Allowed code values of the customer and transaction drop rules.
CHANNELS = ["ONLINE", "MOBILE", "BRANCH", "ATM"]
INCOME_RANGES = ["HIGH", "MEDIUM", "LOW", "VERY_HIGH"]
RISK_SEGMENTS = ["LOW", "MEDIUM", "HIGH", "UNKNOW"]
TXN_TYPES = ["DEBIT", "CREDIT"]
# Channels counted as physical; every other channel is digital.
PHYSICAL_CHANNELS = ["ATM", "BRANCH"]
# Known type misspellings repaired after upper-casing.
TXN_TYPE_REPAIRS = {"DEBITT": "DEBIT", "CREDIIT": "CREDIT"}
GENDER_CODES = {"M": "MALE", "F": "FEMALE"}
# Required phone length after cleaning: '+', two country digits and ten digits.
PHONE_LENGTH = 13


def _not_null(c: str):
    return lambda: F.col(c).isNotNull()


def _in(c: str, values: list[str]):
    return lambda: F.col(c).isNotNull() & F.col(c).isin(values)


def _email_rule() -> Column:
    # Column.rlike keeps the pattern's backslashes, so its dots stay literal dots.
    return F.col("email").isNotNull() & F.col("email").rlike(text.RULE_EMAIL_PATTERN)


def _signed_amount_rule() -> Column:
    return (((F.col("txn_type") == "DEBIT") & (F.col("txn_amount") < 0)) |
            ((F.col("txn_type") == "CREDIT") & (F.col("txn_amount") > 0)))


# Customer rules in declaration order; this order is the order of failed_rules.
CUSTOMER_RULES = [
    Rule("valid_customer_id", _not_null("customer_id"), FAIL),
    Rule("valid_customer_name", _not_null("name"), DROP),
    Rule("valid_dob", _not_null("dob"), DROP),
    Rule("valid_city", _not_null("city"), DROP),
    Rule("valid_join_date", _not_null("join_date"), DROP),
    Rule("valid_email", _email_rule, DROP),
    Rule("valid_phone", _not_null("phone_number"), DROP),
    Rule("valid_channel", _in("preferred_channel", CHANNELS), DROP),
    Rule("valid_occupation", _not_null("occupation"), DROP),
    Rule("valid_income_range", _in("income_range", INCOME_RANGES), DROP),
    Rule("valid_risk_segment", _in("risk_segment", RISK_SEGMENTS), DROP),
    Rule("valid_gender", _not_null("gender"), WARN),
    Rule("valid_status", _not_null("status"), WARN),
    Rule("valid_phone_number_lenght", lambda: F.col("phone_number_length") == PHONE_LENGTH, DROP),
]

# Transaction rules in declaration order.
TXN_RULES = [
    Rule("valid_account_id", _not_null("account_id"), FAIL),
    Rule("valid_customer_id", _not_null("customer_id"), DROP),
    Rule("valid_account_type", _not_null("account_type"), DROP),
    Rule("valid_balance", _not_null("balance"), DROP),
    Rule("valid_txn_id", _not_null("txn_id"), DROP),
    Rule("valid_txn_date", _not_null("txn_date"), DROP),
    Rule("valid_txn_amount", _not_null("txn_amount"), DROP),
    Rule("valid_txn_channel", _not_null("txn_channel"), DROP),
    Rule("valid_txn_type", _in("txn_type", TXN_TYPES), DROP),
    Rule("valid_transaction", _signed_amount_rule, DROP),
]


def landing_columns(fields) -> list[str]:
    return [n for n, _ in fields] + FILE_COLUMNS


def clean_customers(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Normalize landed customer rows in one projection.

    Codes and names are upper-cased (full Unicode mapping) and e-mails lower-cased; nothing is
    trimmed and ``occupation`` is untouched. Gender is mapped from the *raw* value (exactly
    ``M``/``F``; anything else, NULL included, is unknown), so cleaning must run once. A blank
    status becomes the unknown sentinel; phones keep only digits and '+', with their length.
    """
    upper = ["name", "city", "preferred_channel", "income_range", "risk_segment", "status"]
    stamp = F.current_timestamp() if stamp is None else stamp
    cleaned = {c: F.upper(F.col(c)) for c in upper}
    cleaned["email"] = F.lower(F.col("email"))
    cleaned["gender"] = text.map_values("gender", GENDER_CODES, default=UNKNOWN)
    cleaned["status"] = text.fill_blank(F.upper(F.col("status")), UNKNOWN)
    cleaned["phone_number"] = text.keep_phone_chars("phone_number")
    phone = cleaned["phone_number"]
    out = [cleaned.get(c, F.col(c)).alias(c) for c in CUSTOMER_COLUMNS]
    return df.select(*out, F.length(phone).cast("int").alias("phone_number_length"),
                     *FILE_COLUMNS, stamp.alias("inserted_at"))


def clean_transactions(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Normalize landed transaction rows: upper-case codes, repair two type typos, fill blank
    channels. Padding is kept, so ``'Debit '`` stays ``'DEBIT '`` and is later rejected."""
    stamp = F.current_timestamp() if stamp is None else stamp
    txn_type = text.map_values(F.upper(F.col("txn_type")), TXN_TYPE_REPAIRS)
    cleaned = {
        "account_type": F.upper(F.col("account_type")),
        "txn_type": txn_type,
        "txn_channel": text.fill_blank(F.upper(F.col("txn_channel")), UNKNOWN),
    }
    out = [cleaned.get(c, F.col(c)).alias(c) for c in TXN_COLUMNS]
    return df.select(*out, *FILE_COLUMNS, stamp.alias("inserted_at"))


def enrich_customers(df: DataFrame, as_of: dt.date = AS_OF, stamp: Column | None = None) -> DataFrame:
    """Age, tenure in days, months and years, and the out-of-range birth date flag."""
    today = dates.date_lit(as_of)
    stamp = F.current_timestamp() if stamp is None else stamp
    months = dates.months_between(today, F.col("join_date"))
    return df.select(
        "*",
        dates.whole_years(today, "dob").alias("customer_age"),
        F.datediff(today, F.col("join_date")).cast("int").alias("tenure_days"),
        F.round(months).cast("double").alias("tenure_months"),
        F.round(months / 12).cast("double").alias("tenure_years"),
        ((F.col("dob") < dates.date_lit("1900-01-01")) | (F.col("dob") > today))
        .alias("dof_out_of_range_date_flag"),
        stamp.alias("transformation_date"),
    )


def derived_of_transactions() -> dict[str, Column]:
    """Channel type, booking date parts and money direction.

    They follow from the booked values, so a job that moves transactions between tasks can leave them
    behind and add them afterwards.
    """
    return {
        "channel_type": F.when(F.col("txn_channel").isin(PHYSICAL_CHANNELS), F.lit("PHYSICAL")).otherwise(F.lit("DIGITAL")),
        "txn_year": F.year("txn_date"),
        "txn_month": F.month("txn_date"),
        "txn_day": F.dayofmonth("txn_date"),
        "txn_direction": F.when(F.col("txn_type") == "DEBIT", F.lit("OUT")).otherwise(F.lit("IN")),
    }


def enrich_transactions(df: DataFrame, stamp: Column | None = None) -> DataFrame:
    """Channel type, booking date parts and money direction."""
    stamp = F.current_timestamp() if stamp is None else stamp
    return df.select("*", *[c.alias(name) for name, c in derived_of_transactions().items()], stamp.alias("transformation_date"))
