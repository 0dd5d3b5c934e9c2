"""The layered bank flow, from landed feeds to the gold summary, as lazily built DataFrames.

``BankFlow`` builds each layer once per instance, so jobs that need several layers share one
plan. The functions at the bottom are the runnable jobs: each takes ``(spark, data_dir)``, where
``data_dir`` holds the landed tables ``customer_feed`` and ``txn_feed``, and returns a DataFrame.

Layers:

* landing   -- the landed feed rows (13 or 9 typed columns plus the file identity),
* clean     -- normalized values and a load stamp,
* bronze    -- rows passing every drop rule (a fail rule aborts the load first),
* quarantine-- rows breaking any rule, with the broken rules' names,
* silver    -- enriched accepted rows,
* SCD       -- type 1 customers, type 2 transaction (and customer) history,
* gold      -- current transactions joined to customers, and the per-customer summary.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators import cdc, quality
from ledgerloom.operators.joins import dealt_by_key, spread_join
from ledgerloom.plans import bank
from ledgerloom.sources.tables import read_table

CUSTOMER_HISTORY_COLUMNS = bank.CUSTOMER_DIM_COLUMNS + [cdc.START, cdc.END]
TXN_HISTORY_COLUMNS = bank.TXN_DIM_COLUMNS + [cdc.START, cdc.END]
GOLD_JOIN_COLUMNS = (bank.CUSTOMER_DIM_COLUMNS +
                     [c for c in TXN_HISTORY_COLUMNS if c != "customer_id"])
SUMMARY_KEYS = ["customer_id", "name", "gender", "city", "status", "income_range",
                "risk_segment", "customer_age", "tenure_months", "tenure_years"]
SUMMARY_COLUMNS = SUMMARY_KEYS + ["account_count", "txn_count", "total_credit", "total_debit",
                                  "avg_txn_amount", "first_txn_date", "last_txn_date",
                                  "channels_used"]

# Table of a flow's root that names the folders of tables that lie elsewhere, such as landed rows.
LANDING_FOLDERS = "landing_folders"


def transaction_measures(txns: DataFrame, keys: list[str]) -> DataFrame:
    """The eight per-customer measures over (current) transactions, grouped by ``keys``.

    Sums and the mean are exact in cents. Partial aggregates combine map-side, so a customer
    owning a large share of all rows costs one partial row per input partition.
    """
    is_credit = F.col("txn_type") == "CREDIT"
    is_debit = F.col("txn_type") == "DEBIT"
    return txns.groupBy(*keys).agg(
        F.count_distinct("account_id").alias("account_count"),
        F.count(F.lit(1)).alias("txn_count"),
        money.sum_money_where(is_credit, "txn_amount").alias("total_credit"),
        money.sum_money_where(is_debit, "txn_amount").alias("total_debit"),
        money.mean_money("txn_amount").alias("avg_txn_amount"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.count_distinct("txn_channel").alias("channels_used"),
    )


def customer_summary(customers: DataFrame, current_txns: DataFrame) -> DataFrame:
    """Per-customer summary of current transactions, for customers present in ``customers``.

    The customer table is unique on ``customer_id``, so the transactions are aggregated per
    customer *before* the join: the join then sees one row per customer on both sides, and the
    hot customer no longer skews it.
    """
    measures = transaction_measures(current_txns, ["customer_id"])
    return (customers.select(*SUMMARY_KEYS)
                     .join(measures, "customer_id", "inner")
                     .select(*SUMMARY_COLUMNS))


class BankFlow:
    """All layers of the bank flow over one data folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: dt.date = bank.AS_OF,
                 customer_feed: DataFrame | None = None, txn_feed: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self._customer_feed = customer_feed
        self._txn_feed = txn_feed

    # landing
    @cached_property
    def customer_feed(self) -> DataFrame:
        df = self._customer_feed
        if df is None:
            df = read_table(self.spark, self.data_dir, "customer_feed")
        return df.select(*bank.landing_columns(bank.CUSTOMER_FIELDS))

    @cached_property
    def txn_feed(self) -> DataFrame:
        df = self._txn_feed
        if df is None:
            df = read_table(self.spark, self.data_dir, "txn_feed")
        return df.select(*bank.landing_columns(bank.TXN_FIELDS))

    # clean
    @cached_property
    def clean_customers(self) -> DataFrame:
        return bank.clean_customers(self.customer_feed)

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return bank.clean_transactions(self.txn_feed)

    # bronze and quarantine
    @cached_property
    def _customers_checked(self) -> bool:
        quality.check_fail_rules(self.clean_customers, bank.CUSTOMER_RULES, "customer feed")
        return True

    @cached_property
    def _transactions_checked(self) -> bool:
        quality.check_fail_rules(self.clean_transactions, bank.TXN_RULES, "transaction feed")
        return True

    def check_customers(self) -> None:
        """Raise if the customer fail rule is violated anywhere in the feed (checked once)."""
        _ = self._customers_checked

    def check_transactions(self) -> None:
        """Raise if the transaction fail rule is violated anywhere in the feed (checked once)."""
        _ = self._transactions_checked

    @cached_property
    def bronze_customers(self) -> DataFrame:
        self.check_customers()
        return quality.accepted(self.clean_customers, bank.CUSTOMER_RULES)

    @cached_property
    def quarantine_customers(self) -> DataFrame:
        self.check_customers()
        return quality.quarantined(self.clean_customers, bank.CUSTOMER_RULES)

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        self.check_transactions()
        return quality.accepted(self.clean_transactions, bank.TXN_RULES)

    @cached_property
    def quarantine_transactions(self) -> DataFrame:
        self.check_transactions()
        return quality.quarantined(self.clean_transactions, bank.TXN_RULES)

    # silver
    @cached_property
    def silver_customers(self) -> DataFrame:
        return bank.enrich_customers(self.bronze_customers, self.as_of)

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return bank.enrich_transactions(self.bronze_transactions)

    # slowly changing dimensions
    @cached_property
    def customers_scd1(self) -> DataFrame:
        latest = cdc.latest_per_key(self.silver_customers, ["customer_id"], bank.SEQUENCE)
        return latest.select(*bank.CUSTOMER_DIM_COLUMNS)

    @cached_property
    def customer_history(self) -> DataFrame:
        hist = cdc.history(self.silver_customers, ["customer_id"], "file_modified_at",
                           ["file_name", "line_no"], bank.CUSTOMER_VALUE_COLUMNS)
        return hist.select(*CUSTOMER_HISTORY_COLUMNS)

    @cached_property
    def transactions_scd2(self) -> DataFrame:
        hist = cdc.history(dealt_by_key(self.silver_transactions, "txn_id", self.txn_feed), ["txn_id"], "file_modified_at",
                           ["file_name", "line_no"], bank.TXN_VALUE_COLUMNS)
        return hist.select(*TXN_HISTORY_COLUMNS)

    @cached_property
    def transactions_current(self) -> DataFrame:
        return cdc.current(self.transactions_scd2)

    # gold
    @cached_property
    def gold_customer_transactions(self) -> DataFrame:
        return spread_join(self.transactions_current, self.customers_scd1, "customer_id", "txn_id",
                           counted=self.txn_feed).select(*GOLD_JOIN_COLUMNS)

    @cached_property
    def gold_customer_summary(self) -> DataFrame:
        return customer_summary(self.customers_scd1, self.transactions_current)


class WrittenFlow(BankFlow):
    """The layers read back from the tables a flow run wrote under ``root``.

    Reports then scan the written gold and dimension tables instead of rebuilding them from the
    landed feeds. Tables of an incremental run carry a micro-batch partition column, which is
    dropped; its dimension tables live under ``_dims`` and its landed rows where they were landed.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = bank.AS_OF):
        super().__init__(spark, root, as_of)
        self.root = root

    def _has(self, name: str) -> bool:
        from ledgerloom.streaming import storage
        return storage.exists(self.spark, storage.join_path(self.root, name))

    @cached_property
    def _elsewhere(self) -> dict[str, str]:
        """Folders of tables that this root takes from where they were written before."""
        from ledgerloom.streaming import storage
        if not self._has(LANDING_FOLDERS):
            return {}
        rows = self.spark.read.parquet(storage.join_path(self.root, LANDING_FOLDERS)).collect()
        return {row["dataset"]: row["path"] for row in rows}

    def folder(self, name: str) -> str:
        """Where a table of this root lies."""
        from ledgerloom.streaming import storage
        return self._elsewhere.get(name) or storage.join_path(self.root, name)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.folder(name)).drop("__batch")

    def _dimension(self, name: str, sink: str) -> DataFrame:
        from ledgerloom.plans import streams
        from ledgerloom.streaming import storage
        if self._has(name) or name in self._elsewhere:
            return self._read(name)
        return getattr(streams, sink)(storage.join_path(self.root, "_dims")).read(self.spark)

    @cached_property
    def customer_feed(self) -> DataFrame:
        return self._read("customer_landing").select(*bank.landing_columns(bank.CUSTOMER_FIELDS))

    @cached_property
    def txn_feed(self) -> DataFrame:
        return self._read("txn_landing").select(*bank.landing_columns(bank.TXN_FIELDS))

    @cached_property
    def bronze_customers(self) -> DataFrame:
        return self._read("customer_bronze")

    @cached_property
    def quarantine_customers(self) -> DataFrame:
        return self._read("customer_quarantine").drop("__accepted")

    @cached_property
    def bronze_transactions(self) -> DataFrame:
        return self._read("txn_bronze")

    @cached_property
    def quarantine_transactions(self) -> DataFrame:
        return self._read("txn_quarantine").drop("__accepted")

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._read("customer_silver")

    @cached_property
    def silver_transactions(self) -> DataFrame:
        return self._read("txn_silver")

    @cached_property
    def customers_scd1(self) -> DataFrame:
        return self._dimension("customer_scd1", "customer_upsert").select(*bank.CUSTOMER_DIM_COLUMNS)

    @cached_property
    def customer_history(self) -> DataFrame:
        return (self._dimension("customer_scd2", "customer_history_merge")
                    .select(*CUSTOMER_HISTORY_COLUMNS))

    @cached_property
    def transactions_scd2(self) -> DataFrame:
        return (self._dimension("txn_scd2", "transaction_history_merge")
                    .select(*TXN_HISTORY_COLUMNS))

    @cached_property
    def gold_customer_transactions(self) -> DataFrame:
        return self._read("gold_join").select(*GOLD_JOIN_COLUMNS)

    @cached_property
    def gold_customer_summary(self) -> DataFrame:
        return self._read("gold_summary").select(*SUMMARY_COLUMNS)


def flow_for(spark: SparkSession, data_dir: str) -> BankFlow:
    """The layers over ``data_dir``: the tables a flow run wrote there, when it holds them, or
    else the landed tables, from which every layer is built lazily."""
    from ledgerloom.streaming import storage
    if storage.exists(spark, storage.join_path(data_dir, "gold_summary")):
        return WrittenFlow(spark, data_dir)
    return BankFlow(spark, data_dir)


# Runnable jobs: (spark, data_dir) -> DataFrame. ``data_dir`` holds either the landed tables or
# the output of a flow run (see ``flow_for``).

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed customer row, normalized, with a load stamp."""
    return flow_for(spark, data_dir).clean_customers


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed transaction row, normalized, with a load stamp."""
    return flow_for(spark, data_dir).clean_transactions


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer rows passing every drop rule; raises if a customer id is missing."""
    return flow_for(spark, data_dir).bronze_customers


def quarantine_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customer rows breaking at least one rule, with ``failed_rules``."""
    return flow_for(spark, data_dir).quarantine_customers


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transaction rows passing every drop rule; raises if an account id is missing."""
    return flow_for(spark, data_dir).bronze_transactions


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transaction rows breaking at least one rule, with ``failed_rules``."""
    return flow_for(spark, data_dir).quarantine_transactions


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers with age, tenure and the birth-date flag as of the reporting date."""
    return flow_for(spark, data_dir).silver_customers


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted transactions with channel type, date parts and direction."""
    return flow_for(spark, data_dir).silver_transactions


def customers_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted version of each customer (type 1)."""
    return flow_for(spark, data_dir).customers_scd1


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full version history of each customer (type 2)."""
    return flow_for(spark, data_dir).customer_history


def transactions_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full version history of each transaction (type 2)."""
    return flow_for(spark, data_dir).transactions_scd2


def transactions_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every transaction."""
    return flow_for(spark, data_dir).transactions_current


def transactions_as_of(spark: SparkSession, data_dir: str,
                       instant: str = "2025-06-30T00:00:00+00:00") -> DataFrame:
    """Each transaction as it stood at ``instant`` (UTC)."""
    from ledgerloom.functions.dates import utc_instant
    return cdc.as_of(flow_for(spark, data_dir).transactions_scd2, utc_instant(instant))


def gold_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current transaction joined to its customer's latest accepted version."""
    return flow_for(spark, data_dir).gold_customer_transactions


def gold_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer summary of current transactions."""
    return flow_for(spark, data_dir).gold_customer_summary


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every attribute change between consecutive customer versions, old and new value as text."""
    hist = flow_for(spark, data_dir).customer_history
    return cdc.change_log(hist, ["customer_id"], bank.CUSTOMER_COLUMNS[1:])


def txn_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value change between consecutive transaction versions, for auditing corrections."""
    hist = flow_for(spark, data_dir).transactions_scd2
    columns = ["account_id", "customer_id", "account_type", "balance", "txn_date", "txn_type",
               "txn_amount", "txn_channel"]
    return cdc.change_log(hist, ["txn_id"], columns)
