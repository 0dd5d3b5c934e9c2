"""Account and customer activity analytics over the current transactions and the customer table.

Aggregations are written so that partial aggregates combine map-side; where a per-group order
is needed (running totals, ranks), ``ledgerloom.operators.ranking`` splits large groups over
tasks, and rolling windows run over per-day totals, whose count per account is bounded by the
calendar rather than by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates, money
from ledgerloom.operators import cdc, ranking
from ledgerloom.operators.joins import spread_join
from ledgerloom.operators.sketches import frequent_items, quantiles
from ledgerloom.plans import bank
from ledgerloom.plans.layers import BankFlow, flow_for

IS_CREDIT = "txn_type = 'CREDIT'"
IS_DEBIT = "txn_type = 'DEBIT'"
# Inactivity threshold, in days before the reporting date, for dormant accounts.
DORMANT_DAYS = 180
# Minimum rows an account needs before its amounts are tested for outliers.
OUTLIER_MIN_ROWS = 10
OUTLIER_SIGMAS = 3.0
# Share of all current transactions an account needs to be reported as a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_for(spark, data_dir).transactions_current


def account_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and calendar month: transactions, credits, debits and net flow (exact)."""
    return (_current(spark, data_dir)
            .groupBy("account_id", dates.month_start("txn_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 money.sum_money_where(F.expr(IS_CREDIT), "txn_amount").alias("credits"),
                 money.sum_money_where(F.expr(IS_DEBIT), "txn_amount").alias("debits"),
                 money.sum_money_or_zero("txn_amount").alias("net")))


def channel_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and channel type: transactions, gross volume and share of the month's rows."""
    per = (_current(spark, data_dir)
           .groupBy(dates.month_start("txn_date").alias("month_start"), "channel_type")
           .agg(F.count(F.lit(1)).alias("txn_count"),
                money.sum_money_or_zero(F.abs("txn_amount")).alias("volume")))
    # At most two channel types per month: the window runs over the aggregated rows only.
    month = Window.partitionBy("month_start")
    return per.withColumn("share", F.col("txn_count") / F.sum("txn_count").over(month))


def daily_txn_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per booking day and direction: transactions and exact amount."""
    return (_current(spark, data_dir).groupBy("txn_date", "txn_direction")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 money.sum_money_or_zero("txn_amount").alias("amount")))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's running net flow in (txn_date, txn_id) order, exact in cents."""
    txns = (_current(spark, data_dir).filter(F.col("txn_date").isNotNull())
            .select("txn_id", "account_id", "txn_date", "txn_amount"))
    summed = ranking.running_sum_within(
        txns, ["account_id"], [F.col("txn_date").asc(), F.col("txn_id").asc()],
        money.cents("txn_amount"), "__running")
    return summed.select("txn_id", "account_id", "txn_date", "txn_amount",
                         money.to_money(F.col("__running")).alias("running_net"))


def rolling_7day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day it transacted: debit spend and transactions over the 7 days ending then."""
    daily = (_current(spark, data_dir).groupBy("account_id", "txn_date")
             .agg(F.sum(F.when(F.expr(IS_DEBIT), money.cents("txn_amount"))).alias("__debit"),
                  F.count(F.lit(1)).alias("__rows")))
    week = (Window.partitionBy("account_id").orderBy(F.unix_date("txn_date"))
                  .rangeBetween(-6, Window.currentRow))
    return daily.select(
        "account_id", "txn_date",
        money.to_money(F.coalesce(F.sum("__debit").over(week), F.lit(0).cast(money.CENTS))).alias("spend_7d"),
        F.sum("__rows").over(week).cast("bigint").alias("txns_7d"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions more than three population standard deviations from their
    account's mean, for accounts with at least ten rows."""
    txns = _current(spark, data_dir)
    stats = (txns.groupBy("account_id")
             .agg(F.count(F.lit(1)).alias("__n"), F.avg("txn_amount").alias("account_mean"),
                  F.stddev_pop("txn_amount").alias("account_std"))
             .filter((F.col("__n") >= OUTLIER_MIN_ROWS) & (F.col("account_std") > 0)))
    joined = spread_join(txns.select("txn_id", "account_id", "txn_amount"), stats, "account_id", "txn_id",
                         counted=flow_for(spark, data_dir).txn_feed)
    z = (F.col("txn_amount") - F.col("account_mean")) / F.col("account_std")
    return (joined.filter(F.abs(F.col("txn_amount") - F.col("account_mean"))
                          > OUTLIER_SIGMAS * F.col("account_std"))
                  .select("txn_id", "account_id", "txn_amount", "account_mean", "account_std",
                          z.alias("z")))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of absolute amount per channel type."""
    txns = _current(spark, data_dir).withColumn("__abs", F.abs("txn_amount"))
    return quantiles(txns, ["channel_type"], "__abs", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def distinct_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accounts and customers per month (HyperLogLog++, 1% relative error)."""
    return (_current(spark, data_dir)
            .groupBy(dates.month_start("txn_date").alias("month_start"))
            .agg(F.approx_count_distinct("account_id", 0.01).cast("bigint").alias("accounts"),
                 F.approx_count_distinct("customer_id", 0.01).cast("bigint").alias("customers")))


def heavy_hitter_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts carrying at least one percent of all current transactions, with their counts."""
    return frequent_items(_current(spark, data_dir), "account_id", HEAVY_HITTER_SHARE, "txn_count")


def dormant_accounts(spark: SparkSession, data_dir: str, as_of: dt.date = bank.AS_OF) -> DataFrame:
    """Accounts whose latest current transaction is more than 180 days before the reporting date."""
    last = _current(spark, data_dir).groupBy("account_id").agg(F.max("txn_date").alias("last_txn_date"))
    days = F.datediff(dates.date_lit(as_of), F.col("last_txn_date"))
    return (last.select("account_id", "last_txn_date", days.cast("int").alias("days_inactive"))
                .filter(F.col("days_inactive") > DORMANT_DAYS))


def account_latest_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's most recently reported balance (latest txn_date, ties by greatest txn_id)."""
    latest = F.max_by(F.struct("customer_id", "account_type", "balance", "txn_date"),
                      F.struct("txn_date", "txn_id"))
    return (_current(spark, data_dir).groupBy("account_id").agg(latest.alias("l"))
            .select("account_id", "l.customer_id", "l.account_type", "l.balance",
                    F.col("l.txn_date").alias("as_of_date")))


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested profile per accepted customer listing each account with activity counts."""
    flow = flow_for(spark, data_dir)
    per_account = (flow.transactions_current.groupBy("customer_id", "account_id")
                   .agg(F.max_by("account_type", F.struct("txn_date", "txn_id")).alias("account_type"),
                        F.count(F.lit(1)).alias("txn_count"),
                        F.max("txn_date").alias("last_txn_date")))
    # One list entry per account of the customer: the list grows with accounts, not transactions.
    accounts = (per_account.groupBy("customer_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    "account_id", "account_type", "txn_count", "last_txn_date"))).alias("accounts")))
    empty = F.array().cast("array<struct<account_id:bigint,account_type:string,"
                           "txn_count:bigint,last_txn_date:date>>")
    return (flow.customers_scd1.select("customer_id", "name", "status")
            .join(accounts, "customer_id", "left")
            .select("customer_id", "name", "status", F.coalesce("accounts", empty).alias("accounts")))


def _customers_with_transactions(flow: BankFlow) -> DataFrame:
    return flow.transactions_current.groupBy("customer_id").agg(F.lit(True).alias("__active"))


def join_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly joining cohort: accepted customers and how many have current transactions."""
    flow = flow_for(spark, data_dir)
    flagged = flow.customers_scd1.select("customer_id", "join_date").join(
        _customers_with_transactions(flow), "customer_id", "left")
    return (flagged.groupBy(dates.month_start("join_date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("__active").isNotNull()).alias("with_transactions"))
            .withColumn("rate", F.col("with_transactions") / F.col("customers")))


def new_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers by month joined, with a running total."""
    per = (flow_for(spark, data_dir).customers_scd1.filter(F.col("join_date").isNotNull())
           .groupBy(dates.month_start("join_date").alias("month_start"))
           .agg(F.count(F.lit(1)).alias("new_customers")))
    # One row per calendar month remains, so the running total is computed in one partition.
    upto = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.withColumn("cumulative", F.sum("new_customers").over(upto))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current transactions whose customer id matches no accepted customer."""
    flow = flow_for(spark, data_dir)
    return (spread_join(flow.transactions_current, flow.customers_scd1.select("customer_id"), "customer_id",
                        "txn_id", "left_anti", counted=flow.txn_feed)
            .select("txn_id", "account_id", "customer_id", "txn_date", "txn_amount"))


def customers_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers with no current transaction."""
    flow = flow_for(spark, data_dir)
    return (flow.customers_scd1
            .join(_customers_with_transactions(flow), "customer_id", "left_anti")
            .select("customer_id", "name", "join_date", "status"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive customer versions, counted per (from, to) pair."""
    hist = flow_for(spark, data_dir).customer_history
    w = Window.partitionBy("customer_id").orderBy(cdc.START)
    pairs = (hist.select("customer_id", F.lag("status").over(w).alias("from_status"),
                         F.col("status").alias("to_status"), F.row_number().over(w).alias("__n"))
             .filter((F.col("__n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return (pairs.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("customer_id").alias("customers")))


def txn_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each current transaction is for its account and for its customer.

    ``account_z`` and ``customer_z`` are the amount's standard scores among the account's and
    the customer's current transactions (0 when the group has no spread); ``anomaly_score`` is
    the larger of the two magnitudes. Group statistics are partial aggregates joined back by key.
    """
    txns = _current(spark, data_dir).select("txn_id", "account_id", "customer_id", "txn_amount")

    def stats(key: str, prefix: str) -> DataFrame:
        return txns.groupBy(key).agg(F.avg("txn_amount").alias(f"{prefix}_mean"),
                                     F.stddev_pop("txn_amount").alias(f"{prefix}_std"))

    def z(prefix: str):
        std = F.col(f"{prefix}_std")
        return F.when(std > 0, (F.col("txn_amount") - F.col(f"{prefix}_mean")) / std).otherwise(F.lit(0.0))

    feed = flow_for(spark, data_dir).txn_feed
    scored = spread_join(txns, stats("account_id", "account"), "account_id", "txn_id", "left", counted=feed)
    scored = spread_join(scored, stats("customer_id", "customer"), "customer_id", "txn_id", "left", counted=feed)
    return scored.select("txn_id", "account_id", "customer_id", "txn_amount",
                         z("account").alias("account_z"), z("customer").alias("customer_z"),
                         F.greatest(F.abs(z("account")), F.abs(z("customer"))).alias("anomaly_score"))
