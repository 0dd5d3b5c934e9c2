"""Reports on how things stood at earlier times: customers when a transaction was booked, balances
between statements, months when they closed, and the dashboard after each month's deliveries.

Each is one pass over changes in time order. None rebuilds a layer per month or searches a history per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates, money
from ledgerloom.operators import cdc, facets, ranking
from ledgerloom.operators.joins import dealt_by_key
from ledgerloom.plans import bank, dashboard
from ledgerloom.plans.layers import BankFlow, flow_for
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import read_table

BOOKING_ATTRIBUTES = ["city", "status", "income_range", "risk_segment"]


def txn_customer_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current transaction with its customer's attributes as they stood at the end of the booking day.

    Versions and bookings are merged into one table in time order, in which a busy customer may span
    many tasks. Each customer also has a mark before all time, so that a booking before the first version
    is told from one of an unknown customer, which is left out.
    """
    flow = flow_for(spark, data_dir)
    history, txns = flow.customer_history, flow.transactions_current
    version = F.struct(F.col(cdc.START).alias("version_start"), *BOOKING_ATTRIBUTES)
    versions = history.select("customer_id", dates.utc_date(cdc.START).alias("day"), F.lit(1).alias("kind"),
                              F.unix_micros(cdc.START).alias("place"), version.alias("version"))
    kind = dict(versions.dtypes)["version"]
    blank = F.from_json(F.lit("{}"), kind)
    marks = history.select("customer_id").distinct().select(
        "customer_id", F.lit("0001-01-01").cast("date").alias("day"), F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("place"),
        blank.alias("version"))
    bookings = txns.select("customer_id", F.col("txn_date").alias("day"), F.lit(2).alias("kind"), F.col("txn_id").alias("place"),
                           F.lit(None).cast(kind).alias("version"), "txn_amount")
    merged = versions.unionByName(marks).unionByName(bookings, allowMissingColumns=True)
    known = ranking.last_known_within(merged, ["customer_id"], ["day", "kind", "place"], "version", "known")
    return (known.filter((F.col("kind") == 2) & F.col("known").isNotNull())
                 .select(F.col("place").alias("txn_id"), "customer_id", F.col("day").alias("txn_date"), "txn_amount", "known.*"))


def counting_statements(statements: DataFrame) -> DataFrame:
    """Per account and day the balance that counts: that of the statement issued last (ties by its id)."""
    return (statements.filter(F.col("statement_date").isNotNull() & F.col("closing_balance").isNotNull())
                      .groupBy("account_id", F.col("statement_date").alias("day"))
                      .agg(F.max_by(money.cents("closing_balance"), F.struct("issued_at", "statement_id")).alias("balance")))


def account_days(statements: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per account and day with a counting statement (``balance``) or bookings (``amount``, their sum)."""
    booked = txns.groupBy("account_id", F.col("txn_date").alias("day")).agg(money.exact_sum("txn_amount").alias("amount"))
    return (statements.withColumn("amount", F.lit(0).cast(money.CENTS))
            .unionByName(booked.withColumn("balance", F.lit(None).cast(money.CENTS)))
            .groupBy("account_id", "day").agg(F.max("balance").alias("balance"), F.sum("amount").alias("amount")))


def account_balance_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive closing balances of each account against the amounts booked between them.

    Bookings are first summed per account and day, so a busy account has one row per day at most. The
    amount booked between two statements is the difference of two running sums.
    """
    statements = counting_statements(read_table(spark, data_dir, "account_statements"))
    days = account_days(statements, flow_for(spark, data_dir).transactions_current)
    by_day = Window.partitionBy("account_id").orderBy("day")
    stated = (days.withColumn("total", F.sum("amount").over(by_day)).filter(F.col("balance").isNotNull())
                  .select("*", *[F.lag(c).over(by_day).alias(f"previous_{c}") for c in ("day", "balance", "total")])
                  .filter(F.col("previous_day").isNotNull())
                  .withColumn("booked", F.col("total") - F.col("previous_total")))
    difference = F.col("balance") - F.col("previous_balance") - F.col("booked")
    return stated.select("account_id", F.col("day").alias("statement_date"), F.col("previous_day").alias("previous_date"),
                         money.to_money(F.col("previous_balance")).alias("previous_balance"),
                         money.to_money(F.col("balance")).alias("closing_balance"), money.to_money(F.col("booked")).alias("booked"),
                         money.to_money(difference).alias("difference"), (difference == 0).alias("consistent"))


def monthly_average_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's average and lowest daily balance and its overdrawn days per month, for interest and fees.

    A balance holds from one statement or booking day to the next, so it is weighted by its days and no
    row per account and day is made. Only stretches over a month's end are cut.
    """
    last_day = dates.date_lit(bank.AS_OF)
    statements = counting_statements(read_table(spark, data_dir, "account_statements"))
    flow = flow_for(spark, data_dir)
    days = account_days(statements, flow.transactions_current).filter(F.col("day") <= last_day)
    days = dealt_by_key(days, "account_id", flow.txn_feed)
    by_day = Window.partitionBy("account_id").orderBy("day")
    days = days.withColumn("total", F.sum("amount").over(by_day))
    level = F.last(F.col("balance") - F.col("total"), ignorenulls=True).over(by_day) + F.col("total")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    stretches = days.select("account_id", "day", until.alias("until"), level.alias("level")).filter(F.col("level").isNotNull())
    months = F.explode(F.sequence(dates.month_start("day"), dates.month_start("until"), F.expr("interval 1 month")))
    n = F.datediff(F.least("until", F.last_day("month_start")), F.greatest("day", "month_start")) + 1
    held = stretches.withColumn("month_start", months).withColumn("n", n.cast("bigint"))
    return held.groupBy("account_id", "month_start").agg(
        F.sum("n").alias("days"), (F.sum(F.col("level") * F.col("n")).cast("double") / F.sum("n")).alias("average_balance"),
        money.to_money(F.min("level")).alias("lowest_balance"),
        F.sum(F.when(F.col("level") < 0, F.col("n")).otherwise(0)).alias("overdrawn_days"))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every booking month's totals as known when it closed, beside today's.

    A month closes when the next one begins (UTC). Each version of a transaction is tested against the
    close of its own booking month, so the history is read once.
    """
    history = flow_for(spark, data_dir).transactions_scd2
    month = dates.month_start("txn_date")
    closed = F.timestamp_seconds(F.unix_date(F.add_months(month, 1)).cast("bigint") * 86_400)
    first = F.min(cdc.START).over(Window.partitionBy("txn_id"))
    versions = (history.select("txn_type", "txn_amount", month.alias("month_start"),
                               ((F.col(cdc.START) <= closed) & (F.col(cdc.END).isNull() | (F.col(cdc.END) > closed))).alias("reported"),
                               F.col(cdc.END).isNull().alias("current"), (first > closed).alias("late"))
                       .filter("reported or current"))

    def total(side: str, kind: str) -> Column:
        return money.sum_money_where(F.col(side) & (F.col("txn_type") == kind.upper()), "txn_amount").alias(f"{side}_{kind}s")

    return versions.groupBy("month_start").agg(
        F.count_if("reported").alias("reported_txns"), F.count_if("current").alias("current_txns"),
        F.count_if(F.col("current") & F.col("late")).alias("late_txns"),
        *[total(side, kind) for kind in ("credit", "debit") for side in ("reported", "current")])


def _month_of(moment: str) -> Column:
    return dates.month_start(dates.utc_date(moment))


def summary_changes(flow: BankFlow) -> DataFrame:
    """What each month's deliveries added to (``sign`` 1) and took from (-1) the customer summary.

    A customer's state at the end of a month follows from the last version delivered by then and the sum
    of all changes to their transactions. A customer has one row per month of change at most.
    """
    txns, credit, debit = flow.transactions_scd2, F.col("txn_type") == "CREDIT", F.col("txn_type") == "DEBIT"
    ends = F.explode(F.array(F.struct(F.col(cdc.START).alias("moment"), F.lit(1).alias("sign")),
                             F.struct(F.col(cdc.END).alias("moment"), F.lit(-1).alias("sign"))))
    signed = txns.select("customer_id", "txn_type", "txn_amount", ends.alias("end")).filter("end.moment is not null")
    amount = F.col("end.sign") * money.cents("txn_amount")
    moved = signed.groupBy("customer_id", _month_of("end.moment").alias("month_start")).agg(
        F.sum(F.when(credit, amount)).alias("credit"), F.sum(F.when(debit, amount)).alias("debit"), F.sum("end.sign").alias("txns"))
    attributes = [*dashboard.FILTER_DIMENSIONS, "customer_age"]
    versions = (flow.customer_history.groupBy("customer_id", _month_of(cdc.START).alias("month_start"))
                    .agg(F.max_by(F.struct(*attributes), cdc.START).alias("customer")))
    changes = dealt_by_key(versions.unionByName(moved, allowMissingColumns=True), "customer_id", flow.txn_feed)
    months = (changes.groupBy("customer_id", "month_start")
                      .agg(F.first("customer", ignorenulls=True).alias("customer"), *[F.sum(c).alias(c) for c in ("credit", "debit", "txns")]))
    by_month = Window.partitionBy("customer_id").orderBy("month_start")
    states = months.select(
        "month_start", F.lead("month_start").over(by_month).alias("until"), F.last("customer", ignorenulls=True).over(by_month).alias("customer"),
        *[F.coalesce(F.sum(c).over(by_month), F.lit(0)).alias(c) for c in ("credit", "debit", "txns")])
    limits = F.explode(F.array(F.struct("month_start", F.lit(1).alias("sign")), F.struct(F.col("until").alias("month_start"), F.lit(-1).alias("sign"))))
    return (states.filter(F.col("customer").isNotNull() & (F.col("txns") > 0)).withColumn("limit", limits)
                  .filter("limit.month_start is not null").select("limit.*", "customer.*", "credit", "debit"))


def kpi_history(flow: BankFlow, views: DataFrame) -> DataFrame:
    """Every saved view's headline figures after each month's deliveries: monthly changes, summed up over time."""
    sign, age = F.col("sign"), F.col("customer_age")
    pieces = {
        "__credit": sign * F.col("credit"), "__debit": sign * F.col("debit"), "__age_sum": sign * age,
        "__age_n": F.when(age.isNotNull(), sign), "total_customers": sign,
        "active_customers": F.when(F.col("status").isin(dashboard.ACTIVE_STATUSES), sign),
        "inactive_customers": F.when(F.col("status") == dashboard.INACTIVE_STATUS, sign)}
    months = (flow.customer_feed.select(_month_of("file_modified_at").alias("month_start"))
              .unionByName(flow.txn_feed.select(_month_of("file_modified_at").alias("month_start"))).distinct())
    calendar = months.agg(F.collect_set("month_start")).scalar()  # as long as the calendar
    dims = dashboard.FILTER_DIMENSIONS
    grid = (views.select("view_id", *dims, F.explode(calendar).alias("month_start"))
                 .withColumn("key", F.struct("month_start", "view_id")))
    changes = facets.view_aggregates(summary_changes(flow), grid, "key", [*dims, "month_start"], [F.sum(v).alias(k) for k, v in pieces.items()])
    so_far = Window.partitionBy("key.view_id").orderBy("key.month_start")
    return (grid.select("key").join(changes, "key", "left")
                .select("key.*", *[F.sum(k).over(so_far).alias(k) for k in pieces])
                .select("month_start", "view_id", *dashboard.kpi_columns()))


def record_kpi_history(spark: SparkSession, data_dir: str, target: str, views_dir: str | None = None) -> DataFrame:
    """Write the history of all saved views to ``target``, one partition per month, and return it.

    ``data_dir`` holds the landed tables or those of a flow run. A rerun replaces the months it computes,
    so none is there twice.
    """
    views = read_table(spark, views_dir or data_dir, "dashboard_views")
    history = kpi_history(flow_for(spark, data_dir), views)
    (history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_start").parquet(target))
    return spark.read.schema(history.schema).parquet(target).select(*history.columns)


def dashboard_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every saved view's headline figures stood after each month's deliveries, from a written table."""
    return record_kpi_history(spark, data_dir, fresh_work_dir(spark, "kpi-history"))
