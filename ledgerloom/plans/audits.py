"""Audits of the landed deliveries and of the quality rules: repeats, conflicting versions, late
lines, file inventories, rule metrics, quarantine breakdowns, repairs and flow row counts.

"Distinct lines" means one row per (file_name, line_no): rows sharing those are copies of one
delivered line, so ``dropDuplicates`` on the pair keeps exactly one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates, text
from ledgerloom.operators import quality
from ledgerloom.operators.joins import spread_join
from ledgerloom.plans import bank
from ledgerloom.plans.layers import BankFlow, flow_for
from ledgerloom.session import written_table

LINE = ["file_name", "line_no"]
# Lag, in days between booking and arrival, beyond which a transaction line is late.
LATE_AFTER_DAYS = 30
# Plausible ranges of the range rules.
AGE_RANGE = (18, 120)
MAX_ABS_AMOUNT = 1_000_000
# Repairs of the two known code misspellings, applied before re-validating quarantined rows.
CODE_REPAIRS = {"income_range": {"VERY HIGH": "VERY_HIGH"}, "risk_segment": {"UNKNOWN": "UNKNOW"}}

# Columns that hold codes from a short list.
CUSTOMER_CODES = ["gender", "city", "status", "preferred_channel", "occupation", "income_range", "risk_segment"]
TXN_CODES = ["account_type", "txn_type", "txn_channel"]


def _tagged(df: DataFrame, dataset: str) -> DataFrame:
    return df.withColumn("dataset", F.lit(dataset))


def duplicate_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines delivered more than once, per feed, file and line."""
    flow = flow_for(spark, data_dir)

    def repeats(df: DataFrame, dataset: str) -> DataFrame:
        return (df.groupBy(*LINE).agg(F.count(F.lit(1)).alias("copies"))
                  .filter(F.col("copies") > 1)
                  .select(F.lit(dataset).alias("dataset"), *LINE, "copies"))

    return (repeats(flow.customer_feed, "customers")
            .unionByName(repeats(flow.txn_feed, "transactions")))


def conflicting_versions_in_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sent more than once with different values inside one landed file."""
    flow = flow_for(spark, data_dir)

    def conflicts(df: DataFrame, key: str, columns: list[str], dataset: str) -> DataFrame:
        lines = df.filter(F.col(key).isNotNull()).dropDuplicates(LINE)
        return (lines.groupBy("file_name", F.col(key).alias("key_id"))
                     .agg(F.count_distinct(F.struct(*columns)).alias("versions"),
                          F.max("line_no").alias("last_line"))
                     .filter(F.col("versions") > 1)
                     .select(F.lit(dataset).alias("dataset"), "file_name", "key_id", "versions",
                             "last_line"))

    return (conflicts(flow.customer_feed, "customer_id", bank.CUSTOMER_COLUMNS, "customers")
            .unionByName(conflicts(flow.txn_feed, "txn_id", bank.TXN_COLUMNS, "transactions")))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines that arrived more than 30 days after their booking date."""
    lines = flow_for(spark, data_dir).txn_feed.dropDuplicates(LINE)
    arrival = dates.utc_date("file_modified_at")
    return (lines.filter(F.col("txn_date").isNotNull())
                 .select(*LINE, "txn_id", "txn_date", arrival.alias("arrival_date"),
                         F.datediff(arrival, F.col("txn_date")).cast("int").alias("lag_days"))
                 .filter(F.col("lag_days") > LATE_AFTER_DAYS))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed file with arrival time, rows, line range and distinct keys."""
    flow = flow_for(spark, data_dir)

    def inventory(df: DataFrame, key: str, dataset: str) -> DataFrame:
        return (df.groupBy("file_name")
                  .agg(F.max("file_modified_at").alias("file_modified_at"),
                       F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("line_no").alias("lines"),
                       F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
                       F.count_distinct(key).alias("distinct_keys"))
                  .select(F.lit(dataset).alias("dataset"), "file_name", "file_modified_at", "rows",
                          "lines", "first_line", "last_line", "distinct_keys"))

    return (inventory(flow.customer_feed, "customer_id", "customers")
            .unionByName(inventory(flow.txn_feed, "txn_id", "transactions")))


def email_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed customer e-mail, lower-cased, against the rule pattern and the validator pattern."""
    lines = flow_for(spark, data_dir).customer_feed.dropDuplicates(LINE)
    email = F.lower(F.col("email"))
    return lines.select(*LINE, "customer_id", email.alias("email"),
                        text.matches(email, text.RULE_EMAIL_PATTERN).alias("rule_valid"),
                        text.email_is_valid(email).alias("udf_valid"))


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows of every rule, over every cleaned row (repeats included)."""
    flow = flow_for(spark, data_dir)
    return (quality.rule_metrics(flow.clean_customers, bank.CUSTOMER_RULES, "customers")
            .unionByName(quality.rule_metrics(flow.clean_transactions, bank.TXN_RULES, "transactions")))


def _quarantines(flow: BankFlow) -> DataFrame:
    cols = ["dataset", *LINE, "failed_rules"]
    return (_tagged(flow.quarantine_customers, "customers").select(*cols)
            .unionByName(_tagged(flow.quarantine_transactions, "transactions").select(*cols)))


def quarantine_reason_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines per exact combination of broken rules."""
    lines = _quarantines(flow_for(spark, data_dir)).dropDuplicates(["dataset", *LINE])
    return (lines.groupBy("dataset", F.array_join("failed_rules", ",").alias("failed_rules"))
                 .agg(F.count(F.lit(1)).alias("lines")))


def rule_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and broken rule: the distinct lines breaking it."""
    rows = _quarantines(flow_for(spark, data_dir))
    return (rows.select("dataset", *LINE, F.explode("failed_rules").alias("rule"))
                .groupBy("dataset", "file_name", "rule")
                .agg(F.count_distinct("line_no").alias("failed_lines")))


def repair_and_revalidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined customer lines re-checked after repairing the two known code spellings."""
    lines = flow_for(spark, data_dir).quarantine_customers.dropDuplicates(LINE)
    repaired = lines.withColumns({c: text.map_values(c, m) for c, m in CODE_REPAIRS.items()})
    remaining = quality.failed_rules_column(bank.CUSTOMER_RULES)
    return (repaired.withColumn("remaining_rules", remaining)
                    .select(*LINE, "customer_id", "income_range", "risk_segment", "remaining_rules",
                            (F.size("remaining_rules") == 0).alias("now_valid")))


def range_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines outside plausible ranges: age 18..120, amount magnitude up to one million."""
    flow = flow_for(spark, data_dir)
    low, high = AGE_RANGE
    ages = (flow.silver_customers.dropDuplicates(LINE)
            .filter((F.col("customer_age") < low) | (F.col("customer_age") > high))
            .select(F.lit("customers").alias("dataset"), *LINE, F.lit("age_range").alias("rule"),
                    F.col("customer_age").cast("double").alias("value")))
    amounts = (flow.silver_transactions.dropDuplicates(LINE)
               .filter(F.abs("txn_amount") > MAX_ABS_AMOUNT)
               .select(F.lit("transactions").alias("dataset"), *LINE,
                       F.lit("amount_range").alias("rule"), F.col("txn_amount").alias("value")))
    return ages.unionByName(amounts)


def account_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose repeated account fields disagree across accepted transaction rows."""
    return (flow_for(spark, data_dir).bronze_transactions.groupBy("account_id")
            .agg(F.count_distinct("customer_id").alias("customer_ids"),
                 F.count_distinct("account_type").alias("account_types"))
            .filter((F.col("customer_ids") > 1) | (F.col("account_types") > 1)))


def row_counts(flow: BankFlow) -> DataFrame:
    """How many rows each table of the flow holds (one small aggregate per table)."""
    tables = [
        ("customer_landing", flow.customer_feed), ("customer_bronze", flow.bronze_customers),
        ("customer_quarantine", flow.quarantine_customers),
        ("customer_silver", flow.silver_customers), ("customer_scd1", flow.customers_scd1),
        ("txn_landing", flow.txn_feed), ("txn_bronze", flow.bronze_transactions),
        ("txn_quarantine", flow.quarantine_transactions), ("txn_silver", flow.silver_transactions),
        ("txn_scd2", flow.transactions_scd2), ("txn_current", flow.transactions_current),
        ("gold_join", flow.gold_customer_transactions), ("gold_summary", flow.gold_customer_summary),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("dataset"), "row_count")
              for name, df in tables]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def flow_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of every table of the customer and transaction flow."""
    return row_counts(flow_for(spark, data_dir))


def raw_warn_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warn rules evaluated on the raw landed customer values.

    After cleaning, a missing gender or status has already become the unknown sentinel, so the
    warn rules cannot fire on cleaned rows; on the raw values they show how often the feed
    actually omits them.
    """
    warn_rules = quality.of_action(bank.CUSTOMER_RULES, quality.WARN)
    return quality.rule_metrics(flow_for(spark, data_dir).customer_feed, warn_rules, "customers")


def quarantine_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, arrival day (UTC) and rule: landed lines of that day and how many break the rule."""
    flow = flow_for(spark, data_dir)
    out = None
    for dataset, clean, rules in (("customers", flow.clean_customers, bank.CUSTOMER_RULES),
                                  ("transactions", flow.clean_transactions, bank.TXN_RULES)):
        lines = (clean.dropDuplicates(LINE)
                 .withColumn("arrival_date", dates.utc_date("file_modified_at"))
                 .withColumn("failed_rules", quality.failed_rules_column(rules)))
        per_day = lines.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("landed_lines"))
        failed = (lines.select("arrival_date", F.explode("failed_rules").alias("rule"))
                  .groupBy("arrival_date", "rule").agg(F.count(F.lit(1)).alias("failed_lines")))
        part = (failed.join(per_day, "arrival_date")
                .select(F.lit(dataset).alias("dataset"), "arrival_date", "rule", "failed_lines",
                        "landed_lines",
                        (F.col("failed_lines") / F.col("landed_lines")).alias("failed_share")))
        out = part if out is None else out.unionByName(part)
    return out


def _line_fates(clean: DataFrame, rules, key: str) -> DataFrame:
    """Each delivered line once, with ``outcome`` where its own feed decides it: quarantined or superseded."""
    columns = dict.fromkeys(["customer_id", *LINE])
    lines = (clean.dropDuplicates(LINE).withColumn("broken", F.size(quality.failed_rules_column(rules)) > 0)
                  .select(F.col(key).alias("key_id"), "broken", *columns, "file_modified_at"))
    last = F.max(F.struct(*bank.SEQUENCE)).over(Window.partitionBy("key_id"))
    accepted = lines.filter(~F.col("broken")).withColumn("outcome", F.when(F.struct(*bank.SEQUENCE) < last, "SUPERSEDED"))
    fates = lines.filter("broken").withColumn("outcome", F.lit("QUARANTINED")).unionByName(accepted)
    return written_table(fates.select("key_id", *columns, "outcome"), "line-fates")


def landed_line_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivered line: quarantined, superseded, without a counterpart, or in the gold tables.

    The last accepted line of a key is what the dimension tables hold of it, so the lines are matched with
    each other and no layer is built.
    """
    flow = flow_for(spark, data_dir)
    customers = _line_fates(flow.clean_customers, bank.CUSTOMER_RULES, "customer_id")
    txns = _line_fates(flow.clean_transactions, bank.TXN_RULES, "txn_id")
    standing = F.col("outcome").isNull()

    def matched(lines: DataFrame, others: DataFrame) -> DataFrame:
        others = others.filter(standing).select("customer_id").distinct().withColumn("match", F.lit("GOLD"))
        joined = spread_join(lines.filter(standing), others, "customer_id", "key_id", "left")
        open_lines = joined.withColumn("outcome", F.coalesce("match", F.lit("UNMATCHED"))).drop("match")
        return lines.filter(~standing).unionByName(open_lines).select(*LINE, "key_id", "outcome")

    outcomes = _tagged(matched(customers, txns), "customers").unionByName(_tagged(matched(txns, customers), "transactions"))
    return outcomes.select("dataset", *LINE, "key_id", "outcome")


def _code_counts(feed: DataFrame, dataset: str, columns: list[str]) -> DataFrame:
    """How often each value of each coded column was delivered per month, every line counted once."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (feed.select(*LINE, dates.month_start(dates.utc_date("file_modified_at")).alias("month_start"), *columns)
                .dropDuplicates(LINE).select(F.lit(dataset).alias("dataset"), "month_start", pairs.alias("pair"))
                .groupBy("dataset", "pair.column_name", "month_start", "pair.value").agg(F.count(F.lit(1)).alias("n")))


def code_drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of each coded column moved from one month's deliveries to the next.

    Values count as landed. ``drift`` is half the sum of the differences in share: 0 for equal shares, 1 if
    no value is in both months. Each value hands its share on to the next month, where it is compared.
    """
    flow = flow_for(spark, data_dir)
    counts = written_table(_code_counts(flow.customer_feed, "customers", CUSTOMER_CODES)
                           .unionByName(_code_counts(flow.txn_feed, "transactions", TXN_CODES)), "code-counts")
    column = ["dataset", "column_name"]
    by_month = Window.partitionBy(*column).orderBy("month_start")
    months = (counts.groupBy(*column, "month_start").agg(F.sum("n").alias("lines"))
                    .select("*", F.lead("month_start").over(by_month).alias("next_month"), F.row_number().over(by_month).alias("month_no")))
    first = F.min("month_start").over(Window.partitionBy(*column, "value"))
    shares = (counts.withColumn("is_new", F.col("month_start") == first).join(months, [*column, "month_start"])
                    .withColumn("share", F.col("n") / F.col("lines")))
    now = shares.select(*column, "month_start", "value", "share", "n", "is_new")
    before = shares.filter(F.col("next_month").isNotNull()).select(*column, F.col("next_month").alias("month_start"), "value", (-F.col("share")).alias("share"))
    moves = (now.unionByName(before, allowMissingColumns=True).groupBy(*column, "month_start", "value")
                .agg(F.sum("share").alias("move"), F.count("n").alias("present"), F.count_if("is_new").alias("new")))
    drift = moves.groupBy(*column, "month_start").agg(
        F.sum("present").alias("distinct_values"), F.sum("new").alias("new_values"), (F.sum(F.abs("move")) / 2).alias("moved"))
    return (drift.join(months, [*column, "month_start"])
                 .select(*column, "month_start", "lines", "distinct_values", "new_values", F.when(F.col("month_no") > 1, F.least("moved", F.lit(1.0))).alias("drift")))
