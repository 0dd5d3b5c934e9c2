"""Feed repaired quarantined customer lines back through the flow.

Only customers with a repaired line can change, so the dimension and gold rows of the others are carried
over as they are. The tables that change are written to a new root, which takes the others from the old
one; readers of the old root see no table change under them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import text
from ledgerloom.operators import cdc, quality
from ledgerloom.operators.joins import spread_join
from ledgerloom.plans import bank, flow
from ledgerloom.plans.audits import CODE_REPAIRS, LINE
from ledgerloom.plans.layers import (CUSTOMER_HISTORY_COLUMNS, GOLD_JOIN_COLUMNS, LANDING_FOLDERS, SUMMARY_COLUMNS,
                                     WrittenFlow, customer_summary)
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import storage

UNCHANGED = ["customer_landing", "txn_landing", "txn_bronze", "txn_quarantine", "txn_silver", "txn_scd2"]


def repaired_lines(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines that break no rule once known misspelt codes are repaired, each line once."""
    repaired = quarantine.dropDuplicates(LINE).withColumns({c: text.map_values(c, m) for c, m in CODE_REPAIRS.items()})
    return repaired.filter(F.size(quality.failed_rules_column(bank.CUSTOMER_RULES)) == 0).drop("failed_rules")


def replay_quarantine(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Accept the repairable customer lines of the flow at ``root`` and write the outcome to ``target``.

    Returns the gold summary rows that appear (``ADDED``) or differ (``CHANGED``). Replaying ``target``
    again finds nothing to repair and changes nothing.
    """
    old = WrittenFlow(spark, root)

    def write(df: DataFrame, name: str) -> DataFrame:
        storage.write_table(df, storage.join_path(target, name), mode="error")
        return spark.read.parquet(storage.join_path(target, name))

    repaired = write(repaired_lines(old.quarantine_customers), "customer_repaired")
    touched = write(repaired.select("customer_id").distinct(), "customers_touched")

    def with_rebuilt(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
        return kept.join(touched, "customer_id", "left_anti").select(*rebuilt.columns).unionByName(rebuilt)

    write(old.bronze_customers.unionByName(repaired), "customer_bronze")
    write(old.quarantine_customers.join(repaired.select(*LINE), LINE, "left_anti"), "customer_quarantine")
    silver = write(old.silver_customers.unionByName(bank.enrich_customers(repaired)), "customer_silver")
    rows = silver.join(touched, "customer_id", "left_semi")
    latest = cdc.latest_per_key(rows, ["customer_id"], bank.SEQUENCE).select(*bank.CUSTOMER_DIM_COLUMNS)
    customers = write(with_rebuilt(old.customers_scd1, latest), "customer_scd1").join(touched, "customer_id", "left_semi")
    history = cdc.history(rows, ["customer_id"], "file_modified_at", ["file_name", "line_no"], bank.CUSTOMER_VALUE_COLUMNS)
    write(with_rebuilt(old.customer_history, history.select(*CUSTOMER_HISTORY_COLUMNS)), "customer_scd2")

    txns = old.transactions_current.join(touched, "customer_id", "left_semi")
    joined = spread_join(txns, customers, "customer_id", "txn_id").select(*GOLD_JOIN_COLUMNS)
    write(with_rebuilt(old.gold_customer_transactions, joined), "gold_join")
    summary = write(with_rebuilt(old.gold_customer_summary, customer_summary(customers, txns)), "gold_summary")
    folders = [(name, old.folder(name)) for name in UNCHANGED if storage.exists(spark, old.folder(name))]
    if "txn_scd2" not in dict(folders):  # a root may keep changes only
        write(old.transactions_scd2, "txn_scd2")
    write(spark.createDataFrame(folders, "dataset string, path string"), LANDING_FOLDERS)

    values = F.struct(*SUMMARY_COLUMNS)
    before = old.gold_customer_summary.select("customer_id", values.alias("before"))
    after = summary.join(touched, "customer_id", "left_semi").select("customer_id", values.alias("after"))
    return (after.join(before, "customer_id", "left").filter(~F.col("after").eqNullSafe(F.col("before")))
                 .select(F.when(F.col("before").isNull(), "ADDED").otherwise("CHANGED").alias("change"), "after.*"))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose gold summary appears or changes once repairable quarantined lines are accepted."""
    work = fresh_work_dir(spark, "replay")
    feeds = [read_table(spark, data_dir, name) for name in ("customer_feed", "txn_feed")]
    flow.run_full(spark, *feeds, storage.join_path(work, "flow"))
    return replay_quarantine(spark, storage.join_path(work, "flow"), storage.join_path(work, "replayed"))
