"""What each incremental run did: rows landed, accepted, quarantined and warned about, keys inserted and updated.

A run takes the files that arrived in one calendar month. The report holds a partition per month. Recording
it again after more files of the last month arrived, as when a stopped run is resumed, replaces that month;
without new files it changes nothing. Several months that are due are reported in one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.operators import cdc, quality
from ledgerloom.plans import bank
from ledgerloom.plans.layers import BankFlow, flow_for
from ledgerloom.session import fresh_work_dir
from ledgerloom.streaming import storage

# Column of a written history that says what a run did to the key, in the last version that the run opened.
CHANGE = "__change"
INSERTED, UPDATED = "INSERTED", "UPDATED"

REPORT_SCHEMA = ("run_month date, dataset string, landed bigint, accepted bigint, quarantined bigint, warned bigint, "
                 "inserted bigint, updated bigint")


def _with_run(rows: DataFrame) -> DataFrame:
    return rows.withColumn("run_month", dates.month_start(dates.utc_date("file_modified_at")))


def row_counts(clean: DataFrame, rules) -> DataFrame:
    """Per run the landed, accepted, quarantined and warned rows."""
    accepted, warned = F.lit(True), F.lit(False)
    for rule in quality.of_action(rules, quality.DROP):
        accepted = accepted & rule.holds()
    for rule in quality.of_action(rules, quality.WARN):
        warned = warned | ~rule.holds()
    return _with_run(clean).groupBy("run_month").agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(accepted).alias("accepted"),
        F.count_if(F.size(quality.failed_rules_column(rules)) > 0).alias("quarantined"), F.count_if(accepted & warned).alias("warned"))


def key_changes(accepted: DataFrame, key: str, values: list[str], since: dt.date | None) -> DataFrame:
    """Per run from ``since`` on the keys that it added and those whose latest values it changed.

    Of what came before ``since``, only the keys that later runs touch are looked at, as one earlier run.
    """
    rows = _with_run(accepted)
    if since:
        touched = rows.filter(F.col("run_month") >= since).select(key).distinct()
        rows = (rows.join(touched, key, "left_semi")
                    .withColumn("run_month", F.greatest("run_month", F.lit(since - dt.timedelta(days=1)))))
    latest = rows.groupBy(key, "run_month").agg(F.max_by(F.struct(*values), F.struct(*bank.SEQUENCE)).alias("now"))
    by_run = Window.partitionBy(key).orderBy("run_month")
    compared = latest.withColumns({"new": F.row_number().over(by_run) == 1, "before": F.lag("now").over(by_run)})
    return compared.groupBy("run_month").agg(
        F.count_if("new").alias("inserted"), F.count_if(~F.col("new") & ~F.col("now").eqNullSafe(F.col("before"))).alias("updated"))


def with_changes(history: DataFrame, key: str, values: list[str]) -> DataFrame:
    """A version history with ``CHANGE``. The history is partitioned by key already, so nothing is moved for it."""
    now = F.struct(*values)
    by_run = Window.partitionBy(key, "__run").orderBy(cdc.START)
    compared = (history.withColumn("__run", dates.month_start(dates.utc_date(cdc.START)))
                       .withColumn("__prev", F.lag(now).over(Window.partitionBy(key).orderBy(cdc.START)))
                       .withColumns({"__before": F.first("__prev").over(by_run), "__last": F.lead(cdc.START).over(by_run).isNull()}))
    change = F.when(F.col("__before").isNull(), INSERTED).when(~now.eqNullSafe(F.col("__before")), UPDATED)
    return compared.withColumn(CHANGE, F.when(F.col("__last"), change)).drop("__run", "__prev", "__before", "__last")


def counted_changes(history: DataFrame) -> DataFrame:
    """What ``key_changes`` gives, counted from a history that was written with ``CHANGE``."""
    return (history.groupBy(dates.month_start(dates.utc_date(cdc.START)).alias("run_month"))
                   .agg(F.count_if(F.col(CHANGE) == INSERTED).alias("inserted"), F.count_if(F.col(CHANGE) == UPDATED).alias("updated")))


def run_report(flow: BankFlow, since: dt.date | None = None, changes: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per run from ``since`` on and feed with a landed row in it.

    ``changes`` gives the key changes of feeds for which they were counted already.
    """
    changes = changes or {}
    feeds = [("customers", flow.clean_customers, bank.CUSTOMER_RULES, flow.silver_customers, "customer_id", bank.CUSTOMER_VALUE_COLUMNS),
             ("transactions", flow.clean_transactions, bank.TXN_RULES, flow.silver_transactions, "txn_id", bank.TXN_VALUE_COLUMNS)]
    out = None
    for dataset, clean, rules, silver, key, values in feeds:
        changed = changes[dataset] if dataset in changes else key_changes(silver, key, values, since)
        report = (row_counts(clean, rules).join(changed, "run_month", "left")
                  .select("run_month", F.lit(dataset).alias("dataset"), "landed", "accepted", "quarantined", "warned",
                          *[F.coalesce(c, F.lit(0)).alias(c) for c in ("inserted", "updated")]))
        out = report if out is None else out.unionByName(report)
    return out.filter(F.col("run_month") >= since) if since else out


def record_runs(flow: BankFlow, target: str, changes: dict[str, DataFrame] | None = None) -> DataFrame:
    """Bring the report at ``target`` up to date with the flow's tables and return it.

    The last reported month is counted again, since it may have gone on; earlier months are closed. Where one
    feed was reported up to an earlier month than the other, counting begins there.
    """
    known = storage.read_or_empty(flow.spark, target, flow.spark.createDataFrame([], REPORT_SCHEMA).schema)
    last = [row[0] for row in known.groupBy("dataset").agg(F.max("run_month").alias("last")).select("last").collect()]
    (run_report(flow, min(last) if len(last) == 2 else None, changes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_month").parquet(target))
    return flow.spark.read.schema(REPORT_SCHEMA).parquet(target)


def incremental_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every monthly run over the landed files did.

    The report is recorded twice, first when half of the transaction lines have arrived, in the middle of
    a run, and then for all.
    """
    flow, target = flow_for(spark, data_dir), storage.join_path(fresh_work_dir(spark, "runs"), "report")
    arrival = F.unix_micros("file_modified_at")
    half = flow.txn_feed.agg(F.percentile_approx(arrival, 0.5)).first()[0]
    early = [feed.filter(arrival <= F.lit(half)) for feed in (flow.customer_feed, flow.txn_feed)]
    record_runs(BankFlow(spark, data_dir, customer_feed=early[0], txn_feed=early[1]), target)
    return record_runs(flow, target)
