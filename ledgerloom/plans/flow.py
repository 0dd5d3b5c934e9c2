"""The whole bank flow, writing every layer: one full pass, or incremental runs over new files.

Full pass (``run_full``): fail rules are checked on the whole feeds first, then each stage reads
the table the previous stage wrote -- landing, bronze and quarantine (from one evaluated copy of
the cleaned rows), silver, the type 1 and type 2 tables, and both gold tables -- and the
per-rule counts and row counts are recorded. Reading written tables keeps each stage's plan short
and lets a failed stage restart without recomputing the earlier ones.

Incremental runs (``run_incremental``): the landing folders are read as streams with a
checkpoint per stream, so each run reads only files not yet processed. Every micro-batch is
checked against the fail rules before anything of it is written, then appended to bronze,
quarantine and silver (as a partition named after the micro-batch, so a replay overwrites
rather than duplicates) and merged into the dimension tables. After each run the customer table
and the transaction history are built and written once; gold tables, row counts and the run report are refreshed from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import cdc, quality
from ledgerloom.operators.joins import dealt_by_key
from ledgerloom.plans import bank, runs, streams
from ledgerloom.plans.layers import (CUSTOMER_HISTORY_COLUMNS, GOLD_JOIN_COLUMNS, LANDING_FOLDERS,
                                     SUMMARY_COLUMNS, TXN_HISTORY_COLUMNS, WrittenFlow, customer_summary)
from ledgerloom.session import fresh_work_dir
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import storage
from ledgerloom.streaming.upserts import read_table_stream, run_available

ACCEPTED = "__accepted"
BATCH = "__batch"
# Table of an incremental run's root that reports what each run did.
RUN_REPORT = "run_report"


def _evaluate(clean: DataFrame, rules) -> DataFrame:
    """Cleaned rows with their broken rules and whether every drop rule holds."""
    keep = F.lit(True)
    for rule in quality.of_action(rules, quality.DROP):
        keep = keep & rule.holds()
    return clean.withColumns({"failed_rules": quality.failed_rules_column(rules), ACCEPTED: keep})


def _split(evaluated: DataFrame) -> tuple[DataFrame, DataFrame]:
    bronze = evaluated.filter(F.col(ACCEPTED)).drop(ACCEPTED, "failed_rules")
    quarantine = evaluated.filter(F.size("failed_rules") > 0).drop(ACCEPTED)
    return bronze, quarantine


class FlowTables:
    """Paths of every table the flow writes under one root."""

    NAMES = ["customer_landing", "txn_landing", "customer_evaluated", "txn_evaluated",
             "customer_bronze", "customer_quarantine", "txn_bronze", "txn_quarantine",
             "customer_silver", "txn_silver", "customer_scd1", "customer_scd2", "txn_scd2",
             "gold_join", "gold_summary", "expectations", "row_counts"]

    def __init__(self, root: str):
        self.root = root
        for name in self.NAMES:
            setattr(self, name, storage.join_path(root, name))


def run_full(spark: SparkSession, customer_feed: DataFrame, txn_feed: DataFrame, root: str,
             as_of: dt.date = bank.AS_OF) -> FlowTables:
    """Take every landed row through all layers in one pass, writing each layer under ``root``."""
    t = FlowTables(root)
    customers = customer_feed.select(*bank.landing_columns(bank.CUSTOMER_FIELDS))
    txns = txn_feed.select(*bank.landing_columns(bank.TXN_FIELDS))
    # Fail rules over the whole feeds, before any write.
    quality.check_fail_rules(bank.clean_customers(customers), bank.CUSTOMER_RULES, "customer feed")
    quality.check_fail_rules(bank.clean_transactions(txns), bank.TXN_RULES, "transaction feed")

    storage.write_table(customers, t.customer_landing)
    storage.write_table(txns, t.txn_landing)
    read = spark.read.parquet

    storage.write_table(_evaluate(bank.clean_customers(read(t.customer_landing)), bank.CUSTOMER_RULES),
                        t.customer_evaluated)
    storage.write_table(_evaluate(bank.clean_transactions(read(t.txn_landing)), bank.TXN_RULES), t.txn_evaluated)
    for evaluated, bronze_path, quarantine_path in (
            (t.customer_evaluated, t.customer_bronze, t.customer_quarantine),
            (t.txn_evaluated, t.txn_bronze, t.txn_quarantine)):
        bronze, quarantine = _split(read(evaluated))
        storage.write_table(bronze, bronze_path)
        storage.write_table(quarantine, quarantine_path)

    storage.write_table(bank.enrich_customers(read(t.customer_bronze), as_of), t.customer_silver)
    storage.write_table(bank.enrich_transactions(read(t.txn_bronze)), t.txn_silver)

    silver_c = read(t.customer_silver)
    seq = {f"__seq{i}": F.col(c) for i, c in enumerate(bank.SEQUENCE)}
    storage.write_table(cdc.latest_per_key(silver_c, ["customer_id"], bank.SEQUENCE)
                           .select(*bank.CUSTOMER_DIM_COLUMNS, *[v.alias(k) for k, v in seq.items()]),
                        t.customer_scd1)
    storage.write_table(cdc.history(silver_c, ["customer_id"], "file_modified_at", ["file_name", "line_no"],
                                    bank.CUSTOMER_VALUE_COLUMNS).select(*CUSTOMER_HISTORY_COLUMNS), t.customer_scd2)
    silver_t = read(t.txn_silver)
    storage.write_table(cdc.history(dealt_by_key(silver_t, "txn_id", silver_t), ["txn_id"], "file_modified_at", ["file_name", "line_no"],
                                    bank.TXN_BOOKED_COLUMNS)
                           .withColumns(bank.derived_of_transactions()).select(*TXN_HISTORY_COLUMNS), t.txn_scd2)

    refresh_gold(spark, read(t.customer_scd1).select(*bank.CUSTOMER_DIM_COLUMNS),
                 read(t.txn_scd2), t)
    record_audits(spark, t)
    return t


def refresh_gold(spark: SparkSession, customers: DataFrame, txn_history: DataFrame,
                 t: FlowTables) -> None:
    """Rebuild both gold tables from the dimension tables, replacing the previous ones."""
    current = cdc.current(txn_history).drop(*bank.TXN_DERIVED)
    storage.write_table(customers.join(current, "customer_id", "inner")
                                 .withColumns(bank.derived_of_transactions()).select(*GOLD_JOIN_COLUMNS), t.gold_join)
    # The written join holds every current transaction of these customers, so the history is built once.
    storage.write_table(customer_summary(customers, spark.read.parquet(t.gold_join)), t.gold_summary)


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no row was ever written there (an incremental table
    whose micro-batches were all empty has no data files to read)."""
    if not storage.exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def record_audits(spark: SparkSession, t: FlowTables, tables: dict[str, DataFrame] | None = None) -> None:
    """Per-rule passed and failed counts, and the row count of every table.

    ``tables`` gives those that an incremental run keeps elsewhere (landing and dimensions).
    """
    read = spark.read.parquet
    metrics = (quality.rule_metrics(read(t.customer_evaluated), bank.CUSTOMER_RULES, "customers")
               .unionByName(quality.rule_metrics(read(t.txn_evaluated), bank.TXN_RULES, "transactions")))
    storage.write_table(metrics, t.expectations)
    tables = tables or {}

    def counted(name: str, **counts) -> DataFrame:
        table = tables[name] if name in tables else _read_if_written(spark, getattr(t, name))
        if table is None:
            return spark.createDataFrame([(n, 0) for n in counts], "dataset string, row_count bigint")
        pairs = [F.struct(F.lit(n).alias("dataset"), c.alias("row_count")) for n, c in counts.items()]
        return table.agg(F.array(*pairs).alias("counts")).select(F.inline("counts"))

    rows = F.count(F.lit(1))
    counts = counted("txn_scd2", txn_scd2=rows, txn_current=F.count_if(F.col(cdc.END).isNull()))
    for name in ("customer_landing", "customer_bronze", "customer_quarantine", "customer_silver",
                 "customer_scd1", "txn_landing", "txn_bronze", "txn_quarantine", "txn_silver",
                 "gold_join", "gold_summary"):
        counts = counts.unionByName(counted(name, **{name: rows}))
    storage.write_table(counts, t.row_counts)


# Incremental runs --------------------------------------------------------------------------

def _store(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store one micro-batch's rows and read them back."""
    storage.append_batch(rows, path, batch_id)
    return rows.sparkSession.read.parquet(storage.join_path(path, f"{BATCH}={batch_id}"))


class CustomerBatches:
    """``foreachBatch`` sink taking landed customer rows through bronze, silver and the dimensions."""

    def __init__(self, t: FlowTables, work: str, as_of: dt.date):
        self.t, self.as_of = t, as_of
        self.scd1 = streams.customer_upsert(work)
        self.history = streams.customer_history_merge(work)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            clean = bank.clean_customers(batch)
            quality.check_fail_rules(clean, bank.CUSTOMER_RULES, f"customer micro-batch {batch_id}")
            evaluated = _evaluate(clean, bank.CUSTOMER_RULES)
            bronze, quarantine = _split(_store(evaluated, self.t.customer_evaluated, batch_id))
            _store(bronze, self.t.customer_bronze, batch_id)
            _store(quarantine, self.t.customer_quarantine, batch_id)
            silver = _store(bank.enrich_customers(bronze, self.as_of), self.t.customer_silver, batch_id)
            self.scd1.merge(silver, batch_id)
            self.history.merge(silver, batch_id)
        finally:
            batch.unpersist()


class TransactionBatches:
    """``foreachBatch`` sink taking landed transaction rows through bronze, silver and history."""

    def __init__(self, t: FlowTables, work: str):
        self.t = t
        self.history = streams.transaction_history_merge(work)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            clean = bank.clean_transactions(batch)
            quality.check_fail_rules(clean, bank.TXN_RULES, f"transaction micro-batch {batch_id}")
            evaluated = _evaluate(clean, bank.TXN_RULES)
            bronze, quarantine = _split(_store(evaluated, self.t.txn_evaluated, batch_id))
            _store(bronze, self.t.txn_bronze, batch_id)
            _store(quarantine, self.t.txn_quarantine, batch_id)
            silver = _store(bank.enrich_transactions(bronze), self.t.txn_silver, batch_id)
            self.history.merge(silver, batch_id)
        finally:
            batch.unpersist()


def run_incremental(spark: SparkSession, customer_landing: str, txn_landing: str, root: str,
                    as_of: dt.date = bank.AS_OF, max_files: int | None = 1,
                    customer_sink=None, txn_sink=None) -> FlowTables:
    """One incremental run over the files added to the two landing folders since the last run.

    ``root`` holds the tables and the stream checkpoints and must be the same for every run.
    ``customer_sink`` / ``txn_sink`` may wrap the default sinks (for instance to observe them).
    """
    t = FlowTables(root)
    work = storage.join_path(root, "_dims")
    customers = CustomerBatches(t, work, as_of)
    txns = TransactionBatches(t, work)
    c_sink = customer_sink(customers) if customer_sink else customers
    x_sink = txn_sink(txns) if txn_sink else txns
    c_schema = spark.read.parquet(customer_landing).schema
    x_schema = spark.read.parquet(txn_landing).schema
    run_available(read_table_stream(spark, customer_landing, c_schema, max_files), c_sink,
                  storage.join_path(root, "_checkpoints", "customers"))
    run_available(read_table_stream(spark, txn_landing, x_schema, max_files), x_sink,
                  storage.join_path(root, "_checkpoints", "transactions"))
    landing = {"customer_landing": customer_landing, "txn_landing": txn_landing}
    storage.write_table(spark.createDataFrame(list(landing.items()), "dataset string, path string"),
                        storage.join_path(root, LANDING_FOLDERS))
    if not (storage.exists(spark, customers.scd1.path) and storage.exists(spark, txns.history.path)):
        return t
    history = runs.with_changes(txns.history.read(spark, bank.TXN_BOOKED_COLUMNS), "txn_id", bank.TXN_BOOKED_COLUMNS)
    storage.write_table(history.withColumns(bank.derived_of_transactions()).select(*TXN_HISTORY_COLUMNS, runs.CHANGE), t.txn_scd2)
    storage.write_table(customers.scd1.read(spark), t.customer_scd1)
    written = spark.read.parquet(t.txn_scd2)
    dimensions = {"customer_scd1": spark.read.parquet(t.customer_scd1), "txn_scd2": written.drop(runs.CHANGE)}
    refresh_gold(spark, dimensions["customer_scd1"].select(*bank.CUSTOMER_DIM_COLUMNS),
                 dimensions["txn_scd2"], t)
    record_audits(spark, t, dimensions | {n: spark.read.parquet(p) for n, p in landing.items()})
    runs.record_runs(WrittenFlow(spark, root, as_of), storage.join_path(root, RUN_REPORT),
                     {"transactions": runs.counted_changes(written)})
    return t


def gold_summary_of(spark: SparkSession, t: FlowTables) -> DataFrame:
    return spark.read.parquet(t.gold_summary).select(*SUMMARY_COLUMNS)


def bank_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole flow over the landed feeds, writing every layer; returns the gold summary."""
    root = fresh_work_dir(spark, "bank-flow")
    t = run_full(spark, read_table(spark, data_dir, "customer_feed"),
                 read_table(spark, data_dir, "txn_feed"), root)
    return gold_summary_of(spark, t)


# Deliveries, and so runs, that the landed feeds are cut into by arrival.
DELIVERIES = 3


def bank_incremental_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flow in several incremental runs, each over the files that arrived since the last one.

    Each run resumes from the checkpoints and tables that the runs before it left. Returns the gold
    summary, which equals that of one full pass.
    """
    work = fresh_work_dir(spark, "bank-incremental")
    feeds = {name: read_table(spark, data_dir, name) for name in ("customer_feed", "txn_feed")}
    arrival = F.unix_micros("file_modified_at")
    shares = [k / DELIVERIES for k in range(1, DELIVERIES)]
    cuts = feeds["txn_feed"].agg(F.percentile_approx(arrival, shares)).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None]):
        folders = []
        for name, feed in feeds.items():
            arrived = feed if low is None else feed.filter(arrival > low)
            arrived = arrived if high is None else arrived.filter(arrival <= high)
            folders.append(storage.join_path(work, "landing", name))
            storage.write_table(arrived, folders[-1], mode="append")
        t = run_incremental(spark, *folders, storage.join_path(work, "tables"), max_files=streams.FILES_PER_BATCH)
    return gold_summary_of(spark, t)
