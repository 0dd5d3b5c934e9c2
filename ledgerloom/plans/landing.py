"""Landing delivered CSV files: typed rows with the fixed feed schemas, malformed-line reports and
the per-file fail-rule decision.

The delivered files arrive as text lines ``(path, modified_at, line_no, line)`` (the
``feed_lines`` table, or ``ledgerloom.sources.files.read_lines`` over a landing folder).
Customer files live under ``landing/customers/``, account files under ``landing/accounts/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import csv_lines, files
from ledgerloom.sources.tables import read_table
from ledgerloom.plans import bank

CUSTOMER_PREFIX = "landing/customers/"
ACCOUNT_PREFIX = "landing/accounts/"
# (dataset, path prefix, schema, key column of the fail rule)
FEEDS = [
    ("customers", CUSTOMER_PREFIX, bank.CUSTOMER_FIELDS, "customer_id"),
    ("transactions", ACCOUNT_PREFIX, bank.TXN_FIELDS, "account_id"),
]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def land_customers(lines: DataFrame) -> DataFrame:
    """Typed customer landing rows from delivered lines."""
    return csv_lines.parse(lines, CUSTOMER_PREFIX, bank.CUSTOMER_FIELDS)


def land_transactions(lines: DataFrame) -> DataFrame:
    """Typed account and transaction landing rows from delivered lines."""
    return csv_lines.parse(lines, ACCOUNT_PREFIX, bank.TXN_FIELDS)


def key_rule_outcomes(lines: DataFrame) -> DataFrame:
    """Per delivered file: data lines, lines whose key (customer_id or account_id) is missing or
    unparsable, and whether the fail rule aborts the file's load."""
    out = None
    for dataset, prefix, fields, key in FEEDS:
        index = [n for n, _ in fields].index(key)
        text = csv_lines.strip_cr(F.col("line"))
        is_data = (F.col("line_no") > 1) & (text != "")
        key_value = csv_lines.typed(F.get(csv_lines.split_fields(text), index), "bigint")
        per_file = (lines.filter(F.col("path").startswith(prefix))
                    .groupBy(F.col("path").alias("file_name"))
                    .agg(F.count_if(is_data).alias("data_rows"),
                         F.count_if(is_data & key_value.isNull()).alias("violations"))
                    .select(F.lit(dataset).alias("dataset"), "file_name", "data_rows", "violations",
                            F.when(F.col("violations") > 0, F.lit("FAIL")).otherwise(F.lit("PASS"))
                            .alias("outcome")))
        out = per_file if out is None else out.unionByName(per_file)
    return out


def land_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered customer CSV lines parsed into typed landing rows."""
    return land_customers(_lines(spark, data_dir))


def land_txn_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered account and transaction CSV lines parsed into typed landing rows."""
    return land_transactions(_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered data lines with the wrong field count or a value of the wrong type."""
    lines = _lines(spark, data_dir)
    out = None
    for _, prefix, fields, _ in FEEDS:
        bad = csv_lines.problems(lines, prefix, fields)
        out = bad if out is None else out.unionByName(bad)
    return out


def fail_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, whether the key fail rule aborts its load."""
    return key_rule_outcomes(_lines(spark, data_dir))


class LandingAppend:
    """``foreachBatch`` sink appending typed landing rows of new files to a landing table.

    Rows are written as the partition of their micro-batch, so a replayed micro-batch replaces
    its own rows instead of adding them twice.
    """

    def __init__(self, target: str, path_prefix: str, fields, line_no_type: str = "int"):
        self.target, self.path_prefix, self.fields = target, path_prefix, fields
        self.line_no_type = line_no_type

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        numbered = files.number_lines(lines).withColumn("line_no", F.col("line_no").cast(self.line_no_type))
        rows = csv_lines.parse(numbered, self.path_prefix, self.fields)
        (rows.withColumn("__batch", F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("__batch").parquet(self.target))


def land_files_incremental(spark: SparkSession, root: str, tables: str) -> dict[str, DataFrame]:
    """Land the customer and account files added under ``root`` since the last run.

    ``root`` holds ``landing/customers/`` and ``landing/accounts/``; ``tables`` holds the landing
    tables and one checkpoint per feed, so each file is loaded once across runs and a run with
    no new file adds nothing. Returns the landing tables.
    """
    from ledgerloom.streaming import storage
    from ledgerloom.streaming.upserts import run_available

    out = {}
    for dataset, prefix, fields, _ in FEEDS:
        folder = storage.join_path(root, prefix.rstrip("/"))
        target = storage.join_path(tables, f"landing_{dataset}")
        if storage.exists(spark, folder):
            run_available(files.read_lines_stream(spark, folder, root), LandingAppend(target, prefix, fields),
                          storage.join_path(tables, "_checkpoints", f"landing_{dataset}"))
        if storage.exists(spark, target):
            out[dataset] = spark.read.parquet(target).drop("__batch")
    return out


ARCHIVE_MONTH = r"([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*/[^/]*$"


def load_archives(spark: SparkSession, folder: str, tables: str) -> DataFrame:
    """Load the transaction history from large CSV archives, as when a bank first joins the flow.

    Each archive lies under ``folder`` in a folder whose name ends in the first day of its month. A file
    may be larger than any task: its splits are parsed side by side, with the line numbers of the whole
    file. ``tables`` keeps the loaded rows and which files they came from, so a file is loaded once and a
    rerun adds nothing. Returns ``archive_month``, ``line_no`` and the typed transaction columns.
    """
    from ledgerloom.streaming import storage
    from ledgerloom.streaming.upserts import run_available

    target = storage.join_path(tables, "transaction_archives")
    run_available(files.read_lines_stream(spark, folder, folder),
                  LandingAppend(target, "", bank.TXN_FIELDS, line_no_type="bigint"),
                  storage.join_path(tables, "_checkpoints", "transaction_archives"))
    month = F.regexp_extract("file_name", ARCHIVE_MONTH, 1)
    return spark.read.parquet(target).select(F.to_date(month).alias("archive_month"), "line_no", *bank.TXN_COLUMNS)
