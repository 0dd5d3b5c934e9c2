"""Parquet tables that streaming sinks append to.

Each micro-batch writes the folder of its own number, so a replayed micro-batch replaces its own rows
and no other. Dimensions are built from these rows when they are read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty DataFrame when nothing was written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def join_path(root: str, *parts: str) -> str:
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def write_table(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table of the flow. Zstandard takes about a quarter less space than the default, in the same time."""
    rows.write.mode(mode).option("compression", "zstd").parquet(path)


def append_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch of the table at ``path``, as its partition ``__batch``."""
    write_table(rows, join_path(path, f"__batch={batch_id}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows that micro-batches stored at ``path``."""
    return spark.read.parquet(path).drop("__batch")
