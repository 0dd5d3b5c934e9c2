"""Reading the corpus tables, and keeping their columns apart from those that operators add."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def set_apart(docs: DataFrame, used: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """The table with every column but ``used`` under a numbered name, and the columns under their own names again.

    Columns that an operator adds on its way cannot clash with the numbered ones.
    """
    numbered = {c: c if c in used else f"column {i}" for i, c in enumerate(docs.columns)}
    return (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in numbered.items()]), [F.col(f"`{n}`").alias(c) for c, n in numbered.items()])
