"""Approximate and frequency summaries that combine map-side.

* ``quantiles`` uses Spark's Greenwald-Khanna percentile sketch (``percentile_approx``): each
  returned value is an actual input value whose rank is within ``n / accuracy`` of the exact one.
* ``frequent_items`` reports the keys holding at least a given share of all rows. Counting every
  key with a partial aggregate is exact and costs one shuffle of one row per key and map task,
  so the counts it reports carry no estimation error at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
              named: Mapping[str, float], accuracy: int = 10_000) -> DataFrame:
    """Per group: ``n`` and one approximate quantile column per entry of ``named``."""
    probs = list(named.values())
    agg = (df.groupBy(*group_cols)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile_approx(value_col, probs, accuracy).alias("__q")))
    return agg.select(*group_cols, "n",
                      *[F.col("__q")[i].alias(name) for i, name in enumerate(named)])


def frequent_items(df: DataFrame, key: str, min_share: float, count_col: str = "count") -> DataFrame:
    """Keys with at least ``min_share`` of all rows, and their row counts.

    The total is a scalar subquery, evaluated once, not a join.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return counts.filter(F.col(count_col) >= F.lit(min_share) * total)
