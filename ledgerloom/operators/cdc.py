"""Change-data capture into slowly changing dimensions, as plain DataFrame operators.

``latest_per_key`` is a type 1 dimension (the newest row of each key wins), ``history`` a type 2
dimension (one row per version, valid over ``[__START_AT, __END_AT)``). Both are deterministic
for a given set of rows: the caller supplies a total order (the *sequence*), so the result does
not depend on arrival order, batch boundaries or partitioning.

Windows are partitioned by the key only. For the type 1 pick, Spark plans the
``row_number() = 1`` filter as a partial ``WindowGroupLimit`` before the shuffle, so a key with
many versions is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import as_text

START, END = "__START_AT", "__END_AT"


def _desc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).desc() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: Sequence[str]) -> DataFrame:
    """Type 1: keep, per key, the row with the greatest sequence."""
    w = Window.partitionBy(*keys).orderBy(*_desc(sequence))
    return df.withColumn("__rank", F.row_number().over(w)).filter("__rank = 1").drop("__rank")


def history(df: DataFrame, keys: Sequence[str], sequence_value: str, tie_breakers: Sequence[str],
            value_columns: Sequence[str], start: str = START, end: str = END) -> DataFrame:
    """Type 2: one row per version of each key.

    Per key and sequence value only the row last in ``tie_breakers`` counts. Walking a key's
    rows in sequence order, a row opens a new version when any value column differs from the
    previous row (NULL equals NULL), so A, B, A gives three versions and an unchanged re-send
    adds none. ``start`` is the opening row's sequence value and ``end`` the next version's
    ``start`` (NULL for the current version). The output holds ``keys``, ``value_columns`` and
    the two interval columns.
    """
    # One partitioning by key serves both steps: rows sorted by (sequence value ascending,
    # tie-breakers descending) put the row to keep first among equal sequence values, and the
    # version walk needs only the prefix of that order, so it adds no shuffle and no sort.
    order = [F.col(sequence_value).asc(), *_desc(tie_breakers)]
    by_line = Window.partitionBy(*keys).orderBy(*order)
    kept = (df.withColumn("__prev_seq", F.lag(sequence_value).over(by_line))
              .filter(F.col("__prev_seq").isNull() | (F.col("__prev_seq") != F.col(sequence_value))))
    values = F.struct(*[F.col(c) for c in value_columns])
    by_key = Window.partitionBy(*keys).orderBy(start)
    opened = (kept.select(*keys, *value_columns, F.col(sequence_value).alias(start))
                  .withColumn("__prev", F.lag(values).over(by_key))
                  .filter(F.col("__prev").isNull() | ~values.eqNullSafe(F.col("__prev"))))
    return (opened.drop("__prev")
                  .withColumn(end, F.lead(start).over(by_key)))


def current(history_df: DataFrame, end: str = END) -> DataFrame:
    """The open version of every key."""
    return history_df.filter(F.col(end).isNull())


def as_of(history_df: DataFrame, instant: Column, start: str = START, end: str = END) -> DataFrame:
    """Every key as it stood at ``instant``: the version whose interval contains it."""
    return history_df.filter((F.col(start) <= instant) &
                             (F.col(end).isNull() | (F.col(end) > instant)))


def change_log(history_df: DataFrame, keys: Sequence[str], columns: Sequence[str],
               start: str = START, changed_at: str = "changed_at") -> DataFrame:
    """One row per column whose value differs between consecutive versions of a key.

    Values are rendered as text (dates as yyyy-MM-dd, doubles in shortest round-trip form) and a
    NULL stays NULL. Only the listed columns are compared.
    """
    types = dict(history_df.dtypes)
    w = Window.partitionBy(*keys).orderBy(start)
    prev = {c: F.lag(c).over(w) for c in columns}
    paired = history_df.select(
        *keys, F.col(start).alias(changed_at),
        F.row_number().over(w).alias("__n"),
        *[prev[c].alias(f"__old_{c}") for c in columns],
        *[F.col(c) for c in columns])
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__old_{c}")),
               F.struct(F.lit(c).alias("column_name"),
                        as_text(F.col(f"__old_{c}"), types[c]).alias("old_value"),
                        as_text(F.col(c), types[c]).alias("new_value")))
        for c in columns])
    return (paired.filter(F.col("__n") > 1)
                  .select(*keys, changed_at, F.explode(F.array_compact(diffs)).alias("d"))
                  .select(*keys, changed_at, "d.column_name", "d.old_value", "d.new_value"))
