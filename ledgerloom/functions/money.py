"""Exact money arithmetic: amounts carry cents, so they are summed as decimals and returned as doubles.

Summing doubles makes the rounding depend on row order (and so on partitioning); summing
``DECIMAL(18,2)`` is exact and associative, so map-side partial sums are safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of

CENTS = "decimal(18,2)"


def cents(c: str | Column) -> Column:
    """An amount as an exact two-place decimal."""
    return col_of(c).cast(CENTS)


def exact_sum(c: str | Column) -> Column:
    """Exact sum of an amount column, as a decimal (NULL when no non-NULL value)."""
    return F.sum(cents(c))


def to_money(c: Column) -> Column:
    """A decimal amount back to double, rounded half away from zero to cents."""
    return F.round(c, 2).cast("double")


def sum_money(c: str | Column) -> Column:
    """Exact sum returned as double; NULL when there is no value."""
    return to_money(exact_sum(c))


def sum_money_or_zero(c: str | Column) -> Column:
    """Exact sum returned as double; 0.0 when there is no value."""
    return to_money(F.coalesce(exact_sum(c), F.lit(0).cast(CENTS)))


def sum_money_where(cond: Column, c: str | Column) -> Column:
    """Exact sum of the amounts where ``cond`` holds, 0.0 if none."""
    return sum_money_or_zero(F.when(cond, cents(c)))


def mean_money(c: str | Column) -> Column:
    """Mean amount, rounded half away from zero to cents.

    ``avg`` of a decimal keeps only 4 extra places, which can round a value just under a half
    cent up. Dividing the exact sum by the count keeps 12 places, so the final rounding to cents
    is exact for groups of fewer than ten billion rows.
    """
    amount = cents(c)
    return to_money(F.try_divide(F.sum(amount), F.count(amount).cast("decimal(20,0)")))
