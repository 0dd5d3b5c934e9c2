"""Calendar arithmetic against an explicit reporting date, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import col_of


def date_lit(value: str | dt.date) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_instant(value: str) -> Column:
    """A TIMESTAMP literal for an ISO instant read as UTC, whatever the session time zone."""
    moment = dt.datetime.fromisoformat(value)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant (days since the epoch, floored)."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def months_between(later: Column, earlier: Column) -> Column:
    """12 * year diff + month diff + day diff / 31, the day term dropped when both days are equal
    or both are month ends (Spark's definition, unrounded)."""
    return F.months_between(later, earlier, False)


def whole_years(as_of: Column, born: str | Column) -> Column:
    """Whole years from ``born`` to ``as_of``, rounded down; negative for a future date."""
    return F.floor(months_between(as_of, col_of(born)) / 12).cast("bigint")


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def year_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "year")
