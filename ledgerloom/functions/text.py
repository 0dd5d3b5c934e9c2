"""Text cleaning expressions. All are Spark built-ins, so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail pattern of the customer drop rule; the dots are literal dots.
RULE_EMAIL_PATTERN = r"^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(\.[a-zA-Z0-9-]+)*\.[a-zA-Z]{2,}$"
# Looser e-mail pattern of the address validator: allows '+', '%' and leading punctuation.
VALIDATOR_EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """TRUE for NULL, empty or all-space text."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def fill_blank(c: str | Column, sentinel: str) -> Column:
    """Replace NULL or all-space text by ``sentinel``; other values are kept untrimmed."""
    c = col_of(c)
    return F.when(is_blank(c), F.lit(sentinel)).otherwise(c)


def map_values(c: str | Column, mapping: dict[str, str], default: Column | str | None = None) -> Column:
    """Exact-match value mapping; unmatched values give ``default`` (the input when omitted)."""
    c = col_of(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(c == source, F.lit(target)) if out is None
               else out.when(c == source, F.lit(target)))
    if default is None:
        default_col = c
    elif isinstance(default, str):
        default_col = F.lit(default)
    else:
        default_col = default
    return default_col if out is None else out.otherwise(default_col)


def keep_phone_chars(c: str | Column) -> Column:
    """Keep only digits and '+', at any position; NULL stays NULL."""
    return F.regexp_replace(col_of(c), r"[^0-9+]", "")


def matches(c: str | Column, pattern: str) -> Column:
    """Regex match that is FALSE (not NULL) for a NULL input."""
    return F.coalesce(col_of(c).rlike(pattern), F.lit(False))


def email_is_valid(c: str | Column) -> Column:
    """The address validator as a column check (no Python UDF)."""
    return matches(c, VALIDATOR_EMAIL_PATTERN)


def as_text(c: str | Column, data_type: str) -> Column:
    """Render a value as text for change logs: dates as yyyy-MM-dd, doubles in shortest round-trip form."""
    c = col_of(c)
    if data_type == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if data_type == "double":
        # Below 1e7 the JVM's rendering is already the shortest round-trip form; above it
        # switches to exponent notation, so money-sized values are written out plainly.
        exact = c.cast("string").cast("decimal(38,10)").cast("string")
        plain = F.regexp_replace(exact, r"(\.[0-9]+?)0*$", "$1")
        return F.when(F.abs(c) < 1e7, c.cast("string")).otherwise(plain)
    return c.cast("string")
