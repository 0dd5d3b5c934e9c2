"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd

# Columns stamped with the processing time; they differ between any two runs.
PROCESSING_TIME_COLUMNS = {"inserted_at", "transformation_date"}


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        if math.isnan(value):
            return None
        r = round(float(value), digits)
        return 0.0 if r == 0 else r
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, _norm(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, _norm(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows_of(records, columns, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, columns, digits: int = 6) -> Counter:
    return rows_of([r.asDict(recursive=False) for r in df.select(*columns).collect()], columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for tup in rel.fetchall():
        out.append(dict(zip(names, tup)))
    return rows_of(out, columns, digits)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_up(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only by floating-point noise."""
    left = sorted(missing.elements(), key=repr)
    right = sorted(extra.elements(), key=repr)
    unmatched = []
    for row in left:
        for i, cand in enumerate(right):
            if _close(row, cand):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same_rows(df, con, sql: str, ignore=(), digits: int = 6) -> None:
    columns = [c for c in df.columns if c not in PROCESSING_TIME_COLUMNS and c not in ignore]
    got = spark_rows(df, columns, digits)
    want = duck_rows(con, sql, columns, digits)
    missing = want - got
    extra = got - want
    if missing or extra:
        missing, extra = _pair_up(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
