"""Parsing delivered CSV text lines into typed rows with a fixed schema (no inference).

Input rows are ``(path, modified_at, line_no, line)``: one text line of a delivered file. The
parse is a pure projection of each line -- line 1 is the header and is skipped whatever it
holds, so no per-file ordering or grouping is needed and the same code runs on a batch or on a
stream of lines.

Rules: a trailing carriage return is removed; empty lines are skipped; fields split on commas,
a double-quoted field may hold commas and a doubled quote inside is one quote; fields bind by
position and keep their spaces; an empty field, a missing trailing field or a value that does
not parse as its type gives NULL; extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A field after its comma: quotes enclose it only when they are its first and last character. The
# possessive repeats never step back, so a field of any length needs no deep stack.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
# Accepted spellings per type: bigint is an optional minus and digits; double a plain decimal
# number; date a yyyy-MM-dd calendar date (checked again by the date parser).
TYPE_PATTERNS = {
    "bigint": r"^-?[0-9]+$",
    "double": r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """The line's fields as an array of raw text (enclosing quotes removed)."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), F.lit(1)), _unquote)


def typed(raw: Column, data_type: str) -> Column:
    """A raw field as ``data_type``: NULL when empty or not parsable."""
    present = raw.isNotNull() & (raw != "")
    if data_type == "string":
        return F.when(present, raw)
    ok = present & raw.rlike(TYPE_PATTERNS[data_type])
    if data_type == "date":
        return F.when(ok, F.try_to_date(raw, "yyyy-MM-dd"))
    return F.when(ok, raw.try_cast(data_type))


def is_bad_type(raw: Column, data_type: str) -> Column:
    """TRUE for a non-empty field that does not parse as ``data_type``."""
    if data_type == "string":
        return F.lit(False)
    present = raw.isNotNull() & (raw != "")
    return present & typed(raw, data_type).isNull()


def data_lines(lines: DataFrame, path_prefix: str) -> DataFrame:
    """The data lines of the files under ``path_prefix``: CR removed, header and empty lines
    dropped, with their fields split."""
    text = strip_cr(F.col("line"))
    return (lines.filter(F.col("path").startswith(path_prefix))
                 .withColumn("line", text)
                 .filter((F.col("line_no") > 1) & (F.col("line") != ""))
                 .withColumn("__fields", split_fields(F.col("line"))))


def parse(lines: DataFrame, path_prefix: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Typed landing rows plus ``file_name``, ``file_modified_at`` and ``line_no``."""
    parsed = data_lines(lines, path_prefix)
    cols = [typed(F.get(F.col("__fields"), i), t).alias(n) for i, (n, t) in enumerate(fields)]
    return parsed.select(*cols, F.col("path").alias("file_name"),
                         F.col("modified_at").alias("file_modified_at"), "line_no")


def problems(lines: DataFrame, path_prefix: str, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Data lines that do not conform: ``FIELD_COUNT`` when the field count differs from the
    schema's, else ``TYPE`` naming the first non-empty field that fails its type."""
    parsed = data_lines(lines, path_prefix).withColumn("field_count", F.size("__fields").cast("int"))
    first_bad = None
    for i, (name, data_type) in reversed(list(enumerate(fields))):
        bad = is_bad_type(F.get(F.col("__fields"), i), data_type)
        first_bad = (F.when(bad, F.lit(name)) if first_bad is None
                     else F.when(bad, F.lit(name)).otherwise(first_bad))
    wrong_count = F.col("field_count") != len(fields)
    problem = F.when(wrong_count, F.lit("FIELD_COUNT")).when(first_bad.isNotNull(), F.lit("TYPE"))
    return (parsed.select("path", "line_no", "field_count", problem.alias("problem"),
                          F.when(~wrong_count, first_bad).alias("bad_column"))
                  .filter(F.col("problem").isNotNull()))
