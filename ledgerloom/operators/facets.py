"""Dashboard filters: optional single-value selections per dimension, ANDed together.

A *view* is a row holding one optional selected value per dimension (NULL = no selection).
Matching every view against every row would be a nested-loop join. Instead, the rows are
aggregated once with grouping sets -- one set per selection pattern that occurs among the views,
at most ``2 ** len(dims)`` -- and each view is joined by equality to the aggregate of its own
pattern: the grouping id plus the selected values (unselected dimensions are NULL on both sides).
The aggregates must be decomposable (sums and counts), which the dashboard figures are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import written_table

GID = "__gid"
# Tasks that the values of one dimension are dealt to.
SPREAD = 64


def apply_selections(df: DataFrame, selections: Mapping[str, str | None]) -> DataFrame:
    """Keep rows equal to every non-NULL selection (exact text, case and spaces included)."""
    cond = F.lit(True)
    for dim, value in selections.items():
        if value is not None:
            cond = cond & (F.col(dim) == F.lit(value))
    return df.filter(cond)


def _gid_column(dims: Sequence[str], selected: Mapping[str, Column]) -> Column:
    """Spark's grouping id for a pattern: bit i (from the left) is 1 when dims[i] is not grouped."""
    gid = F.lit(0)
    for d in dims:
        gid = gid * 2 + F.when(selected[d], F.lit(0)).otherwise(F.lit(1))
    return gid.cast("bigint")


def patterns_of(views: DataFrame, dims: Sequence[str]) -> list[tuple[str, ...]]:
    """The distinct selection patterns among the views (at most 2**len(dims) rows reach the driver)."""
    flags = [F.col(d).isNotNull().alias(d) for d in dims]
    rows = views.select(*flags).distinct().collect()
    return sorted({tuple(d for d in dims if r[d]) for r in rows})


def aggregate_by_patterns(df: DataFrame, dims: Sequence[str], patterns: Sequence[Sequence[str]],
                          aggs: Sequence[Column]) -> DataFrame:
    """``aggs`` over ``df`` for every grouping set in ``patterns``, with the grouping id."""
    sets = [[F.col(d) for d in p] for p in patterns]
    return (df.groupingSets(sets, *[F.col(d) for d in dims])
              .agg(*aggs, F.grouping_id(*[F.col(d) for d in dims]).alias(GID)))


def view_aggregates(rows: DataFrame, views: DataFrame, view_key: str, dims: Sequence[str],
                    aggs: Sequence[Column]) -> DataFrame:
    """Per view, ``aggs`` over the rows matching all of its selections.

    Returns one row per view that matches at least one row: ``view_key`` plus the aggregates.
    """
    patterns = patterns_of(views, dims)
    grouped = aggregate_by_patterns(rows, dims, patterns, aggs)
    selected = {d: F.col(d).isNotNull() for d in dims}
    probes = views.select(view_key, *dims, _gid_column(dims, selected).alias(GID))
    cond = [probes[GID] == grouped[GID]] + [probes[d].eqNullSafe(grouped[d]) for d in dims]
    names = [c for c in grouped.columns if c not in dims and c != GID]
    return probes.join(grouped, cond, "inner").select(probes[view_key], *[grouped[c] for c in names])


def facet_counts(rows: DataFrame, views: DataFrame, view_key: str, dims: Sequence[str]) -> DataFrame:
    """Per view, dimension and value of that dimension present in ``rows``: the rows with that
    value matching every selection of the view *except* the one on this dimension.

    Zero counts are kept. Output: ``view_key, dimension, value, rows``.
    """
    # Grouping sets needed: for each view and dimension d, {d} plus the view's other selections.
    flags = views.select(*[F.col(d).isNotNull().alias(d) for d in dims]).distinct().collect()
    patterns = set()
    for r in flags:
        chosen = {d for d in dims if r[d]}
        for d in dims:
            patterns.add(tuple(x for x in dims if x == d or (x in chosen and x != d)))
    patterns = sorted(patterns)
    # Written once, since both the counts and the values present come from it.
    grouped = written_table(aggregate_by_patterns(rows, dims, patterns, [F.count(F.lit(1)).alias("rows")]), "facets")

    # Each aggregate row is read once per grouped dimension d: d's value is the facet value and
    # the other grouped dimensions must equal the view's selections.
    is_grouped = {d: (F.shiftright(F.col(GID), len(dims) - 1 - i) % 2) == 0
                  for i, d in enumerate(dims)}
    per_dim = F.explode(F.array_compact(F.array(*[
        F.when(is_grouped[d], F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")))
        for d in dims]))).alias("f")
    exploded = grouped.select(*dims, GID, "rows", per_dim).select(
        "f.dimension", "f.value", GID, "rows",
        *[F.when(F.col("f.dimension") == d, F.lit(None).cast("string")).otherwise(F.col(d)).alias(d)
          for d in dims])

    # One probe per view and dimension: the view's selections with d removed, and d grouped.
    probe_dims = F.explode(F.array(*[F.lit(d) for d in dims])).alias("dimension")
    probes = views.select(view_key, *dims, probe_dims)
    masked = {d: F.when(F.col("dimension") == d, F.lit(None).cast("string")).otherwise(F.col(d))
              for d in dims}
    grouped_flag = {d: (F.col("dimension") == d) | F.col(d).isNotNull() for d in dims}
    probes = probes.select(view_key, "dimension", *[masked[d].alias(d) for d in dims],
                           _gid_column(dims, grouped_flag).alias(GID))
    cond = ([probes["dimension"] == exploded["dimension"], probes[GID] == exploded[GID]]
            + [probes[d].eqNullSafe(exploded[d]) for d in dims])
    counts = probes.join(exploded, cond, "inner").select(
        probes[view_key], probes["dimension"], exploded["value"], exploded["rows"])

    # Every (view, dimension, value present) gets a row, zero when nothing matches. Each
    # dimension is grouped in at least one grouping set, and every row falls in some group of
    # it, so the present values come from the aggregate instead of a second pass over the rows.
    values = exploded.select("dimension", F.col("value").cast("string").alias("value")).distinct()
    # The dimension alone would be a key of few values, so each value's row is dealt to one of SPREAD
    # tasks per dimension, and the views' rows to all of them.
    view_dims = views.select(view_key, F.explode(F.array(*[F.lit(d) for d in dims])).alias("dimension")).withColumn(
        "__part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = values.withColumn("__part", F.pmod(F.xxhash64("value"), F.lit(SPREAD)).cast("int"))
    universe = view_dims.join(dealt, ["dimension", "__part"])
    return (universe.join(counts, [view_key, "dimension", "value"], "left")
                    .select(view_key, "dimension", "value",
                            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
