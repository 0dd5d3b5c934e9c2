"""Data-quality expectations: named boolean rules with an action, enforced on DataFrames.

A rule *holds* for a row only when its predicate is TRUE.

* ``warn`` rules only count violations,
* ``drop`` rules remove violating rows from the accepted output,
* ``fail`` rules abort the whole load before anything is written.

Rejected rows go to a quarantine output that names, in declaration order, every rule whose
predicate is FALSE. Everything here is a projection, filter or single aggregate over the batch,
so it runs inside whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Rule:
    """An expectation: ``predicate`` is a SQL boolean expression, a Column, or a function
    building the Column (so rule sets can be declared before a session exists)."""

    name: str
    predicate: str | Column | Callable[[], Column]
    action: str = DROP

    def column(self) -> Column:
        if isinstance(self.predicate, str):
            return F.expr(self.predicate)
        if isinstance(self.predicate, Column):
            return self.predicate
        return self.predicate()

    def holds(self) -> Column:
        """TRUE only where the predicate is TRUE (NULL counts as not holding)."""
        return F.coalesce(self.column(), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule is violated; nothing of the batch may be written."""

    def __init__(self, rule: str, violations: int | None = None, scope: str = ""):
        self.rule = rule
        self.violations = violations
        where = f" in {scope}" if scope else ""
        count = f"{violations} row(s)" if violations is not None else "at least one row"
        super().__init__(f"expectation {rule!r} failed{where}: {count} violate it")


def of_action(rules: Sequence[Rule], action: str) -> list[Rule]:
    return [r for r in rules if r.action == action]


def check_fail_rules(df: DataFrame, rules: Sequence[Rule], scope: str = "") -> None:
    """Raise ``ExpectationFailed`` if any row of the whole batch violates a fail rule.

    This is a separate job over the batch, run before any write: a per-row guard inside the
    write plan can be pruned or bypassed by predicate pushdown, which would let a bad row through.
    """
    for rule in of_action(rules, FAIL):
        if not df.filter(~rule.holds()).isEmpty():
            raise ExpectationFailed(rule.name, scope=scope)


def failed_rules_column(rules: Sequence[Rule], null_fails: bool = False) -> Column:
    """Names of the rules whose predicate is FALSE, in declaration order.

    A predicate that evaluates to NULL is not listed unless ``null_fails`` is set.
    """
    names = [
        F.when(~r.holds() if null_fails else ~r.column(), F.lit(r.name))
        for r in rules
    ]
    return F.array_compact(F.array(*names))


def accepted(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows for which every drop rule holds (fail rules are checked separately, warn rules kept)."""
    keep = F.lit(True)
    for rule in of_action(rules, DROP):
        keep = keep & rule.holds()
    return df.filter(keep)


def quarantined(df: DataFrame, rules: Sequence[Rule], column: str = "failed_rules",
                null_fails: bool = False) -> DataFrame:
    """Rows breaking at least one rule, whatever its action, with the broken rules' names."""
    return (df.withColumn(column, failed_rules_column(rules, null_fails))
              .filter(F.size(F.col(column)) > 0))


def rule_metrics(df: DataFrame, rules: Sequence[Rule], dataset: str) -> DataFrame:
    """One row per rule: ``dataset, rule, action, passed, failed``.

    ``passed`` counts rows where the predicate is TRUE, ``failed`` the rest (FALSE or NULL).
    One aggregate over the batch computes every rule; partial counts combine map-side.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(r.holds()).alias(f"__r{i}") for i, r in enumerate(rules)]
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 F.col(f"__r{i}").alias("passed"))
        for i, r in enumerate(rules)
    ])).alias("m")
    return (counts.select(F.col("__rows"), stacked)
                  .select(F.lit(dataset).alias("dataset"), "m.rule", "m.action",
                          F.col("m.passed").cast("bigint").alias("passed"),
                          (F.col("__rows") - F.col("m.passed")).cast("bigint").alias("failed")))
