"""DuckDB statement for the run report: the tables before and after each run, built anew and compared."""

from __future__ import annotations

from ledgerloom.plans.layers_sql import _CUSTOMER_VALUES, _TXN_VALUES, over_layers


def _dataset(name: str, feed: str, kind: str, key: str, values: list[str]) -> str:
    latest = f"arg_max(row({', '.join(values)}), row(file_modified_at, file_name, line_no))"
    run = "CAST(date_trunc('month', file_modified_at) AS DATE)"
    return f"""
SELECT m.run_month, '{name}' AS dataset, landed,
       (SELECT count(*) FROM bronze_{kind} WHERE {run} = m.run_month) AS accepted,
       (SELECT count(*) FROM quarantine_{kind} WHERE {run} = m.run_month) AS quarantined, 0 AS warned,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated
FROM (SELECT {run} AS run_month, count(*) AS landed FROM {feed} GROUP BY 1) m
LEFT JOIN (
  SELECT run_month, count(*) FILTER (b.key IS NULL) AS inserted, count(*) FILTER (b.key IS NOT NULL AND a.v IS DISTINCT FROM b.v) AS updated
  FROM (SELECT run_month, {key} AS key, {latest} AS v FROM silver_{kind} JOIN (SELECT DISTINCT {run} AS run_month FROM {feed}) r ON {run} <= r.run_month GROUP BY ALL) a
  LEFT JOIN (SELECT run_month, {key} AS key, {latest} AS v FROM silver_{kind} JOIN (SELECT DISTINCT {run} AS run_month FROM {feed}) r ON {run} < r.run_month GROUP BY ALL) b
  USING (run_month, key) GROUP BY 1) USING (run_month)"""


INCREMENTAL_RUN_REPORT_SQL = over_layers(
    _dataset("customers", "customer_feed", "customers", "customer_id", _CUSTOMER_VALUES) + " UNION ALL " +
    _dataset("transactions", "txn_feed", "transactions", "txn_id", _TXN_VALUES))
