"""DuckDB statement for the erasure: the whole flow over all feed rows and over those that remain."""

from __future__ import annotations

from ledgerloom.plans.audits_sql import FLOW_ROW_COUNTS_SQL
from ledgerloom.plans.layers_sql import over_layers

_INACTIVE = over_layers("SELECT customer_id FROM customers_scd1 WHERE status = 'INACTIVE'")
_REMAINING = ", ".join(f"""{feed} AS (
  SELECT * FROM main.{feed} WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM inactive))""" for feed in ("customer_feed", "txn_feed"))

CUSTOMER_ERASURE_SQL = f"""
WITH inactive AS MATERIALIZED ({_INACTIVE})
SELECT dataset, b.row_count AS rows_before, a.row_count AS rows_after
FROM ({FLOW_ROW_COUNTS_SQL}) b
JOIN (WITH {_REMAINING} SELECT * FROM ({FLOW_ROW_COUNTS_SQL})) a USING (dataset)"""
