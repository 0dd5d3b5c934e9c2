"""DuckDB statement for the quarantine replay: the whole flow once as delivered and once with the codes repaired."""

from __future__ import annotations

from ledgerloom.plans.layers_sql import BANK_LAYERS, over_layers

_REPAIRED_FEED = """customer_feed AS (
  SELECT * REPLACE (CASE WHEN upper(income_range) = 'VERY HIGH' THEN 'VERY_HIGH' ELSE income_range END AS income_range,
                    CASE WHEN upper(risk_segment) = 'UNKNOWN' THEN 'UNKNOW' ELSE risk_segment END AS risk_segment)
  FROM main.customer_feed)"""

QUARANTINE_REPLAY_SQL = f"""
SELECT CASE WHEN b.customer_id IS NULL THEN 'ADDED' ELSE 'CHANGED' END AS change, a.*
FROM (WITH {_REPAIRED_FEED}, {BANK_LAYERS.strip()} SELECT * FROM gold_customer_summary) a
LEFT JOIN ({over_layers("SELECT * FROM gold_customer_summary")}) b USING (customer_id)
WHERE a IS DISTINCT FROM b"""
