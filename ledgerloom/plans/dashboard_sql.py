"""DuckDB statements for the dashboard queries, over the layer chain of
``layers_sql`` and the ``dashboard_views`` table."""

from __future__ import annotations

from ledgerloom.plans.layers_sql import over_layers

_DIMS = ["gender", "name", "status", "risk_segment", "income_range", "city"]
_DEC = "DECIMAL(18,2)"

CUSTOMERS_BY_GENDER_SQL = over_layers(
    "SELECT gender, count(DISTINCT customer_id) AS customers FROM gold_customer_summary GROUP BY gender")

CUSTOMERS_BY_RISK_SQL = over_layers(
    "SELECT risk_segment, count(DISTINCT customer_id) AS customers FROM gold_customer_summary "
    "GROUP BY risk_segment")

CREDIT_BY_YEAR_SQL = over_layers(
    f"SELECT CAST(date_trunc('year', last_txn_date) AS DATE) AS year_start, "
    f"CAST(sum(CAST(total_credit AS {_DEC})) AS DOUBLE) AS total_credit, count(*) AS customers "
    f"FROM gold_customer_summary GROUP BY 1")

DEBIT_BY_YEAR_SQL = over_layers(
    f"SELECT CAST(date_trunc('year', last_txn_date) AS DATE) AS year_start, "
    f"CAST(sum(CAST(total_debit AS {_DEC})) AS DOUBLE) AS total_debit, count(*) AS customers "
    f"FROM gold_customer_summary GROUP BY 1")

_KPIS = f"""
  CAST(coalesce(sum(CAST(s.total_credit AS {_DEC})), 0) AS DOUBLE) AS total_credit,
  CAST(coalesce(sum(CAST(s.total_debit AS {_DEC})), 0) AS DOUBLE) AS total_debit,
  avg(s.customer_age) AS avg_age,
  count(DISTINCT s.customer_id) AS total_customers,
  count(DISTINCT CASE WHEN s.status IN ('ACTIVE', 'UNKNOW') THEN s.customer_id END) AS active_customers,
  count(CASE WHEN s.status = 'INACTIVE' THEN 1 END) AS inactive_customers"""

DASHBOARD_KPIS_SQL = over_layers(f"SELECT {_KPIS} FROM gold_customer_summary s")

CUSTOMER_DETAIL_SQL = over_layers(
    "SELECT customer_id, name, gender, city, status, income_range, risk_segment FROM gold_customer_summary")

CUSTOMER_DETAIL_PAGE_SQL = over_layers(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS position, "
    "customer_id, name, gender, city, status, income_range, risk_segment FROM gold_customer_summary) "
    "WHERE position BETWEEN 51 AND 75")

_MATCH = " AND ".join(f"(v.{d} IS NULL OR v.{d} = s.{d})" for d in _DIMS)

DASHBOARD_VIEW_KPIS_SQL = over_layers(
    f"SELECT v.view_id, {_KPIS} FROM dashboard_views v LEFT JOIN gold_customer_summary s ON {_MATCH} "
    f"GROUP BY v.view_id")


def _facet(dim: str) -> str:
    others = " AND ".join(f"(v.{d} IS NULL OR v.{d} = s.{d})" for d in _DIMS if d != dim)
    return f"""
SELECT v.view_id, '{dim}' AS dimension, vals.value,
       (SELECT count(*) FROM gold_customer_summary s WHERE s.{dim} = vals.value AND {others}) AS rows
FROM dashboard_views v, (SELECT DISTINCT CAST({dim} AS VARCHAR) AS value FROM gold_customer_summary) vals"""


FILTER_FACETS_SQL = over_layers(" UNION ALL ".join(_facet(d) for d in _DIMS))

CUSTOMER_SEGMENTS_CUBE_SQL = over_layers(
    f"SELECT income_range, risk_segment, gender, count(*) AS customers, "
    f"CAST(sum(CAST(total_credit AS {_DEC})) AS DOUBLE) AS total_credit, "
    f"CAST(sum(CAST(total_debit AS {_DEC})) AS DOUBLE) AS total_debit "
    f"FROM gold_customer_summary GROUP BY CUBE (income_range, risk_segment, gender)")

TOP_CUSTOMERS_BY_CREDIT_SQL = over_layers(
    "SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY total_credit DESC, customer_id) AS INTEGER) "
    "AS rank, customer_id, name, total_credit FROM gold_customer_summary) WHERE rank <= 100")

CITY_VOLUME_RANK_SQL = over_layers(
    f"SELECT customer_id, city, CAST(CAST(total_credit AS {_DEC}) - CAST(total_debit AS {_DEC}) AS DOUBLE) AS volume, "
    f"CAST(rank() OVER (PARTITION BY city ORDER BY CAST(total_credit AS {_DEC}) - CAST(total_debit AS {_DEC}) DESC) "
    f"AS INTEGER) AS city_rank FROM gold_customer_summary")

AGE_BAND_SUMMARY_SQL = over_layers(
    "SELECT CAST(floor(customer_age / 10) * 10 AS BIGINT) AS band_start, gender, count(*) AS customers, "
    "avg(total_credit) AS avg_credit, avg(txn_count) AS avg_txn_count FROM gold_customer_summary "
    "GROUP BY 1, 2")
