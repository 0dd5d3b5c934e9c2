"""DuckDB statements for the exact activity analytics, over ``layers_sql``."""

from __future__ import annotations

from ledgerloom.plans.layers_sql import over_layers

_DEC = "DECIMAL(18,2)"


def _money(expr: str) -> str:
    return f"CAST(coalesce(sum(CAST({expr} AS {_DEC})), 0) AS DOUBLE)"


_CREDITS = _money("CASE WHEN txn_type = 'CREDIT' THEN txn_amount END")
_DEBITS = _money("CASE WHEN txn_type = 'DEBIT' THEN txn_amount END")
_SPEND = _money("CASE WHEN t.txn_type = 'DEBIT' THEN t.txn_amount END")


ACCOUNT_MONTHLY_ACTIVITY_SQL = over_layers(
    f"SELECT account_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start, count(*) AS txn_count, "
    f"{_CREDITS} AS credits, "
    f"{_DEBITS} AS debits, "
    f"{_money('txn_amount')} AS net FROM transactions_current GROUP BY 1, 2")

CHANNEL_MIX_MONTHLY_SQL = over_layers(
    f"SELECT *, txn_count / sum(txn_count) OVER (PARTITION BY month_start) AS share FROM ("
    f"SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start, channel_type, count(*) AS txn_count, "
    f"{_money('abs(txn_amount)')} AS volume FROM transactions_current GROUP BY 1, 2)")

DAILY_TXN_TOTALS_SQL = over_layers(
    f"SELECT txn_date, txn_direction, count(*) AS txn_count, {_money('txn_amount')} AS amount "
    f"FROM transactions_current GROUP BY 1, 2")

RUNNING_BALANCE_SQL = over_layers(
    f"SELECT txn_id, account_id, txn_date, txn_amount, CAST(sum(CAST(txn_amount AS {_DEC})) OVER ("
    f"PARTITION BY account_id ORDER BY txn_date, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    f"AS DOUBLE) AS running_net FROM transactions_current WHERE txn_date IS NOT NULL")

ROLLING_7DAY_SPEND_SQL = over_layers(
    f"SELECT d.account_id, d.txn_date, "
    f"{_SPEND} AS spend_7d, count(*) AS txns_7d "
    f"FROM (SELECT DISTINCT account_id, txn_date FROM transactions_current) d "
    f"JOIN transactions_current t ON t.account_id = d.account_id "
    f"AND t.txn_date BETWEEN d.txn_date - INTERVAL 6 DAY AND d.txn_date GROUP BY 1, 2")

AMOUNT_OUTLIERS_SQL = over_layers(
    "SELECT t.txn_id, t.account_id, t.txn_amount, s.m AS account_mean, s.sd AS account_std, "
    "(t.txn_amount - s.m) / s.sd AS z FROM transactions_current t JOIN ("
    "SELECT account_id, avg(txn_amount) AS m, stddev_pop(txn_amount) AS sd FROM transactions_current "
    "GROUP BY 1 HAVING count(*) >= 10) s USING (account_id) "
    "WHERE s.sd > 0 AND abs(t.txn_amount - s.m) > 3 * s.sd")

DORMANT_ACCOUNTS_SQL = over_layers(
    "SELECT account_id, max(txn_date) AS last_txn_date, "
    "CAST(DATE '2026-03-27' - max(txn_date) AS INTEGER) AS days_inactive FROM transactions_current "
    "GROUP BY 1 HAVING DATE '2026-03-27' - max(txn_date) > 180")

ACCOUNT_LATEST_BALANCE_SQL = over_layers(
    "SELECT account_id, customer_id, account_type, balance, txn_date AS as_of_date FROM ("
    "SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY txn_date DESC, txn_id DESC) AS rn "
    "FROM transactions_current) WHERE rn = 1")

CUSTOMER_360_SQL = over_layers(
    "SELECT c.customer_id, c.name, c.status, coalesce(list({'account_id': a.account_id, "
    "'account_type': a.account_type, 'txn_count': a.txn_count, 'last_txn_date': a.last_txn_date} "
    "ORDER BY a.account_id) FILTER (WHERE a.account_id IS NOT NULL), []) AS accounts "
    "FROM customers_scd1 c LEFT JOIN ("
    "SELECT customer_id, account_id, arg_max(account_type, (txn_date, txn_id)) AS account_type, "
    "count(*) AS txn_count, max(txn_date) AS last_txn_date FROM transactions_current GROUP BY 1, 2) a "
    "USING (customer_id) GROUP BY 1, 2, 3")

JOIN_COHORT_ACTIVITY_SQL = over_layers(
    "SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month, count(*) AS customers, "
    "count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM transactions_current)) AS with_transactions, "
    "with_transactions / customers AS rate FROM customers_scd1 GROUP BY 1")

NEW_CUSTOMERS_MONTHLY_SQL = over_layers(
    "SELECT month_start, new_customers, CAST(sum(new_customers) OVER (ORDER BY month_start) AS BIGINT) "
    "AS cumulative FROM (SELECT CAST(date_trunc('month', join_date) AS DATE) AS month_start, "
    "count(*) AS new_customers FROM customers_scd1 WHERE join_date IS NOT NULL GROUP BY 1)")

ORPHAN_TRANSACTIONS_SQL = over_layers(
    "SELECT txn_id, account_id, customer_id, txn_date, txn_amount FROM transactions_current "
    "WHERE customer_id NOT IN (SELECT customer_id FROM customers_scd1)")

CUSTOMERS_WITHOUT_TRANSACTIONS_SQL = over_layers(
    "SELECT customer_id, name, join_date, status FROM customers_scd1 "
    "WHERE customer_id NOT IN (SELECT customer_id FROM transactions_current)")

STATUS_TRANSITIONS_SQL = over_layers(
    "SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT customer_id) AS customers "
    "FROM (SELECT customer_id, lag(status) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS from_status, "
    "status AS to_status, row_number() OVER (PARTITION BY customer_id ORDER BY __START_AT) AS n "
    "FROM customer_history_scd2) WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2")

# The watermark of each delivered file is a window over the files delivered before it.
DAILY_TXN_TOTALS_STREAM_SQL = over_layers(""", lines AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS rn_l
                         FROM silver_transactions) WHERE rn_l = 1),
files AS (SELECT file_modified_at, file_name, max(txn_date) AS fmax FROM lines GROUP BY 1, 2),
marks AS (SELECT file_modified_at, file_name,
                 max(fmax) OVER (ORDER BY file_modified_at, file_name
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 30 DAY AS wm
          FROM files)
SELECT txn_date, txn_direction, count(*) AS txn_count,
       CAST(sum(CAST(txn_amount AS DECIMAL(18,2))) AS DOUBLE) AS amount
FROM lines JOIN marks USING (file_modified_at, file_name)
WHERE wm IS NULL OR txn_date >= CAST(wm AS DATE)
GROUP BY 1, 2""")
