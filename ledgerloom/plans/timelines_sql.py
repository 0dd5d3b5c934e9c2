"""DuckDB statements for the reports on earlier times, stated the plain way: a search per row or month."""

from __future__ import annotations

from ledgerloom.plans.layers_sql import over_layers

TXN_CUSTOMER_AT_BOOKING_SQL = over_layers("""
SELECT t.txn_id, t.customer_id, t.txn_date, t.txn_amount, v.__START_AT AS version_start, v.city, v.status, v.income_range, v.risk_segment
FROM transactions_current t
LEFT JOIN customer_history_scd2 v ON v.customer_id = t.customer_id
  AND v.__START_AT < t.txn_date + INTERVAL 1 DAY AND (v.__END_AT IS NULL OR v.__END_AT >= t.txn_date + INTERVAL 1 DAY)
WHERE t.customer_id IN (SELECT customer_id FROM customer_history_scd2)""")

ACCOUNT_BALANCE_CONSISTENCY_SQL = over_layers("""
SELECT *, difference = 0 AS consistent FROM (
  SELECT account_id, statement_date, previous_date, CAST(previous_balance AS DOUBLE) AS previous_balance,
         CAST(balance AS DOUBLE) AS closing_balance, CAST(booked AS DOUBLE) AS booked,
         CAST(balance - previous_balance - booked AS DOUBLE) AS difference
  FROM (
    SELECT s.*, coalesce((SELECT sum(CAST(txn_amount AS DECIMAL(18,2))) FROM transactions_current t
                          WHERE t.account_id = s.account_id AND t.txn_date > s.previous_date AND t.txn_date <= s.statement_date), 0) AS booked
    FROM (
      SELECT account_id, statement_date, balance, lag(statement_date) OVER w AS previous_date, lag(balance) OVER w AS previous_balance
      FROM (
        SELECT account_id, statement_date, CAST(closing_balance AS DECIMAL(18,2)) AS balance
        FROM account_statements WHERE statement_date IS NOT NULL AND closing_balance IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id, statement_date ORDER BY issued_at DESC, statement_id DESC) = 1)
      WINDOW w AS (PARTITION BY account_id ORDER BY statement_date)) s
    WHERE previous_date IS NOT NULL))""")

# A balance for every single day, then one row per month.
MONTHLY_AVERAGE_BALANCES_SQL = over_layers("""
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS days, CAST(sum(level) AS DOUBLE) / count(*) AS average_balance,
       CAST(min(level) AS DOUBLE) AS lowest_balance, count(*) FILTER (level < 0) AS overdrawn_days
FROM (
  SELECT d.account_id, d.day, any_value(s.balance) + coalesce(sum(CAST(txn_amount AS DECIMAL(18,2))), 0) AS level
  FROM (SELECT account_id, CAST(unnest(generate_series(min(statement_date), DATE '2026-03-27', INTERVAL 1 DAY)) AS DATE) AS day
        FROM account_statements WHERE closing_balance IS NOT NULL AND statement_date <= DATE '2026-03-27' GROUP BY 1) d
  ASOF JOIN (
    SELECT account_id, statement_date, CAST(closing_balance AS DECIMAL(18,2)) AS balance
    FROM account_statements WHERE statement_date IS NOT NULL AND closing_balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, statement_date ORDER BY issued_at DESC, statement_id DESC) = 1) s
  ON s.account_id = d.account_id AND d.day >= s.statement_date
  LEFT JOIN transactions_current t ON t.account_id = d.account_id AND t.txn_date > s.statement_date AND t.txn_date <= d.day
  GROUP BY 1, 2)
GROUP BY 1, 2""")

_SUM = "CAST(coalesce(sum(CAST(txn_amount AS DECIMAL(18,2))) FILTER (txn_type = '{}'), 0) AS DOUBLE)"
MONTH_CLOSE_RESTATEMENT_SQL = over_layers(f"""
SELECT month_start, coalesce(r.n, 0) AS reported_txns, coalesce(c.n, 0) AS current_txns, coalesce(late, 0) AS late_txns,
       coalesce(r.credits, 0) AS reported_credits, coalesce(c.credits, 0) AS current_credits,
       coalesce(r.debits, 0) AS reported_debits, coalesce(c.debits, 0) AS current_debits
FROM (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start, count(*) AS n, {_SUM.format('CREDIT')} AS credits, {_SUM.format('DEBIT')} AS debits
  FROM transactions_scd2
  WHERE __START_AT <= date_trunc('month', txn_date) + INTERVAL 1 MONTH
    AND (__END_AT IS NULL OR __END_AT > date_trunc('month', txn_date) + INTERVAL 1 MONTH) GROUP BY 1) r
FULL JOIN (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month_start, count(*) AS n, {_SUM.format('CREDIT')} AS credits, {_SUM.format('DEBIT')} AS debits,
         count(*) FILTER (first > date_trunc('month', txn_date) + INTERVAL 1 MONTH) AS late
  FROM transactions_current JOIN (SELECT txn_id, min(__START_AT) AS first FROM transactions_scd2 GROUP BY 1) USING (txn_id) GROUP BY 1) c
USING (month_start)""")
