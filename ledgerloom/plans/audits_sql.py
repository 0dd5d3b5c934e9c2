"""DuckDB statements for the landing and rule audits, over ``layers_sql``."""

from __future__ import annotations

from ledgerloom.plans.layers_sql import (CUSTOMER_RULES_SQL, TXN_RULES_SQL, _CUSTOMER_COLS,
                                         _TXN_COLS, _failed_rules, over_layers)

_EMAIL_RULE = r"^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(\.[a-zA-Z0-9-]+)*\.[a-zA-Z]{2,}$"
_EMAIL_VALIDATOR = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"


def _first_line(table: str) -> str:
    return (f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no) AS rn_line "
            f"FROM {table}) WHERE rn_line = 1)")


DUPLICATE_LANDED_ROWS_SQL = over_layers(
    "SELECT 'customers' AS dataset, file_name, line_no, count(*) AS copies FROM customer_feed "
    "GROUP BY 2, 3 HAVING count(*) > 1 UNION ALL "
    "SELECT 'transactions', file_name, line_no, count(*) FROM txn_feed GROUP BY 2, 3 HAVING count(*) > 1")


def _conflicts(table: str, key: str, cols: list[str], dataset: str) -> str:
    row = "(" + ", ".join(cols) + ")"
    return (f"SELECT '{dataset}' AS dataset, file_name, {key} AS key_id, count(DISTINCT {row}) AS versions, "
            f"max(line_no) AS last_line FROM {_first_line(table)} WHERE {key} IS NOT NULL "
            f"GROUP BY 2, 3 HAVING count(DISTINCT {row}) > 1")


CONFLICTING_VERSIONS_IN_FILE_SQL = over_layers(
    _conflicts("customer_feed", "customer_id", _CUSTOMER_COLS, "customers") + " UNION ALL " +
    _conflicts("txn_feed", "txn_id", _TXN_COLS, "transactions"))

LATE_TRANSACTIONS_SQL = over_layers(
    f"SELECT file_name, line_no, txn_id, txn_date, CAST(timezone('UTC', file_modified_at) AS DATE) AS arrival_date, "
    f"CAST(CAST(timezone('UTC', file_modified_at) AS DATE) - txn_date AS INTEGER) AS lag_days "
    f"FROM {_first_line('txn_feed')} WHERE txn_date IS NOT NULL "
    f"AND CAST(timezone('UTC', file_modified_at) AS DATE) - txn_date > 30")


def _inventory(table: str, key: str, dataset: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, file_name, max(file_modified_at) AS file_modified_at, "
            f"count(*) AS rows, count(DISTINCT line_no) AS lines, min(line_no) AS first_line, "
            f"max(line_no) AS last_line, count(DISTINCT {key}) AS distinct_keys FROM {table} GROUP BY 2")


LANDING_FILE_INVENTORY_SQL = over_layers(
    _inventory("customer_feed", "customer_id", "customers") + " UNION ALL " +
    _inventory("txn_feed", "txn_id", "transactions"))

EMAIL_FORMAT_CHECK_SQL = over_layers(
    f"SELECT file_name, line_no, customer_id, lower(email) AS email, "
    f"coalesce(regexp_matches(lower(email), '{_EMAIL_RULE}'), false) AS rule_valid, "
    f"coalesce(regexp_matches(lower(email), '{_EMAIL_VALIDATOR}'), false) AS udf_valid "
    f"FROM {_first_line('customer_feed')}")


def _metrics(table: str, rules, dataset: str) -> str:
    fails = {"valid_account_id"} | ({"valid_customer_id"} if dataset == "customers" else set())
    warns = {"valid_gender", "valid_status"}
    parts = []
    for name, pred in rules:
        action = "fail" if name in fails else "warn" if name in warns else "drop"
        parts.append(f"SELECT '{dataset}' AS dataset, '{name}' AS rule, '{action}' AS action, "
                     f"count(*) FILTER (WHERE coalesce(({pred}), false)) AS passed, "
                     f"count(*) FILTER (WHERE NOT coalesce(({pred}), false)) AS failed FROM {table}")
    return " UNION ALL ".join(parts)


EXPECTATION_METRICS_SQL = over_layers(
    _metrics("clean_customers", CUSTOMER_RULES_SQL, "customers") + " UNION ALL " +
    _metrics("clean_transactions", TXN_RULES_SQL, "transactions"))

_QUARANTINES = ("(SELECT 'customers' AS dataset, file_name, line_no, failed_rules FROM quarantine_customers "
                "UNION ALL SELECT 'transactions', file_name, line_no, failed_rules FROM quarantine_transactions)")

QUARANTINE_REASON_COMBOS_SQL = over_layers(
    f"SELECT dataset, array_to_string(failed_rules, ',') AS failed_rules, count(*) AS lines FROM ("
    f"SELECT *, row_number() OVER (PARTITION BY dataset, file_name, line_no) AS rn FROM {_QUARANTINES}) "
    f"WHERE rn = 1 GROUP BY 1, 2")

RULE_FAILURES_BY_FILE_SQL = over_layers(
    f"SELECT dataset, file_name, rule, count(DISTINCT line_no) AS failed_lines FROM ("
    f"SELECT dataset, file_name, line_no, unnest(failed_rules) AS rule FROM {_QUARANTINES}) GROUP BY 1, 2, 3")

_REPAIRED = ("SELECT * REPLACE (CASE WHEN income_range = 'VERY HIGH' THEN 'VERY_HIGH' ELSE income_range END "
             "AS income_range, CASE WHEN risk_segment = 'UNKNOWN' THEN 'UNKNOW' ELSE risk_segment END "
             "AS risk_segment) FROM " + _first_line("quarantine_customers"))

REPAIR_AND_REVALIDATE_SQL = over_layers(
    f"SELECT file_name, line_no, customer_id, income_range, risk_segment, remaining_rules, "
    f"len(remaining_rules) = 0 AS now_valid FROM (SELECT *, {_failed_rules(CUSTOMER_RULES_SQL)} "
    f"AS remaining_rules FROM ({_REPAIRED}))")

RANGE_RULE_CHECK_SQL = over_layers(
    f"SELECT 'customers' AS dataset, file_name, line_no, 'age_range' AS rule, CAST(customer_age AS DOUBLE) AS value "
    f"FROM {_first_line('silver_customers')} WHERE customer_age < 18 OR customer_age > 120 UNION ALL "
    f"SELECT 'transactions', file_name, line_no, 'amount_range', txn_amount "
    f"FROM {_first_line('silver_transactions')} WHERE abs(txn_amount) > 1000000")

ACCOUNT_ATTRIBUTE_CONFLICTS_SQL = over_layers(
    "SELECT account_id, count(DISTINCT customer_id) AS customer_ids, count(DISTINCT account_type) AS account_types "
    "FROM bronze_transactions GROUP BY 1 HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT account_type) > 1")

FLOW_ROW_COUNTS_SQL = over_layers(" UNION ALL ".join(
    f"SELECT '{name}' AS dataset, count(*) AS row_count FROM {table}" for name, table in [
        ("customer_landing", "customer_feed"), ("customer_bronze", "bronze_customers"),
        ("customer_quarantine", "quarantine_customers"), ("customer_silver", "silver_customers"),
        ("customer_scd1", "customers_scd1"), ("txn_landing", "txn_feed"),
        ("txn_bronze", "bronze_transactions"), ("txn_quarantine", "quarantine_transactions"),
        ("txn_silver", "silver_transactions"), ("txn_scd2", "transactions_scd2"),
        ("txn_current", "transactions_current"), ("gold_join", "gold_customer_transactions"),
        ("gold_summary", "gold_customer_summary")]))

RAW_WARN_RULE_COUNTS_SQL = over_layers(
    "SELECT 'customers' AS dataset, 'valid_gender' AS rule, 'warn' AS action, "
    "count(gender) AS passed, count(*) - count(gender) AS failed FROM customer_feed UNION ALL "
    "SELECT 'customers', 'valid_status', 'warn', count(status), count(*) - count(status) FROM customer_feed")


def _trend(table: str, rules, dataset: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, arrival_date, rule, count(*) AS failed_lines, "
            f"any_value(landed) AS landed_lines, count(*) / any_value(landed) AS failed_share FROM ("
            f"SELECT CAST(timezone('UTC', file_modified_at) AS DATE) AS arrival_date, "
            f"unnest({_failed_rules(rules)}) AS rule, "
            f"count(*) OVER (PARTITION BY CAST(timezone('UTC', file_modified_at) AS DATE)) AS landed "
            f"FROM {_first_line(table)}) GROUP BY 1, 2, 3")


QUARANTINE_TREND_DAILY_SQL = over_layers(
    _trend("clean_customers", CUSTOMER_RULES_SQL, "customers") + " UNION ALL " +
    _trend("clean_transactions", TXN_RULES_SQL, "transactions"))


def _outcomes(dataset: str, kind: str, key: str, match: str) -> str:
    later = "(b.file_modified_at, b.file_name, b.line_no) > (a.file_modified_at, a.file_name, a.line_no)"
    return f"""
SELECT DISTINCT '{dataset}' AS dataset, file_name, line_no, {key} AS key_id,
       CASE WHEN EXISTS (SELECT 1 FROM quarantine_{kind} q WHERE q.file_name = a.file_name AND q.line_no = a.line_no) THEN 'QUARANTINED'
            WHEN EXISTS (SELECT 1 FROM bronze_{kind} b WHERE b.{key} = a.{key} AND {later}) THEN 'SUPERSEDED'
            WHEN a.customer_id NOT IN (SELECT customer_id FROM {match}) THEN 'UNMATCHED' ELSE 'GOLD' END AS outcome
FROM clean_{kind} a"""


LANDED_LINE_OUTCOMES_SQL = over_layers(
    _outcomes("customers", "customers", "customer_id", "transactions_current") + " UNION ALL " +
    _outcomes("transactions", "transactions", "txn_id", "customers_scd1"))


def _codes(feed: str, dataset: str, columns: list[str]) -> str:
    month = "CAST(date_trunc('month', timezone('UTC', file_modified_at)) AS DATE)"
    return " UNION ALL ".join(f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, {month} AS month_start, {c} AS value FROM {_first_line(feed)}"
                              for c in columns)


_FEED_CODES = [("customer_feed", "customers", ["gender", "city", "status", "preferred_channel", "occupation", "income_range", "risk_segment"]),
               ("txn_feed", "transactions", ["account_type", "txn_type", "txn_channel"])]
# Every month is set against every value that the column ever had.
CODE_DRIFT_MONTHLY_SQL = f"""
WITH landed AS ({" UNION ALL ".join(_codes(*f) for f in _FEED_CODES)}),
months AS (SELECT dataset, column_name, month_start, count(*) AS lines FROM landed GROUP BY ALL),
known AS (SELECT dataset, column_name, value, min(month_start) AS first_month FROM landed GROUP BY ALL),
shares AS (
  SELECT m.*, k.first_month, (SELECT count(*) FROM landed l WHERE l.dataset = m.dataset AND l.column_name = m.column_name
                              AND l.month_start = m.month_start AND l.value IS NOT DISTINCT FROM k.value) AS n, k.value
  FROM months m JOIN known k USING (dataset, column_name))
SELECT dataset, column_name, month_start, any_value(lines) AS lines, count(*) FILTER (n > 0) AS distinct_values,
       count(*) FILTER (first_month = month_start) AS new_values, sum(abs(n / lines - before)) / 2 AS drift
FROM (SELECT *, lag(n / lines) OVER (PARTITION BY dataset, column_name, value ORDER BY month_start) AS before FROM shares)
GROUP BY ALL"""
