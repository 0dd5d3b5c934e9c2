"""DuckDB statements stating what each layer of the bank flow returns.

The statements read the landed tables as views named ``customer_feed`` and ``txn_feed`` and are
used by the tests as an independent second implementation. ``BANK_LAYERS`` is a chain of common
table expressions; each constant below selects one layer from it.
"""

from __future__ import annotations

_CUSTOMER_COLS = ["customer_id", "name", "dob", "gender", "city", "join_date", "status", "email",
                  "phone_number", "preferred_channel", "occupation", "income_range",
                  "risk_segment"]
_TXN_COLS = ["account_id", "customer_id", "account_type", "balance", "txn_id", "txn_date",
             "txn_type", "txn_amount", "txn_channel"]
_CUSTOMER_DIM = _CUSTOMER_COLS + ["phone_number_length", "customer_age", "tenure_days",
                                  "tenure_months", "tenure_years", "dof_out_of_range_date_flag"]
_TXN_DIM = _TXN_COLS + ["channel_type", "txn_year", "txn_month", "txn_day", "txn_direction"]
_CUSTOMER_VALUES = [c for c in _CUSTOMER_DIM if c != "customer_id"]
_TXN_VALUES = [c for c in _TXN_DIM if c != "txn_id"]

_EMAIL = r"^[a-zA-Z0-9][a-zA-Z0-9._-]*@[a-zA-Z0-9-]+(\.[a-zA-Z0-9-]+)*\.[a-zA-Z]{2,}$"

# Each customer rule as (name, predicate); NULL-valued predicates are not listed as failures.
CUSTOMER_RULES_SQL = [
    ("valid_customer_id", "customer_id IS NOT NULL"),
    ("valid_customer_name", "name IS NOT NULL"),
    ("valid_dob", "dob IS NOT NULL"),
    ("valid_city", "city IS NOT NULL"),
    ("valid_join_date", "join_date IS NOT NULL"),
    ("valid_email", f"email IS NOT NULL AND regexp_matches(email, '{_EMAIL}')"),
    ("valid_phone", "phone_number IS NOT NULL"),
    ("valid_channel", "preferred_channel IS NOT NULL AND preferred_channel IN ('ONLINE','MOBILE','BRANCH','ATM')"),
    ("valid_occupation", "occupation IS NOT NULL"),
    ("valid_income_range", "income_range IS NOT NULL AND income_range IN ('HIGH','MEDIUM','LOW','VERY_HIGH')"),
    ("valid_risk_segment", "risk_segment IS NOT NULL AND risk_segment IN ('LOW','MEDIUM','HIGH','UNKNOW')"),
    ("valid_gender", "gender IS NOT NULL"),
    ("valid_status", "status IS NOT NULL"),
    ("valid_phone_number_lenght", "phone_number_length = 13"),
]
CUSTOMER_DROP_RULES = [n for n, _ in CUSTOMER_RULES_SQL
                       if n not in ("valid_customer_id", "valid_gender", "valid_status")]

TXN_RULES_SQL = [
    ("valid_account_id", "account_id IS NOT NULL"),
    ("valid_customer_id", "customer_id IS NOT NULL"),
    ("valid_account_type", "account_type IS NOT NULL"),
    ("valid_balance", "balance IS NOT NULL"),
    ("valid_txn_id", "txn_id IS NOT NULL"),
    ("valid_txn_date", "txn_date IS NOT NULL"),
    ("valid_txn_amount", "txn_amount IS NOT NULL"),
    ("valid_txn_channel", "txn_channel IS NOT NULL"),
    ("valid_txn_type", "txn_type IS NOT NULL AND txn_type IN ('DEBIT','CREDIT')"),
    ("valid_transaction", "(txn_type = 'DEBIT' AND txn_amount < 0) OR (txn_type = 'CREDIT' AND txn_amount > 0)"),
]
TXN_DROP_RULES = [n for n, _ in TXN_RULES_SQL if n != "valid_account_id"]


def _failed_rules(rules) -> str:
    items = ", ".join(f"CASE WHEN NOT ({p}) THEN '{n}' END" for n, p in rules)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _all_hold(rules, names) -> str:
    preds = dict(rules)
    return " AND ".join(f"coalesce(({preds[n]}), false)" for n in names)


def _months_between(a: str, b: str) -> str:
    return (f"(12 * (year({a}) - year({b})) + (month({a}) - month({b})) + "
            f"CASE WHEN day({a}) = day({b}) OR ({a} = last_day({a}) AND {b} = last_day({b})) "
            f"THEN 0 ELSE (day({a}) - day({b})) / 31.0 END)")


def _upper(c: str) -> str:
    # Full Unicode upper-casing: DuckDB maps the sharp s to its capital letter, not to 'SS'.
    return f"replace(upper({c}), 'ẞ', 'SS')"


def _round_half_away(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) + 0.5) + 0.0)"


def _history_cte(name: str, source: str, key: str, values: list[str], dims: list[str]) -> str:
    changed = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in values)
    return f"""
{name}_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, file_modified_at
                                 ORDER BY file_name DESC, line_no DESC) AS rn
    FROM {source}) WHERE rn = 1
),
{name}_opened AS (
  SELECT * FROM (
    SELECT *, (row_number() OVER w = 1 OR {changed}) AS opens
    FROM {name}_kept WINDOW w AS (PARTITION BY {key} ORDER BY file_modified_at)
  ) WHERE opens
),
{name} AS (
  SELECT {", ".join(dims)}, file_modified_at AS __START_AT,
         lead(file_modified_at) OVER (PARTITION BY {key} ORDER BY file_modified_at) AS __END_AT
  FROM {name}_opened
)"""


_AS_OF = "DATE '2026-03-27'"
_MB_JOIN = _months_between(_AS_OF, "join_date")

BANK_LAYERS = f"""
clean_customers AS (
  SELECT customer_id, {_upper('name')} AS name, dob,
         CASE WHEN gender = 'M' THEN 'MALE' WHEN gender = 'F' THEN 'FEMALE' ELSE 'UNKNOW' END AS gender,
         {_upper('city')} AS city, join_date,
         CASE WHEN status IS NULL OR trim(status) = '' THEN 'UNKNOW' ELSE {_upper('status')} END AS status,
         lower(email) AS email,
         regexp_replace(phone_number, '[^0-9+]', '', 'g') AS phone_number,
         {_upper('preferred_channel')} AS preferred_channel, occupation,
         {_upper('income_range')} AS income_range, {_upper('risk_segment')} AS risk_segment,
         CAST(length(regexp_replace(phone_number, '[^0-9+]', '', 'g')) AS INTEGER) AS phone_number_length,
         file_name, file_modified_at, line_no, current_timestamp AS inserted_at
  FROM customer_feed
),
bronze_customers AS (
  SELECT * FROM clean_customers WHERE {_all_hold(CUSTOMER_RULES_SQL, CUSTOMER_DROP_RULES)}
),
quarantine_customers AS (
  SELECT * FROM (SELECT *, {_failed_rules(CUSTOMER_RULES_SQL)} AS failed_rules FROM clean_customers)
  WHERE len(failed_rules) > 0
),
silver_customers AS (
  SELECT *,
         CAST(floor({_months_between(_AS_OF, "dob")} / 12) AS BIGINT) AS customer_age,
         CAST({_AS_OF} - join_date AS INTEGER) AS tenure_days,
         CAST({_round_half_away(_MB_JOIN)} AS DOUBLE) AS tenure_months,
         CAST({_round_half_away(_MB_JOIN + " / 12")} AS DOUBLE) AS tenure_years,
         (dob < DATE '1900-01-01' OR dob > {_AS_OF}) AS dof_out_of_range_date_flag,
         current_timestamp AS transformation_date
  FROM bronze_customers
),
customers_scd1 AS (
  SELECT {", ".join(_CUSTOMER_DIM)} FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY file_modified_at DESC, file_name DESC, line_no DESC) AS rn
    FROM silver_customers) WHERE rn = 1
),
{_history_cte("customer_history_scd2", "silver_customers", "customer_id", _CUSTOMER_VALUES, _CUSTOMER_DIM).strip()},
clean_transactions AS (
  SELECT account_id, customer_id, {_upper('account_type')} AS account_type, balance, txn_id, txn_date,
         CASE WHEN {_upper('txn_type')} = 'DEBITT' THEN 'DEBIT'
              WHEN {_upper('txn_type')} = 'CREDIIT' THEN 'CREDIT' ELSE {_upper('txn_type')} END AS txn_type,
         txn_amount,
         CASE WHEN txn_channel IS NULL OR trim(txn_channel) = '' THEN 'UNKNOW' ELSE {_upper('txn_channel')} END AS txn_channel,
         file_name, file_modified_at, line_no, current_timestamp AS inserted_at
  FROM txn_feed
),
bronze_transactions AS (
  SELECT * FROM clean_transactions WHERE {_all_hold(TXN_RULES_SQL, TXN_DROP_RULES)}
),
quarantine_transactions AS (
  SELECT * FROM (SELECT *, {_failed_rules(TXN_RULES_SQL)} AS failed_rules FROM clean_transactions)
  WHERE len(failed_rules) > 0
),
silver_transactions AS (
  SELECT *,
         CASE WHEN txn_channel IN ('ATM', 'BRANCH') THEN 'PHYSICAL' ELSE 'DIGITAL' END AS channel_type,
         CAST(year(txn_date) AS INTEGER) AS txn_year, CAST(month(txn_date) AS INTEGER) AS txn_month,
         CAST(day(txn_date) AS INTEGER) AS txn_day,
         CASE WHEN txn_type = 'DEBIT' THEN 'OUT' ELSE 'IN' END AS txn_direction,
         current_timestamp AS transformation_date
  FROM bronze_transactions
),
{_history_cte("transactions_scd2", "silver_transactions", "txn_id", _TXN_VALUES, _TXN_DIM).strip()},
transactions_current AS (
  SELECT * FROM transactions_scd2 WHERE __END_AT IS NULL
),
gold_customer_transactions AS (
  SELECT c.*, {", ".join("t." + x for x in _TXN_DIM + ["__START_AT", "__END_AT"] if x != "customer_id")}
  FROM customers_scd1 c JOIN transactions_current t USING (customer_id)
),
gold_measures AS (
  SELECT customer_id,
         count(DISTINCT account_id) AS account_count, count(*) AS txn_count,
         CAST(coalesce(sum(CASE WHEN txn_type = 'CREDIT' THEN CAST(txn_amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS total_credit,
         CAST(coalesce(sum(CASE WHEN txn_type = 'DEBIT' THEN CAST(txn_amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS total_debit,
         sum(CAST(CAST(txn_amount AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS cents,
         count(txn_amount) AS n_amounts,
         min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
         count(DISTINCT txn_channel) AS channels_used
  FROM gold_customer_transactions GROUP BY customer_id
),
gold_customer_summary AS (
  SELECT c.customer_id, c.name, c.gender, c.city, c.status, c.income_range, c.risk_segment,
         c.customer_age, c.tenure_months, c.tenure_years,
         m.account_count, m.txn_count, m.total_credit, m.total_debit,
         CAST(sign(m.cents) * ((2 * abs(m.cents) + m.n_amounts) // (2 * m.n_amounts)) AS DOUBLE) / 100 AS avg_txn_amount,
         m.first_txn_date, m.last_txn_date, m.channels_used
  FROM customers_scd1 c JOIN gold_measures m USING (customer_id)
)
"""


def over_layers(select: str) -> str:
    """A statement selecting from the layer chain."""
    return f"WITH {BANK_LAYERS.strip()}\n{select}"


CLEAN_CUSTOMERS_SQL = over_layers("SELECT * FROM clean_customers")
CLEAN_TRANSACTIONS_SQL = over_layers("SELECT * FROM clean_transactions")
BRONZE_CUSTOMERS_SQL = over_layers("SELECT * FROM bronze_customers")
QUARANTINE_CUSTOMERS_SQL = over_layers("SELECT * FROM quarantine_customers")
BRONZE_TRANSACTIONS_SQL = over_layers("SELECT * FROM bronze_transactions")
QUARANTINE_TRANSACTIONS_SQL = over_layers("SELECT * FROM quarantine_transactions")
SILVER_CUSTOMERS_SQL = over_layers("SELECT * FROM silver_customers")
SILVER_TRANSACTIONS_SQL = over_layers("SELECT * FROM silver_transactions")
CUSTOMERS_SCD1_SQL = over_layers("SELECT * FROM customers_scd1")
CUSTOMER_HISTORY_SCD2_SQL = over_layers("SELECT * FROM customer_history_scd2")
TRANSACTIONS_SCD2_SQL = over_layers("SELECT * FROM transactions_scd2")
TRANSACTIONS_CURRENT_SQL = over_layers("SELECT * FROM transactions_current")
TRANSACTIONS_AS_OF_SQL = over_layers(
    "SELECT * FROM transactions_scd2 WHERE __START_AT <= TIMESTAMPTZ '2025-06-30 00:00:00+00' "
    "AND (__END_AT IS NULL OR __END_AT > TIMESTAMPTZ '2025-06-30 00:00:00+00')")
GOLD_CUSTOMER_TRANSACTIONS_SQL = over_layers("SELECT * FROM gold_customer_transactions")
GOLD_CUSTOMER_SUMMARY_SQL = over_layers("SELECT * FROM gold_customer_summary")


def _change_log(history: str, key: str, columns: list[str]) -> str:
    lags = ", ".join(f"lag({c}) OVER w AS old_{c}" for c in columns)
    parts = " UNION ALL ".join(
        f"SELECT {key}, changed_at, '{c}' AS column_name, CAST(old_{c} AS VARCHAR) AS old_value, "
        f"CAST({c} AS VARCHAR) AS new_value FROM pairs WHERE n > 1 AND {c} IS DISTINCT FROM old_{c}"
        for c in columns)
    return over_layers(
        f", pairs AS (SELECT {key}, __START_AT AS changed_at, {', '.join(columns)}, {lags}, "
        f"row_number() OVER w AS n FROM {history} WINDOW w AS (PARTITION BY {key} ORDER BY __START_AT))\n"
        f"{parts}")


CUSTOMER_CHANGE_LOG_SQL = _change_log("customer_history_scd2", "customer_id", _CUSTOMER_COLS[1:])
TXN_CORRECTION_LOG_SQL = _change_log(
    "transactions_scd2", "txn_id",
    ["account_id", "customer_id", "account_type", "balance", "txn_date", "txn_type", "txn_amount",
     "txn_channel"])
