"""Every layer of the bank flow against its DuckDB statement, on two data folders."""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import layers, layers_sql
from tests.rowcompare import assert_same_rows

LAYERS = {
    "clean_customers": layers_sql.CLEAN_CUSTOMERS_SQL,
    "clean_transactions": layers_sql.CLEAN_TRANSACTIONS_SQL,
    "bronze_customers": layers_sql.BRONZE_CUSTOMERS_SQL,
    "quarantine_customers": layers_sql.QUARANTINE_CUSTOMERS_SQL,
    "bronze_transactions": layers_sql.BRONZE_TRANSACTIONS_SQL,
    "quarantine_transactions": layers_sql.QUARANTINE_TRANSACTIONS_SQL,
    "silver_customers": layers_sql.SILVER_CUSTOMERS_SQL,
    "silver_transactions": layers_sql.SILVER_TRANSACTIONS_SQL,
    "customers_scd1": layers_sql.CUSTOMERS_SCD1_SQL,
    "customer_history_scd2": layers_sql.CUSTOMER_HISTORY_SCD2_SQL,
    "transactions_scd2": layers_sql.TRANSACTIONS_SCD2_SQL,
    "transactions_current": layers_sql.TRANSACTIONS_CURRENT_SQL,
    "transactions_as_of": layers_sql.TRANSACTIONS_AS_OF_SQL,
    "gold_customer_transactions": layers_sql.GOLD_CUSTOMER_TRANSACTIONS_SQL,
    "gold_customer_summary": layers_sql.GOLD_CUSTOMER_SUMMARY_SQL,
    "customer_change_log": layers_sql.CUSTOMER_CHANGE_LOG_SQL,
    "txn_correction_log": layers_sql.TXN_CORRECTION_LOG_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(LAYERS))
def test_layer_matches_duckdb(spark, duck_factory, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(layers, name)(spark, data_dir)
    assert_same_rows(df, duck_factory(data_dir), LAYERS[name])


def test_accepted_plus_quarantined_is_landed(spark, medium_dir):
    flow = layers.BankFlow(spark, medium_dir)
    assert (flow.bronze_customers.count() + flow.quarantine_customers.count()
            == flow.customer_feed.count())
    assert (flow.bronze_transactions.count() + flow.quarantine_transactions.count()
            == flow.txn_feed.count())


def test_history_laws(spark, medium_dir):
    flow = layers.BankFlow(spark, medium_dir)
    hist = flow.transactions_scd2
    assert hist.filter("__END_AT IS NULL").groupBy("txn_id").count().filter("count > 1").isEmpty()
    assert hist.filter("__END_AT IS NOT NULL AND __END_AT <= __START_AT").isEmpty()
    open_customers = flow.customer_history.filter("__END_AT IS NULL").drop("__START_AT", "__END_AT")
    assert open_customers.exceptAll(flow.customers_scd1).isEmpty()
    assert flow.customers_scd1.exceptAll(open_customers).isEmpty()
