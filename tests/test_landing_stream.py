"""Incremental landing of delivered CSV files: each file once, across runs and restarts."""

from __future__ import annotations

import os
import tempfile

from ledgerloom.plans import landing


def _deliver(root, name, lines):
    folder = os.path.join(root, "landing", "customers")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("".join(lines))


def test_each_file_lands_once(spark):
    # Made-up customer deliveries.
    root = tempfile.mkdtemp(prefix="ledgerloom-landing-in-")
    tables = tempfile.mkdtemp(prefix="ledgerloom-landing-out-")
    header = "CUSTOMER_ID,NAME,DOB,GENDER,CITY,JOIN_DATE,STATUS,EMAIL,PHONE_NUMBER,PREFERRED_CHANNEL,OCCUPATION,INCOME_RANGE,RISK_SEGMENT\n"
    _deliver(root, "c1.csv", [header, '1,"Doe, Jo",1990-01-01,F,Town,2020-01-01,Active,j@x.io,+99 1,Online,Chef,Low,Low\n'])
    out = landing.land_files_incremental(spark, root, tables)
    rows = out["customers"].collect()
    assert [(r.customer_id, r.name, r.file_name, r.line_no) for r in rows] == [
        (1, "Doe, Jo", "landing/customers/c1.csv", 2)]

    # A run with no new file adds nothing.
    assert landing.land_files_incremental(spark, root, tables)["customers"].count() == 1

    # A new file (CRLF, a blank line, an unparsable id) lands alone; the first is not reloaded.
    _deliver(root, "c2.csv", [header, "2,Al,1980-02-30,M,City,2021-01-01,Active,a@x.io,+99 2,ATM,Cook,High,High\r\n",
                              "\r\n", "3x,Bo\r\n"])
    rows = landing.land_files_incremental(spark, root, tables)["customers"].collect()
    by_line = {(r.file_name, r.line_no): r for r in rows}
    assert sorted(by_line) == [("landing/customers/c1.csv", 2), ("landing/customers/c2.csv", 2),
                               ("landing/customers/c2.csv", 4)]
    second = by_line[("landing/customers/c2.csv", 2)]
    assert second.dob is None and second.risk_segment == "High"
    assert by_line[("landing/customers/c2.csv", 4)].customer_id is None


def test_csv_files_to_gold(spark):
    from ledgerloom.plans import dashboard, flow

    # Made-up deliveries: two customers, three transactions (one for an unknown customer).
    root = tempfile.mkdtemp(prefix="ledgerloom-csv-in-")
    landed = tempfile.mkdtemp(prefix="ledgerloom-csv-landed-")
    tables = tempfile.mkdtemp(prefix="ledgerloom-csv-tables-")
    cust_header = ("CUSTOMER_ID,NAME,DOB,GENDER,CITY,JOIN_DATE,STATUS,EMAIL,PHONE_NUMBER,"
                   "PREFERRED_CHANNEL,OCCUPATION,INCOME_RANGE,RISK_SEGMENT\n")
    _deliver(root, "c1.csv", [cust_header,
                              "1,Ann Lee,1990-01-01,F,Town,2020-01-01,Active,ann@x.io,+99 1234567890,Online,Chef,Low,Low\n",
                              "2,Bo Ray,1980-05-05,M,City,2021-03-01,Inactive,bo@x.io,+99 2234567890,ATM,Cook,High,High\n"])
    accounts = os.path.join(root, "landing", "accounts")
    os.makedirs(accounts)
    with open(os.path.join(accounts, "a1.csv"), "w") as f:
        f.write("account_id,customer_id,account_type,balance,txn_id,txn_date,txn_type,txn_amount,txn_channel\n"
                "10,1,Savings,100.0,1001,2025-01-02,Credit,50.25,Online\n"
                "10,1,Savings,40.0,1002,2025-01-03,debitt,-10.10,ATM\n"
                "30,3,Checking,5.0,1003,2025-01-04,Credit,7.00,Branch\n")
    out = landing.land_files_incremental(spark, root, landed)
    assert out["customers"].count() == 2 and out["transactions"].count() == 3
    flow.run_incremental(spark, os.path.join(landed, "landing_customers"),
                         os.path.join(landed, "landing_transactions"), tables)
    rows = {r.customer_id: r for r in dashboard.customer_detail(spark, tables).collect()}
    assert set(rows) == {1}
    kpis = dashboard.dashboard_kpis(spark, tables).first()
    assert (kpis.total_credit, kpis.total_debit, kpis.total_customers) == (50.25, -10.1, 1)
