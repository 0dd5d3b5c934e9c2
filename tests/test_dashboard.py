"""Dashboard queries against their DuckDB statements, plus filter behaviour on built rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import facets
from ledgerloom.plans import dashboard, dashboard_sql
from tests.rowcompare import assert_same_rows

QUERIES = {
    "customers_by_gender": dashboard_sql.CUSTOMERS_BY_GENDER_SQL,
    "customers_by_risk": dashboard_sql.CUSTOMERS_BY_RISK_SQL,
    "credit_by_year": dashboard_sql.CREDIT_BY_YEAR_SQL,
    "debit_by_year": dashboard_sql.DEBIT_BY_YEAR_SQL,
    "dashboard_kpis": dashboard_sql.DASHBOARD_KPIS_SQL,
    "customer_detail": dashboard_sql.CUSTOMER_DETAIL_SQL,
    "customer_detail_page": dashboard_sql.CUSTOMER_DETAIL_PAGE_SQL,
    "dashboard_view_kpis": dashboard_sql.DASHBOARD_VIEW_KPIS_SQL,
    "filter_facets": dashboard_sql.FILTER_FACETS_SQL,
    "customer_segments_cube": dashboard_sql.CUSTOMER_SEGMENTS_CUBE_SQL,
    "top_customers_by_credit": dashboard_sql.TOP_CUSTOMERS_BY_CREDIT_SQL,
    "city_volume_rank": dashboard_sql.CITY_VOLUME_RANK_SQL,
    "age_band_summary": dashboard_sql.AGE_BAND_SUMMARY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_dashboard_query_matches_duckdb(spark, duck_factory, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(dashboard, name)(spark, data_dir)
    assert_same_rows(df, duck_factory(data_dir), QUERIES[name])


def _rows(spark):
    return spark.createDataFrame(
        [(1, "MALE", "ANA", "ACTIVE", " LONDON "), (2, "MALE", "BO", "INACTIVE", "LONDON"),
         (3, "FEMALE", "CY", "ACTIVE", "LONDON"), (4, "FEMALE", "DI", "PENDING", "PARIS")],
        "id long, gender string, name string, status string, city string")


def test_selections_are_exact_and_anded(spark):
    df = _rows(spark)
    got = facets.apply_selections(df, {"gender": "MALE", "city": "LONDON", "status": None})
    assert [r.id for r in got.collect()] == [2]
    assert facets.apply_selections(df, {}).count() == 4


def test_view_aggregates_and_facets_match_brute_force(spark):
    dims = ["gender", "status", "city"]
    rows = _rows(spark)
    views = spark.createDataFrame(
        [(10, None, None, None), (11, "MALE", None, None), (12, "FEMALE", "ACTIVE", "LONDON"),
         (13, None, "NOPE", None), (14, "MALE", None, " LONDON ")],
        "view_id long, gender string, status string, city string")
    got = {r.view_id: r.n for r in facets.view_aggregates(
        rows, views, "view_id", dims, [F.count(F.lit(1)).alias("n")]).collect()}
    assert got == {10: 4, 11: 2, 12: 1, 14: 1}

    local_rows = [r.asDict() for r in rows.collect()]
    local_views = [r.asDict() for r in views.collect()]
    want = {}
    for v in local_views:
        for d in dims:
            for value in {r[d] for r in local_rows}:
                want[(v["view_id"], d, value)] = sum(
                    1 for r in local_rows if r[d] == value and
                    all(v[e] is None or v[e] == r[e] for e in dims if e != d))
    got = {(r.view_id, r.dimension, r.value): r.rows
           for r in facets.facet_counts(rows, views, "view_id", dims).collect()}
    assert got == want


def test_gold_tables_answer_sql(spark, medium_dir):
    dashboard.register_gold_views(spark, medium_dir, prefix="t_")
    by_sql = {r.gender: r.customers for r in spark.sql(
        "SELECT gender, COUNT(DISTINCT customer_id) AS customers FROM t_gold_customer_summary GROUP BY gender").collect()}
    by_job = {r.gender: r.customers for r in dashboard.customers_by_gender(spark, medium_dir).collect()}
    assert by_sql == by_job
    assert spark.sql("SELECT COUNT(*) FROM t_gold_customer_transactions").first()[0] > 0
