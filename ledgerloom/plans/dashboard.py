"""Dashboard queries over the gold customer summary: charts, headline figures, detail pages,
saved filter views, facets and a segment cube.

Every job takes ``(spark, data_dir)``; the summary is rebuilt from the landed feeds there, and
saved views are read from the ``dashboard_views`` table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import dates, money
from ledgerloom.operators import facets, ranking
from ledgerloom.plans.layers import flow_for
from ledgerloom.sources.tables import read_table

# The dashboard's six single-select filters, in their display order.
FILTER_DIMENSIONS = ["gender", "name", "status", "risk_segment", "income_range", "city"]
DETAIL_COLUMNS = ["customer_id", "name", "gender", "city", "status", "income_range", "risk_segment"]
ACTIVE_STATUSES = ["ACTIVE", "UNKNOW"]
INACTIVE_STATUS = "INACTIVE"
PAGE_SIZE = 25


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return flow_for(spark, data_dir).gold_customer_summary


def kpi_aggregates() -> list[Column]:
    """Decomposable pieces of the headline figures (the summary has one row per customer)."""
    return [
        money.exact_sum("total_credit").alias("__credit"),
        money.exact_sum("total_debit").alias("__debit"),
        F.sum("customer_age").alias("__age_sum"),
        F.count("customer_age").alias("__age_n"),
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("status").isin(ACTIVE_STATUSES)).alias("active_customers"),
        F.count_if(F.col("status") == INACTIVE_STATUS).alias("inactive_customers"),
    ]


def kpi_columns() -> list[Column]:
    """Headline figures from ``kpi_aggregates`` (NULL pieces mean no matching row)."""
    zero = F.lit(0).cast(money.CENTS)
    return [
        money.to_money(F.coalesce(F.col("__credit"), zero)).alias("total_credit"),
        money.to_money(F.coalesce(F.col("__debit"), zero)).alias("total_debit"),
        F.try_divide(F.col("__age_sum").cast("double"), F.col("__age_n").cast("double")).alias("avg_age"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(F.col("inactive_customers"), F.lit(0)).cast("bigint").alias("inactive_customers"),
    ]


def headline_figures(summary: DataFrame) -> DataFrame:
    """One row: total credit and debit, mean age, total, active and inactive customers."""
    return summary.agg(*kpi_aggregates()).select(*kpi_columns())


def filtered(summary: DataFrame, selections: Mapping[str, str | None]) -> DataFrame:
    """The summary as the dashboard shows it under the given filter selections."""
    return facets.apply_selections(summary, selections)


def register_gold_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Expose both gold tables to Spark SQL as temporary views, for SQL dashboards.

    Views: ``<prefix>gold_customer_transactions`` and ``<prefix>gold_customer_summary``.
    """
    flow = flow_for(spark, data_dir)
    names = []
    for name, df in (("gold_customer_transactions", flow.gold_customer_transactions),
                     ("gold_customer_summary", flow.gold_customer_summary)):
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


# Jobs -------------------------------------------------------------------------------------------

def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per gender (gender chart)."""
    return (_summary(spark, data_dir).groupBy("gender")
            .agg(F.count_distinct("customer_id").alias("customers")))


def customers_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per risk segment (risk chart)."""
    return (_summary(spark, data_dir).groupBy("risk_segment")
            .agg(F.count_distinct("customer_id").alias("customers")))


def _money_by_last_year(summary: DataFrame, measure: str) -> DataFrame:
    return (summary.groupBy(dates.year_start("last_txn_date").alias("year_start"))
                   .agg(money.sum_money_or_zero(measure).alias(measure),
                        F.count(F.lit(1)).alias("customers")))


def credit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime credit of each customer, charted under the year of their last transaction."""
    return _money_by_last_year(_summary(spark, data_dir), "total_credit")


def debit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime debit of each customer, charted under the year of their last transaction."""
    return _money_by_last_year(_summary(spark, data_dir), "total_debit")


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures."""
    return headline_figures(_summary(spark, data_dir))


def customer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer detail table, values as stored (padding kept)."""
    return _summary(spark, data_dir).select(*DETAIL_COLUMNS)


def customer_detail_page(spark: SparkSession, data_dir: str, page: int = 3) -> DataFrame:
    """One 25-row page of the detail table in customer id order (page 1 is positions 1-25).

    Only the rows up to the end of the page are kept by a top-k sort, so the page costs one
    pass over the summary and no global sort.
    """
    last = page * PAGE_SIZE
    top = customer_detail(spark, data_dir).orderBy("customer_id").limit(last)
    # At most page * 25 rows remain, so ranking them in one partition is bounded.
    in_order = Window.orderBy("customer_id")
    return (top.withColumn("position", F.row_number().over(in_order).cast("int"))
               .filter(F.col("position") > last - PAGE_SIZE)
               .select("position", *DETAIL_COLUMNS))


def dashboard_view_kpis(spark: SparkSession, data_dir: str, views_dir: str | None = None) -> DataFrame:
    """Headline figures for every saved view, its selections applied together.

    ``views_dir`` holds the saved views where they lie apart from the flow's tables.
    """
    views = read_table(spark, views_dir or data_dir, "dashboard_views")
    per_view = facets.view_aggregates(_summary(spark, data_dir), views, "view_id",
                                      FILTER_DIMENSIONS, kpi_aggregates())
    return (views.select("view_id").join(per_view, "view_id", "left")
                 .select("view_id", *kpi_columns()))


def filter_facets(spark: SparkSession, data_dir: str, views_dir: str | None = None) -> DataFrame:
    """For every saved view and filter: the rows each value would show under the other selections.

    ``views_dir`` holds the saved views where they lie apart from the flow's tables.
    """
    views = read_table(spark, views_dir or data_dir, "dashboard_views")
    return facets.facet_counts(_summary(spark, data_dir), views, "view_id", FILTER_DIMENSIONS)


def customer_segments_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, credits and debits over every combination of income, risk and gender, with
    subtotals (a NULL dimension means all values; summary values are never NULL)."""
    return (_summary(spark, data_dir)
            .cube("income_range", "risk_segment", "gender")
            .agg(F.count(F.lit(1)).alias("customers"),
                 money.sum_money_or_zero("total_credit").alias("total_credit"),
                 money.sum_money_or_zero("total_debit").alias("total_debit")))


def top_customers_by_credit(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total credit (ties by customer id)."""
    order = [F.col("total_credit").desc(), F.col("customer_id").asc()]
    top = _summary(spark, data_dir).orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "name", "total_credit")


def city_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each customer within their city (exact text) by gross money moved."""
    volume = (money.cents("total_credit") - money.cents("total_debit"))
    base = _summary(spark, data_dir).select("customer_id", "city", volume.alias("__volume"))
    ranked = ranking.rank_within(base, ["city"], [F.col("__volume").desc()], "city_rank")
    return ranked.select("customer_id", "city", money.to_money(F.col("__volume")).alias("volume"),
                         "city_rank")


def age_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by ten-year age band and gender, with mean credit and transaction count."""
    band = (F.floor(F.col("customer_age") / 10) * 10).cast("bigint")
    return (_summary(spark, data_dir).groupBy(band.alias("band_start"), "gender")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("total_credit").alias("avg_credit"),
                 F.avg("txn_count").alias("avg_txn_count")))
