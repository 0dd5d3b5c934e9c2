"""Forecast of how many transactions each account will make, learned from what was known at the cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import dates
from ledgerloom.operators import cdc
from ledgerloom.plans.layers import flow_for
from ledgerloom.session import written_table

CUTOFF = dt.date(2025, 12, 27)
PERIOD_DAYS = 90
# Earlier periods that a forecast looks at, and past periods that the model learns to forecast.
LOOK_BACK, TARGETS = 4, 2


def period_counts(known: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per account its transactions in each period before the cutoff, the latest as ``period_0``."""
    age = F.datediff(dates.date_lit(cutoff), F.col("txn_date")) - 1
    return known.groupBy("account_id").agg(*[
        F.count_if((age >= k * PERIOD_DAYS) & (age < (k + 1) * PERIOD_DAYS)).alias(f"period_{k}") for k in range(LOOK_BACK + TARGETS)])


def _features(first: int) -> list[Column]:
    return [F.col(f"period_{first + k}").cast("double").alias(f"back_{k}") for k in range(LOOK_BACK)]


def forecast_activity(history: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """``account_id``, ``last_txns`` of the latest period and ``expected_txns`` of the next one.

    Only versions valid at the start of the cutoff day (UTC) count. The model is a linear regression of a
    period's transactions on those of the periods before it, fitted on every account's past periods.
    """
    counts = written_table(period_counts(cdc.as_of(history, dates.utc_instant(cutoff.isoformat())), cutoff), "period-counts")
    if counts.isEmpty():
        return counts.select("account_id", F.col("period_0").alias("last_txns"), F.lit(0.0).alias("expected_txns"))
    past = None
    for k in range(TARGETS):
        rows = counts.select(F.col(f"period_{k}").cast("double").alias("label"), *_features(k + 1))
        past = rows if past is None else past.unionByName(rows)
    vector = VectorAssembler(inputCols=[f"back_{k}" for k in range(LOOK_BACK)], outputCol="features")
    model = LinearRegression(regParam=0.01).fit(vector.transform(past))
    ahead = vector.transform(counts.select("account_id", F.col("period_0").alias("last_txns"), *_features(0)))
    return model.transform(ahead).select("account_id", "last_txns", F.greatest("prediction", F.lit(0.0)).alias("expected_txns"))


def account_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's expected transactions in the 90 days after the cutoff, beside those that came."""
    flow = flow_for(spark, data_dir)
    start, end = dates.date_lit(CUTOFF), dates.date_lit(CUTOFF + dt.timedelta(days=PERIOD_DAYS))
    actual = (flow.transactions_current.filter((F.col("txn_date") >= start) & (F.col("txn_date") < end))
                  .groupBy("account_id").agg(F.count(F.lit(1)).alias("actual_txns")))
    return (forecast_activity(flow.transactions_scd2).join(actual, "account_id", "left")
            .select("account_id", "last_txns", "expected_txns", F.coalesce("actual_txns", F.lit(0)).alias("actual_txns")))
