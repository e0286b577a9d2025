"""Churn prediction and customer value forecasting.

Both models are trained on snapshots. A snapshot holds a buyer's features as of a past date and
their outcomes over the following horizon. Snapshots are taken at horizon-length intervals, from
the cut-off back to the buyer's first order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between, date_literal
from tillhouse.functions.money import sum_in_usd
from tillhouse.learning.linear import (
    STABLE_DECIMALS,
    fit_logistic_regression,
    fit_poisson_regression,
)
from tillhouse.models.orders import (
    deduplicate_orders,
    has_buyer,
    placed_before,
    get_purchases,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.shop import CHURN_AFTER_DAYS

CUT_OFF = date(2024, 7, 1)

# Smoothing weight: above this many orders, a buyer's average order value outweighs the global one.
_PRIOR_ORDERS = 5


def _is_past() -> Column:
    return F.col("days_before") > 0


def _build_snapshots(
    orders: DataFrame, cut_off: date, horizon: int, extra_aggs: Sequence[Column] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the training snapshots and the cut-off snapshot, both including `extra_aggs`."""
    days_before = F.col("days_before")
    dated_orders = orders.withColumn(
        "days_before", days_between("placed_at", date_literal(cut_off))
    )
    buyer_last_step = (
        F.floor((F.max(days_before) - 1) / horizon).cast("int").alias("last_step")
    )
    buyers = (
        dated_orders.groupBy("customer_id")
        .agg(buyer_last_step)
        .filter(F.col("last_step") >= 0)
    )
    # An order contributes to the features of every later snapshot and the label of the previous one.
    order_last_step = F.least("last_step", F.ceil(days_before / horizon).cast("int"))
    snapshots = materialize(
        lookup(
            dated_orders.filter(days_before > -horizon), buyers, "customer_id", "inner"
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), order_last_step)))
        .withColumn("days_before", days_before - F.col("step") * horizon)
        .groupBy("customer_id", "step")
        .agg(
            F.count_if(_is_past()).alias("orders"),
            F.count_if(_is_past() & (days_before <= horizon)).alias("recent_orders"),
            F.min(F.when(_is_past(), days_before)).alias("recency_days"),
            F.max(days_before).alias("tenure_days"),
            F.count_if(~_is_past()).alias("later_orders"),
            *extra_aggs,
        )
    )
    return snapshots.filter(F.col("step") > 0), snapshots.filter(F.col("step") == 0)


def _order_cadence_features(horizon: int) -> list[Column]:
    """Build snapshot features for order frequency and how overdue the buyer's next order is."""
    repeat_orders = F.col("orders") - 1
    recency = F.col("recency_days")
    is_repeat_buyer = (repeat_orders > 0).cast("int")
    order_rate = repeat_orders / (F.col("tenure_days") - recency + horizon / 3)
    return [
        is_repeat_buyer,
        F.log1p(recency / horizon),
        F.log1p(recency / horizon) * is_repeat_buyer,
        F.log1p(order_rate * horizon),
        F.log1p(order_rate * recency),
        F.log1p("recent_orders"),
        F.col("recent_orders") > 0,
    ]


def predict_churn(orders: DataFrame, cut_off: date, days: int) -> DataFrame:
    """Predict each buyer's probability of placing no order in the `days` starting at the cut-off.

    `churned` is the actual outcome.
    """
    observed_orders = orders.filter(
        has_buyer() & placed_before(cut_off + timedelta(days))
    )
    training, buyers = _build_snapshots(
        deduplicate_orders(observed_orders, "customer_id", "placed_at"), cut_off, days
    )
    churned = F.col("later_orders") == 0
    return buyers.select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        fit_logistic_regression(training, churned, _order_cadence_features(days)).alias(
            "churn_probability"
        ),
    )


def predict_value(
    orders: DataFrame, lines: DataFrame, cut_off: date, days: int
) -> DataFrame:
    """Predict each buyer's delivered revenue in US dollars for the `days` starting at the cut-off.

    The prediction is the expected order count times the buyer's smoothed average order value.
    `actual_usd` is their actual spend over that period.
    """
    revenue_aggs = [
        sum_in_usd(F.when(_is_past(), F.col("cents"))).alias("past_usd"),
        sum_in_usd(F.when(~_is_past(), F.col("cents"))).alias("actual_usd"),
    ]
    purchases = get_purchases(orders, lines, before=cut_off + timedelta(days))
    training, buyers = _build_snapshots(purchases, cut_off, days, revenue_aggs)
    expected_orders = fit_poisson_regression(
        training, F.col("later_orders"), _order_cadence_features(days)
    )

    past_spend = F.greatest("past_usd", F.lit(0.0))
    (global_aov,) = buyers.agg(
        F.round(F.sum(past_spend) / F.sum("orders"), STABLE_DECIMALS)
    ).first()
    smoothed_aov = (past_spend + (global_aov or 0) * _PRIOR_ORDERS) / (
        F.col("orders") + _PRIOR_ORDERS
    )
    predicted = (expected_orders * smoothed_aov).alias("predicted_usd")
    return buyers.select("customer_id", "past_usd", "actual_usd", predicted)


def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    cut_off: date = CUT_OFF,
    days: int = CHURN_AFTER_DAYS,
) -> DataFrame:
    """Predict which buyers are likely to churn, so they can be targeted for retention."""
    return predict_churn(StagedTables(spark, source_dir).orders, cut_off, days)


def customer_value_forecast(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF, days: int = 90
) -> DataFrame:
    """Predict what each buyer will spend in the coming quarter."""
    staged = StagedTables(spark, source_dir)
    return predict_value(staged.orders, staged.lines, cut_off, days)
