"""Order cancellation risk model, using features available when the order is placed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between
from tillhouse.functions.money import cents_per_usd
from tillhouse.learning.buyers import CUT_OFF
from tillhouse.learning.linear import fit_logistic_regression
from tillhouse.models.orders import (
    deduplicate_customers,
    is_cancelled,
    placed_before,
    get_orders_with_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize
from tillhouse.shop import COUNTRIES, ORDER_STATUSES

# Each basket size up to this many lines gets its own coefficient; larger baskets share one.
_USUAL_LINES = 5


def _enrich_settled_orders(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Enrich settled orders with their value and customer registration and first-order times."""
    # Derive the first order from all statuses to avoid leaking the label into the features.
    first_orders = orders.groupBy("customer_id").agg(
        F.min("placed_at").alias("first_at")
    )
    buyers = first_orders.join(
        deduplicate_customers(customers, "registered_at"), "customer_id", "left"
    )
    is_settled = F.col("status").isin(*ORDER_STATUSES) & F.col("placed_at").isNotNull()
    orders_with_values = get_orders_with_values(
        orders.filter(is_settled),
        lines,
        "customer_id",
        "country",
        "currency",
        "placed_at",
        is_cancelled().alias("is_cancelled"),
    )
    return lookup(orders_with_values, buyers, "customer_id").drop("customer_id")


def _build_features() -> list[Column]:
    def log_transform(value: Column) -> Column:
        return F.log1p(F.greatest(value, F.lit(0)))

    return [
        *(F.col("country") == country for country in COUNTRIES),
        *(F.col("lines") > threshold for threshold in range(_USUAL_LINES + 1)),
        log_transform(F.col("cents") / cents_per_usd()),
        F.col("placed_at") > F.col("first_at"),
        log_transform(days_between("registered_at", "placed_at")),
        F.col("registered_at").isNull(),
    ]


def predict_cancellations(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, cut_off: date
) -> DataFrame:
    """Predict the cancellation probability of each order placed on or after the cut-off.

    The model is trained on earlier orders. `is_cancelled` is the actual outcome.
    """
    settled_orders = materialize(_enrich_settled_orders(orders, lines, customers))
    is_training = placed_before(cut_off)
    probability = fit_logistic_regression(
        settled_orders.filter(is_training), F.col("is_cancelled"), _build_features()
    )
    return settled_orders.filter(~is_training).select(
        "order_id", "is_cancelled", probability.alias("cancel_probability")
    )


def cancellation_risk(
    spark: SparkSession, source_dir: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict which new orders are likely to be cancelled, so they can be confirmed first."""
    staged = StagedTables(spark, source_dir)
    return predict_cancellations(staged.orders, staged.lines, staged.customers, cut_off)
