"""Deduplicated orders, lines and customers for use in analyses.

Duplicates are exact copies, so it is enough to deduplicate the columns a job uses. Heavily
duplicated rows are reduced by map-side aggregation, before any shuffle.

Orders, order values and customers are returned partitioned by their id. Grouping or joining by
that id then needs no further shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import to_cents
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.sifting import find_duplicate_hashes, split_by_bloom_filter
from tillhouse.shop import CURRENCIES


def is_delivered() -> Column:
    return F.col("status") == "delivered"


def is_cancelled() -> Column:
    return F.col("status") == "cancelled"


def has_exchange_rate() -> Column:
    """Check whether the row's currency has a configured exchange rate."""
    return F.col("currency").isin(*CURRENCIES)


def has_buyer() -> Column:
    """Check whether an order has a non-null `customer_id` and `placed_at`."""
    return F.col("customer_id").isNotNull() & F.col("placed_at").isNotNull()


def placed_before(cutoff_date: date) -> Column:
    return F.col("placed_at") < timestamp_literal(cutoff_date)


def deduplicate_orders(orders: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `order_id` and `columns`, keeping one row per order."""
    return orders.select("order_id", *columns).dropDuplicates(["order_id"])


def _select_line_cents(lines: DataFrame, *columns: str) -> DataFrame:
    return lines.filter(F.col("order_id").isNotNull()).select(
        "order_id", "order_line_id", to_cents("line_total").alias("cents"), *columns
    )


def join_order_lines(headers: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    """Inner join deduplicated lines (value as `cents`, plus `columns`) to distinct `headers`."""
    return lookup(
        _select_line_cents(lines, *columns).distinct(), headers, "order_id", "inner"
    )


def distinct_order_products(lines: DataFrame) -> DataFrame:
    """Return distinct non-null order/product pairs, shuffling only possible duplicates."""
    pairs = (
        lines.select("order_id", "product_id")
        .dropna()
        .select(F.struct("*").alias("pair"))
    )
    unique_pairs, possible_duplicates = split_by_bloom_filter(
        pairs, {"pair": find_duplicate_hashes(pairs, "pair")}
    )
    return union_by_name(
        [unique_pairs.select("pair.*"), possible_duplicates.select("pair.*").distinct()]
    )


def deduplicate_payments(payments: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `payment_id`, the amount as `cents`, and `columns`, dropping duplicate rows."""
    return payments.select(
        "payment_id", to_cents("amount").alias("cents"), *columns
    ).distinct()


def deduplicate_customers(customers: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `customer_id` and `columns`, keeping one row per customer."""
    return customers.select("customer_id", *columns).dropDuplicates(["customer_id"])


def compute_order_values(lines: DataFrame) -> DataFrame:
    """Count distinct `lines` and sum their `cents` per order (null if no line has a total)."""
    return (
        _select_line_cents(lines)
        .distinct()
        .groupBy("order_id")
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("lines"))
    )


def get_orders_with_values(
    orders: DataFrame, lines: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `order_id` and `columns` per order, with `lines` and `cents` defaulting to 0."""
    orders_with_values = deduplicate_orders(orders, *columns).join(
        compute_order_values(lines), "order_id", "left"
    )
    return orders_with_values.withColumns(
        {"cents": or_zero("cents"), "lines": or_zero("lines")}
    )


def get_purchases(orders: DataFrame, lines: DataFrame, before: date) -> DataFrame:
    """Return values of delivered orders placed before the cutoff with a buyer and exchange rate."""
    is_purchase = (
        is_delivered() & has_exchange_rate() & has_buyer() & placed_before(before)
    )
    return get_orders_with_values(
        orders.filter(is_purchase), lines, "customer_id", "currency", "placed_at"
    )
