"""Marts: the wide tables that dashboards read. Amounts stay in the order's own currency.

All marts in a build derive from the same two inputs, the categorised sales and the staged
customers, so the order lines, by far the largest table, are aggregated only once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import (
    day_of,
    days_between,
    start_of_day,
    month_of,
    week_of,
)
from tillhouse.functions.money import from_cents, to_cents, cents_per_usd
from tillhouse.models.categories import summarise_order_contents
from tillhouse.models.intermediate import (
    enrich_orders,
    summarise_customers,
    totalled_sales,
    with_totals,
)
from tillhouse.models.orders import deduplicate_orders, is_delivered
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup, sparse_lookup
from tillhouse.operators.sifting import find_duplicate_hashes, split_by_bloom_filter
from tillhouse.session import scratch_table
from tillhouse.shop import HIGH_VALUE_REVENUE
from tillhouse.sources import declared

# Skew threshold: the most lines and headers of one order sent to a task without pre-aggregation.
_ORDINARY_ORDER_ROWS = 1000


def categorised_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's totals and primary category to `orders`."""
    return with_totals(orders, summarise_order_contents(lines))


def materialize_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Materialize `categorised_sales` as a scratch table shared by the marts in a build.

    Skew handling takes three shuffles of the lines, so it is applied only to orders with very
    many rows. The remaining orders are aggregated and joined in a single shuffle.
    """
    order_ids = union_by_name(df.select("order_id") for df in (orders, lines))
    skewed_hashes = {
        "order_id": scratch_table(
            find_duplicate_hashes(order_ids, "order_id", _ORDINARY_ORDER_ROWS)
        )
    }
    (orders, skewed_orders), (lines, skewed_lines) = split_by_bloom_filter(
        orders, skewed_hashes
    ), split_by_bloom_filter(lines, skewed_hashes)
    unskewed_sales = orders.join(
        summarise_order_contents(lines.repartition("order_id")), "order_id", "left"
    )
    return scratch_table(
        union_by_name([categorised_sales(skewed_orders, skewed_lines), unskewed_sales])
    )


def order_facts(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return enriched orders with their primary category and calendar fields from `placed_at`.

    Weeks start on Monday; days of the week run from 0 (Sunday) to 6 (Saturday).
    """
    day = day_of("placed_at")
    return enrich_orders(sales, customers).select(
        *declared.ORDERS.columns,
        "days_to_deliver",
        "days_since_registration",
        "order_total",
        "total_items",
        "total_lines",
        "primary_category",
        start_of_day(day).alias("placed_date"),
        start_of_day(week_of(day)).alias("placed_week"),
        start_of_day(month_of(day)).alias("placed_month"),
        (F.dayofweek(day) - 1).alias("placed_day_of_week"),
        F.month(day).alias("placed_month_number"),
        F.year(day).alias("placed_year"),
    )


def build_line_facts(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Deduplicate lines and left join their order header and product catalogue category."""
    header_columns = ("customer_id", "country", "currency", "status", "placed_at")
    product_categories = products.select(
        "product_id", F.col("category").alias("catalogue_category")
    )
    with_header = lookup(
        lines.distinct(), deduplicate_orders(orders, *header_columns), "order_id"
    )
    return lookup(with_header, product_categories, "product_id").select(
        *lines.columns,
        *header_columns,
        day_of("placed_at").alias("placed_date"),
        "catalogue_category",
        (F.col("line_total") / (cents_per_usd() / 100)).alias("line_total_usd"),
    )


def segment(orders: Column, revenue: Column) -> Column:
    """Return the customer segment. A single order is 'one_time' regardless of revenue."""
    return (
        F.when(orders == 0, "no_orders")
        .when(orders == 1, "one_time")
        .when(revenue >= HIGH_VALUE_REVENUE, "high_value")
        .otherwise("repeat")
    )


def customer_dimension(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every customer with their order summary and segment.

    Counts and revenue are 0 for customers without orders; averages and dates stay null. A
    customer who ordered from two countries or in two currencies has a row for each.
    """
    zero_fill_columns = [
        "total_orders",
        "delivered_orders",
        "cancelled_orders",
        "total_revenue",
    ]
    nullable_columns = [
        "avg_order_value",
        "first_order_at",
        "last_order_at",
        "days_between_first_and_last_order",
    ]
    summary = summarise_customers(sales, customers)
    order_metrics = summary.select(
        "customer_id", *nullable_columns, *zero_fill_columns, "is_repeat_buyer"
    )
    return (
        lookup(
            customers.select(*declared.CUSTOMERS.columns), order_metrics, "customer_id"
        )
        .fillna(0, zero_fill_columns)
        .fillna(False, "is_repeat_buyer")
        .withColumn(
            "customer_segment", segment(F.col("total_orders"), F.col("total_revenue"))
        )
    )


def daily_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate delivered orders by order date, country, currency and primary category.

    The metrics match the order facts, where duplicate customer rows fan out each order. Here
    orders are weighted by that row count instead, so only the few duplicated customers are joined.
    """
    duplicate_counts = (
        customers.groupBy("customer_id").count().filter(F.col("count") > 1)
    )
    weight = F.coalesce("count", F.lit(1))

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * weight)

    def weighted_mean(value: Column, divisor: int = 1) -> Column:
        return weighted_sum(value) / (
            F.sum(F.when(value.isNotNull(), weight)) * divisor
        )

    date = start_of_day(day_of("placed_at")).alias("date")
    return (
        sparse_lookup(sales.filter(is_delivered()), duplicate_counts, "customer_id")
        .groupBy(date, "country", "currency", "primary_category")
        .agg(
            F.sum(weight).alias("total_orders"),
            from_cents(weighted_sum(to_cents("order_total"))).alias("total_revenue"),
            weighted_mean(to_cents("order_total"), divisor=100).alias(
                "avg_order_value"
            ),
            weighted_sum(F.col("total_items")).alias("total_items_sold"),
            weighted_mean(days_between("placed_at", "delivered_at")).alias(
                "avg_days_to_deliver"
            ),
        )
    )


@dataclass(frozen=True)
class Mart:
    name: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    revenue_column: str
    partition_by: tuple[str, ...] = ()
    # Builds the minimal sales input from orders and lines when the mart is built on its own.
    sales: Callable[[DataFrame, DataFrame], DataFrame] = categorised_sales

    def control_totals(self, rows: DataFrame) -> DataFrame:
        """Return the mart's row count and a revenue checksum summed across currencies."""
        return rows.agg(
            F.lit(self.name).alias("mart"),
            F.count("*").alias("row_count"),
            from_cents(sum_or_zero(to_cents(self.revenue_column))).alias(
                "revenue_checksum"
            ),
        )


# Filtering on `placed_month` enables partition pruning. The catalog lists that column last.
FCT_ORDERS = Mart("fct_orders", order_facts, "order_total", ("placed_month",))
DIM_CUSTOMERS = Mart(
    "dim_customers", customer_dimension, "total_revenue", sales=totalled_sales
)
SALES_DAILY = Mart("mart_sales_daily", daily_sales, "total_revenue")
MARTS = (FCT_ORDERS, DIM_CUSTOMERS, SALES_DAILY)
