"""Intermediate models: enriched orders and per-customer order summaries.

The models are written in SQL because catalog views are stored as SQL. The DataFrame functions
reuse the same query templates; placeholders in braces are the input tables.

As in staging, rows are not deduplicated: duplicate order lines are counted again, and an order
appears once per matching customer row. The data tests report duplicates, so the models
deliberately do not hide them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cents_sql
from tillhouse.models.staging import StagedTables, register_temp_view

_ORDER_TOTALS_SQL = f"""
SELECT order_id,
       sum({cents_sql("line_total")}) / 100 AS order_total,
       sum(quantity) AS total_items,
       count(*) AS total_lines
FROM {{lines}}
WHERE order_id IS NOT NULL
GROUP BY order_id
"""

# The second join condition does not change the result. It forces dedicated shuffles for the join,
# which lets Spark split partitions skewed by a heavily duplicated order; see operators.joins.lookup.
# A query that uses none of the totals columns skips the order lines scan entirely.
_ORDERS_WITH_TOTALS_SQL = """
SELECT header.*, totals.* EXCEPT (order_id)
FROM {orders} header
LEFT JOIN {totals} totals
       ON totals.order_id = header.order_id AND isnull(totals.order_id) = isnull(header.order_id)
"""

# Spark can split skewed partitions on both sides of an inner join, but only on one side of an outer
# join. Unknown customers therefore get a placeholder row, so an inner join keeps every order.
_ORDERS_ENRICHED_SQL = """
WITH account AS (
    SELECT customer_id, first_name, last_name, city, registered_at
    FROM {customers}
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, NULL, NULL, NULL, NULL
    FROM (
        SELECT customer_id, false AS is_known FROM {sales}
        UNION ALL
        SELECT customer_id, true FROM {customers} WHERE customer_id IS NOT NULL
    )
    GROUP BY customer_id
    HAVING NOT bool_or(is_known)
)
SELECT sale.order_id, sale.customer_id, sale.country, sale.currency,
       sale.status, sale.placed_at, sale.delivered_at,
       account.first_name, account.last_name, account.city,
       account.registered_at AS customer_registered_at,
       sale.* EXCEPT (order_id, customer_id, country, currency, status, placed_at, delivered_at),
       datediff(sale.delivered_at, sale.placed_at) AS days_to_deliver,
       datediff(sale.placed_at, account.registered_at) AS days_since_registration
FROM {sales} sale
JOIN account ON account.customer_id <=> sale.customer_id
"""

# To avoid join skew, orders are pre-aggregated and duplicate customer rows are collapsed to a count.
# A customer with many orders or duplicates therefore contributes only a few rows to the join.
_CUSTOMER_ORDERS_SUMMARY_SQL = f"""
WITH trade AS (
    SELECT customer_id, country, currency,
           count(*) AS orders,
           count_if(status = 'delivered') AS delivered,
           count_if(status = 'cancelled') AS cancelled,
           count_if(status = 'delivered' AND order_total IS NOT NULL) AS valued,
           sum(if(status = 'delivered', {cents_sql("order_total")}, 0)) AS cents,
           min(placed_at) AS first_order_at,
           max(placed_at) AS last_order_at
    FROM {{sales}}
    GROUP BY customer_id, country, currency
),
accounts AS (
    SELECT customer_id, any_value(city) AS city, any_value(registered_at) AS registered_at,
           count(*) AS copies
    FROM {{customers}}
    GROUP BY customer_id
),
weighted AS (
    SELECT trade.*, city, registered_at, coalesce(copies, 1) AS weight
    FROM trade LEFT JOIN accounts ON accounts.customer_id = trade.customer_id
)
SELECT customer_id, country, currency, city,
       registered_at AS customer_registered_at,
       orders * weight AS total_orders,
       delivered * weight AS delivered_orders,
       cancelled * weight AS cancelled_orders,
       cents * CAST(weight AS DOUBLE) / 100 AS total_revenue,
       try_divide(cents, valued * 100) AS avg_order_value,
       first_order_at, last_order_at,
       orders * weight > 1 AS is_repeat_buyer,
       if(orders * weight > 1, datediff(last_order_at, first_order_at), NULL)
           AS days_between_first_and_last_order
FROM weighted
"""

_MODEL_QUERIES = {
    "int_orders_enriched": _ORDERS_ENRICHED_SQL,
    "int_customer_orders_summary": _CUSTOMER_ORDERS_SUMMARY_SQL,
}


def build_view_queries(orders: str, customers: str, lines: str) -> dict[str, str]:
    """Return the SQL for each intermediate view, given the staging view names."""
    totals = f"({_ORDER_TOTALS_SQL.format(lines=lines)})"
    sales = f"({_ORDERS_WITH_TOTALS_SQL.format(orders=orders, totals=totals)})"
    return {
        name: query.format(sales=sales, customers=customers)
        for name, query in _MODEL_QUERIES.items()
    }


def aggregate_lines_by_order(lines: DataFrame) -> DataFrame:
    """Aggregate order lines to one row per order_id with total amount, item count and line count."""
    return lines.sparkSession.sql(_ORDER_TOTALS_SQL, lines=lines)


def with_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join `orders` to `totals` to produce sales; totals are null for orders without lines."""
    return orders.sparkSession.sql(
        _ORDERS_WITH_TOTALS_SQL, orders=orders, totals=totals
    )


def enrich_orders(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Add customer attributes, delivery time and customer tenure to sales.

    Customer attributes and tenure are null for unknown customers.
    """
    return sales.sparkSession.sql(
        _ORDERS_ENRICHED_SQL, sales=sales, customers=customers
    )


def summarise_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate order counts, revenue and dates by customer_id, order country and order currency.

    Revenue includes delivered orders only. It is null only if all orders are delivered and none
    has a total. Cancelled orders count towards the repeat buyer flag.
    """
    return sales.sparkSession.sql(
        _CUSTOMER_ORDERS_SUMMARY_SQL, sales=sales, customers=customers
    )


def build_intermediate_models(
    sales: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Return both intermediate models, keyed by model name."""
    run = sales.sparkSession.sql
    return {
        name: run(query, sales=sales, customers=customers)
        for name, query in _MODEL_QUERIES.items()
    }


def totalled_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return `orders` with each order's total amount, item count and line count."""
    return with_totals(orders, aggregate_lines_by_order(lines))


def read_sales(staged: StagedTables) -> DataFrame:
    return totalled_sales(staged.orders, staged.lines)


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total amount, item count and line count per order, including orders with no header row."""
    return aggregate_lines_by_order(StagedTables(spark, source_dir).lines)


def int_orders_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with customer attributes, line totals, delivery time and customer tenure."""
    staged = StagedTables(spark, source_dir)
    return register_temp_view(
        enrich_orders(read_sales(staged), staged.customers), "int_orders_enriched"
    )


def int_customer_orders_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-customer order counts by status, revenue, first/last order dates and repeat buyer flag."""
    staged = StagedTables(spark, source_dir)
    summary = summarise_customers(read_sales(staged), staged.customers)
    return register_temp_view(summary, "int_customer_orders_summary")
