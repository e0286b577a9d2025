"""Product analytics: catalogue pricing, best sellers and unsold products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import month_of
from tillhouse.functions.money import (
    from_cents,
    to_cents,
    from_usd,
    sum_in_usd,
    multiply_cents,
)
from tillhouse.models.orders import (
    deduplicate_orders,
    is_cancelled,
    has_exchange_rate,
    is_delivered,
    join_order_lines,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import explode_values
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import (
    RunningSum,
    sort_into_slices,
    row_number,
    top_n_per_group,
)
from tillhouse.shop import CURRENCIES


def price_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each line's catalogue price in the order currency and compare it to the stored price.

    `price_difference` is stored minus computed. Prices are null if the product or its price is
    unknown, or if the order's currency is missing or has no exchange rate.
    """
    selected_lines = lines.select(
        "order_line_id", "order_id", "product_id", "quantity", "unit_price"
    )
    with_currency = lookup(
        selected_lines.distinct(), deduplicate_orders(orders, "currency"), "order_id"
    )
    price_cents = from_usd(to_cents("base_price_usd"))
    return lookup(
        with_currency, products.select("product_id", "base_price_usd"), "product_id"
    ).select(
        "order_line_id",
        "order_id",
        "product_id",
        "currency",
        "quantity",
        from_cents(price_cents).alias("unit_price"),
        from_cents(multiply_cents(price_cents, "quantity")).alias("line_total"),
        from_cents(to_cents("unit_price") - price_cents).alias("price_difference"),
    )


def _join_product_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return join_order_lines(
        orders, lines.filter(F.col("product_id").isNotNull()), "product_id", "quantity"
    )


def _aggregate_product_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate `cents` and `items_sold` by product and every `orders` column except order_id."""
    return (
        _join_product_lines(orders, lines)
        .groupBy(*orders.drop("order_id").columns, "product_id")
        .agg(
            sum_or_zero("cents").alias("cents"),
            sum_or_zero("quantity").alias("items_sold"),
        )
    )


def best_sellers_by_month(
    products: DataFrame, orders: DataFrame, lines: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` products by delivered revenue for each month and currency.

    Products missing from the catalogue are still ranked, with a null name.
    """
    delivered = deduplicate_orders(
        orders.filter(is_delivered() & F.col("placed_at").isNotNull()),
        month_of("placed_at").alias("month"),
        "currency",
    )
    sales = _aggregate_product_sales(delivered, lines)
    top_products = top_n_per_group(
        sales, count, ["month", "currency"], [F.desc("cents"), "product_id"]
    )
    return top_products.join(products, "product_id", "left").select(
        "month",
        "currency",
        "rank",
        "product_id",
        "product_name",
        from_cents("cents").alias("revenue"),
        "items_sold",
    )


def rank_catalogue(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Rank the whole catalogue by delivered revenue in each currency, with the cumulative share."""
    delivered = deduplicate_orders(
        orders.filter(is_delivered() & has_exchange_rate()), "currency"
    )
    revenue = (
        products.select(explode_values(CURRENCIES).alias("currency"), "product_id")
        .join(
            _aggregate_product_sales(delivered, lines),
            ["currency", "product_id"],
            "left",
        )
        .fillna(0, "cents")
        .select(
            "currency", "product_id", "cents", F.negative("cents").alias("descending")
        )
    )
    slices = sort_into_slices(revenue, ["currency"], ["descending", "product_id"])
    ranked = slices.with_measures(
        rank=row_number(), so_far=RunningSum(F.col("cents"))
    ).rows
    # Safe to broadcast: one row per supported currency.
    totals = F.broadcast(
        slices.rows.groupBy("currency").agg(F.sum("cents").alias("total"))
    )
    return ranked.join(totals, "currency").select(
        "currency",
        "product_id",
        from_cents("cents").alias("revenue"),
        "rank",
        from_cents("so_far").alias("cumulative_revenue"),
        F.try_divide("so_far", "total").alias("cumulative_share"),
    )


def summarise_products(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Enrich the catalogue with delivered and cancelled line counts and delivered sales.

    Counts and sums are 0 for a product that never sold; its dates and rate are null. Lines in a
    currency with no exchange rate are excluded from `revenue_usd` only.
    """
    closed_orders = deduplicate_orders(
        orders.filter(is_delivered() | is_cancelled()),
        "currency",
        "placed_at",
        is_delivered().alias("is_sale"),
    )
    is_sale = F.col("is_sale")
    metrics = {
        "delivered_lines": F.count_if(is_sale),
        "cancelled_lines": F.count_if(~is_sale),
        "items_sold": F.sum(F.when(is_sale, F.col("quantity"))),
        "revenue_usd": sum_in_usd(F.when(is_sale, F.col("cents"))),
    }
    sold_at = F.when(is_sale, F.col("placed_at"))
    sales = (
        _join_product_lines(closed_orders, lines)
        .groupBy("product_id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            (F.count_if(~is_sale) / F.count("*")).alias("cancellation_rate"),
            F.min(sold_at).alias("first_sold_at"),
            F.max(sold_at).alias("last_sold_at"),
        )
    )
    return products.join(sales, "product_id", "left").fillna(0, list(metrics))


def priced_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reprice every order line from the catalogue to detect discounts and manual overrides."""
    tables = StagedTables(spark, source_dir)
    return price_lines(tables.lines, tables.orders, tables.products)


def top_products_monthly(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """List the best-selling products for each month and currency."""
    tables = StagedTables(spark, source_dir)
    return best_sellers_by_month(tables.products, tables.orders, tables.lines, count)


def product_revenue_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report revenue concentration across products and identify dead stock."""
    tables = StagedTables(spark, source_dir)
    return rank_catalogue(tables.products, tables.orders, tables.lines)


def product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each product's sales, cancellations and last sale, for inventory planning."""
    tables = StagedTables(spark, source_dir)
    return summarise_products(tables.products, tables.orders, tables.lines)
