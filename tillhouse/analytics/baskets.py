"""Market basket analysis. A basket is the set of products in one delivered order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.orders import (
    deduplicate_orders,
    is_delivered,
    distinct_order_products,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.baskets import Baskets, index_baskets
from tillhouse.operators.itemsets import frequent_pairs, frequent_sets
from tillhouse.operators.joins import lookup
from tillhouse.operators.network import count_neighbours, page_rank
from tillhouse.session import scratch_table


def build_delivered_baskets(orders: DataFrame, lines: DataFrame) -> Baskets:
    """Build one basket per delivered order, including products missing from the product table."""
    delivered = deduplicate_orders(orders.filter(is_delivered()))
    # A materialized numeric surrogate key replaces the long order ID after the first join.
    keyed_orders = scratch_table(
        delivered.withColumn("number", F.monotonically_increasing_id())
    )
    basket_items = lookup(
        distinct_order_products(lines), keyed_orders, "order_id", "inner"
    )
    return index_baskets(basket_items.select("number", "product_id"))


def find_frequent_pairs(baskets: Baskets, min_orders: int) -> DataFrame:
    """Return product pairs found in at least `min_orders` baskets, with confidence and lift.

    A lift above 1 means that the products co-occur more often than expected by chance.
    """
    item_a = F.least("a", "b")
    item_b = F.greatest("a", "b")
    pair_count = F.col("together")
    return frequent_pairs(baskets, min_orders).select(
        item_a["name"].alias("product_a"),
        item_b["name"].alias("product_b"),
        pair_count.alias("orders"),
        item_a["holders"].alias("orders_a"),
        item_b["holders"].alias("orders_b"),
        (pair_count / item_a["holders"]).alias("confidence_a_to_b"),
        (pair_count / item_b["holders"]).alias("confidence_b_to_a"),
        (pair_count / item_a["holders"] * baskets.count / item_b["holders"]).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    baskets: Baskets, min_orders: int, min_products: int
) -> DataFrame:
    """Return all itemsets of `min_products` or more products in at least `min_orders` baskets."""
    return frequent_sets(baskets, min_orders, min_products).select(
        F.array_join("names", ",").alias("bundle"),
        F.size("names").alias("products"),
        F.col("together").alias("orders"),
        (F.col("together") / baskets.count).alias("support"),
    )


def rank_by_centrality(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    """Return each product's neighbour count and weighted PageRank.

    Products that are never bought with another product are excluded.
    """
    scores = count_neighbours(baskets).join(
        page_rank(baskets, damping, tolerance), "item"
    )
    product_scores = baskets.describe(scores, "item")
    return product_scores.select(
        F.col("item.name").alias("product_id"), "neighbours", "score"
    )


def _read_baskets(spark: SparkSession, source_dir: str) -> Baskets:
    staged = StagedTables(spark, source_dir)
    return build_delivered_baskets(staged.orders, staged.lines)


def products_bought_together(
    spark: SparkSession, source_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that are frequently ordered together, for cross-selling."""
    return find_frequent_pairs(_read_baskets(spark, source_dir), min_orders)


def frequent_product_bundles(
    spark: SparkSession, source_dir: str, min_orders: int = 5, min_products: int = 3
) -> DataFrame:
    """Find larger sets of products that are frequently ordered together, to sell as bundles."""
    return find_frequent_itemsets(
        _read_baskets(spark, source_dir), min_orders, min_products
    )


def product_copurchase_rank(
    spark: SparkSession,
    source_dir: str,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Score each product's centrality in the co-purchase graph."""
    return rank_by_centrality(_read_baskets(spark, source_dir), damping, tolerance)
