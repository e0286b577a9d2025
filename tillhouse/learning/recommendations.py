"""Product recommendations based on popularity and association rules over purchase history.

A product's score for a buyer is the fraction of all buyers who purchased it, plus the highest
confidence among the association rules from the buyer's purchased products to that product.

The result is exact, although most rules are pruned. Each product's rules are ranked by score and
split into bands of doubling size. The first bands and the most popular products fill each buyer's
initial top-N list. A later band is expanded only if its best rule would enter that list, which
happens only when the buyer has already purchased most of the products in the first band.

Each buyer and product has many candidates and their ids are long, so intermediate tables use compact
surrogate keys: the popularity rank (`place`) for products and an integer for buyers. Candidates far
outnumber the input rows, so partition counts are estimated from the data rather than left to Spark.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.orders import (
    deduplicate_orders,
    has_buyer,
    is_delivered,
    distinct_order_products,
    placed_before,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.baskets import index_baskets
from tillhouse.operators.frames import explode_records, explode_range, union_by_name
from tillhouse.operators.itemsets import frequent_pairs
from tillhouse.operators.joins import lookup, tiled_join
from tillhouse.operators.ordered import sort_into_slices, row_number, top_n_per_group
from tillhouse.session import scratch_table, get_shuffle_partitions

CUT_OFF = date(2024, 10, 1)

_CANDIDATE_COLUMNS = ["buyer", "place", "score"]

# Approximate maximum number of candidates generated or ranked per task.
_TASK_OFFERS = 600_000

# Number of most popular products to broadcast, since the top ones are candidates for every buyer.
_CHART_HEAD = 4096


def _get_purchase_history(
    orders: DataFrame, lines: DataFrame, cut_off: date
) -> DataFrame:
    """Return one row per order and product, with its buyer, for delivered orders before the cut-off."""
    delivered_orders = orders.filter(
        is_delivered() & has_buyer() & placed_before(cut_off)
    )
    order_products = distinct_order_products(lines)
    return lookup(
        order_products,
        deduplicate_orders(delivered_orders, "customer_id"),
        "order_id",
        "inner",
    )


def _rank_by_popularity(customer_products: DataFrame, n_buyers: int) -> DataFrame:
    """Return each purchased product with its fraction of buyers (`score`) and its rank (`place`)."""
    product_scores = customer_products.groupBy("product_id").agg(
        (F.count("*") / max(n_buyers, 1)).alias("score")
    )
    ordered = sort_into_slices(
        product_scores.withColumn("less", -F.col("score")), [], ["less", "product_id"]
    )
    return ordered.with_measures(place=row_number()).rows.select(
        "product_id", "place", "score"
    )


def _candidate_sort_key() -> Column:
    """Return an ascending sort key that orders by highest score, then by popularity rank."""
    return F.struct((-F.col("score")).alias("less"), "place")


def _build_association_rules(
    history: DataFrame, popularity: DataFrame, min_orders: int, first_band: int
) -> DataFrame:
    """Build rules from antecedent `given` to consequent `place`, each with a `score` and `band`."""
    basket_items = lookup(history, popularity, "product_id", "inner")
    baskets = index_baskets(basket_items.select("order_id", F.struct("place", "score")))
    rule_directions = [
        {
            "given": F.col(f"{antecedent}.name.place"),
            "place": F.col(f"{consequent}.name.place"),
            "score": F.col(f"{consequent}.name.score")
            + F.col("together") / F.col(f"{antecedent}.holders"),
        }
        for antecedent, consequent in (("a", "b"), ("b", "a"))
    ]
    rules = frequent_pairs(baskets, min_orders).select(explode_records(rule_directions))
    ordered = sort_into_slices(
        rules.withColumn("less", -F.col("score")), ["given"], ["less", "place"]
    )
    band = F.greatest(F.ceil(F.log2(F.col("rank") / first_band)), F.lit(0)).alias(
        "band"
    )
    return ordered.with_measures(rank=row_number()).rows.select(
        "given", band, "place", "score"
    )


def _purchases_per_task(count: int) -> int:
    """Return the number of purchases to process per task.

    Each purchase yields its own row, one popular product and the first band of its rules.
    """
    return math.ceil(_TASK_OFFERS / (2 + 2 * count))


def _estimate_num_partitions(purchases: DataFrame, count: int) -> int:
    required_partitions = math.ceil(purchases.count() / _purchases_per_task(count))
    return max(required_partitions, get_shuffle_partitions(purchases.sparkSession))


def _add_salt_bucket_counts(
    rows: DataFrame, purchases: DataFrame, key: str, count: int
) -> DataFrame:
    """Add each key's salt bucket count as `slices`, sizing buckets to a quarter of a task."""
    n_buckets = F.ceil(4 * F.count("*") / _purchases_per_task(count)).alias("slices")
    # There are at most four skewed keys per task, which bounds the broadcast size.
    skewed_keys = purchases.groupBy(key).agg(n_buckets).filter(F.col("slices") > 1)
    return rows.join(F.broadcast(skewed_keys), key, "left").fillna(1, "slices")


def _repartition_with_salt(
    rows: DataFrame, key: str, salt_col: str, n_partitions: int
) -> DataFrame:
    """Repartition by `key` and a salt (`slice`) derived from the hash of `salt_col`."""
    salted = rows.withColumn("slice", F.pmod(F.xxhash64(salt_col), "slices")).drop(
        "slices"
    )
    return salted.repartition(n_partitions, key, "slice")


def _select_top_candidates(
    candidates: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Return each buyer's top `count` candidates with their `rank`, excluding purchased products."""
    n_partitions = _estimate_num_partitions(purchases, count)
    order_by = [F.desc("score"), "place"]
    purchased = purchases.select(
        "buyer", F.col("given").alias("place"), F.lit(True).alias("is_owned")
    )
    unpurchased = (
        _repartition_with_salt(
            _add_salt_bucket_counts(
                union_by_name([candidates, purchased]), purchases, "buyer", count
            ),
            "buyer",
            "place",
            n_partitions,
        )
        .groupBy("buyer", "slice", "place")
        .agg(F.max("score").alias("score"), F.count("is_owned").alias("owned"))
        .filter(F.col("owned") == 0)
    )
    top_per_bucket = top_n_per_group(
        unpurchased, count, ["buyer", "slice"], order_by
    ).select(_CANDIDATE_COLUMNS)
    return top_n_per_group(
        top_per_bucket.repartition(n_partitions, "buyer"), count, ["buyer"], order_by
    )


def _get_popular_candidates(
    purchases: DataFrame, popularity: DataFrame, count: int, n_partitions: int
) -> DataFrame:
    """Return enough popular products per buyer to leave `count` after excluding their purchases."""
    depths = purchases.groupBy("buyer").agg((F.count("*") + count).alias("depth"))
    in_head = F.col("place") <= _CHART_HEAD
    ranks = F.explode(F.sequence(F.lit(1), F.least("depth", F.lit(_CHART_HEAD))))
    head_ranks = depths.repartition(n_partitions, "buyer").withColumn("place", ranks)
    extended_ranks = explode_range(
        depths.filter(F.col("depth") > _CHART_HEAD), "depth", "place"
    )
    head_candidates = head_ranks.join(
        F.broadcast(popularity.select("place", "score").filter(in_head)), "place"
    )
    return union_by_name(
        [
            head_candidates,
            lookup(extended_ranks.filter(~in_head), popularity, "place", "inner"),
        ]
    )


def _get_initial_candidates(
    purchases: DataFrame, popularity: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Return first-band candidates for each purchase, plus popular products to fill each top N."""
    n_partitions = _estimate_num_partitions(purchases, count)
    salted_purchases = _repartition_with_salt(
        _add_salt_bucket_counts(purchases, purchases, "given", count),
        "given",
        "buyer",
        n_partitions,
    )
    first_band = _add_salt_bucket_counts(
        rules.filter(F.col("band") == 0), purchases, "given", count
    )
    replicated_rules = first_band.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    join_keys = ["given", "slice"]
    rule_candidates = salted_purchases.join(
        replicated_rules.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return union_by_name(
        [
            _get_popular_candidates(purchases, popularity, count, n_partitions),
            rule_candidates,
        ]
    ).select(_CANDIDATE_COLUMNS)


def _get_additional_candidates(
    purchases: DataFrame, rules: DataFrame, initial_top_n: DataFrame, count: int
) -> DataFrame:
    """Return later-band candidates that outrank the last entry (`bar`) of a buyer's full top N."""
    later_rules = rules.filter(F.col("band") > 0).withColumn(
        "key", F.struct("given", "band")
    )
    band_stats = later_rules.groupBy("given", "key").agg(
        F.min(_candidate_sort_key()).alias("best"), F.count("*").alias("size")
    )
    thresholds = initial_top_n.filter(F.col("rank") == count).select(
        "buyer", _candidate_sort_key().alias("bar")
    )
    buyer_bands = lookup(
        lookup(purchases, thresholds, "buyer", "inner"), band_stats, "given", "inner"
    )
    qualifying_bands = buyer_bands.filter(F.col("best") < F.col("bar")).select(
        "buyer", "bar", "key", "size"
    )
    band_rules = lookup(later_rules, band_stats.select("key", "size"), "key", "inner")
    candidates = tiled_join(qualifying_bands, band_rules, "key", "size")
    return candidates.filter(_candidate_sort_key() < F.col("bar")).select(
        _CANDIDATE_COLUMNS
    )


def recommend(
    orders: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    cut_off: date,
    count: int,
    min_orders: int,
) -> DataFrame:
    """Recommend `count` catalogue products per buyer, excluding those purchased before the cut-off.

    `min_orders` is the minimum support: two products form a rule if that many orders contain both.
    """
    history = scratch_table(_get_purchase_history(orders, lines, cut_off))
    catalogue_history = lookup(
        history, products.select("product_id"), "product_id", "semi"
    )
    customer_products = scratch_table(
        catalogue_history.select("customer_id", "product_id").distinct()
    )
    buyers = scratch_table(
        customer_products.select("customer_id")
        .distinct()
        .withColumn("buyer", F.monotonically_increasing_id())
    )
    popularity = scratch_table(_rank_by_popularity(customer_products, buyers.count()))
    indexed_purchases = lookup(
        lookup(customer_products, popularity, "product_id", "inner"),
        buyers,
        "customer_id",
        "inner",
    )
    purchases = scratch_table(
        indexed_purchases.select("buyer", F.col("place").alias("given"))
    )
    rules = scratch_table(
        _build_association_rules(history, popularity, min_orders, first_band=2 * count)
    )

    initial_top_n = scratch_table(
        _select_top_candidates(
            _get_initial_candidates(purchases, popularity, rules, count),
            purchases,
            count,
        )
    )
    final_top_n = _select_top_candidates(
        union_by_name(
            [
                initial_top_n,
                _get_additional_candidates(purchases, rules, initial_top_n, count),
            ]
        ),
        purchases,
        count,
    )
    recommendations = lookup(
        final_top_n.join(buyers, "buyer"), popularity.drop("score"), "place", "inner"
    )
    return recommendations.select("customer_id", "rank", "product_id")


def product_recommendations(
    spark: SparkSession,
    source_dir: str,
    cut_off: date = CUT_OFF,
    count: int = 10,
    min_orders: int = 2,
) -> DataFrame:
    """Recommend the products each buyer is most likely to purchase next.

    With `min_orders=1`, a single co-purchase forms a rule, which slightly reduces accuracy.
    """
    tables = StagedTables(spark, source_dir)
    return recommend(
        tables.orders, tables.lines, tables.products, cut_off, count, min_orders
    )
