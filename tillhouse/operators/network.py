"""The item co-occurrence graph, in which two items have one edge per shared basket.

A basket of n items implies n * (n - 1) directed edges. PageRank never materializes these edges,
and the neighbour count avoids doing so for huge baskets, so their cost is linear in their rows.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup, tiled_join, with_key_count
from tillhouse.session import (
    new_scratch_folder,
    scratch_table,
    get_shuffle_partitions,
    write_and_read,
)

# To limit skew, the rows of each item or basket are salted into slices of about this size.
_SLICE_ROWS = 100_000


def _filter_linked_members(baskets: Baskets) -> DataFrame:
    return baskets.members.filter(F.col("size") > 1)


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Return the exact number of `neighbours` that share a basket with each linked `item`.

    A basket is huge if its edge count exceeds the total number of membership rows. Items are
    grouped by the set of huge baskets they belong to (`circle`), and neighbours in those baskets
    are counted per group. Only the remaining baskets are expanded into item pairs, to find the
    neighbours that do not already share a huge basket.
    """
    members = _filter_linked_members(baskets).drop("holders")
    is_huge = F.col("size") > math.isqrt(members.count())
    # The number of huge baskets cannot exceed that square root, which bounds these arrays.
    huge_basket_ids = F.sort_array(F.collect_list("basket")).alias("circle")
    item_groups = scratch_table(
        members.filter(is_huge).groupBy("item").agg(huge_basket_ids)
    )

    regular_members = lookup(members.filter(~is_huge), item_groups, "item")
    other_members = regular_members.withColumnsRenamed(
        {"item": "other", "circle": "other_circle"}
    )
    shares_huge_basket = F.arrays_overlap("circle", "other_circle").eqNullSafe(True)
    edge_endpoints = (
        tiled_join(regular_members, other_members, "basket", "size")
        .filter((F.col("item") < F.col("other")) & ~shares_huge_basket)
        .select("item", "other")
        .distinct()
        .select(F.explode(F.array("item", "other")).alias("item"))
    )
    counts = [
        edge_endpoints.withColumn("met", F.lit(1)),
        lookup(item_groups, _count_huge_basket_neighbours(item_groups), "circle"),
    ]
    return union_by_name(counts).groupBy("item").agg(F.sum("met").alias("neighbours"))


def _count_huge_basket_neighbours(item_groups: DataFrame) -> DataFrame:
    """For each group (`circle`), count an item's neighbours in huge baskets as `met`."""
    group_sizes = item_groups.groupBy("circle").agg(F.count("*").alias("items"))
    basket_groups = with_key_count(
        group_sizes.withColumn("basket", F.explode("circle")), ["basket"], "size"
    )
    basket_groups = scratch_table(basket_groups)
    other_groups = basket_groups.withColumnRenamed("circle", "other_circle")
    return scratch_table(
        tiled_join(basket_groups.drop("items"), other_groups, "basket", "size")
        .select("circle", "other_circle", "items")
        .distinct()
        .groupBy("circle")
        .agg((F.sum("items") - 1).alias("met"))
    )


def page_rank(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    """Compute each linked `item`'s weighted PageRank as `score`, within a relative `tolerance`.

    Scores average 1 and solve score - damping * inflow(score) = 1 - damping. Edges are
    symmetric, so the conjugate gradient method applies and needs far fewer iterations than the
    usual power iteration. This is the variant with one reduction per iteration, from Chronopoulos
    and Gear, "s-step iterative methods for symmetric linear systems" (1989).
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "The damping must be from 0 to below 1, and the tolerance above 0"
        )
    members = _filter_linked_members(baskets)
    by_item = _partition_members(members, "item", "holders")
    by_basket = _partition_members(members, "basket", "size")
    try:
        return _solve_page_rank(
            _initialise_scores(members, damping), by_item, by_basket, damping, tolerance
        )
    finally:
        by_item.unpersist()
        by_basket.unpersist()


def _partition_members(members: DataFrame, key: str, count_column: str) -> DataFrame:
    """Partition the members by `key` and `slice`, and cache them to avoid a shuffle per iteration."""
    salt = F.pmod(
        F.xxhash64("basket", "item"), F.ceil(F.col(count_column) / _SLICE_ROWS)
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    salted = members.select("basket", "item", "size", salt.alias("slice"))
    return (
        salted.repartition(num_partitions, key, "slice")
        .sortWithinPartitions(key, "slice")
        .persist()
    )


def _explode_slices(count_column: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0), F.ceil(F.col(count_column) / _SLICE_ROWS) - 1)
    ).alias("slice")


def _solve_page_rank(
    state: DataFrame,
    by_item: DataFrame,
    by_basket: DataFrame,
    damping: float,
    tolerance: float,
) -> DataFrame:
    checkpoint_dir = new_scratch_folder(state.sparkSession)
    previous_norm, step_size = float("inf"), 1.0
    for iteration in count():
        state = _apply_operator(state, by_item, by_basket, damping)
        state = write_and_read(state, f"{checkpoint_dir}/state_{iteration % 2}")
        stats = _compute_iteration_stats(state, damping)
        if stats.error is None or stats.error <= tolerance / (1 + tolerance):
            return state.select("item", "score")
        if not math.isfinite(stats.error):
            raise ArithmeticError(
                f"PageRank broke down before it was within {tolerance}"
            )
        beta = stats.norm / previous_norm
        previous_norm = stats.norm
        step_size = stats.norm / (stats.curvature - beta * stats.norm / step_size)
        direction = F.col("residual") + beta * F.col("direction")
        direction_effect = F.col("effect") + beta * F.col("direction_effect")
        state = state.withColumns(
            {
                "score": F.col("score") + step_size * direction,
                "residual": F.col("residual") - step_size * direction_effect,
                "direction": direction,
                "direction_effect": direction_effect,
            }
        ).drop("effect")


def _initialise_scores(members: DataFrame, damping: float) -> DataFrame:
    """Start with scores proportional to weighted degree (`strength`), which equal their inflow."""
    weighted_degree = F.sum(F.col("size") - 1).cast("double").alias("strength")
    basket_count = F.count("*").alias("pools")
    items = scratch_table(
        members.groupBy("item", "holders").agg(weighted_degree, basket_count)
    )
    (mean_degree,) = items.agg(F.avg("strength")).first()
    initial_score = F.col("strength") / (mean_degree or 1.0)
    return items.withColumns(
        {
            "guess": initial_score,
            "score": initial_score,
            "residual": (1 - damping) * (1 - initial_score),
            "direction": F.lit(0.0),
            "direction_effect": F.lit(0.0),
        }
    )


def _apply_operator(
    state: DataFrame, by_item: DataFrame, by_basket: DataFrame, damping: float
) -> DataFrame:
    """Add the `effect` column: residual - damping * inflow(residual).

    Each item contributes residual / strength to each of its baskets. An item's inflow is the sum
    of its baskets' totals, minus its own contributions.
    """
    contribution = F.col("residual") / F.col("strength")
    contributions = state.select(
        "item", _explode_slices("holders"), contribution.alias("offer")
    )
    # Aggregate per basket and slice so the totals are co-partitioned with the basket's members.
    basket_totals = (
        by_item.join(contributions, ["item", "slice"])
        .select("basket", _explode_slices("size"), "offer")
        .groupBy("basket", "slice")
        .agg(F.sum("offer").alias("pool"))
    )
    item_totals = (
        by_basket.join(basket_totals, ["basket", "slice"])
        .groupBy("item")
        .agg(F.sum("pool").alias("pooled"))
    )
    inflow = F.col("pooled") - F.col("pools") * contribution
    effect = (F.col("residual") - damping * inflow).alias("effect")
    return state.join(item_totals, "item").select(*state.columns, effect)


def _compute_iteration_stats(state: DataFrame, damping: float) -> Row:
    """Compute the next step's two inner products and a bound on the scores' relative `error`.

    If no residual exceeds r * (1 - damping) * (1 + guess), each score's absolute error is at most
    r * (true score + guess).
    """
    residual = F.col("residual")
    initial_score = F.col("guess")
    max_scaled_residual = F.max(F.abs(residual) / (1 + initial_score)) / (1 - damping)
    return state.agg(
        F.sum(residual * residual / F.col("strength")).alias("norm"),
        F.sum(residual * F.col("effect") / F.col("strength")).alias("curvature"),
        (
            max_scaled_residual
            * F.max(1 + initial_score / F.greatest("score", F.lit(1 - damping)))
        ).alias("error"),
    ).first()
