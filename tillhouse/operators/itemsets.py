"""Frequent pair and itemset mining.

Counts are exact and include baskets of any size. A basket is never collected into one row, and a
very large one is never self-joined: it is only checked for candidate pairs found in other baskets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup, tiled_join, with_key_count
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.session import scratch_table

# Up to this size, generating all of a basket's pairs costs only a few rows per item.
SMALL_BASKET_SIZE = 16


def frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the item pairs whose support count, `together`, is at least `min_baskets`.

    `a` (the less frequent item) and `b` are structs of the item's `name` and `holders` count.
    """
    retained, pruned, large_members = _split_members(baskets, min_baskets)
    pair_counts = scratch_table(_generate_pairs(retained).groupBy("a", "b").count())
    recovered = _recover_pruned_pairs(
        pair_counts.drop("count"), pruned, large_members
    ).withColumn("count", F.lit(1))
    pairs = (
        union_by_name([pair_counts, recovered])
        .groupBy("a", "b")
        .agg(F.sum("count").alias("together"))
        .filter(F.col("together") >= min_baskets)
    )
    return baskets.describe(baskets.describe(pairs, "a"), "b")


def frequent_sets(baskets: Baskets, min_baskets: int, min_items: int = 2) -> DataFrame:
    """Return the itemsets of at least `min_items` items found in at least `min_baskets` baskets.

    Each row holds the sorted item `names` and the support count, `together`.

    Itemsets grow by one item per iteration: two frequent itemsets in a basket that differ only in
    their last item form a candidate. Items are ordered by ascending frequency, so an itemset is
    only extended with more frequent items, and a very frequent item adds little to the join.
    """
    if min_items < 2:
        raise ValueError(f"A set has at least two items, not {min_items}")
    retained, pruned, large_members = _split_members(baskets, min_baskets)
    generated_pairs = scratch_table(_generate_pairs(retained))
    pairs = union_by_name(
        [
            generated_pairs,
            _recover_pruned_pairs(
                generated_pairs.select("a", "b").distinct(), pruned, large_members
            ),
        ]
    )
    candidates = pairs.select(
        "basket", F.array("a").alias("stem"), F.col("b").alias("last")
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        frequent_itemsets = scratch_table(
            with_key_count(candidates, ["stem", "last"], "together", min_baskets)
        )
        levels.append(frequent_itemsets)
        candidates = _extend_itemsets(frequent_itemsets)
    itemsets = union_by_name(levels).select(_full_itemset().alias("items"), "together")
    filtered_itemsets = itemsets.filter(F.size("items") >= min_items).distinct()
    # The collect_list below is bounded by the size of the itemset.
    return (
        baskets.describe(
            filtered_itemsets.withColumn("item", F.explode("items")), "item"
        )
        .groupBy("items", "together")
        .agg(F.sort_array(F.collect_list("item.name")).alias("names"))
        .drop("items")
    )


def _full_itemset() -> Column:
    return F.concat("stem", F.array("last"))


def _extend_itemsets(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate candidates one item larger by joining itemsets that share a basket and prefix."""
    keyed_by_prefix = frequent_itemsets.select(
        F.struct("basket", "stem").alias("family"), "last"
    )
    extendable = with_key_count(keyed_by_prefix, ["family"], "size", at_least=2)
    return (
        tiled_join(
            extendable, extendable.withColumnRenamed("last", "next"), "family", "size"
        )
        .filter(F.col("last") < F.col("next"))
        .select("family.*", "last", "next")
        .select("basket", _full_itemset().alias("stem"), F.col("next").alias("last"))
    )


def _rename_item_column(members: DataFrame, new_name: str) -> DataFrame:
    return members.withColumnRenamed("item", new_name)


def _split_members(
    baskets: Baskets, min_baskets: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the members retained for pairing, the pruned members, and all large-basket members.

    This is prefix filtering. The smallest basket containing a frequent pair cannot be among the
    `min_baskets - 1` largest baskets of either item. Each item is therefore pruned from those
    baskets during pair generation, and they are checked for the candidate pairs afterwards.
    """
    members = baskets.members.filter(F.col("holders") >= min_baskets).drop("holders")
    is_large = F.col("size") > SMALL_BASKET_SIZE
    large_members = members.filter(is_large)
    largest_per_item = top_n_per_group(
        large_members, min_baskets - 1, ["item"], [F.desc("size"), "basket"]
    )
    pruned = largest_per_item.select("basket", "item")
    retained = union_by_name(
        [
            members.filter(~is_large),
            large_members.join(pruned, ["basket", "item"], "anti"),
        ]
    )
    return retained, pruned, large_members


def _generate_pairs(members: DataFrame) -> DataFrame:
    joined = tiled_join(
        _rename_item_column(members, "a"),
        _rename_item_column(members, "b"),
        "basket",
        "size",
    )
    return joined.filter(F.col("a") < F.col("b")).select("basket", "a", "b")


def _recover_pruned_pairs(
    pairs: DataFrame, pruned: DataFrame, large_members: DataFrame
) -> DataFrame:
    """Find each `basket` where one of the distinct `pairs` was missed due to a pruned item."""

    def find_missed_pairs(pruned_column: str, other_column: str) -> DataFrame:
        candidates = lookup(
            pairs, _rename_item_column(pruned, pruned_column), pruned_column, "inner"
        )
        return candidates.join(
            _rename_item_column(large_members, other_column),
            ["basket", other_column],
            "semi",
        )

    return union_by_name(
        [find_missed_pairs("a", "b"), find_missed_pairs("b", "a")]
    ).distinct()
