"""A compact index of basket-item membership, shared by pair mining and network analysis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, scratch_table, run_concurrently


@dataclass(frozen=True)
class Baskets:
    """Baskets and items with numeric ids, to keep their many joins cheap. See `index_baskets`.

    `members` has a row per `basket` and `item`, with the basket's `size` and `holders`, the
    number of baskets containing the item. `items` has each `item` with its `name` and `holders`;
    less frequent items have smaller ids. `count` is the number of baskets.
    """

    members: DataFrame
    items: DataFrame
    count: int

    def describe(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the item ids in `column` with structs of their `name` and `holders`."""
        details = self.items.select(
            F.col("item").alias(column), F.struct("name", "holders").alias("_details")
        )
        with_details = lookup(df, details, column, "inner")
        return with_details.withColumn(column, F.col("_details")).drop("_details")


def index_baskets(basket_items: DataFrame) -> Baskets:
    """Assign numeric basket and item ids, given distinct non-null (basket id, item name) rows."""
    basket_items = materialize(basket_items.toDF("basket_id", "name"))
    basket_sizes = basket_items.groupBy("basket_id").agg(F.count("*").alias("size"))
    item_counts = basket_items.groupBy("name").agg(F.count("*").alias("holders"))
    # The generated ids are non-deterministic, so materialize them before use.
    indexed_dfs = [
        basket_sizes.withColumn("basket", F.monotonically_increasing_id()),
        item_counts.orderBy("holders", "name").withColumn(
            "item", F.monotonically_increasing_id()
        ),
    ]
    baskets, items = run_concurrently(
        basket_items.sparkSession, scratch_table, indexed_dfs
    )
    members = lookup(
        lookup(basket_items, items, "name", "inner"), baskets, "basket_id", "inner"
    )
    members = scratch_table(members.select("basket", "item", "size", "holders"))
    return Baskets(members, items, baskets.count())
