"""The current version of every order header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.feed import (
    DEFAULT_BATCHES,
    to_initial_versions,
    split_into_batches,
    get_newer_updates,
)
from tillhouse.incremental.intake import IngestionLog
from tillhouse.models import staging
from tillhouse.models.staging import StagedTables
from tillhouse.operators.joins import bloom_semi_join
from tillhouse.session import new_run_folder
from tillhouse.sinks.table import KeyedTable
from tillhouse.sources.declared import ORDERS, TIMESTAMP, LONG

_VERSIONED_ORDER_SCHEMA = ORDERS.schema.add("update_id", LONG).add(
    "extracted_at", TIMESTAMP
)


class CurrentOrders:
    """A persisted table with one row per order."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        # Updates always supersede original rows, so batches need only be compared with updated rows.
        is_updated = F.col("update_id").isNotNull().cast("int")
        path = f"{target}/current_orders"
        self.table = KeyedTable(
            spark, path, _VERSIONED_ORDER_SCHEMA, ["order_id"], part=is_updated
        )

    def add_originals(self, orders: DataFrame) -> None:
        """Insert the staged orders whose `order_id` is not yet in the table."""
        existing_ids = bloom_semi_join(
            self.table.read().select("order_id"), orders, "order_id"
        )
        self.table.upsert(
            to_initial_versions(orders, "order_id").join(
                existing_ids, "order_id", "anti"
            )
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of staged updates, writing only the changed orders."""
        self.table.upsert(get_newer_updates(self.table, updates))

    def read(self) -> DataFrame:
        return self.table.read()


def upsert_orders(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert newer order header versions into the current orders table.

    An update replaces the whole row, including nulls, or inserts a new order. Rows are never
    deleted, and an older version never overwrites a newer one.
    """
    updates = StagedTables(spark, source_dir).order_updates
    orders = CurrentOrders(spark, target or new_run_folder(spark))
    with IngestionLog(spark, source_dir, orders.table).new_rows(
        staging.ORDERS
    ) as new_orders:
        if new_orders is not None:
            orders.add_originals(new_orders)
    for batch in split_into_batches(updates, batches):
        orders.merge(batch)
    return orders.read()
