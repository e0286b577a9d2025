"""SCD Type 2 customer history and point-in-time customer lookups for orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.incremental.feed import (
    DEFAULT_BATCHES,
    to_initial_versions,
    split_into_batches,
    get_latest_versions,
)
from tillhouse.incremental.intake import IngestionLog
from tillhouse.models import staging
from tillhouse.models.orders import deduplicate_orders
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RunningSum,
    sort_into_slices,
)
from tillhouse.session import scratch_table, new_run_folder
from tillhouse.sinks.table import KeyedTable
from tillhouse.sources import declared

_ATTRIBUTES = [name for name in declared.CUSTOMERS.columns if name != "customer_id"]

_HISTORY_SCHEMA = (
    declared.CUSTOMERS.schema.add("update_id", declared.LONG)
    .add("extracted_at", declared.TIMESTAMP)
    .add("version", "integer")
    .add("valid_to", declared.TIMESTAMP)
)


def _assign_versions(records: DataFrame) -> DataFrame:
    """Assign `version` and `valid_to` to each record that differs from the previous one."""
    attributes = F.struct(*_ATTRIBUTES)
    is_change = ~attributes.eqNullSafe(F.col("before"))
    history = (
        sort_into_slices(records, ["customer_id"], ["extracted_at"])
        .with_measures(before=PreviousNonNull(attributes))
        .with_measures(
            changes=RunningSum(is_change.cast("int")),
            valid_to=NextNonNull(F.when(is_change, F.col("extracted_at"))),
        )
    )
    return history.rows.withColumn("version", F.when(is_change, F.col("changes")))


class CustomerHistory:
    """Customer history, persisted as a slowly changing dimension (SCD Type 2).

    No-op updates are also stored, with a null version: a late-arriving update that sorts
    immediately before one can turn it into a real change.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = KeyedTable(
            spark, f"{target}/customer_history", _HISTORY_SCHEMA, ["customer_id"]
        )

    def add_originals(self, customers: DataFrame) -> None:
        """Insert staged customers as initial versions, ordered before any existing updates."""
        initial_versions = to_initial_versions(customers, "customer_id")
        if self.table.exists():
            existing = self.table.read(keys=customers).filter(
                F.col("extracted_at").isNull()
            )
            self.merge(
                scratch_table(initial_versions.join(existing, "customer_id", "anti"))
            )
        else:
            scd_columns = {
                "version": F.lit(1),
                "valid_to": F.lit(None).cast(declared.TIMESTAMP),
            }
            self.table.overwrite(initial_versions.withColumns(scd_columns))

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of staged updates, rewriting only the affected customers."""
        existing = self.table.read(keys=updates).drop("version", "valid_to")
        records = get_latest_versions(
            union_by_name([existing, updates]), "customer_id", "extracted_at"
        )
        self.table.upsert(_assign_versions(records))

    def read(self) -> DataFrame:
        versions = self.table.read().filter(F.col("version").isNotNull())
        return versions.select(
            "customer_id",
            "version",
            *_ATTRIBUTES,
            F.col("extracted_at").alias("valid_from"),
            "valid_to",
            F.col("valid_to").isNull().alias("is_current"),
        )


def attach_versions(
    orders: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """As-of join each order to the latest customer version extracted at or before `placed_at`.

    Orders and versions are sorted into one timeline per customer, and versions are forward-filled
    onto orders. A regular join would pair each of a customer's orders with every version.
    """
    attribute_cols = ("last_name", "email", "city", "is_active")
    initial_versions = to_initial_versions(
        customers.select("customer_id", *attribute_cols), "customer_id"
    )
    versions = union_by_name(
        [initial_versions, updates.select(*initial_versions.columns).distinct()]
    ).select(
        "customer_id",
        F.col("extracted_at").alias("time"),
        "update_id",
        F.struct("update_id", *attribute_cols).alias("account"),
    )
    order_events = deduplicate_orders(
        orders, "customer_id", F.col("placed_at").alias("time")
    )
    # Nulls sort first, so the initial version leads and versions precede orders on timestamp ties.
    sort_cols = ["time", "order_id", "update_id"]
    timeline = sort_into_slices(
        union_by_name([versions, order_events]), ["customer_id"], sort_cols
    )
    as_of_version = F.col("known")
    version_source = F.when(as_of_version.isNull(), "none").when(
        as_of_version.update_id.isNull(), "raw"
    )
    return (
        timeline.with_measures(known=PreviousNonNull(F.col("account")))
        .rows.filter(F.col("account").isNull())
        .select(
            "order_id",
            "customer_id",
            F.col("time").alias("placed_at"),
            version_source.otherwise("update").alias("version_source"),
            "known.*",
        )
    )


def customer_history_snapshot(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each customer's full history as numbered versions with validity periods.

    A null `valid_from` means no lower bound. `valid_to` is exclusive, and null for the current
    version. If a customer's updates share an `extracted_at`, the highest `update_id` is kept.
    """
    updates = StagedTables(spark, source_dir).customer_updates
    history = CustomerHistory(spark, target or new_run_folder(spark))
    with IngestionLog(spark, source_dir, history.table).new_rows(
        staging.CUSTOMERS
    ) as new_customers:
        if new_customers is not None:
            history.add_originals(new_customers)
    for batch in split_into_batches(updates, batches):
        history.merge(batch)
    return history.read()


def orders_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich each order with the customer attributes known at the time it was placed."""
    staged = StagedTables(spark, source_dir)
    return attach_versions(staged.orders, staged.customers, staged.customer_updates)
