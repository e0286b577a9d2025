"""Enforce the orders contract on load: accept valid headers, quarantine the rest with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import staging
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.contracts import header_rules, with_account
from tillhouse.sources import declared

VALIDATED_TABLE = "ORDERS_SCREENED"
ACCEPTED = "ORDERS_ACCEPTED"
QUARANTINE = "ORDERS_QUARANTINE"


def _rejection_reasons() -> Column:
    """Return an array of all rejection reasons for an order, sorted alphabetically.

    Unlike in the contract checks, a null code or customer is a violation here. Timestamp
    comparisons still apply only when both values are non-null.
    """
    rules = header_rules()

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    has_valid_codes = (
        rules["country_accepted"]
        & rules["currency_accepted"]
        & rules["status_accepted"]
    )
    contradicts_status = (
        is_not_true(F.col("status") == "delivered") == F.col("delivered_at").isNotNull()
    )
    violations = {
        "bad_code": is_not_true(has_valid_codes),
        "bad_delivery": contradicts_status | ~rules["delivered_after_placed"],
        "before_registration": ~rules["placed_after_registration"],
        "no_placed_at": F.col("placed_at").isNull(),
        "unknown_customer": is_not_true(rules["customer_known"]),
    }
    reasons = F.array(
        *(F.when(violations[name], name).otherwise("") for name in sorted(violations))
    )
    return F.array_remove(reasons, "")


def validate_orders(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the distinct raw orders with their `copies` count, `reasons` and `is_accepted` flag."""
    deduplicated_df = raw_orders.groupBy(*declared.ORDERS.columns).agg(
        F.count("*").alias("copies")
    )
    staged_df = staging.ORDERS.stage(deduplicated_df, "copies", "status AS raw_status")
    validated_df = with_account(staged_df, customers).withColumn(
        "reasons", _rejection_reasons()
    )
    return validated_df.withColumn("status", F.col("raw_status")).select(
        *declared.ORDERS.columns,
        "copies",
        "reasons",
        (F.size("reasons") == 0).alias("is_accepted"),
    )


def quarantine_orders(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Split orders into accepted and quarantine tables, and return each order's validation result.

    Both are views, each over one partition of the same raw layer table. That table is replaced
    atomically, so an interrupted run cannot leave an order in both views or in neither.
    """
    validated_df = validate_orders(
        declared.ORDERS.read(spark, source_dir),
        staging.CUSTOMERS.read(spark, source_dir),
    )
    raw_layer = Warehouse.at(spark, target).raw()
    stored_df = raw_layer.store(
        VALIDATED_TABLE, validated_df, partition_by=["is_accepted"]
    )
    columns_sql = ", ".join(declared.ORDERS.columns)
    table = raw_layer.qualify(VALIDATED_TABLE)
    raw_layer.define(ACCEPTED, f"SELECT {columns_sql} FROM {table} WHERE is_accepted")
    raw_layer.define(
        QUARANTINE,
        f"SELECT {columns_sql}, copies, reasons FROM {table} WHERE NOT is_accepted",
    )
    return stored_df.select("order_id", "copies", "reasons", "is_accepted")
