"""Reports on order updates: status transitions and monthly revenue restatements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.functions.dates import day_of, month_of
from tillhouse.functions.money import from_cents
from tillhouse.incremental.feed import (
    VERSION_ORDER_COLUMNS,
    to_initial_versions,
    version_sort_key,
)
from tillhouse.models.orders import is_delivered, compute_order_values
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import explode_records, union_by_name
from tillhouse.operators.joins import semi_join
from tillhouse.operators.ordered import PreviousNonNull, sort_into_slices
from tillhouse.sources import declared


def count_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count updates by previous and new order status.

    `unchanged` counts updates identical to the previous version; `moved` counts order date changes.
    The first version of an order missing from `orders` sets `is_new_order` and counts as neither.
    """
    initial_versions = to_initial_versions(
        semi_join(orders, updates, "order_id"), "order_id"
    )
    header = F.struct(*declared.ORDERS.columns)
    versions = sort_into_slices(
        union_by_name([initial_versions, updates.distinct()]),
        ["order_id"],
        VERSION_ORDER_COLUMNS,
    )
    previous = F.col("before")
    date_changed = previous.isNotNull() & ~day_of(previous["placed_at"]).eqNullSafe(
        day_of("placed_at")
    )
    return (
        versions.with_measures(before=PreviousNonNull(header))
        .rows.filter(F.col("update_id").isNotNull())
        .groupBy(
            previous.isNull().alias("is_new_order"),
            previous["status"].alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("updates"),
            F.count_if(previous == header).alias("unchanged"),
            F.count_if(date_changed).alias("moved"),
        )
    )


def restate_revenue(
    orders: DataFrame, updates: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare originally reported and current delivered sales by order month and currency."""
    sale = F.when(
        is_delivered(), F.struct(month_of("placed_at").alias("month"), "currency")
    )
    states = [
        {"state": F.lit(name), "sale": F.col(name)} for name in ("reported", "current")
    ]

    def count_orders(state: str) -> Column:
        return F.count_if(F.col("state") == state)

    def sum_cents(state: str) -> Column:
        return sum_or_zero(F.when(F.col("state") == state, F.col("cents")))

    return (
        union_by_name([orders, updates])
        .groupBy("order_id")
        .agg(
            F.max(F.when(F.col("update_id").isNull(), sale)).alias("reported"),
            F.max_by(sale, version_sort_key()).alias("current"),
        )
        .join(compute_order_values(lines), "order_id", "left")
        .select("cents", explode_records(states))
        .filter(F.col("sale").isNotNull())
        .groupBy("sale.month", "sale.currency")
        .agg(
            count_orders("reported").alias("reported_orders"),
            count_orders("current").alias("current_orders"),
            from_cents(sum_cents("reported")).alias("reported_revenue"),
            from_cents(sum_cents("current")).alias("current_revenue"),
            from_cents(sum_cents("current") - sum_cents("reported")).alias(
                "restatement"
            ),
        )
    )


def order_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order status transitions, to help detect invalid transitions and no-op updates."""
    staged = StagedTables(spark, source_dir)
    return count_transitions(staged.orders, staged.order_updates)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much order updates change each month's originally reported revenue."""
    staged = StagedTables(spark, source_dir)
    return restate_revenue(staged.orders, staged.order_updates, staged.lines)
