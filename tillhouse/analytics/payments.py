"""Payment analytics: expected payments, payment method mix and double charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import share_of, sum_or_zero
from tillhouse.functions.dates import month_of
from tillhouse.functions.money import from_cents
from tillhouse.models.orders import (
    deduplicate_payments,
    is_cancelled,
    compute_order_values,
    get_orders_with_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.joins import flag_matched_keys, lookup, semi_join
from tillhouse.session import scratch_table
from tillhouse.shop import PAYMENT_STATUSES


def derive_expected_payments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the expected payment for each non-cancelled order: its total, paid at order time."""
    non_cancelled = orders.filter(F.col("status").isNull() | ~is_cancelled())
    return get_orders_with_values(
        non_cancelled, lines, "customer_id", "currency", "placed_at"
    ).select(
        "order_id",
        "customer_id",
        from_cents("cents").alias("amount"),
        "currency",
        F.col("placed_at").alias("paid_at"),
        F.lit("completed").alias("status"),
    )


def payments_by_method(payments: DataFrame) -> DataFrame:
    """Aggregate completed and refunded payments by month, currency and method, with method share."""
    settled = deduplicate_payments(
        payments.filter(F.col("status").isin(*PAYMENT_STATUSES)),
        month_of("paid_at").alias("month"),
        "currency",
        "payment_method",
        (F.col("status") == "refunded").alias("is_refunded"),
    )
    is_refunded = F.col("is_refunded")
    cents = F.col("cents")
    return (
        settled.groupBy("month", "currency", "payment_method")
        .agg(
            F.count("*").alias("payments"),
            F.count_if(is_refunded).alias("refunded_payments"),
            from_cents(sum_or_zero(F.when(~is_refunded, cents))).alias(
                "completed_amount"
            ),
            from_cents(sum_or_zero(F.when(is_refunded, cents))).alias(
                "refunded_amount"
            ),
        )
        .withColumn("refund_rate", F.col("refunded_payments") / F.col("payments"))
        .withColumn("method_share", share_of("payments", "month", "currency"))
    )


def find_double_charges(
    payments: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Orders whose full value was charged more than once in one currency, under different ids.

    Equal instalments of a split payment are not the full value, and a row that was merely sent
    twice is one charge. `owed` is what is left to give back once refunded charges are set aside:
    all but one of the others, or all of them if the order was cancelled.
    """
    is_charge = F.col("status").isin(*PAYMENT_STATUSES) & (F.col("amount") > 0)
    charges = deduplicate_payments(
        payments.filter(is_charge), "order_id", "currency", "status", "paid_at"
    )
    duplicates = scratch_table(
        charges.groupBy("order_id", "currency", "cents")
        .agg(
            F.count("*").alias("charges"),
            F.count_if(F.col("status") == "refunded").alias("refunded_charges"),
            F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at"),
        )
        .filter(F.col("charges") > 1)
    )
    order_values = compute_order_values(semi_join(lines, duplicates, "order_id"))
    cancelled = semi_join(orders.filter(is_cancelled()), duplicates, "order_id")
    full_charges = lookup(duplicates, order_values, ["order_id", "cents"], "semi")
    expected_count = (~F.col("is_cancelled")).cast("int")
    excess_count = F.greatest(
        F.col("charges") - F.col("refunded_charges") - expected_count, F.lit(0)
    )
    return flag_matched_keys(
        full_charges, cancelled, "order_id", "is_cancelled"
    ).select(
        "order_id",
        "currency",
        from_cents("cents").alias("amount"),
        "charges",
        "refunded_charges",
        "first_paid_at",
        "last_paid_at",
        from_cents(F.col("cents") * excess_count).alias("owed"),
    )


def derived_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive expected payments from orders, for reconciliation with actual payments."""
    tables = StagedTables(spark, source_dir)
    return derive_expected_payments(tables.orders, tables.lines)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the monthly payment method mix and each method's refund rate."""
    return payments_by_method(StagedTables(spark, source_dir).payments)


def double_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders that were charged in full more than once, with the refund still owed."""
    tables = StagedTables(spark, source_dir)
    return find_double_charges(tables.payments, tables.orders, tables.lines)
