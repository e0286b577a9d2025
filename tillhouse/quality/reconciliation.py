"""Reconciliation checks that compare related figures and explain any discrepancies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero, sum_or_zero
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.models.categories import CONTENT_COLUMNS
from tillhouse.models.marts import categorised_sales, order_facts
from tillhouse.models.orders import (
    deduplicate_orders,
    deduplicate_payments,
    is_delivered,
    compute_order_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import explode_records, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize


def reconcile_payments(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return the total, amount paid and outcome for each order with a header or a payment."""
    # Wrap the currency in a struct so that min and max include nulls and equality is null-safe.
    currency_struct = F.struct("currency")
    payment_totals = (
        deduplicate_payments(
            payments.filter(F.col("order_id").isNotNull()), "order_id", "currency"
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            F.sum("cents").alias("paid_cents"),
            F.when(
                F.min(currency_struct) == F.max(currency_struct), F.min(currency_struct)
            ).alias("sole_currency"),
        )
    )
    headers = deduplicate_orders(
        orders, "status", "currency", F.lit(True).alias("has_header")
    )
    order_payments = (
        headers.join(payment_totals, "order_id", "full")
        .filter(F.col("order_id").isNotNull())
        .join(compute_order_values(lines), "order_id", "left")
    )
    is_due = is_delivered().eqNullSafe(True)
    is_paid = F.col("payments").isNotNull()
    difference = or_zero("paid_cents") - or_zero("cents")
    outcome = (
        F.when(F.col("has_header").isNull(), "unknown_order")
        .when(~is_due & is_paid, "unexpected_payment")
        .when(~is_due, "not_due")
        .when(~is_paid, "unpaid")
        .when(~F.col("sole_currency").eqNullSafe(currency_struct), "currency_mismatch")
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
        .otherwise("matched")
    )
    return order_payments.select(
        "order_id",
        F.col("status").alias("order_status"),
        from_cents(or_zero("cents")).alias("order_total"),
        or_zero("payments").alias("payments"),
        from_cents(or_zero("paid_cents")).alias("paid"),
        from_cents(difference).alias("difference"),
        outcome.alias("outcome"),
    )


def build_revenue_bridge(
    orders: DataFrame, lines: DataFrame, customers: DataFrame
) -> DataFrame:
    """Break down the gap between deduplicated delivered revenue and mart revenue, per currency."""
    order_totals = (
        lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_line_id", "order_id", to_cents("line_total").alias("cents"))
        .count()
        .groupBy("order_id")
        .agg(
            F.sum("cents").alias("once"),
            F.sum(F.col("cents") * F.col("count")).alias("as_sent"),
        )
    )
    grouped_orders = orders.filter(is_delivered()).groupBy(
        "order_id", "customer_id", "currency"
    )
    sales = grouped_orders.agg(F.count("*").alias("order_copies")).join(
        order_totals, "order_id", "left"
    )
    customer_counts = customers.groupBy("customer_id").agg(
        F.count("*").alias("customer_copies")
    )
    duplicate_customers = customer_counts.filter(F.col("customer_copies") > 1)

    deduplicated_cents = or_zero("once")
    with_duplicate_lines = or_zero("as_sent")
    with_duplicate_orders = with_duplicate_lines * F.col("order_copies")
    with_duplicate_customers = with_duplicate_orders * F.coalesce(
        "customer_copies", F.lit(1)
    )
    steps = {
        "true_revenue": deduplicated_cents,
        "from_repeated_lines": with_duplicate_lines - deduplicated_cents,
        "from_repeated_orders": with_duplicate_orders - with_duplicate_lines,
        "from_repeated_customers": with_duplicate_customers - with_duplicate_orders,
        "mart_revenue": with_duplicate_customers,
    }
    totals = (from_cents(F.sum(step)).alias(name) for name, step in steps.items())
    by_currency = lookup(sales, duplicate_customers, "customer_id").groupBy("currency")
    return by_currency.agg(F.count("*").alias("orders"), *totals)


def compare_builds(left: DataFrame, others: Mapping[str, DataFrame]) -> DataFrame:
    """Compare `left` with each named build as multisets of full rows, sharing a single shuffle."""
    builds = [left, *others.values()]
    row_counts = (
        union_by_name(df.withColumn("_build", F.lit(i)) for i, df in enumerate(builds))
        .groupBy(*left.columns)
        .agg(
            *(
                F.count_if(F.col("_build") == i).alias(f"_in_{i}")
                for i in range(len(builds))
            )
        )
    )

    def count_extra_rows(count: Column, other_count: Column) -> Column:
        return sum_or_zero(F.greatest(count - other_count, F.lit(0)))

    def build_comparison(name: str, right_count: Column) -> dict[str, Column]:
        left_count = F.col("_in_0")
        return {
            "comparison": F.lit(name),
            "left_rows": sum_or_zero(left_count),
            "right_rows": sum_or_zero(right_count),
            "only_left": count_extra_rows(left_count, right_count),
            "only_right": count_extra_rows(right_count, left_count),
        }

    records = [
        build_comparison(name, F.col(f"_in_{i}"))
        for i, name in enumerate(others, start=1)
    ]
    report = row_counts.agg(explode_records(records))
    return report.withColumn("is_equal", F.col("only_left") + F.col("only_right") == 0)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile payments with orders and their line totals, assigning each order an outcome.

    Payments of every status are included. Split payments match if they sum to the order total.
    """
    staged = StagedTables(spark, source_dir)
    return reconcile_payments(staged.orders, staged.lines, staged.payments)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much duplicate lines, orders and customers inflate the daily mart's revenue."""
    staged = StagedTables(spark, source_dir)
    return build_revenue_bridge(staged.orders, staged.lines, staged.customers)


def rebuild_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the order facts with a rerun and with a build from deduplicated sources."""
    staged = StagedTables(spark, source_dir)
    lines = staged.lines.select(*CONTENT_COLUMNS)
    original_inputs = (staged.orders, lines, staged.customers)
    deduplicated_inputs = [
        df.distinct() for df in (staged.orders, lines, staged.customers)
    ]

    def build(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
        return order_facts(categorised_sales(orders, lines), customers)

    # Materialize first, or Spark would reuse the identical plan and compare a build with itself.
    baseline = materialize(build(*original_inputs))
    return compare_builds(
        baseline,
        {"rerun": build(*original_inputs), "deduplicated": build(*deduplicated_inputs)},
    )
