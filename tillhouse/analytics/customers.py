"""Customer behaviour: repeat purchases, churn, segment migration, order sequences and RFM."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import share_of, sum_or_zero
from tillhouse.functions.dates import days_between, date_literal
from tillhouse.functions.money import from_cents
from tillhouse.models.marts import segment
from tillhouse.models.orders import (
    deduplicate_customers,
    deduplicate_orders,
    has_buyer,
    is_cancelled,
    is_delivered,
    placed_before,
    get_purchases,
    get_orders_with_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.ordered import (
    PreviousNonNull,
    RunningSum,
    sort_into_slices,
    row_number,
)
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.shop import (
    CHURN_AFTER_DAYS,
    REPORTING_DATE,
    TARGET_CANCELLATION_RATE,
    TARGET_REPEAT_RATE,
)

_PRIOR_YEAR_DATE = REPORTING_DATE.replace(year=REPORTING_DATE.year - 1)


def compare_with_targets(orders: DataFrame) -> DataFrame:
    """Return repeat and cancellation rates per order country, and their ratios to the targets.

    Buyers and repeat buyers are counted separately in each country they ordered from.
    """
    is_buyer = F.col("customer_id").isNotNull()
    country_counts = (
        deduplicate_orders(
            orders, "country", "customer_id", is_cancelled().alias("is_cancelled")
        )
        .groupBy("country", "customer_id")
        .agg(
            F.count("*").alias("placed"), F.count_if("is_cancelled").alias("cancelled")
        )
        .groupBy("country")
        .agg(
            F.sum("placed").alias("orders"),
            F.sum("cancelled").alias("cancelled_orders"),
            F.count_if(is_buyer).alias("buyers"),
            F.count_if(is_buyer & (F.col("placed") > 1)).alias("repeat_buyers"),
        )
    )
    cancellation_rate = F.col("cancelled_orders") / F.col("orders")
    repeat_rate = F.try_divide("repeat_buyers", "buyers")
    return country_counts.withColumns(
        {
            "cancellation_rate": cancellation_rate,
            "repeat_rate": repeat_rate,
            "cancellation_vs_target": cancellation_rate / TARGET_CANCELLATION_RATE,
            "repeat_vs_target": repeat_rate / TARGET_REPEAT_RATE,
        }
    )


def compute_repeat_rates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return repeat buyers as a share of customers and of buyers, per customer country."""
    order_counts = (
        deduplicate_orders(orders, "customer_id").groupBy("customer_id").count()
    )
    return (
        deduplicate_customers(customers, "country")
        .join(order_counts, "customer_id", "left")
        .groupBy("country")
        .agg(
            F.count("*").alias("customers"),
            F.count("count").alias("buyers"),
            F.count_if(F.col("count") > 1).alias("repeat_buyers"),
        )
        .withColumn("repeat_purchase_rate", F.col("repeat_buyers") / F.col("customers"))
        .withColumn("repeat_share_of_buyers", F.try_divide("repeat_buyers", "buyers"))
    )


def flag_churn(
    customers: DataFrame, orders: DataFrame, as_of: date, limit_days: int
) -> DataFrame:
    """Flag the customers whose last order before `as_of` is more than `limit_days` old.

    Customers with no orders are not considered churned.
    """
    activity = (
        deduplicate_orders(
            orders.filter(placed_before(as_of)), "customer_id", "placed_at"
        )
        .groupBy("customer_id")
        .agg(F.count("*").alias("orders"), F.max("placed_at").alias("last_order_at"))
    )
    inactive_days = days_between("last_order_at", date_literal(as_of))
    return (
        deduplicate_customers(customers)
        .join(activity, "customer_id", "left")
        .fillna(0, "orders")
        .withColumn("days_since_last_order", inactive_days)
        .withColumn("is_churned", F.coalesce(inactive_days > limit_days, F.lit(False)))
    )


def count_segment_migrations(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Count customers by their segment on `since` and their segment on `as_of`."""
    order_values = get_orders_with_values(
        orders.filter(placed_before(max(since, as_of))),
        lines,
        "customer_id",
        "placed_at",
        is_delivered().alias("is_delivered"),
    )

    def get_segment_as_of(cutoff: date) -> Column:
        delivered_cents = F.when(
            placed_before(cutoff) & F.col("is_delivered"), F.col("cents")
        )
        return segment(
            F.count_if(placed_before(cutoff)), from_cents(sum_or_zero(delivered_cents))
        )

    buyer_segments = order_values.groupBy("customer_id").agg(
        get_segment_as_of(since).alias("from_segment"),
        get_segment_as_of(as_of).alias("to_segment"),
    )
    return (
        deduplicate_customers(customers)
        .join(buyer_segments, "customer_id", "left")
        .fillna("no_orders", ["from_segment", "to_segment"])
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("customers"))
        .withColumn("share", share_of("customers", "from_segment"))
    )


def sequence_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Number each customer's orders by time, adding days between orders and running revenue.

    `running_revenue` sums the delivered orders in the same currency as the current row.
    """
    order_values = get_orders_with_values(
        orders.filter(has_buyer()),
        lines,
        "customer_id",
        "placed_at",
        "currency",
        is_delivered().alias("is_delivered"),
    )
    sequence = sort_into_slices(
        order_values, ["customer_id"], ["placed_at", "order_id"]
    ).with_measures(
        order_number=row_number(),
        previous_order_id=PreviousNonNull(F.col("order_id")),
        previous_placed_at=PreviousNonNull(F.col("placed_at")),
        spent=RunningSum(
            F.when(F.col("is_delivered"), F.col("cents")), per=("currency",)
        ),
    )
    return sequence.rows.select(
        "order_id",
        "customer_id",
        "placed_at",
        "currency",
        "order_number",
        "previous_order_id",
        days_between("previous_placed_at", "placed_at").alias("days_since_previous"),
        from_cents("cents").alias("order_total"),
        from_cents("spent").alias("running_revenue"),
    )


def compute_rfm_scores(orders: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and monetary value, within each currency.

    5 is best. Ties get the same score, so the quintiles may differ in size.
    """
    buyer_metrics = (
        get_purchases(orders, lines, before=as_of)
        .groupBy("customer_id", "currency")
        .agg(
            days_between(F.max("placed_at"), date_literal(as_of)).alias("recency_days"),
            F.count("*").alias("frequency"),
            from_cents(F.sum("cents")).alias("monetary"),
        )
    )
    score_inputs = {
        "r_score": F.negative("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return with_quantile_scores(buyer_metrics, "currency", score_inputs, levels=5)


def behaviour_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each country's repeat and cancellation rates with the shop's targets."""
    return compare_with_targets(StagedTables(spark, source_dir).orders)


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of each country's customers with more than one order."""
    staged = StagedTables(spark, source_dir)
    return compute_repeat_rates(staged.customers, staged.orders)


def churn_flags(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORTING_DATE,
    limit_days: int = CHURN_AFTER_DAYS,
) -> DataFrame:
    """Flag churned customers for win-back campaigns."""
    staged = StagedTables(spark, source_dir)
    return flag_churn(staged.customers, staged.orders, as_of, limit_days)


def segment_migration(
    spark: SparkSession,
    source_dir: str,
    since: date = _PRIOR_YEAR_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Count customer transitions between the four segments from one date to another."""
    staged = StagedTables(spark, source_dir)
    return count_segment_migrations(
        staged.customers, staged.orders, staged.lines, since, as_of
    )


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequence each customer's orders by time, to analyse purchase frequency and spend growth."""
    staged = StagedTables(spark, source_dir)
    return sequence_orders(staged.orders, staged.lines)


def rfm_scores(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score buyers on relative recency, frequency and monetary value, for campaign targeting."""
    staged = StagedTables(spark, source_dir)
    return compute_rfm_scores(staged.orders, staged.lines, as_of)
