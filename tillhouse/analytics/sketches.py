"""Approximations based on mergeable sketches, for metrics that are expensive to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero
from tillhouse.functions.dates import day_of, month_of, is_in_period
from tillhouse.functions.money import from_cents
from tillhouse.models.orders import (
    deduplicate_orders,
    has_buyer,
    is_delivered,
    compute_order_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import fill_date_gaps
from tillhouse.shop import COUNTRIES, TRADING_PERIOD, Period

ALL_COUNTRIES = "ALL"

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch has a count error of at most 3.5 / counters of all rows, here 1/20 of the
# requested share. Per-task sketches are merged in groups before the final merge.
_COUNTERS_PER_SHARE = 70
_MERGE_GROUPS = 256


def _rolling_distinct_estimate(days: int) -> Column:
    """Estimate the distinct count from `sketch` over the current and previous `days - 1` days.

    Dates are split into blocks of `days` days. Every window is a suffix of one block plus a prefix
    of the next, so two cumulative unions avoid recomputing the full union for each row.
    """
    block_window = Window.partitionBy("country", F.floor(F.unix_date("day") / days))
    prefix_union = F.hll_union_agg("sketch", True).over(block_window.orderBy("day"))
    suffix_union = F.hll_union_agg("sketch", True).over(
        block_window.orderBy(F.desc("day"))
    )
    lagged_suffix = F.lag(suffix_union, days - 1).over(
        Window.partitionBy("country").orderBy("day")
    )
    # Skip empty unions: they have Spark's default size, which would reduce the merged precision.
    sketches = [
        F.when(F.hll_sketch_estimate(sketch) > 0, sketch)
        for sketch in (lagged_suffix, prefix_union)
    ]
    return or_zero(F.hll_sketch_estimate(F.coalesce(F.hll_union(*sketches), *sketches)))


def estimate_active_buyers(orders: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct buyers over the trailing 1, 30 and 365 days, for each day and country.

    The country 'ALL' includes orders from any country. The scan is aggregated to one HyperLogLog
    sketch per day and country, so customer ids are never shuffled.
    """
    scan_period = period.starting_earlier(364)
    known_country = F.when(F.col("country").isin(*COUNTRIES), F.col("country"))
    daily = (
        orders.filter(has_buyer() & is_in_period("placed_at", scan_period))
        .groupBy(day_of("placed_at").alias("day"), known_country.alias("country"))
        .agg(
            F.hll_sketch_agg(F.xxhash64("customer_id"), _REGISTER_BITS).alias("sketch")
        )
        .withColumn("country", F.explode(F.array("country", F.lit(ALL_COUNTRIES))))
        .groupBy("day", "country")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    estimates = fill_date_gaps(
        daily, scan_period, "country", [*COUNTRIES, ALL_COUNTRIES]
    ).select(
        "day",
        "country",
        or_zero(F.hll_sketch_estimate("sketch")).alias("active_1d"),
        _rolling_distinct_estimate(30).alias("active_30d"),
        _rolling_distinct_estimate(365).alias("active_365d"),
    )
    return estimates.filter(is_in_period("day", period))


def estimate_value_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of delivered order value per month.

    Quantiles are computed per currency. Each estimate is an actual order total.
    """
    month = month_of("placed_at").alias("month")
    quantiles = F.percentile_approx(
        "cents", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_orders(orders.filter(is_delivered()), month, "currency")
        .join(
            compute_order_values(lines.filter(F.col("line_total").isNotNull())),
            "order_id",
        )
        .groupBy("month", "currency")
        .agg(
            F.count("*").alias("orders"),
            *(
                from_cents(quantiles[i]).alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def estimate_best_sellers(lines: DataFrame, share: float) -> DataFrame:
    """Find products that account for at least `share` of all order line rows, in a single pass.

    Duplicate rows are counted. There are no false negatives, but the count error is up to
    `share` / 20 of all rows, so products just below the threshold may also be returned.
    """
    num_counters = math.ceil(_COUNTERS_PER_SHARE / share)
    sketch = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        # Without a grouping key, an empty partition would try to combine no sketches, and fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("lines").alias("total_lines"),
        )
    )
    frequent_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    )
    estimates = sketch.select(
        frequent_items.alias("product_id", "estimated_lines"), "total_lines"
    )
    return estimates.filter(F.col("estimated_lines") / F.col("total_lines") >= share)


def approx_active_customers(
    spark: SparkSession, source_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Estimate daily, monthly and yearly active buyers for each day, per country and overall."""
    return estimate_active_buyers(StagedTables(spark, source_dir).orders, period)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate median and upper-percentile order values, since bulk orders skew the mean."""
    tables = StagedTables(spark, source_dir)
    return estimate_value_quantiles(tables.orders, tables.lines)


def approx_best_sellers(
    spark: SparkSession, source_dir: str, share: float = 0.005
) -> DataFrame:
    """Find products that reach a minimum share of all order lines, without shuffling the lines."""
    return estimate_best_sellers(StagedTables(spark, source_dir).lines, share)
