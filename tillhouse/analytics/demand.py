"""Daily order volume compared with the demand calendar and a rolling baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of, is_in_period
from tillhouse.models.orders import deduplicate_orders
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import build_date_spine, fill_date_gaps
from tillhouse.session import materialize
from tillhouse.shop import COUNTRIES, TRADING_PERIOD, Period

# Demand calendar: annual seasonality with an uplift starting in spring, a Gaussian peak in late
# November, and a weekend multiplier. The start and peak days are day-of-year values.
SEASON_SWING, SEASON_START_DAY = 0.4, 80
PEAK_HEIGHT, PEAK_DAY, PEAK_WIDTH_DAYS = 3, 330, 5
WEEKEND_FACTOR = 1.15

# A day is anomalous if its order count is above or below the median of the preceding
# BASELINE_DAYS days by more than a factor of ANOMALY_FACTOR.
BASELINE_DAYS = 28
ANOMALY_FACTOR = 2


def demand_weight(day: Column) -> Column:
    """Return the expected demand for `day`, relative to other days."""
    day_of_year = F.dayofyear(day)
    seasonal_factor = 1 + SEASON_SWING * F.sin(
        F.pi() * (day_of_year - SEASON_START_DAY) / 365
    )
    peak_factor = 1 + PEAK_HEIGHT * F.exp(
        -0.5 * ((day_of_year - PEAK_DAY) / PEAK_WIDTH_DAYS) ** 2
    )
    return (
        seasonal_factor
        * peak_factor
        * F.when(F.weekday(day) >= 5, WEEKEND_FACTOR).otherwise(1)
    )


def _count_orders_per_day(
    orders: DataFrame, period: Period, *group_keys: str
) -> DataFrame:
    period_orders = deduplicate_orders(
        orders.filter(is_in_period("placed_at", period)),
        day_of("placed_at").alias("day"),
        *group_keys,
    )
    return period_orders.groupBy(*group_keys, "day").agg(F.count("*").alias("orders"))


def count_daily_orders(orders: DataFrame, period: Period) -> DataFrame:
    """Count orders of any status per shop country and day of `period`, filling gaps with zero."""
    counts = _count_orders_per_day(
        orders.filter(F.col("country").isin(*COUNTRIES)), period, "country"
    )
    return fill_date_gaps(counts, period, "country", COUNTRIES).fillna(0, "orders")


def compare_with_calendar(orders: DataFrame, period: Period) -> DataFrame:
    """Compare each day's share of the period's orders with the demand calendar's expected share."""
    counts = _count_orders_per_day(orders, period)
    daily_orders = (
        build_date_spine(orders.sparkSession, period)
        .join(counts, "day", "left")
        .fillna(0, "orders")
    )
    daily_orders = materialize(
        daily_orders.withColumn("weight", demand_weight(F.col("day")))
    )
    total_weight, total_orders = daily_orders.agg(
        F.sum("weight"), F.sum("orders")
    ).first()
    expected_share = F.col("weight") / total_weight
    return daily_orders.select(
        "day",
        "weight",
        expected_share.alias("expected_share"),
        "orders",
        F.try_divide("orders", F.lit(total_orders)).alias("actual_share"),
        (expected_share * total_orders).alias("expected_orders"),
    )


def flag_daily_anomalies(orders: DataFrame, period: Period) -> DataFrame:
    """Flag days on which a country's orders spike or drop relative to the previous four weeks.

    The baseline is a median, so an outlier from one bad extract does not mask the next.
    """
    baseline_window = (
        Window.partitionBy("country").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    )
    recent_counts = F.col("recent")
    order_count = F.col("orders")
    baseline = F.col("baseline")
    median = (
        recent_counts[(BASELINE_DAYS - 1) // 2] + recent_counts[BASELINE_DAYS // 2]
    ) / 2
    flag = (
        F.when(baseline.isNull() | (baseline == 0), "unknown")
        .when(order_count > baseline * ANOMALY_FACTOR, "spike")
        .when(order_count < baseline / ANOMALY_FACTOR, "drop")
        .otherwise("normal")
    )
    return (
        count_daily_orders(orders, period)
        .withColumn(
            "recent", F.sort_array(F.collect_list("orders").over(baseline_window))
        )
        .withColumn("baseline", F.when(F.size(recent_counts) == BASELINE_DAYS, median))
        .select("country", "day", "orders", "baseline", flag.alias("flag"))
    )


def expected_demand(
    spark: SparkSession, source_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Compare daily orders with the demand calendar, to check that it is still accurate."""
    return compare_with_calendar(StagedTables(spark, source_dir).orders, period)


def daily_order_anomalies(
    spark: SparkSession, source_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Flag days with unusually high or low order volume, which may indicate a bad extract."""
    return flag_daily_anomalies(StagedTables(spark, source_dir).orders, period)
