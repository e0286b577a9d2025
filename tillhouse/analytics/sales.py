"""Sales analytics: delivered sales by category, month and day, and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero, share_of, sum_or_zero
from tillhouse.functions.dates import day_of, days_between, month_of, is_in_period
from tillhouse.functions.money import from_cents, sum_in_usd
from tillhouse.models.orders import (
    deduplicate_orders,
    has_exchange_rate,
    is_delivered,
    join_order_lines,
    get_orders_with_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.frames import records_to_df, fill_date_gaps, union_by_name
from tillhouse.shop import CURRENCIES, MAX_DELIVERY_DAYS, TRADING_PERIOD, Period

# 52 weeks, so that a day is compared with the same weekday.
_YEAR_AGO_DAYS = 364


def sales_by_category(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate delivered orders, lines, items and revenue by line category and order currency.

    An order is counted once in each of its categories. `revenue_share` is computed per currency.
    """
    delivered = deduplicate_orders(orders.filter(is_delivered()), "currency")
    totals = (
        join_order_lines(delivered, lines, "category", "quantity")
        .groupBy("order_id", "category", "currency")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("items"),
            F.sum("cents").alias("cents"),
        )
        .groupBy("category", "currency")
        .agg(
            F.count("*").alias("orders"),
            F.sum("lines").alias("lines"),
            sum_or_zero("items").alias("items_sold"),
            sum_or_zero("cents").alias("cents"),
        )
    )
    revenue_columns = {
        "revenue": from_cents("cents"),
        "revenue_share": share_of("cents", "currency"),
    }
    return totals.withColumns(revenue_columns).drop("cents")


def roll_up_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up delivered sales in USD at four levels: category, country, month and grand total.

    Distinct orders and buyers are counted per level. Dimensions below a row's `level` are null.
    """
    delivered = deduplicate_orders(
        orders.filter(is_delivered() & has_exchange_rate()),
        "customer_id",
        "country",
        "currency",
        month_of("placed_at").alias("month"),
    )
    # Pre-aggregate to one row per order plus one per order and category, so distinct orders are a
    # plain count at every level and only buyers need a distinct aggregate.
    is_whole_order = F.col("is_whole_order")
    pre_aggregated = (
        join_order_lines(delivered, lines, "category", "quantity")
        .withColumn("is_whole_order", F.explode(F.lit([False, True])))
        .withColumn("category", F.when(~is_whole_order, F.col("category")))
        .groupBy(*delivered.columns, "is_whole_order", "category")
        .agg(F.sum("quantity").alias("items"), F.sum("cents").alias("cents"))
    )
    levels = F.when(is_whole_order, F.lit(["country", "month", "total"]))
    level = F.col("level")
    by_level = (
        pre_aggregated.withColumn(
            "level", F.explode(levels.otherwise(F.lit(["category"])))
        )
        .withColumn("month", F.when(level != "total", F.col("month")))
        .withColumn(
            "country", F.when(level.isin("category", "country"), F.col("country"))
        )
    )
    return (
        union_by_name(
            [by_level, records_to_df(orders.sparkSession, [{"level": "total"}])]
        )
        .groupBy("level", "month", "country", "category")
        .agg(
            F.count("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("buyers"),
            sum_or_zero("items").alias("items_sold"),
            sum_in_usd(F.col("cents")).alias("revenue_usd"),
        )
    )


def compute_daily_trend(
    orders: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    """Compute daily delivered revenue per currency, with rolling, YTD and prior-year totals.

    Orders before `period` are excluded, so its first days have partial rolling windows.
    """
    delivered = orders.filter(
        is_delivered() & has_exchange_rate() & is_in_period("placed_at", period)
    )
    daily = (
        get_orders_with_values(
            delivered, lines, "currency", day_of("placed_at").alias("day")
        )
        .groupBy("currency", "day")
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    # These window partitions stay small: one row per day.
    daily_window = Window.partitionBy("currency").orderBy("day")
    ytd_window = Window.partitionBy("currency", F.year("day")).orderBy("day")
    cents = or_zero("cents")
    return fill_date_gaps(daily, period, "currency", CURRENCIES).select(
        "currency",
        "day",
        or_zero("orders").alias("orders"),
        from_cents(cents).alias("revenue"),
        from_cents(F.sum(cents).over(daily_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(F.sum(cents).over(daily_window.rowsBetween(-27, 0))).alias(
            "revenue_28d"
        ),
        from_cents(F.sum(cents).over(ytd_window)).alias("revenue_ytd"),
        from_cents(F.lag(cents, _YEAR_AGO_DAYS).over(daily_window)).alias(
            "revenue_year_ago"
        ),
    )


def summarise_delivery_times(orders: DataFrame) -> DataFrame:
    """Summarise days to delivery by country and month: mean, exact median and p90, and late share.

    An order is measured if it has both timestamps and its delivery date is not before its order
    date. Percentiles come from a histogram of days, to avoid sorting a month of orders in one task.
    """
    delivery_days = days_between("placed_at", "delivered_at")
    delivered = deduplicate_orders(
        orders.filter(is_delivered()),
        "country",
        month_of("placed_at").alias("month"),
        F.when(delivery_days >= 0, delivery_days).alias("days"),
    )
    window = Window.partitionBy("country", "month")
    days = F.col("days")
    measured_count = F.when(days.isNotNull(), F.col("count"))
    histogram = (
        delivered.groupBy("country", "month", "days")
        .count()
        .withColumn("no_slower", F.sum(measured_count).over(window.orderBy("days")))
        .withColumn("all_measured", F.sum(measured_count).over(window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("no_slower") * 100 >= F.col("all_measured") * percent, days)
        )

    late_count = sum_or_zero(F.when(days > MAX_DELIVERY_DAYS, F.col("count")))
    return histogram.groupBy("country", "month").agg(
        F.sum("count").alias("orders"),
        sum_or_zero(measured_count).alias("measured_orders"),
        (F.sum(days * measured_count) / F.sum(measured_count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        late_count.alias("late_orders"),
        (late_count / F.sum(measured_count)).alias("late_share"),
    )


def category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report delivered revenue and items sold by category and currency."""
    tables = StagedTables(spark, source_dir)
    return sales_by_category(tables.orders, tables.lines)


def sales_overview_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute totals and subtotals by month, country and category for the sales dashboard."""
    tables = StagedTables(spark, source_dir)
    return roll_up_sales(tables.orders, tables.lines)


def sales_daily_trend(
    spark: SparkSession, source_dir: str, period: Period = TRADING_PERIOD
) -> DataFrame:
    """Report gap-filled daily revenue, with rolling sums that smooth out weekly seasonality."""
    tables = StagedTables(spark, source_dir)
    return compute_daily_trend(tables.orders, tables.lines, period)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how long deliveries take in each country and month, and how many are late."""
    return summarise_delivery_times(StagedTables(spark, source_dir).orders)
