"""Cohort retention and lifetime value, monthly customer lifecycle, and time to reorder.

Orders are aggregated to one row per customer and month, or to daily counts, before applying window
functions. Window partition size is therefore bounded by the date range, even for skewed customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    day_of,
    days_between,
    month_of,
    months_between,
    date_literal,
)
from tillhouse.functions.money import sum_in_usd
from tillhouse.models.orders import (
    deduplicate_customers,
    deduplicate_orders,
    has_buyer,
    has_exchange_rate,
    is_delivered,
    placed_before,
    get_orders_with_values,
)
from tillhouse.models.staging import StagedTables
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.session import materialize
from tillhouse.shop import REPORTING_DATE

_COHORT_KEYS = ("cohort_month", "months_since")


def _assign_cohorts(customers: DataFrame) -> DataFrame:
    registered = customers.filter(F.col("registered_at").isNotNull())
    return deduplicate_customers(
        registered, month_of("registered_at").alias("cohort_month")
    )


def _add_months_since_registration(
    customer_months: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Add `cohort_month` and `months_since`, dropping months before registration."""
    return (
        customer_months.join(cohorts, "customer_id")
        .withColumn("months_since", months_between("cohort_month", "month"))
        .filter(F.col("months_since") >= 0)
    )


def _with_cohort_size(cohort_metrics: DataFrame, cohorts: DataFrame) -> DataFrame:
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    metric_columns = cohort_metrics.drop(*_COHORT_KEYS).columns
    return cohort_metrics.join(sizes, "cohort_month").select(
        *_COHORT_KEYS, "cohort_size", *metric_columns
    )


def _get_active_months(orders: DataFrame) -> DataFrame:
    month = month_of("placed_at").alias("month")
    return orders.filter(has_buyer()).select("customer_id", month).distinct()


def retention_by_cohort(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the share of each cohort that orders in each month, from registration onwards."""
    cohorts = _assign_cohorts(customers)
    active_counts = (
        _add_months_since_registration(_get_active_months(orders), cohorts)
        .groupBy(*_COHORT_KEYS)
        .agg(F.count("*").alias("active_customers"))
    )
    rate = F.col("active_customers") / F.col("cohort_size")
    return _with_cohort_size(active_counts, cohorts).withColumn("retention_rate", rate)


def value_by_cohort(
    customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each cohort's monthly delivered revenue and cumulative revenue per customer in USD."""
    cohorts = _assign_cohorts(customers)
    delivered = orders.filter(is_delivered() & has_exchange_rate() & has_buyer())
    month = month_of("placed_at").alias("month")
    customer_months = (
        get_orders_with_values(delivered, lines, "customer_id", month, "currency")
        .groupBy("customer_id", "month", "currency")
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    sales = (
        _add_months_since_registration(customer_months, cohorts)
        .groupBy(*_COHORT_KEYS)
        .agg(
            F.sum("orders").alias("orders"),
            sum_in_usd(F.col("cents")).alias("revenue_usd"),
        )
    )
    cumulative_revenue = F.sum("revenue_usd").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    value_per_customer = cumulative_revenue / F.col("cohort_size")
    return _with_cohort_size(sales, cohorts).withColumn(
        "value_per_customer_usd", value_per_customer
    )


def compute_monthly_lifecycle(orders: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month.

    Retained and lapsed customers both ordered in the previous month. The report ends with the
    last month that has orders.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    prev_active_month = F.lag("month").over(customer_window)
    next_active_month = F.lead("month").over(customer_window)
    next_month = F.add_months("month", 1)
    active_stage = (
        F.when(prev_active_month.isNull(), "new")
        .when(prev_active_month == F.add_months("month", -1), "retained")
        .otherwise("returning")
    )
    lapse_event = F.struct(next_month.alias("month"), F.lit("lapsed").alias("stage"))
    events = F.array(
        F.struct("month", active_stage.alias("stage")),
        F.when(~next_active_month.eqNullSafe(next_month), lapse_event),
    )
    stages = ("new", "retained", "returning", "lapsed")
    counts = materialize(
        _get_active_months(orders)
        .select(events.alias("events"))
        .select(F.inline("events"))
        .filter(F.col("stage").isNotNull())
        .groupBy("month")
        .agg(
            F.count_if(F.col("stage") != "lapsed").alias("active_customers"),
            *(
                F.count_if(F.col("stage") == stage).alias(f"{stage}_customers")
                for stage in stages
            ),
        )
    )
    # Drop the final month: it is always past the end of the data, so everyone appears to lapse.
    return counts.filter(F.col("month") < counts.agg(F.max("month")).scalar())


def compute_reorder_curves(
    customers: DataFrame, orders: DataFrame, as_of: date
) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from first to second order, per country.

    Buyers with one order are right-censored at `as_of`: they stay in the risk set for as long as
    they were observed, rather than being treated as never reordering.
    """
    order_dates = deduplicate_orders(
        orders.filter(has_buyer() & placed_before(as_of)),
        "customer_id",
        day_of("placed_at").alias("day"),
    )
    has_reordered = F.count("*") > 1
    observation_end = F.when(has_reordered, F.max("day")).otherwise(date_literal(as_of))
    country_window = Window.partitionBy("country")
    risk_table = (
        top_n_per_group(order_dates, 2, ["customer_id"], ["day"])
        .groupBy("customer_id")
        .agg(
            has_reordered.alias("came_back"),
            days_between(F.min("day"), observation_end).alias("days"),
        )
        .join(deduplicate_customers(customers, "country"), "customer_id")
        .groupBy("country", "days")
        .agg(F.count("*").alias("buyers"), F.count_if("came_back").alias("reordered"))
        .withColumn(
            "at_risk", F.sum("buyers").over(country_window.orderBy(F.desc("days")))
        )
    )
    conditional_survival = 1 - F.col("reordered") / F.col("at_risk")
    return risk_table.select(
        "country",
        "days",
        "at_risk",
        "reordered",
        (F.col("buyers") - F.col("reordered")).alias("censored"),
        F.product(conditional_survival)
        .over(country_window.orderBy("days"))
        .alias("survival"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly customer retention by registration cohort."""
    staged = StagedTables(spark, source_dir)
    return retention_by_cohort(staged.customers, staged.orders)


def cohort_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report cumulative revenue per registered customer by cohort, to estimate lifetime value."""
    staged = StagedTables(spark, source_dir)
    return value_by_cohort(staged.customers, staged.orders, staged.lines)


def customer_lifecycle_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly counts of new, retained, returning and lapsed customers."""
    return compute_monthly_lifecycle(StagedTables(spark, source_dir).orders)


def second_order_survival(
    spark: SparkSession, source_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate the time to a second order per country, for scheduling reminders."""
    staged = StagedTables(spark, source_dir)
    return compute_reorder_curves(staged.customers, staged.orders, as_of)
