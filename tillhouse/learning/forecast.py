"""Daily order forecast using a multiplicative model of trend, seasonality, weekday and country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.demand import BASELINE_DAYS, count_daily_orders
from tillhouse.functions.aggregates import or_zero
from tillhouse.functions.dates import days_between, date_literal, is_in_period
from tillhouse.learning.linear import fit_poisson_regression
from tillhouse.models.staging import StagedTables
from tillhouse.session import materialize
from tillhouse.shop import COUNTRIES, TRADING_PERIOD, Period

CUT_OFF = date(2024, 11, 1)

# Yearly seasonality is a piecewise linear curve with one knot per week.
_KNOT_DAYS = 7


def _calendar_features(start_date: date) -> list[Column]:
    day_of_year = F.dayofyear("day")
    knots = range(0, 366 + _KNOT_DAYS, _KNOT_DAYS)
    return [
        F.log(days_between(date_literal(start_date), "day") / BASELINE_DAYS + 1),
        *(
            F.greatest(1 - F.abs(day_of_year - knot) / _KNOT_DAYS, F.lit(0))
            for knot in knots
        ),
        *(F.weekday("day") == weekday for weekday in range(7)),
        *(F.col("country") == country for country in COUNTRIES),
    ]


def forecast_orders(orders: DataFrame, cut_off: date, period: Period) -> DataFrame:
    """Forecast each country's daily orders from the cut-off to the end of `period`.

    The model is trained on the days of `period` before the cut-off, then scaled to match the last
    four weeks of that history. The mean of those weeks is returned as a baseline for comparison.
    """
    daily_orders = materialize(count_daily_orders(orders, period))
    is_history = F.col("day") < date_literal(cut_off)
    prediction = fit_poisson_regression(
        daily_orders.filter(is_history),
        F.col("orders"),
        _calendar_features(period.first),
    )

    def baseline_mean(col_name: str) -> Column:
        baseline_period = Period(
            cut_off - timedelta(BASELINE_DAYS), cut_off - timedelta(1)
        )
        return F.avg(
            F.when(is_in_period("day", baseline_period), F.col(col_name))
        ).over(Window.partitionBy("country").orderBy("day"))

    scale_factor = or_zero(
        F.try_divide(baseline_mean("orders"), baseline_mean("shape"))
    )
    return (
        daily_orders.withColumn("shape", prediction)
        .select(
            "country",
            "day",
            F.col("orders").alias("actual_orders"),
            baseline_mean("orders").alias("baseline_orders"),
            (F.col("shape") * scale_factor).alias("forecast_orders"),
        )
        .filter(~is_history)
    )


def daily_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    cut_off: date = CUT_OFF,
    period: Period = TRADING_PERIOD,
) -> DataFrame:
    """Forecast each country's daily orders through the late-November peak for capacity planning."""
    return forecast_orders(StagedTables(spark, source_dir).orders, cut_off, period)
