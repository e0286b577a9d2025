"""Test the money, date and text column expressions against values computed in Python."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_as_map, collect_records
from tests.rows import at
from tillhouse.functions import dates
from tillhouse.functions.money import from_cents, to_cents, from_usd
from tillhouse.functions.text import quoted_sql
from tillhouse.shop import Period


@pytest.fixture(scope="module")
def prices(spark):
    """Return amounts of every magnitude up to a trillion, as doubles and as `exact` cents."""
    rng = Random(5)
    large_cents = {
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(4, 15)
        for _ in range(200)
    }
    cents = sorted({*range(-1000, 1000), *large_cents})
    return spark.createDataFrame(
        pa.table({"exact": cents, "price": [n / 100 for n in cents]})
    )


def test_cents_conversion_round_trip(prices):
    is_mismatch = (to_cents("price") != F.col("exact")) | (
        from_cents(to_cents("price")) != F.col("price")
    )
    assert collect_records(prices.filter(is_mismatch)) == []


@pytest.mark.parametrize(
    ("currency", "rate"), [("AUD", "1.52"), ("USD", "1"), ("GBP", "0.79")]
)
def test_currency_conversion_matches_decimal_arithmetic(prices, currency, rate):
    with_currency = prices.withColumn("currency", F.lit(currency))
    converted = collect_as_map(
        with_currency.withColumn("local", from_usd(to_cents("price"))), "exact", "local"
    )
    assert converted == {
        n: (n * Decimal(rate)).quantize(1, ROUND_HALF_UP) for n in converted
    }


def test_date_arithmetic_ignores_session_dst_transitions(spark):
    origin = at("2023-09-30 23:10:00.000001")
    times = [origin + timedelta(minutes=95 * step) for step in range(-100, 4000)]
    df = spark.createDataFrame(pa.table({"time": times}), "time timestamp_ntz")
    start = dates.timestamp_literal(origin)
    columns = {
        "week": dates.start_of_day(dates.week_of("time")),
        "month": dates.month_of("time"),
        "days": dates.days_between(start, "time"),
        "months": dates.months_between(start, "time"),
        "seconds": dates.seconds_between(start, "time").cast("double"),
    }
    assert collect_as_map(df.withColumns(columns), "time", tuple(columns)) == {
        time: (
            datetime.fromisocalendar(*time.isocalendar()[:2], 1),
            time.date().replace(day=1),
            (time.date() - origin.date()).days,
            (time.year - origin.year) * 12 + time.month - origin.month,
            (time - origin).total_seconds(),
        )
        for time in times
    }


def test_sql_string_literal_round_trip(spark):
    text = "it's a \\' -- test"
    assert spark.sql(f"SELECT {quoted_sql(text)}").first()[0] == text


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(at("2024-01-02").date(), at("2024-01-01").date())
