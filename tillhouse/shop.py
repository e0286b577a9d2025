"""Business constants shared by all jobs: reference codes, rates and reporting dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

# Supported markets and their currencies.
CURRENCY_BY_COUNTRY = {"AU": "AUD", "US": "USD", "UK": "GBP"}
COUNTRIES = tuple(CURRENCY_BY_COUNTRY)
CURRENCIES = tuple(CURRENCY_BY_COUNTRY.values())

# Fixed exchange rates, in cents of each currency per US dollar.
CENTS_PER_USD = {"AUD": 152, "USD": 100, "GBP": 79}

# Accepted values for codes sent by the source systems.
CATEGORIES = (
    "Kitchen",
    "Personal Care",
    "Accessories",
    "Electronics",
    "Stationery",
    "Home",
    "Fitness",
    "Clothing",
)
ORDER_STATUSES = ("delivered", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal")
PAYMENT_STATUSES = ("completed", "refunded")

# Customer segments, and the revenue threshold (in the order's currency) for classifying a repeat
# buyer as high-value.
SEGMENTS = ("no_orders", "one_time", "repeat", "high_value")
HIGH_VALUE_REVENUE = 500

# Business targets: the share of buyers who order again, and the share of orders cancelled.
TARGET_REPEAT_RATE = 0.35
TARGET_CANCELLATION_RATE = 0.05

# A buyer is considered churned after this many days without an order.
CHURN_AFTER_DAYS = 90

# Expected range of days from order to delivery.
MIN_DELIVERY_DAYS = 2
MAX_DELIVERY_DAYS = 14


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends on {self.last}, before it starts on {self.first}"
            )

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def starting_earlier(self, days: int) -> Period:
        return Period(self.first - timedelta(days), self.last)


# By default, reports cover the trading period as of the day after it ends.
TRADING_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 31))
REPORTING_DATE = TRADING_PERIOD.last + timedelta(1)

# Scheduled time of the source freshness check for the trading period.
CHECK_TIME = datetime(2025, 1, 2)
