"""Date arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `timestampdiff` and datetime literals all depend on the session time zone.
These helpers use dates and intervals instead, so their results are independent of it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.shop import Period


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is converted to midnight at the start of that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal."""
    return F.lit(value.isoformat()).cast("date")


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def start_of_day(day: Column) -> Column:
    """Convert a date to a TIMESTAMP_NTZ at midnight."""
    return day.cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count day boundaries from `start` to `end`: 23:00 to 01:00 is one day."""
    return F.datediff(day_of(end), day_of(start))


def months_between(start: Column | str, end: Column | str) -> Column:
    """Count month boundaries from `start` to `end`: 31 January to 1 February is one month."""
    start_date, end_date = day_of(start), day_of(end)
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(20, 6)")


def is_in_period(timestamp: Column | str, period: Period) -> Column:
    """Return whether the timestamp's date is within `period`, inclusive."""
    return day_of(timestamp).between(
        date_literal(period.first), date_literal(period.last)
    )


def from_nanoseconds(column: str) -> Column:
    """Convert Unix epoch nanoseconds to TIMESTAMP_NTZ, rounding down to the microsecond."""
    microseconds = f"({column} - pmod({column}, 1000)) DIV 1000"
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + {microseconds} * INTERVAL '0.000001' SECOND"
    )


def year_month_key(day: Column | str) -> Column:
    """Return the date as a YYYYMM integer (202403 for March 2024), or 0 if it is null."""
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0))
