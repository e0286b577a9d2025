"""Monetary arithmetic.

Input and output amounts are doubles, but sums use integer cents. Integer sums are exact, so
they do not depend on row order or partitioning, and 0.10 plus 0.20 equals 0.30.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.shop import CENTS_PER_USD


def cents_sql(column: str) -> str:
    """Return a SQL expression that converts an amount to integer cents, for use in views."""
    return f"CAST(rint({column} * 100) AS BIGINT)"


def to_cents(column: str) -> Column:
    """Convert an amount to integer cents."""
    return F.expr(cents_sql(column))


def from_cents(cents: Column | str) -> Column:
    """Convert integer cents to the nearest double in currency units."""
    return (F.col(cents) if isinstance(cents, str) else cents).cast("double") / 100


def multiply_cents(cents: Column, quantity_col: str) -> Column:
    """Multiply cents by a quantity, using a wide decimal so mistyped quantities cannot overflow."""
    return cents.cast("decimal(20, 0)") * F.col(quantity_col)


def cents_per_usd(currency_col: str = "currency") -> Column:
    """Return the exchange rate for a currency code, or null if no rate is configured."""
    return F.coalesce(
        *(
            F.when(F.col(currency_col) == code, rate)
            for code, rate in CENTS_PER_USD.items()
        )
    )


def from_usd(usd_cents: Column, currency_col: str = "currency") -> Column:
    """Convert US cents to integer cents in the row's currency, rounding half away from zero."""
    hundredths = usd_cents * cents_per_usd(currency_col)
    rounding_offset = F.when(hundredths < 0, -50).otherwise(50)
    return F.call_function("div", hundredths + rounding_offset, F.lit(100))


def sum_in_usd(cents: Column, currency_col: str = "currency") -> Column:
    """Sum mixed-currency cents as US dollars, returning 0 if there are no values.

    Each currency is summed exactly and converted once, so reruns give bit-identical results.
    """
    usd_subtotals = (
        F.coalesce(F.sum(F.when(F.col(currency_col) == code, cents)), F.lit(0)) / rate
        for code, rate in CENTS_PER_USD.items()
    )
    return reduce(add, usd_subtotals)
