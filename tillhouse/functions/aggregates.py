"""Aggregate and window expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def or_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(column))


def share_of(column: str, *partition_by: str) -> Column:
    """Divide `column` by its total within `partition_by`, returning null if the total is 0.

    Each window partition is processed by a single task, so use this on pre-aggregated rows.
    """
    return F.try_divide(column, F.sum(column).over(Window.partitionBy(*partition_by)))
