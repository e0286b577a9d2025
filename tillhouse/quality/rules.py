"""Helpers for counting checked rows and violations of business rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_or_zero
from tillhouse.operators.frames import explode_records


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the `checked` and `violations` counts for each `rule`, computed in a single pass.

    A rule evaluates to true for a valid row, false for a violation, and null when a value it
    compares is missing. Rows that evaluate to null are not counted as checked.
    """
    records = [
        {
            "rule": F.lit(name),
            "checked": F.count(condition),
            "violations": F.count_if(~condition),
        }
        for name, condition in rules.items()
    ]
    return df.agg(explode_records(records))


def check_unique(df: DataFrame, column: str, rule_name: str = "id_unique") -> DataFrame:
    """Check that non-null `column` values are unique. Every row sharing a value is a violation."""
    value_counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return value_counts.agg(
        F.lit(rule_name).alias("rule"),
        sum_or_zero("count").alias("checked"),
        sum_or_zero(F.when(F.col("count") > 1, F.col("count"))).alias("violations"),
    )


def if_present(condition: Column, *columns: str) -> Column:
    """Restrict a rule to rows where all `columns` are non-null."""
    for column in columns:
        condition = F.when(F.col(column).isNotNull(), condition)
    return condition
