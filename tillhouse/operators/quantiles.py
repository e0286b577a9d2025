"""Exact quantile scores within groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_records
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import RunningSum, sort_into_slices
from tillhouse.session import materialize, scratch_table


def with_quantile_scores(
    df: DataFrame, key: str, metrics: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to `levels` for each of the non-null numeric `metrics`.

    In a group of n rows of which w have a smaller value, the score is 1 + floor(levels * w / n).
    Only the distinct values are sorted, to find the minimum value for each score. The rows are
    then compared with these thresholds without being sorted themselves.
    """
    df = materialize(df)
    metric_records = [
        {"merit": F.lit(name), "value": metrics[name].cast("double")}
        for name in metrics
    ]
    histogram = (
        df.select(key, explode_records(metric_records))
        .groupBy(key, "merit", "value")
        .count()
    )
    sorted_histogram = sort_into_slices(histogram, [key, "merit"], ["value"])
    group_sizes = sorted_histogram.rows.groupBy(key, "merit").agg(
        F.sum("count").alias("size")
    )
    cumulative_counts = sorted_histogram.with_measures(
        up_to=RunningSum(F.col("count"))
    ).rows
    upper_levels = range(2, levels + 1)

    def compute_threshold(name: str, level: int) -> Column:
        count_below = F.col("up_to") - F.col("count")
        meets_level = (F.col("merit") == name) & (
            count_below * levels >= F.col("size") * (level - 1)
        )
        return F.min(F.when(meets_level, F.col("value"))).alias(f"_{name}_{level}")

    def compute_score(name: str) -> Column:
        levels_met = (
            F.when(metrics[name] >= F.col(f"_{name}_{n}"), n) for n in upper_levels
        )
        return F.greatest(F.lit(1), *levels_met).alias(name)

    thresholds = (
        lookup(cumulative_counts, group_sizes, [key, "merit"], nulls_match=True)
        .groupBy(key)
        .agg(
            *(
                compute_threshold(name, level)
                for name in metrics
                for level in upper_levels
            )
        )
    )
    with_thresholds = lookup(df, scratch_table(thresholds), key, nulls_match=True)
    return with_thresholds.select(*df.columns, *map(compute_score, metrics))
