"""Skew-resistant window functions: ranks, running totals and previous or next values.

A window function processes a whole group in one task, which fails on skewed keys such as the
trade account that places a third of all orders. This module range-partitions the rows into
slices of similar size. The window is evaluated per slice, then combined with the carry-over
from the group's other slices. Only groups that cross a slice boundary need a carry-over, and
there is at most one such group per boundary.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import or_zero
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, scratch_table

_SLICE = "_slice"

# Constant grouping column used when no key is given.
_WHOLE = "_whole"


def top_n_per_group(
    df: DataFrame, n: int, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `rank` column.

    For `n` up to 1,000, Spark applies the limit both before and after the shuffle, so large
    groups are not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window expression over `value` that can be computed in slices.

    `per` lists additional partition columns that apply only to this measure.
    """

    value: Column
    per: tuple[str, ...] = ()

    @abstractmethod
    def of_slice(self, sort_key: Column) -> Column:
        """Return the partial aggregate that one slice carries over to the others."""

    @abstractmethod
    def gather(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the window expression that combines values from other rows or other slices."""

    def result(self, within_slice: Column, carry: Column) -> Column:
        return F.coalesce(within_slice, carry)


class RunningSum(WindowMeasure):
    """The cumulative sum of `value` including the current row, or 0 if all values are null."""

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def gather(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.sum(value).over(_preceding_rows_window(partition_by, order_by))

    def result(self, within_slice: Column, carry: Column) -> Column:
        return or_zero(carry) + or_zero(within_slice) + or_zero(self.value)


class PreviousNonNull(WindowMeasure):
    """The last non-null `value` before the current row. A struct of nulls counts as non-null."""

    def of_slice(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def gather(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, order_by)
        )


class NextNonNull(WindowMeasure):
    """The first non-null `value` after the current row."""

    def of_slice(self, sort_key: Column) -> Column:
        return F.min_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def gather(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort instead.
        return F.last(value, ignorenulls=True).over(
            _preceding_rows_window(partition_by, [*map(F.desc, order_by)])
        )


def row_number() -> RunningSum:
    """Return a measure for the 1-based row number within each group."""
    return RunningSum(F.lit(1))


@dataclass(frozen=True)
class SortedGroups:
    """Grouped rows, each group ordered ascending with nulls first. Create with `sort_into_slices`."""

    sliced: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _WHOLE)

    def with_measures(self, **measures: WindowMeasure) -> SortedGroups:
        """Add one column for each measure."""
        carry_measures = {
            f"_carry_{name}": measure for name, measure in measures.items()
        }
        df = self.sliced
        for extra_keys in dict.fromkeys(measure.per for measure in measures.values()):
            matching_measures = {
                carry_column: measure
                for carry_column, measure in carry_measures.items()
                if measure.per == extra_keys
            }
            df = self._with_carry(df, extra_keys, matching_measures)
        columns = {}
        for name, (carry_column, measure) in zip(measures, carry_measures.items()):
            within_slice = measure.gather(
                measure.value, [*self.key, *measure.per, _SLICE], self.order
            )
            columns[name] = measure.result(within_slice, F.col(carry_column))
        return replace(self, sliced=df.withColumns(columns).drop(*carry_measures))

    def _with_carry(
        self,
        df: DataFrame,
        extra_keys: Sequence[str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        """Add each measure's carry-over from the group's other slices, or null if there is none."""
        if not self.is_sliced:
            return df.withColumns(dict.fromkeys(measures, F.lit(None)))
        last_keys = self.sliced.groupBy(_SLICE).agg(
            F.max(F.struct(*self.key)).alias("key")
        )
        # One key per slice, so the broadcast is bounded by the number of partitions.
        boundary_keys = F.broadcast(last_keys.select("key.*"))
        boundary_groups = lookup(
            self.sliced, boundary_keys, self.key, "semi", nulls_match=True
        )
        group_keys = [*self.key, *extra_keys]
        sort_key = F.struct(*self.order)
        slice_aggregates = boundary_groups.groupBy(*group_keys, _SLICE).agg(
            *(
                measure.of_slice(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        carry_df = slice_aggregates.withColumns(
            {
                name: m.gather(F.col(name), group_keys, [_SLICE])
                for name, m in measures.items()
            }
        )
        return lookup(
            df, scratch_table(carry_df), [*group_keys, _SLICE], nulls_match=True
        )


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SortedGroups:
    """Range-partition `df` by `keys`, then `order_by`; together they must uniquely identify a row.

    If `keys` is empty, all rows form a single group.
    """
    if not keys:
        df = df.withColumn(_WHOLE, F.lit(0))
        keys = [_WHOLE]
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    is_sliced = bool(sliced.agg(F.max(_SLICE)).first()[0])
    return SortedGroups(sliced, tuple(keys), tuple(order_by), is_sliced)
