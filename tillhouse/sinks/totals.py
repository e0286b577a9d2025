"""Aggregate tables that are updated incrementally with each batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.session import materialize
from tillhouse.sinks.table import KeyedTable


def merge_increments(
    table: KeyedTable,
    increments: DataFrame,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    remove_if: Column | None = None,
) -> None:
    """Merge `increments` (one row per key) into `table` as a single new version.

    Non-key columns are summed unless `combine` maps them to another aggregate function. A key is
    deleted if its merged row matches `remove_if`.
    """
    if table.exists():
        increments = materialize(increments)
        measure_columns = [name for name in table.schema.names if name not in table.key]
        aggregates = {**dict.fromkeys(measure_columns, F.sum), **(combine or {})}
        increments = (
            union_by_name([table.read(keys=increments), increments])
            .groupBy(*table.key)
            .agg(
                *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
            )
        )
    table.upsert(increments, remove_if)
