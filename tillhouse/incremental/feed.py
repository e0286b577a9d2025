"""Helpers for batching update feeds and selecting the latest version of each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sinks.table import KeyedTable

DEFAULT_BATCHES = 2

# Columns that sort versions oldest first. Both are null for an original row, so it sorts first.
VERSION_ORDER_COLUMNS = ("extracted_at", "update_id")


def split_into_batches(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the feed into at most `num_batches` batches of consecutive `update_id`s.

    `update_id` reflects the order in which updates were sent, which may differ from version order.
    """
    if num_batches < 1:
        raise ValueError(f"There must be at least one batch, not {num_batches}")
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return []
    ids_per_batch = (max_id - min_id) // num_batches + 1
    return [
        updates.filter(
            F.col("update_id").between(start, min(start + ids_per_batch - 1, max_id))
        )
        for start in range(min_id, max_id + 1, ids_per_batch)
    ]


def version_sort_key() -> Column:
    """Return a sort key that is greater for newer versions."""
    return F.struct(*VERSION_ORDER_COLUMNS)


def get_latest_versions(versions: DataFrame, *key_cols: str) -> DataFrame:
    """Return the latest version per key. Partial aggregation shrinks hot keys before the shuffle."""
    latest_row = F.max_by(
        F.struct(*versions.drop(*key_cols).columns), version_sort_key()
    )
    return (
        versions.groupBy(*key_cols)
        .agg(latest_row.alias("row"))
        .select(*key_cols, "row.*")
    )


def get_newer_updates(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Return the latest update per key, if the key is new or the update supersedes its stored row.

    `table` must have one row per key. The `replaced` column holds that row, or null for a new key.
    """
    existing = table.read(keys=updates).select(
        *table.key,
        version_sort_key().alias("stored_recency"),
        F.struct("*").alias("replaced"),
    )
    return (
        get_latest_versions(updates, *table.key)
        .join(existing, table.key, "left")
        .filter(
            F.col("stored_recency").isNull()
            | (version_sort_key() > F.col("stored_recency"))
        )
        .drop("stored_recency")
    )


def to_initial_versions(df: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate on `key_col` and add null version columns so rows sort before any update."""
    return df.dropDuplicates([key_col]).withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "extracted_at": F.lit(None).cast("timestamp_ntz"),
        }
    )
