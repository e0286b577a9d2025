"""Helpers for adding operator results to a DataFrame without internal column name collisions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup

ColumnDeriver = Callable[[Column], dict[str, Column]]

# The struct column in which `pack_passthrough_columns` stores a row's other columns.
PASSTHROUGH_COLUMN = "rest"


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    rows: DataFrame, value: Column, derive_columns: ColumnDeriver
) -> DataFrame:
    """Add the columns that `derive_columns` builds from `value`, which is computed once per row."""
    temp_name = _temp_column_name()
    return (
        rows.withColumn(temp_name, value)
        .withColumns(derive_columns(F.col(temp_name)))
        .drop(temp_name)
    )


def with_lookup_columns(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column],
    derive_columns: ColumnDeriver,
) -> DataFrame:
    """Left join `lookup_df` and add the columns that `derive_columns` builds from each match.

    `on` maps the unique key columns of `lookup_df` to expressions over `rows`; the join is
    null-safe. The non-key columns are passed as a struct, which is null for unmatched rows.
    """
    temp_name = _temp_column_name()
    key_aliases = {key: f"{temp_name}_{key}" for key in on}
    packed_df = lookup_df.select(
        *(F.col(key).alias(alias) for key, alias in key_aliases.items()),
        F.struct(*(column for column in lookup_df.columns if column not in on)).alias(
            temp_name
        ),
    )
    keyed_df = rows.withColumns({alias: on[key] for key, alias in key_aliases.items()})
    joined_df = lookup(
        keyed_df, packed_df, list(key_aliases.values()), nulls_match=True
    )
    return joined_df.withColumns(derive_columns(F.col(temp_name))).drop(
        *packed_df.columns
    )


def pack_passthrough_columns(
    rows: DataFrame, input_columns: Collection[str]
) -> DataFrame:
    """Pack all but `input_columns` into the `PASSTHROUGH_COLUMN` struct to avoid name collisions."""
    positional_df = rows.toDF(*(f"_{i}" for i in range(len(rows.columns))))
    name_pairs = list(zip(positional_df.columns, rows.columns))
    passthrough_columns = (
        alias for alias, name in name_pairs if name not in input_columns
    )
    return positional_df.select(
        *(
            F.col(alias).alias(name)
            for alias, name in name_pairs
            if name in input_columns
        ),
        # Parquet cannot store a struct without fields.
        F.struct(F.lit(True).alias("present"), *passthrough_columns).alias(
            PASSTHROUGH_COLUMN
        ),
    )


def unpack_passthrough_columns(
    rows: DataFrame,
    original_df: DataFrame,
    input_columns: Collection[str],
    **new_columns: Column,
) -> DataFrame:
    """Undo `pack_passthrough_columns(original_df, input_columns)` and append `new_columns`.

    New columns replace original columns of the same name.
    """
    return rows.select(
        *(
            F.col(
                name if name in input_columns else f"{PASSTHROUGH_COLUMN}._{i}"
            ).alias(name)
            for i, name in enumerate(original_df.columns)
            if name.lower() not in new_columns
        ),
        *(value.alias(name) for name, value in new_columns.items()),
    )
