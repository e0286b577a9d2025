"""Helpers for creating and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import date_literal
from tillhouse.shop import Period

_NUMBERS_PER_BLOCK = 4096


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions around it."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).filter(F.lit(False)).select(*null_columns)


def records_to_df(
    spark: SparkSession, records: Sequence[dict[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as the declared tests."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))


def explode_values(values: Iterable[str]) -> Column:
    """Return a generator column that emits one row for each of a few literal values."""
    return F.explode(F.array(*map(F.lit, values)))


def explode_records(records: Sequence[dict[str, Column]]) -> Column:
    """Return a generator column that emits one row for each record of named columns."""
    structs = (
        F.struct(*(value.alias(name) for name, value in r.items())) for r in records
    )
    return F.inline(F.array(*structs))


def explode_range(df: DataFrame, limit_column: str, output_column: str) -> DataFrame:
    """Repeat each row with `output_column` running from 1 to its positive `limit_column` value.

    Large ranges are split into blocks that are distributed across tasks.
    """
    block_starts = F.explode(
        F.sequence(F.lit(1), limit_column, F.lit(_NUMBERS_PER_BLOCK))
    )
    block_end = F.least(F.col("_start") + _NUMBERS_PER_BLOCK - 1, limit_column)
    blocks = df.withColumn("_start", block_starts).repartition(*df.columns, "_start")
    return blocks.withColumn(
        output_column, F.explode(F.sequence("_start", block_end))
    ).drop("_start")


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per `day` of the period."""
    offsets = spark.range(period.days, numPartitions=1)
    return offsets.select(
        F.date_add(date_literal(period.first), F.col("id").cast("int")).alias("day")
    )


def fill_date_gaps(
    daily_metrics: DataFrame, period: Period, column: str, values: Sequence[str]
) -> DataFrame:
    """Return a row for each `day` and given value of `column`, with nulls for missing metrics."""
    spine = build_date_spine(daily_metrics.sparkSession, period).withColumn(
        column, explode_values(values)
    )
    return spine.join(daily_metrics, [column, "day"], "left")
