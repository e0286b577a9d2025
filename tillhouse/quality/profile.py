"""Column profiling: summary statistics for troubleshooting a new extract."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.operators.frames import records_to_df, union_by_name
from tillhouse.sources.declared import ENTITIES

_COUNT_COLUMNS = ("row_count", "null_rows", "distinct_values", "top_value_rows")


def _select_typed_values(index: int, df: DataFrame, field: StructField) -> DataFrame:
    """Select one column, aliased by data type so that the union does not cast it to string."""
    value_sql = f"`{field.name}` AS `value_{field.dataType.simpleString()}`"
    return df.selectExpr(
        f"{index} AS number", f"`{field.name}` IS NULL AS is_null", value_sql
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact row, null, distinct and top-value counts, and max string length.

    Each column is read once, and the values of all columns are counted in the same shuffle.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    unpivoted_df = union_by_name(
        _select_typed_values(i, tables[name], field)
        for i, (name, field) in enumerate(columns)
    )
    non_null_count = F.when(~F.col("is_null"), F.col("count"))
    string_value = (
        F.col("value_string") if "value_string" in unpivoted_df.columns else F.lit(None)
    )
    profiles = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("null_rows"),
            F.count(non_null_count).alias("distinct_values"),
            F.max(non_null_count).alias("top_value_rows"),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )
    metadata = [
        {"number": index, "table_name": name, "column_name": field.name.lower()}
        for index, (name, field) in enumerate(columns)
    ]
    report = records_to_df(unpivoted_df.sparkSession, metadata).join(
        profiles, "number", "left"
    )
    return report.drop("number").fillna(0, _COUNT_COLUMNS)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the five sources: nulls, cardinality, skew and max string length."""
    return profile_columns(
        {source.name: source.read(spark, source_dir) for source in ENTITIES}
    )
