"""Schema validation of source files against their data contracts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillhouse.operators.frames import explode_records, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources import declared
from tillhouse.sources.declared import Source, list_source_files
from tillhouse.sources.layouts import SchemaGroup, is_text, group_files_by_schema

ABSENT = "absent"

# Contracts match on type family, ignoring bit width and time zone.
_TYPE_FAMILIES = {
    "string": is_text,
    "boolean": pa.types.is_boolean,
    "integer": pa.types.is_integer,
    "float": lambda dtype: pa.types.is_floating(dtype) or pa.types.is_decimal(dtype),
    "timestamp": pa.types.is_timestamp,
}

# Maps each validated source to the source that defines its contract.
_CONTRACT_BY_SOURCE = {
    declared.CUSTOMERS: declared.CUSTOMERS,
    declared.PRODUCTS: declared.PRODUCTS,
    declared.ORDERS: declared.ORDERS,
    declared.ORDER_LINES: declared.ORDER_LINES,
    declared.LANDED_ORDERS: declared.ORDERS,
}

# Totals are derived from order lines; a header that still includes them uses an outdated schema.
_REMOVED_FIELDS = {declared.ORDERS: ("order_total", "num_items")}

_NULLABLE_COLUMNS = ("delivered_at",)


def _get_type_family(dtype: pa.DataType | None) -> str:
    if dtype is None:
        return ABSENT
    return next(
        (name for name, predicate in _TYPE_FAMILIES.items() if predicate(dtype)),
        str(dtype),
    )


def _inspect_layout(
    spark: SparkSession, group: SchemaGroup, contract: Source
) -> DataFrame:
    """Return each contract column's declared type, actual type and null count in a schema group."""
    expected_types = {
        name: _get_type_family(to_arrow_type(dtype))
        for name, dtype in contract.columns.items()
    }
    expected_types |= dict.fromkeys(_REMOVED_FIELDS.get(contract, ()), ABSENT)
    records = [
        {
            "column_name": F.lit(name),
            "declared_type": F.lit(family),
            "found_type": F.lit(_get_type_family(group.columns.get(name))),
            "null_rows": F.count_if(
                F.isnull(name) if name in group.columns else F.lit(False)
            ),
        }
        for name, family in expected_types.items()
    ]
    df = spark.read.parquet(*group.files) if group.files else spark.range(0)
    return df.agg(explode_records(records))


def contract_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the sources for type mismatches, nulls in non-nullable columns and removed fields.

    Files are read with their stored schema, so a missing or mistyped column is reported instead of
    raising an error. If a source's files differ, a type that violates the contract is reported.
    """

    def check_source(source: Source) -> DataFrame:
        groups = group_files_by_schema(
            spark, list_source_files(spark, source.path(source_dir))
        ) or [SchemaGroup({}, [])]
        column_stats = union_by_name(
            _inspect_layout(spark, group, _CONTRACT_BY_SOURCE[source])
            for group in groups
        )
        return column_stats.withColumn("table_name", F.lit(source.name))

    actual_type = F.col("found_type")
    expected_type = F.col("declared_type")
    status = (
        F.when(actual_type != expected_type, "wrong_type")
        .when(
            (F.col("null_rows") > 0) & ~F.col("column_name").isin(*_NULLABLE_COLUMNS),
            "has_nulls",
        )
        .otherwise("pass")
    )
    return (
        union_by_name(run_concurrently(spark, check_source, _CONTRACT_BY_SOURCE))
        .groupBy("table_name", "column_name", "declared_type")
        .agg(
            F.coalesce(
                F.min(F.when(actual_type != expected_type, actual_type)), expected_type
            ).alias("found_type"),
            F.sum("null_rows").alias("null_rows"),
        )
        .withColumns(
            {
                "null_rows": F.when(actual_type != ABSENT, F.col("null_rows")),
                "status": status,
            }
        )
    )
