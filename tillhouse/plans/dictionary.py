"""The data dictionary: catalog metadata and data tests for every model and column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import records_to_df
from tillhouse.plans.build import BuiltModel, build_from_sources, build_model_inventory
from tillhouse.plans.warehouse import DEV, Warehouse
from tillhouse.quality.suites import ALL_TESTS


def _build_column_entries(
    spark: SparkSession, model: BuiltModel, table_name: str
) -> list[dict]:
    description = spark.catalog.getTable(table_name).description
    model_tests = [test for test in ALL_TESTS if test.model == model.name]
    return [
        {
            "model": model.name,
            "column_name": column.name,
            "data_type": column.dataType.simpleString(),
            "tests": sorted(
                test.kind for test in model_tests if test.column == column.name
            ),
            "model_description": description,
            "column_description": column.metadata.get("comment"),
        }
        for column in spark.table(table_name).schema
    ]


def publish_model_catalog(
    spark: SparkSession,
    source_dir: str | None,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Build an environment with its descriptions, and return each column's catalog metadata."""
    warehouse = Warehouse.at(spark, target)
    models = build_from_sources(warehouse, environment, source_dir)
    entries = []
    for model in models:
        table_name = warehouse.layer(environment, model.layer).qualify(model.name)
        entries += _build_column_entries(spark, model, table_name)
    catalog_df = records_to_df(spark, entries).join(
        build_model_inventory(models, environment), "model"
    )
    return catalog_df.select(
        "model",
        "column_name",
        "schema_name",
        "materialization",
        "row_count",
        "data_type",
        "tests",
        "model_description",
        "column_description",
    )
