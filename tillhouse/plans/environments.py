"""Read, test and compare the marts of environments that have already been built."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.models import marts, staging
from tillhouse.models.intermediate import build_intermediate_models, totalled_sales
from tillhouse.models.marts import Mart, categorised_sales
from tillhouse.operators.frames import empty, union_by_name
from tillhouse.plans.load import read_raw_source
from tillhouse.plans.warehouse import DEV, MARTS, PROD, Schema, Warehouse
from tillhouse.quality.data_tests import run_tests
from tillhouse.quality.freshness import check_freshness
from tillhouse.quality.reconciliation import compare_builds
from tillhouse.quality.suites import ALL_TESTS
from tillhouse.shop import CHECK_TIME
from tillhouse.sources.declared import ENTITIES


def _infer_mart_schema(spark: SparkSession, mart: Mart) -> StructType:
    orders, lines, customers = (
        model.stage(empty(spark, model.source.schema))
        for model in (staging.ORDERS, staging.ORDER_LINES, staging.CUSTOMERS)
    )
    return mart.build(categorised_sales(orders, lines), customers).schema


def open_mart(schema: Schema, mart: Mart) -> DataFrame:
    """Read a stored mart. Raises `MissingTableError` if it has not been built."""
    return schema.open(
        mart.name, _infer_mart_schema(schema.spark, mart), mart.partition_by
    )


def open_marts(
    spark: SparkSession, target: str, environment: str = PROD
) -> dict[str, DataFrame]:
    """Register the stored marts in this session's catalog and return them by name."""
    schema = Warehouse(spark, target).layer(environment, MARTS)
    return {mart.name: open_mart(schema, mart) for mart in marts.MARTS}


def warehouse_freshness(
    spark: SparkSession, target: str, check_time: datetime = CHECK_TIME
) -> DataFrame:
    """Check source freshness using the latest rows loaded into the raw layer."""
    warehouse = Warehouse(spark, target)
    return check_freshness(
        {s: read_raw_source(warehouse, None, s) for s in ENTITIES}, check_time
    )


def dq_warehouse_report(
    spark: SparkSession, source_dir: str | None, target: str, environment: str = DEV
) -> DataFrame:
    """Run all data tests on an existing environment, using its stored marts.

    `source_dir` is the directory it was built from, or None if it was built from the raw layer.
    """
    warehouse = Warehouse(spark, target)
    staging_dfs = {
        model.name: model.stage(read_raw_source(warehouse, source_dir, model.source))
        for model in staging.STAGING_MODELS
    }
    sales = totalled_sales(
        staging_dfs[staging.ORDERS.name], staging_dfs[staging.ORDER_LINES.name]
    )
    views = staging_dfs | build_intermediate_models(
        sales, staging_dfs[staging.CUSTOMERS.name]
    )
    return run_tests(ALL_TESTS, views | open_marts(spark, target, environment))


def compare_environments(
    spark: SparkSession, target: str, left: str = PROD, right: str = DEV
) -> DataFrame:
    """Count the rows that differ between two environments for each stored mart."""
    right_marts = open_marts(spark, target, right)
    comparisons = (
        compare_builds(left_df, {name: right_marts[name]})
        for name, left_df in open_marts(spark, target, left).items()
    )
    return union_by_name(comparisons).withColumnRenamed("comparison", "mart")
