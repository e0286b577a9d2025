"""Build the staging views, intermediate views and mart tables of an environment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import intermediate, marts, staging
from tillhouse.models.marts import Mart, materialize_sales
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.load import (
    register_external_sources,
    register_raw_tables,
    read_raw_source,
)
from tillhouse.plans.warehouse import (
    DEV,
    INTERMEDIATE,
    MARTS,
    STAGING,
    Warehouse,
    environment_name,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.declared import Source


@dataclass(frozen=True)
class BuiltModel:
    name: str
    layer: str
    rows: DataFrame

    @property
    def materialization(self) -> str:
        return "table" if self.layer == MARTS else "view"


def build(
    warehouse: Warehouse, environment: str, raw_tables: Mapping[Source, str]
) -> list[BuiltModel]:
    """Build all ten models from the given raw tables, without modifying those tables."""
    staging_schema = warehouse.layer(environment, STAGING)
    staging_dfs = {
        model.name: staging_schema.define(
            model.name, model.query(raw_tables[model.source])
        )
        for model in staging.STAGING_MODELS
    }

    intermediate_schema = warehouse.layer(environment, INTERMEDIATE)
    queries = intermediate.build_view_queries(
        orders=staging_schema.qualify(staging.ORDERS.name),
        customers=staging_schema.qualify(staging.CUSTOMERS.name),
        lines=staging_schema.qualify(staging.ORDER_LINES.name),
    )
    for name, query in queries.items():
        intermediate_schema.define(name, query)

    mart_schema = warehouse.layer(environment, MARTS)
    sales = materialize_sales(
        staging_dfs[staging.ORDERS.name], staging_dfs[staging.ORDER_LINES.name]
    )
    customers = staging_dfs[staging.CUSTOMERS.name]
    # Equivalent to the intermediate views, but avoids aggregating the order lines again.
    intermediate_dfs = intermediate.build_intermediate_models(
        sales.drop("primary_category"), customers
    )

    def build_mart(mart: Mart) -> BuiltModel:
        df = mart.build(sales, customers)
        return BuiltModel(
            mart.name, MARTS, mart_schema.store(mart.name, df, mart.partition_by)
        )

    return [
        *(BuiltModel(name, STAGING, df) for name, df in staging_dfs.items()),
        *(BuiltModel(name, INTERMEDIATE, df) for name, df in intermediate_dfs.items()),
        *run_concurrently(warehouse.spark, build_mart, marts.MARTS),
    ]


def build_from_sources(
    warehouse: Warehouse, environment: str, source_dir: str | None
) -> list[BuiltModel]:
    """Run `build` on the files in `source_dir`, or on the raw layer if it is None."""
    if source_dir is None:
        return build(warehouse, environment, register_raw_tables(warehouse))
    return build(
        warehouse,
        environment,
        register_external_sources(warehouse, environment, source_dir),
    )


def build_model_inventory(models: Sequence[BuiltModel], environment: str) -> DataFrame:
    """Return one row per model with its layer, materialization and row count."""
    return union_by_name(
        model.rows.agg(
            F.lit(model.name).alias("model"),
            F.lit(environment_name(environment)).alias("environment"),
            F.lit(model.layer).alias("schema_name"),
            F.lit(model.materialization).alias("materialization"),
            F.count("*").alias("row_count"),
        )
        for model in models
    )


def build_warehouse(
    spark: SparkSession,
    source_dir: str | None,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Build an environment's staging, intermediate and mart layers; return the model inventory.

    The models read the files in `source_dir`, or the warehouse's raw layer if it is None.
    """
    return build_model_inventory(
        build_from_sources(Warehouse.at(spark, target), environment, source_dir),
        environment,
    )


def _rebuild_mart(
    mart: Mart, warehouse: Warehouse, source_dir: str | None, environment: str
) -> DataFrame:
    """Rebuild one mart from the files in `source_dir`, or from the raw layer if it is None."""
    orders, lines, customers = (
        model.stage(read_raw_source(warehouse, source_dir, model.source))
        for model in (staging.ORDERS, staging.ORDER_LINES, staging.CUSTOMERS)
    )
    df = mart.build(mart.sales(orders, lines), customers)
    return warehouse.layer(environment, MARTS).store(mart.name, df, mart.partition_by)


def fct_orders(
    spark: SparkSession,
    source_dir: str | None,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Rebuild the order fact table: totals, delivery times, calendar fields and primary category."""
    return _rebuild_mart(
        marts.FCT_ORDERS, Warehouse.at(spark, target), source_dir, environment
    )


def dim_customers(
    spark: SparkSession,
    source_dir: str | None,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Rebuild the customer dimension: every customer with their order behaviour and segment."""
    return _rebuild_mart(
        marts.DIM_CUSTOMERS, Warehouse.at(spark, target), source_dir, environment
    )


def mart_sales_daily(
    spark: SparkSession,
    source_dir: str | None,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Rebuild the daily sales of delivered orders by country, currency and primary category."""
    return _rebuild_mart(
        marts.SALES_DAILY, Warehouse.at(spark, target), source_dir, environment
    )


def fct_order_lines(
    spark: SparkSession,
    source_dir: str | None,
    target: str | None = None,
    environment: str = DEV,
) -> DataFrame:
    """Rebuild the deduplicated order line fact table, linking orders and customers to products."""
    warehouse = Warehouse.at(spark, target)
    lines, orders, products = (
        model.stage(read_raw_source(warehouse, source_dir, model.source))
        for model in (staging.ORDER_LINES, staging.ORDERS, staging.PRODUCTS)
    )
    facts = marts.build_line_facts(lines, orders, products)
    return warehouse.layer(environment, MARTS).store("fct_order_lines", facts)
