"""Selective rebuild of the models affected by a change, using the stored raw layer."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import marts, staging
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.environments import open_mart
from tillhouse.plans.load import read_raw_source
from tillhouse.plans.warehouse import DEV, MARTS, Warehouse
from tillhouse.quality.freshness import check_freshness
from tillhouse.shop import CHECK_TIME
from tillhouse.sources import declared

# Maps each model to its direct upstream models. Entries must be in topological order.
_MODEL_DEPENDENCIES = {
    **{model.name: () for model in staging.STAGING_MODELS},
    "int_orders_enriched": ("stg_orders", "stg_order_lines", "stg_customers"),
    "int_customer_orders_summary": ("int_orders_enriched",),
    "fct_orders": ("int_orders_enriched",),
    "dim_customers": ("int_customer_orders_summary",),
    "mart_sales_daily": ("fct_orders",),
}


def with_dependants(selected: Iterable[str]) -> set[str]:
    """Return the selected and all downstream models. Raises `ValueError` for an unknown name."""
    affected = set(selected)
    if unknown := affected - _MODEL_DEPENDENCIES.keys():
        raise ValueError(f"There is no model {', '.join(sorted(unknown))}")
    for model, upstream in _MODEL_DEPENDENCIES.items():
        if affected.intersection(upstream):
            affected.add(model)
    return affected


def rebuild_models(
    spark: SparkSession,
    target: str,
    models: str,
    environment: str = DEV,
    check_time: datetime = CHECK_TIME,
) -> DataFrame:
    """Rebuild only the marts that are in, or downstream of, the comma-separated `models`.

    Views are always current, so only marts are written. Returns a report of raw layer freshness
    and each mart's control totals. Stale sources do not fail the job.
    """
    selected = [name.strip() for name in models.split(",")]
    return rebuild(Warehouse(spark, target), selected, environment, check_time)


def rebuild(
    warehouse: Warehouse,
    selected: Iterable[str],
    environment: str,
    check_time: datetime,
) -> DataFrame:
    """Run `rebuild_models` on `warehouse`. All inputs are opened before anything is written."""
    affected = with_dependants(selected)
    schema = warehouse.layer(environment, MARTS)
    raw_dfs = {
        s: read_raw_source(warehouse, None, s)
        for s in (*declared.EVENT_TIME_COLUMNS, declared.ORDER_LINES)
    }
    mart_dfs = {
        mart: open_mart(schema, mart)
        for mart in marts.MARTS
        if mart.name not in affected
    }

    orders, lines, customers = (
        model.stage(raw_dfs[model.source])
        for model in (staging.ORDERS, staging.ORDER_LINES, staging.CUSTOMERS)
    )
    if stale_marts := [mart for mart in marts.MARTS if mart.name in affected]:
        sales = marts.materialize_sales(orders, lines)
        for mart in stale_marts:
            mart_dfs[mart] = schema.store(
                mart.name, mart.build(sales, customers), mart.partition_by
            )

    row_counts = union_by_name(
        raw_dfs[source].agg(
            F.lit(source.entity).alias("source"), F.count("*").alias("row_count")
        )
        for source in declared.EVENT_TIME_COLUMNS
    )
    freshness = check_freshness(raw_dfs, check_time).join(row_counts, "source")
    status = F.when(F.col("mart").isin(affected), "rebuilt").otherwise("kept")
    totals = union_by_name(mart.control_totals(df) for mart, df in mart_dfs.items())
    return union_by_name([freshness, totals.withColumn("status", status)]).select(
        F.coalesce("source", "mart").alias("name"),
        "status",
        "row_count",
        "newest_at",
        "revenue_checksum",
    )
