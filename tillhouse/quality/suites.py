"""Data quality test suites for each model, and the jobs that run them on a source directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import shop
from tillhouse.models.intermediate import build_intermediate_models
from tillhouse.models.marts import MARTS, materialize_sales
from tillhouse.models.staging import STAGING_MODELS, StagedTables
from tillhouse.quality.data_tests import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    DataTest,
    declare_tests,
    find_failing_values,
    run_tests,
)

STAGING_TESTS = (
    *declare_tests(
        "stg_customers",
        unique=["customer_id", "email"],
        not_null=["customer_id", "email", "country", "currency", "registered_at"],
        accepted_values={"country": shop.COUNTRIES, "currency": shop.CURRENCIES},
    ),
    *declare_tests(
        "stg_products",
        unique=["product_id"],
        not_null=["product_id", "product_name", "category", "base_price_usd"],
        accepted_values={"category": shop.CATEGORIES},
    ),
    *declare_tests(
        "stg_orders",
        unique=["order_id"],
        not_null=["order_id", "customer_id", "status", "placed_at"],
        accepted_values={"status": shop.ORDER_STATUSES},
        relationships={"customer_id": "stg_customers"},
    ),
    *declare_tests(
        "stg_order_lines",
        unique=["order_line_id"],
        not_null=[
            "order_line_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "line_total",
        ],
        relationships={"order_id": "stg_orders", "product_id": "stg_products"},
    ),
    *declare_tests(
        "stg_payments",
        unique=["payment_id"],
        not_null=["payment_id", "order_id", "amount", "payment_method", "status"],
        accepted_values={
            "payment_method": shop.PAYMENT_METHODS,
            "status": shop.PAYMENT_STATUSES,
        },
        relationships={"order_id": "stg_orders"},
    ),
)

MODEL_TESTS = (
    *declare_tests(
        "int_orders_enriched",
        unique=["order_id"],
        not_null=["order_id", "customer_id", "order_total", "status"],
        accepted_values={"status": shop.ORDER_STATUSES},
    ),
    *declare_tests(
        "int_customer_orders_summary",
        unique=["customer_id"],
        not_null=["customer_id", "total_orders", "total_revenue"],
    ),
    *declare_tests(
        "fct_orders",
        unique=["order_id"],
        not_null=["order_id", "customer_id", "status", "order_total", "placed_at"],
        accepted_values={"status": shop.ORDER_STATUSES},
    ),
    *declare_tests(
        "dim_customers",
        unique=["customer_id"],
        not_null=["customer_id", "customer_segment"],
        accepted_values={"customer_segment": shop.SEGMENTS},
    ),
    *declare_tests("mart_sales_daily", not_null=["date", "country", "total_revenue"]),
)

ALL_TESTS = STAGING_TESTS + MODEL_TESTS


def _read_staging_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {model.name: model.read(spark, source_dir) for model in STAGING_MODELS}


def _build_derived_models(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the intermediate models and marts without writing them to tables."""
    staged = StagedTables(spark, source_dir)
    sales = materialize_sales(staged.orders, staged.lines)
    customers = staged.customers
    marts = {mart.name: mart.build(sales, customers) for mart in MARTS}
    return build_intermediate_models(sales, customers) | marts


def run_on_sources(
    spark: SparkSession, source_dir: str, tests: Sequence[DataTest]
) -> DataFrame:
    """Run the given tests on a source directory, building only the layers they need."""
    models = _read_staging_models(spark, source_dir)
    if any(test.model not in models for test in tests):
        models |= _build_derived_models(spark, source_dir)
    return run_tests(tests, models)


def _filter_tests_by_kind(kind: str) -> list[DataTest]:
    return [test for test in ALL_TESTS if test.kind == kind]


def dq_staging_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the staging tests and report the failure count for each."""
    return run_on_sources(spark, source_dir, STAGING_TESTS)


def dq_model_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the intermediate model and mart tests and report the failure count for each."""
    return run_on_sources(spark, source_dir, MODEL_TESTS)


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the tests for all layers to validate an extract before it is loaded."""
    return run_on_sources(spark, source_dir, ALL_TESTS)


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run only the uniqueness tests to show how far duplicates propagate through the layers."""
    return run_on_sources(spark, source_dir, _filter_tests_by_kind(UNIQUE))


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run only the not-null tests, across all layers."""
    return run_on_sources(spark, source_dir, _filter_tests_by_kind(NOT_NULL))


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run only the accepted-values tests, e.g. after a source system changes its codes."""
    return run_on_sources(spark, source_dir, _filter_tests_by_kind(ACCEPTED_VALUES))


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run only the referential integrity tests to find orphaned keys across the five sources."""
    return run_on_sources(spark, source_dir, _filter_tests_by_kind(RELATIONSHIPS))


def dq_failing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate, unexpected and orphaned values that fail the staging tests."""
    value_tests = [test for test in STAGING_TESTS if test.kind != NOT_NULL]
    return find_failing_values(value_tests, _read_staging_models(spark, source_dir))
