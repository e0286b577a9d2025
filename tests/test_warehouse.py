"""Tests for loading, building, refreshing, exporting and sampling a warehouse."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_matches_sql_definition,
    assert_tables_equal,
    collect_as_map,
    get_physical_plan,
    collect_records,
    run_sql,
)
from tests.rows import (
    to_arrow_table,
    at,
    clean_sources,
    append_source_file,
    order,
    write_sources,
)
from tests.stops import stopped_before_commit
from tillhouse.definitions import get_sql_definition
from tillhouse.plans.build import build_warehouse, fct_orders
from tillhouse.plans.environments import (
    compare_environments,
    dq_warehouse_report,
    open_marts,
    warehouse_freshness,
)
from tillhouse.plans.export import export_entity_files
from tillhouse.plans.load import load_raw_tables
from tillhouse.plans.nightly import nightly_refresh
from tillhouse.plans.sample import dev_customer_sample
from tillhouse.plans.warehouse import MissingTableError, environment_name
from tillhouse.quality.quarantine import quarantine_orders
from tillhouse.session import run_concurrently
from tillhouse.sources import declared
from tillhouse.sources.declared import SourceError


@pytest.fixture
def clean_dir(tmp_path):
    return write_sources(tmp_path / "clean", clean_sources())


def assert_published(spark, table_name, source_dir):
    """Assert that the catalog table matches its SQL definition and has table and column comments.

    Column order is ignored because partition columns are stored last.
    """
    expected = run_sql(get_sql_definition(table_name.partition(".")[2]), source_dir)
    published = spark.table(table_name)
    assert sorted(published.columns) == sorted(expected.column_names)
    assert_tables_equal(published.select(expected.column_names), expected)
    assert spark.catalog.getTable(table_name).description
    assert any("comment" in column.metadata for column in published.schema)


def test_export_and_load_round_trip(spark, awkward_dir, clean_dir, tmp_path, target):
    export_dir = str(tmp_path / "new" / "export")
    for source_dir in (clean_dir, awkward_dir):
        export_entity_files(spark, source_dir, export_dir)
        load_raw_tables(spark, export_dir, target, file_names="{entity}")
    for source in declared.ENTITIES:
        source_table = pq.read_table(source.path(awkward_dir))
        expected = source_table.rename_columns(
            [name.upper() for name in source_table.column_names]
        )
        assert_tables_equal(spark.table(f"RAW.{source.entity}"), expected)


def test_incomplete_extract_leaves_tables_unchanged(spark, clean_dir, tmp_path, target):
    load_raw_tables(spark, clean_dir, target)
    incomplete_dir = tmp_path / "incomplete"
    for source in (declared.CUSTOMERS, declared.ORDER_LINES):
        append_source_file(incomplete_dir, source, [])
    append_source_file(incomplete_dir, declared.ORDERS, [order("second")])
    products_without_price = to_arrow_table(declared.PRODUCTS, []).drop_columns(
        "base_price_usd"
    )
    pq.write_table(products_without_price, declared.PRODUCTS.path(str(incomplete_dir)))

    with pytest.raises(
        SourceError, match=r"column base_price_usd .*raw_payments\.parquet"
    ):
        nightly_refresh(spark, str(incomplete_dir), target)
    assert [row["ORDER_ID"] for row in collect_records(spark.table("RAW.ORDERS"))] == [
        "first"
    ]
    assert not spark.catalog.databaseExists("PROD_MARTS")


def test_environment_builds_are_isolated(spark, awkward_dir, clean_dir, target):
    def get_mtimes_outside_dev():
        files = (path for path in Path(target).rglob("*") if "DEV" not in path.parts)
        return {path: path.stat().st_mtime_ns for path in files}

    load_raw_tables(spark, clean_dir, target)
    build_warehouse(spark, None, target, "prod")
    mtimes_before = get_mtimes_outside_dev()
    models = collect_records(build_warehouse(spark, awkward_dir, target, "dev"))
    assert get_mtimes_outside_dev() == mtimes_before
    assert spark.table("PROD_INTERMEDIATE.int_orders_enriched").count() == 1

    def assert_model_built(model):
        table_name = f"DEV_{model['schema_name']}.{model['model']}"
        is_view = spark.catalog.getTable(table_name).tableType == "VIEW"
        assert is_view == (model["materialization"] == "view")
        assert_published(spark, table_name, awkward_dir)

    assert len(run_concurrently(spark, assert_model_built, models)) == 10
    assert_matches_sql_definition(
        dq_warehouse_report(spark, awkward_dir, target), "dq_report", awkward_dir
    )
    assert (
        dq_warehouse_report(spark, None, target, "prod")
        .filter("failures > 0")
        .isEmpty()
    )
    differences = compare_environments(spark, target)
    assert collect_as_map(differences, "mart", ("only_left", "only_right")) == {
        model["model"]: (1, model["row_count"]) for model in models[-3:]
    }


def test_interrupted_refresh_recovers_on_rerun(
    spark, awkward_dir, clean_dir, target, caplog
):
    nightly_refresh(spark, clean_dir, target, check_time=at("2023-01-01"))
    assert "WARNING" not in caplog.text

    with stopped_before_commit("fct_orders", version=1):
        nightly_refresh(spark, awkward_dir, target)
    assert spark.table("PROD_MARTS.fct_orders").count() == 1

    assert_matches_sql_definition(
        nightly_refresh(spark, awkward_dir, target), "nightly_refresh", awkward_dir
    )
    assert_matches_sql_definition(
        spark.table("PROD_AUDIT.test_results"), "dq_report", awkward_dir
    )
    assert_matches_sql_definition(
        spark.table("PROD_AUDIT.source_freshness"), "source_freshness", awkward_dir
    )
    assert "stg_orders.order_id unique" in caplog.text

    spark.sql("DROP TABLE PROD_MARTS.fct_orders")
    open_marts(spark, target)
    assert_published(spark, "PROD_MARTS.fct_orders", awkward_dir)


def test_readers_see_consistent_tables_between_ddl_statements(spark, tmp_path, target):
    def publish(name, valid_id, invalid_id):
        sources = clean_sources() | {
            declared.ORDERS: [order(valid_id), order(invalid_id, status="lost")]
        }
        for job in (fct_orders, quarantine_orders):
            job(spark, write_sources(tmp_path / name, sources), target)

    def run_sql_and_snapshot(statement, **kwargs):
        result = original_sql(statement, **kwargs)
        if statement.startswith(("ALTER", "CREATE", "DROP")):
            tables = (
                "DEV_MARTS.fct_orders",
                "RAW.ORDERS_ACCEPTED",
                "RAW.ORDERS_QUARANTINE",
            )
            contents = (
                collect_as_map(spark.table(table), "order_id", "status")
                for table in tables
            )
            snapshots.add(tuple("".join(sorted(ids)) for ids in contents))
        return result

    publish("first", valid_id="a", invalid_id="b")
    original_sql, snapshots = spark.sql, set()
    with patch.object(spark, "sql", run_sql_and_snapshot):
        publish("second", valid_id="b", invalid_id="a")
    assert snapshots == {("ab", "a", "b"), ("ab", "b", "a")}


def test_mart_and_freshness_use_raw_layer_without_source_dir(
    spark, awkward_dir, target
):
    load_raw_tables(spark, awkward_dir, target)
    assert_matches_sql_definition(
        warehouse_freshness(spark, target), "source_freshness", awkward_dir
    )
    assert_matches_sql_definition(
        fct_orders(spark, None, target), "fct_orders", awkward_dir
    )
    march_orders = spark.table("DEV_MARTS.fct_orders").filter(
        "placed_month = '2024-03-01'"
    )
    assert "PartitionFilters: [isnotnull(placed_month" in get_physical_plan(
        march_orders
    )


def test_build_requires_loaded_raw_layer(spark, target):
    with pytest.raises(MissingTableError, match="CUSTOMERS"):
        build_warehouse(spark, None, target)
    assert not Path(target).exists()


@pytest.mark.parametrize("name", ["raw", "", "../PROD", "DEV; SELECT 1"])
def test_rejects_reserved_or_unsafe_environment_names(name):
    with pytest.raises(ValueError, match="cannot name an environment"):
        environment_name(name)


def test_sample_rejects_output_overlapping_input(spark, clean_dir):
    with pytest.raises(ValueError, match="overlaps the input"):
        dev_customer_sample(spark, clean_dir, clean_dir)


def test_refuses_to_overwrite_non_spark_files(spark, awkward_dir, clean_dir, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "notes.txt").touch()
    with pytest.raises(ValueError, match="Spark did not write"):
        export_entity_files(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="Spark did not write"):
        dev_customer_sample(spark, awkward_dir, clean_dir)


def test_sample_includes_all_rows_related_to_sampled_customers(
    spark, awkward_dir, tmp_path
):
    report = dev_customer_sample(spark, awkward_dir, str(tmp_path), share=0.5)

    def check_sampled_rows(source, key, sampled_ids):
        """Assert that the sample has exactly the source rows for `sampled_ids`, and return them."""
        rows = [
            r
            for r in pq.read_table(source.path(awkward_dir)).to_pylist()
            if r[key] in sampled_ids
        ]
        assert rows
        assert_tables_equal(
            source.read(spark, str(tmp_path)), to_arrow_table(source, rows)
        )
        return rows

    counts = collect_as_map(
        report, "customer_id", ("order_rows", "line_rows", "payment_rows")
    )
    check_sampled_rows(declared.CUSTOMERS, "customer_id", counts)
    orders = check_sampled_rows(declared.ORDERS, "customer_id", counts)
    customer_by_order = {row["order_id"]: row["customer_id"] for row in orders}
    lines = check_sampled_rows(declared.ORDER_LINES, "order_id", customer_by_order)
    payments = check_sampled_rows(declared.PAYMENTS, "order_id", customer_by_order)
    check_sampled_rows(
        declared.PRODUCTS, "product_id", {row["product_id"] for row in lines}
    )
    expected_counts = [
        Counter(customer_by_order[r["order_id"]] for r in rows)
        for rows in (orders, lines, payments)
    ]
    assert counts == {
        customer_id: tuple(counter[customer_id] for counter in expected_counts)
        for customer_id in counts
    }


def test_samples_ten_percent_independently_of_other_rows(spark, small_dir, tmp_path):
    sampled = collect_as_map(
        dev_customer_sample(spark, small_dir), "customer_id", "country"
    )
    all_customers = run_sql(
        "SELECT DISTINCT * FROM raw_customers ORDER BY email", small_dir
    ).to_pylist()
    sampled_per_country = Counter(sampled.values())
    for country, size in Counter(row["country"] for row in all_customers).items():
        assert (
            abs(sampled_per_country[country] - size / 10) <= 1.2 * math.sqrt(size) + 2
        )

    subset = all_customers[::2]
    subset_sample = dev_customer_sample(
        spark, write_sources(tmp_path, {declared.CUSTOMERS: subset})
    )
    assert collect_as_map(subset_sample, "customer_id", "country") == {
        row["customer_id"]: row["country"]
        for row in subset
        if row["customer_id"] in sampled
    }
