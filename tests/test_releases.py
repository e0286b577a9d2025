"""Tests for publishing clean marts, selective rebuilds, and the data dictionary."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import collect_as_map, collect_records
from tests.rows import at, clean_sources, customer, line, order, payment, write_sources
from tillhouse.plans.build import build_warehouse
from tillhouse.plans.dictionary import publish_model_catalog
from tillhouse.plans.load import load_raw_tables
from tillhouse.plans.release import ReleaseRefusedError, publish_clean_marts
from tillhouse.plans.selection import rebuild_models, with_dependants
from tillhouse.plans.timed import load_timed_sources
from tillhouse.plans.warehouse import MissingTableError
from tillhouse.quality.data_tests import declare_tests
from tillhouse.sources.declared import CUSTOMERS, ORDER_LINES, ORDERS, PAYMENTS


def test_rejections_cascade_and_failed_data_test_leaves_marts_unchanged(
    spark, tmp_path, target, monkeypatch
):
    tables = clean_sources()
    tables[CUSTOMERS] += [customer(), customer("bob", email="ANN@example.com")]
    tables[ORDERS] += [
        order("bob's", "bob"),
        order("abroad", country=None),
        order("short"),
    ]
    tables[ORDER_LINES] += [
        line("short", order_line_id="fine"),
        line("short", None, order_line_id="unpriced"),
    ]
    tables[PAYMENTS] += [payment("short", payment_id="paid")]
    quarantined = publish_clean_marts(
        spark, write_sources(tmp_path / "first", tables), target
    )
    assert collect_as_map(quarantined, "entity_id", "reason") == {
        "bob": "duplicate_email",
        "bob's": "orphan",
        "abroad": "customer_mismatch",
        "short": "incomplete",
        "fine": "orphan",
        "unpriced": "invalid",
        "paid": "orphan",
    }
    assert spark.table("PROD_QUARANTINE.CUSTOMERS").first().email == "ANN@example.com"

    stricter_tests = declare_tests(
        "fct_orders", accepted_values={"status": ["delivered"]}
    )
    monkeypatch.setattr("tillhouse.plans.release.ALL_TESTS", stricter_tests)
    updated_tables = clean_sources() | {ORDERS: [order("first", status="cancelled")]}
    with pytest.raises(ReleaseRefusedError, match="PROD_CANDIDATE_AUDIT"):
        publish_clean_marts(
            spark, write_sources(tmp_path / "second", updated_tables), target
        )
    published = spark.table("PROD_MARTS.fct_orders")
    assert collect_as_map(published, "order_id", "status") == {"first": "delivered"}


def test_rebuild_refreshes_only_selected_mart_and_dependants(spark, tmp_path, target):
    load_raw_tables(spark, write_sources(tmp_path / "first", clean_sources()), target)
    build_warehouse(spark, None, target)
    updated_tables = clean_sources() | {
        ORDERS: [order("first", status="cancelled")] * 2
    }
    load_timed_sources(
        spark, write_sources(tmp_path / "second", updated_tables), target
    )
    report = rebuild_models(spark, target, "fct_orders", check_time=at("2024-03-02"))
    assert collect_as_map(
        report, "name", ("status", "row_count", "revenue_checksum")
    ) == {
        "customers": ("error", 1, None),
        "orders": ("pass", 2, None),
        "payments": ("pass", 1, None),
        "fct_orders": ("rebuilt", 2, 20),
        "mart_sales_daily": ("rebuilt", 0, 0),
        "dim_customers": ("kept", 1, 10),
    }


def test_rebuild_requires_known_models_and_existing_tables(spark, target):
    assert with_dependants(["stg_payments", "dim_customers"]) == {
        "stg_payments",
        "dim_customers",
    }
    assert len(with_dependants(["stg_order_lines"])) == 6
    with pytest.raises(ValueError, match="no model fct_returns"):
        rebuild_models(spark, target, "fct_orders, fct_returns")
    with pytest.raises(MissingTableError):
        rebuild_models(spark, target, "fct_orders")
    assert not Path(target).exists()


def test_data_dictionary_describes_every_column_after_rebuild(spark, tmp_path, target):
    source_dir = write_sources(tmp_path, clean_sources())
    build_warehouse(spark, source_dir, target)
    entries = collect_records(publish_model_catalog(spark, source_dir, target))
    assert all(row["model_description"].startswith("One row per ") for row in entries)
    assert all(row["column_description"] and row["row_count"] == 1 for row in entries)
    assert sum(len(row["tests"]) for row in entries) == 64
    order_total_entry = {(row["model"], row["column_name"]): row for row in entries}[
        "fct_orders", "order_total"
    ]
    assert (order_total_entry["data_type"], order_total_entry["tests"]) == (
        "double",
        ["not_null"],
    )
    assert "local currency" in order_total_entry["column_description"]
