"""Incremental merges match a full rebuild despite batching, reordering, replays or interruptions."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_sources
from tests.compare import assert_matches_sql_definition, collect_as_map
from tests.rows import (
    at,
    customer,
    append_source_file,
    line,
    order,
    version,
    write_sources,
)
from tests.stops import stopped_before_commit
from tillhouse.incremental.current_orders import CurrentOrders, upsert_orders
from tillhouse.incremental.customer_history import CustomerHistory, attach_versions
from tillhouse.incremental.daily_sales import DailySales, incremental_sales_daily
from tillhouse.jobs import JOBS
from tillhouse.models.staging import StagedTables
from tillhouse.sources import declared


def make_overlapping_batches(feed):
    """Split the feed's unordered rows into two overlapping batches."""
    rows = generate_edge_case_sources()[feed]
    return [rows[len(rows) // 3 :], rows[: len(rows) // 2]]


def test_order_upsert_handles_out_of_order_updates_and_skips_replays(
    shop, awkward_dir, tmp_path
):
    orders = CurrentOrders(shop.spark, str(tmp_path))
    orders.add_originals(StagedTables(shop.spark, awkward_dir).orders)
    first_batch, second_batch = make_overlapping_batches(declared.ORDER_UPDATES)
    for batch in (first_batch, second_batch, first_batch):
        orders.merge(shop.order_updates(*batch))
    assert orders.table.last_written().isEmpty()
    assert_matches_sql_definition(orders.read(), "upsert_orders", awkward_dir)


def test_incremental_run_requires_only_new_updates(shop, tmp_path):
    target_dir = str(tmp_path / "tables")
    CurrentOrders(shop.spark, target_dir).add_originals(
        shop.orders(order("1"), order("2"))
    )
    cancellation = version(order("1", status="Cancelled"), 7, "2024-03-02")
    append_source_file(tmp_path, declared.ORDER_UPDATES, [cancellation])
    current_df = upsert_orders(shop.spark, str(tmp_path), target_dir)
    assert collect_as_map(current_df, "order_id", "status") == {
        "1": "cancelled",
        "2": "delivered",
    }


@pytest.mark.parametrize(
    "name", ["upsert_orders", "incremental_sales_daily", "customer_history_snapshot"]
)
def test_rerun_after_source_appends_matches_full_rebuild(
    spark, awkward_dir, tmp_path, name
):
    tables = generate_edge_case_sources()
    target_dir = str(tmp_path / "tables")
    subsets = {source: tables[source][::2] for source in declared.ENTITIES}
    JOBS[name](
        spark,
        write_sources(tmp_path / "extract", tables | subsets),
        target_dir,
        batches=1,
    )
    entity_tables = {source: tables[source] for source in declared.ENTITIES}
    rerun_df = JOBS[name](
        spark, write_sources(tmp_path / "extract", entity_tables), target_dir
    )
    assert_matches_sql_definition(rerun_df, name, awkward_dir)


def test_ingested_files_are_not_reprocessed(spark, tmp_path):
    job_args = (spark, str(tmp_path), str(tmp_path / "tables"))
    append_source_file(tmp_path, declared.ORDER_UPDATES, [])
    append_source_file(tmp_path, declared.ORDERS, [order("1")])
    upsert_orders(*job_args)
    # Deliberately corrupt the file while preserving its size and modification time.
    (ingested_file,) = Path(declared.ORDERS.path(str(tmp_path))).iterdir()
    original_stat = ingested_file.stat()
    ingested_file.write_bytes(bytes(original_stat.st_size))
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_source_file(tmp_path, declared.ORDERS, [order("2"), order("1")])
    assert set(collect_as_map(upsert_orders(*job_args), "order_id", "status")) == {
        "1",
        "2",
    }


def test_daily_sales_recover_from_interruption_between_table_commits(
    spark, awkward_dir, tmp_path
):
    with stopped_before_commit("sales", version=1):
        incremental_sales_daily(spark, awkward_dir, str(tmp_path), batches=3)
    resumed_df = incremental_sales_daily(spark, awkward_dir, str(tmp_path), batches=1)
    assert_matches_sql_definition(resumed_df, "incremental_sales_daily", awkward_dir)


def test_daily_sales_merge_writes_only_affected_dates(shop, tmp_path):
    def order_on(order_id, day):
        return order(order_id, placed_at=at(f"2024-03-0{day} 10:00"))

    totals = {"moves": 10.0, "no total": None, "alone": 5.0, "untouched": 1.0}
    lines_df = shop.lines(
        *(line(order_id, total) for order_id, total in totals.items())
    )
    orders = [
        order_on("moves", 1),
        order_on("no total", 1),
        order_on("alone", 2),
        order_on("untouched", 3),
    ]
    sales = DailySales(shop.spark, str(tmp_path))
    sales.start(shop.orders(*orders), lines_df)
    updates = [
        version(order_on(order_id, 4), n, "2024-04-01")
        for n, order_id in enumerate(["moves", "alone"])
    ]
    sales.merge(shop.order_updates(*updates))

    assert collect_as_map(sales.read(), "date", ("total_orders", "total_revenue")) == {
        at("2024-03-01"): (1, None),
        at("2024-03-03"): (1, 1.0),
        at("2024-03-04"): (2, 15.0),
    }
    written_by_date = collect_as_map(sales.sales.last_written(), "date", "total_orders")
    assert set(written_by_date) == {at("2024-03-01"), at("2024-03-04")}


def test_customer_history_handles_out_of_order_updates(shop, awkward_dir, tmp_path):
    history = CustomerHistory(shop.spark, str(tmp_path))
    history.add_originals(StagedTables(shop.spark, awkward_dir).customers)
    for batch in make_overlapping_batches(declared.CUSTOMER_UPDATES):
        history.merge(shop.customer_updates(*batch))
    assert_matches_sql_definition(
        history.read(), "customer_history_snapshot", awkward_dir
    )


def test_late_arriving_update_turns_no_op_update_into_new_version(shop, tmp_path):
    history = CustomerHistory(shop.spark, str(tmp_path))
    history.add_originals(shop.customers(customer()))
    unchanged_customer = customer(email="ANN@example.com")
    history.merge(shop.customer_updates(version(unchanged_customer, 1, "2024-03-01")))
    assert history.read().count() == 1
    history.merge(
        shop.customer_updates(version(customer(city="Leeds"), 2, "2024-02-01"))
    )
    assert collect_as_map(
        history.read(), "version", ("city", "valid_from", "valid_to", "is_current")
    ) == {
        1: ("Boston", None, at("2024-02-01"), False),
        2: ("Leeds", at("2024-02-01"), at("2024-03-01"), False),
        3: ("Boston", at("2024-03-01"), None, True),
    }


def test_orders_join_to_customer_version_as_of_order_time(shop):
    updates_df = shop.customer_updates(
        version(customer(city="Leeds"), 2, "2024-02-01"),
        version(customer(city="York"), 1, "2024-02-01"),
    )
    orders_df = shop.orders(
        order("before", placed_at=at("2024-01-31 23:59:59.999999")),
        order("same instant", placed_at=at("2024-02-01")),
        order("no time", placed_at=None),
        order("no customer", None),
    )
    joined_df = attach_versions(orders_df, shop.customers(customer()), updates_df)
    assert collect_as_map(joined_df, "order_id", ("version_source", "city")) == {
        "before": ("raw", "Boston"),
        "same instant": ("update", "Leeds"),
        "no time": ("raw", "Boston"),
        "no customer": ("none", None),
    }
