"""Test that building marts and reading merged tables avoid unnecessary shuffling."""

from __future__ import annotations

from tests.rows import customer, line, order
from tests.volumes import collect_shuffle_metrics, capture_scratch_tables
from tillhouse.models import marts
from tillhouse.session import scratch_table
from tillhouse.sinks.table import KeyedTable


def test_non_skewed_orders_and_lines_are_shuffled_once(shop, monkeypatch):
    monkeypatch.setattr(marts, "_ORDINARY_ORDER_ROWS", 5)
    ids = [str(n) for n in range(500)]
    orders = shop.orders(*map(order, [*ids, "empty", "2", *["1"] * 9]))
    lines = shop.lines(
        *map(line, [*ids, None, "unknown"]), *[line("3", category="Toys")] * 9
    )
    scratch_tables = capture_scratch_tables(monkeypatch)
    sales = marts.materialize_sales(orders, lines)
    assert sorted(sales.collect()) == sorted(
        marts.categorised_sales(orders, lines).collect()
    )
    assert sum(collect_shuffle_metrics(scratch_tables[-1:])) < 1100


def test_daily_sales_shuffles_only_orders_of_duplicate_customers(shop, spread_out):
    customer_ids = [f"buyer{n}" for n in range(500)]
    sales = marts.categorised_sales(
        shop.orders(*(order(c, c) for c in customer_ids)), shop.lines()
    )
    customers = shop.customers(*map(customer, [*customer_ids, customer_ids[0]]))
    inputs = (
        spread_out.read.parquet(*scratch_table(df).inputFiles())
        for df in (sales, customers)
    )
    daily = marts.daily_sales(*inputs)
    assert [row.total_orders for row in daily.collect()] == [501]
    assert sum(collect_shuffle_metrics([daily])) < len(customer_ids) + 20


def test_merged_table_read_does_not_shuffle_unchanged_rows(spread_out, tmp_path):
    initial_df = spread_out.range(5000).selectExpr("nullif(id, 0) AS id", "0 AS value")
    table = KeyedTable(spread_out, str(tmp_path), initial_df.schema, ["id"])
    table.upsert(initial_df)
    table.upsert(spread_out.range(3).selectExpr("nullif(id, 0) AS id", "1 AS value"))
    current_df = table.read()
    assert sorted(row.value for row in current_df.collect()) == [0] * 4997 + [1] * 3
    assert sum(collect_shuffle_metrics([current_df])) < 50
