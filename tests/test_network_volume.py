"""Test that the product network uses numeric keys instead of order IDs and minimises shuffles."""

from __future__ import annotations

from tests.rows import line, order
from tests.test_plans import get_shuffle_keys
from tests.volumes import capture_scratch_tables
from tillhouse.analytics.baskets import build_delivered_baskets
from tillhouse.operators import network


def test_order_ids_are_replaced_by_numeric_keys_at_first_join(shop, monkeypatch):
    scratch_tables = capture_scratch_tables(monkeypatch)
    orders_df = shop.orders(
        order("1"), order("1"), order("empty"), order("2", status="cancelled")
    )
    lines_df = shop.lines(
        line("1"), line("1"), line("1", product_id="vase"), line("2"), line(None)
    )
    baskets = build_delivered_baskets(orders_df, lines_df)
    assert (baskets.count, [row["size"] for row in baskets.members.collect()]) == (
        1,
        [2, 2],
    )
    id_types = [
        dtype
        for df in scratch_tables
        for name, dtype in df.dtypes
        if name == "basket_id"
    ]
    assert id_types == ["bigint"]


def test_page_rank_iteration_sums_basket_scores_without_extra_shuffle(spread_out):
    members_df = spread_out.range(600).selectExpr(
        "id DIV 2 AS basket",
        "id % 3 AS item",
        "2L AS size",
        "200L AS holders",
        "id DIV 600 slice",
    )
    scores_df = network._apply_operator(
        network._initialise_scores(members_df, 0.85), members_df, members_df, 0.85
    )
    assert [keys for keys in get_shuffle_keys(scores_df) if "basket" in keys] == [
        ["basket", "slice"]
    ] * 2
