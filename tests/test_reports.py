"""Tests for reports using small, hand-verifiable inputs and non-default parameters."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.compare import collect_as_map, collect_records
from tests.rows import at, customer, line, order, payment, product, version
from tillhouse.analytics import (
    cohorts,
    customers,
    demand,
    identity,
    payments,
    products,
    sales,
)
from tillhouse.incremental import changes
from tillhouse.shop import Period


def make_orders_on_days(customer_id, *days):
    return [
        order(f"{customer_id} {i}", customer_id, placed_at=at(day))
        for i, day in enumerate(days)
    ]


def test_half_cent_rounds_away_from_zero(shop):
    prices = {"up": 12.5, "down": -12.5, "unknown": None}
    priced_lines = products.price_lines(
        shop.lines(*(line("1", 9.87, product_id=name, quantity=3) for name in prices)),
        shop.orders(order("1", currency="GBP")),
        shop.products(
            *(product(name, base_price_usd=price) for name, price in prices.items())
        ),
    )
    assert collect_as_map(
        priced_lines, "product_id", ("unit_price", "line_total", "price_difference")
    ) == {
        "up": (9.88, 29.64, -0.01),
        "down": (-9.88, -29.64, 19.75),
        "unknown": (None, None, None),
    }


def test_double_charges_exclude_split_payments_and_duplicate_rows(shop):
    charges = [
        *(payment("double", 20.0) for _ in range(3)),
        *(
            payment("refunded", 20.0, status=status)
            for status in ("completed", "refunded")
        ),
        *(payment("cancelled", 20.0) for _ in range(2)),
        *(payment("split", 10.0) for _ in range(2)),
        *[payment("repeated", 20.0)] * 2,
    ]
    lines = shop.lines(
        *(
            line(order_id, 20.0)
            for order_id in {charge["order_id"] for charge in charges}
        )
    )
    orders = shop.orders(order("double"), *[order("cancelled", status="Cancelled")] * 2)
    double_charges = payments.find_double_charges(
        shop.payments(*charges), orders, lines
    )
    assert collect_as_map(double_charges, "order_id", ("charges", "owed")) == {
        "double": (3, 40),
        "refunded": (2, 0),
        "cancelled": (2, 40),
    }


def test_churn_starts_day_after_inactivity_limit(shop):
    orders = [
        *make_orders_on_days("on the limit", "2024-03-01"),
        *make_orders_on_days("over it", "2024-02-29 23:59", "2024-03-11"),
    ]
    accounts = shop.customers(
        *map(customer, ["on the limit", "over it", "never ordered"])
    )
    flags = customers.flag_churn(
        accounts, shop.orders(*orders), date(2024, 3, 11), limit_days=10
    )
    assert collect_as_map(
        flags, "customer_id", ("days_since_last_order", "is_churned")
    ) == {
        "on the limit": (10, False),
        "over it": (11, True),
        "never ordered": (None, False),
    }


def test_lifecycle_tracks_new_retained_lapsed_and_returning_customers(shop):
    orders = shop.orders(
        *make_orders_on_days(
            "ann", "2023-12-31", "2024-01-01", "2024-01-20", "2024-04-05"
        )
    )
    stage_cols = (
        "new_customers",
        "retained_customers",
        "lapsed_customers",
        "returning_customers",
    )
    assert collect_as_map(
        cohorts.compute_monthly_lifecycle(orders), "month", stage_cols
    ) == {
        date(2023, 12, 1): (1, 0, 0, 0),
        date(2024, 1, 1): (0, 1, 0, 0),
        date(2024, 2, 1): (0, 0, 1, 0),
        date(2024, 4, 1): (0, 0, 0, 1),
    }


def test_reorder_curve_right_censors_recent_buyers(shop):
    orders = [
        *make_orders_on_days("quick", "2024-01-01", "2024-01-03", "2024-01-04"),
        *make_orders_on_days("recent", "2024-01-26"),
        *make_orders_on_days("slow", "2024-01-01", "2024-01-11"),
        *make_orders_on_days("gone", "2024-01-01"),
    ]
    accounts = shop.customers(*map(customer, ["quick", "recent", "slow", "gone"]))
    curve = cohorts.compute_reorder_curves(
        accounts, shop.orders(*orders), date(2024, 1, 31)
    )
    assert collect_as_map(curve, "days", "survival") == {
        2: 0.75,
        5: 0.75,
        10: 0.375,
        30: 0.375,
    }


def test_delivery_percentiles_are_not_interpolated(shop):
    start = at("2024-03-01 23:00")
    orders = [
        order(str(days), placed_at=start, delivered_at=start + timedelta(days))
        for days in (-1, 2, 4, 14, 15)
    ]
    (report,) = collect_records(sales.summarise_delivery_times(shop.orders(*orders)))
    metric_cols = ("orders", "measured_orders", "median_days", "p90_days", "late_share")
    assert [report[name] for name in metric_cols] == [5, 4, 4, 15, 0.25]


def test_anomalies_are_flagged_only_above_double_or_below_half_the_median(shop):
    start = at("2024-01-01")
    daily_counts = [4] * 28 + [8, 9, 2, 1, 0]
    orders = [
        order(f"{day} {i}", placed_at=start + timedelta(day))
        for day, count in enumerate(daily_counts)
        for i in range(count)
    ]
    report = demand.flag_daily_anomalies(
        shop.orders(*orders), Period(start.date(), date(2024, 2, 2))
    )
    flags = [
        row["flag"] for row in collect_records(report.filter("country = 'US'"), "day")
    ]
    assert flags == ["unknown"] * 28 + ["normal", "spike", "normal", "drop", "drop"]


def test_demand_peaks_in_late_november(shop):
    year = Period(date(2023, 1, 1), date(2023, 12, 31))
    weights = collect_as_map(
        demand.compare_with_calendar(shop.orders(), year), "day", "weight"
    )
    assert max(weights, key=weights.get) == date(2023, 11, 26)
    assert weights[date(2023, 3, 21)] == pytest.approx(1)


def test_fuzzy_match_allows_one_code_point_edit_anywhere_in_name(shop):
    long_name = "ab" * 900
    names = {
        "a": ("Ann", "Lee"),
        "b same": (" ANN", "lee "),
        "c swapped": ("Nan", "Lee"),
        "d wide": ("𠮷", "Tanaka"),
        "e narrow": ("吉", "Tanaka"),
        "f long": (long_name, "x"),
        "g longer": (long_name, "xy"),
    }
    accounts = [
        customer(customer_id, first_name=first, last_name=last)
        for customer_id, (first, last) in names.items()
    ]
    uk_account = customer("h", first_name="Ann", last_name="Lee", country="UK")
    pairs = identity.find_similar_accounts(shop.customers(*accounts, uk_account))
    assert collect_as_map(pairs, ("customer_a", "customer_b"), "distance") == {
        ("a", "b same"): 0,
        ("d wide", "e narrow"): 1,
        ("f long", "g longer"): 1,
    }


def test_accounts_cluster_transitively_by_email_and_name(shop):
    accounts = shop.customers(
        customer("a", email="x@example.com"),
        customer("b", email=" X@example.com", first_name="Pat"),
        customer("c", email="", first_name="PAT "),
        customer("d", email=""),
    )
    clusters = identity.cluster_accounts(accounts)
    assert collect_as_map(clusters, "customer_id", "cluster_id") == {
        "a": "a",
        "b": "a",
        "c": "a",
        "d": "d",
    }


@pytest.fixture(scope="module")
def trade(shop):
    """Three sales and a cancellation in March. One order and one of its lines are duplicated."""
    orders = [
        *[order("1")] * 2,
        order("2", placed_at=at("2024-03-08")),
        order("3", "bob", country="UK", currency="GBP", placed_at=at("2024-03-07")),
        order("4", "cat", status="cancelled", placed_at=at("2024-03-09")),
    ]
    lines = [
        *[line("1", 30.0, quantity=3)] * 2,
        line("1", 10.0, product_id="lamp", category="Home"),
        line("2", 10.0),
        line("3", 7.9),
        line("4", 99.0),
    ]
    return shop.orders(*orders), shop.lines(*lines)


def test_order_is_counted_in_each_of_its_categories(trade):
    metric_cols = ("orders", "lines", "items_sold", "revenue", "revenue_share")
    assert collect_as_map(
        sales.sales_by_category(*trade), ("category", "currency"), metric_cols
    ) == {
        ("Kitchen", "USD"): (2, 2, 4, 40, 0.8),
        ("Home", "USD"): (1, 1, 1, 10, 0.2),
        ("Kitchen", "GBP"): (1, 1, 1, 7.9, 1),
    }


def test_rollup_counts_distinct_orders_and_buyers_per_level(trade):
    metric_cols = ("orders", "buyers", "items_sold", "revenue_usd")
    assert collect_as_map(
        sales.roll_up_sales(*trade), ("level", "country", "category"), metric_cols
    ) == {
        ("category", "US", "Kitchen"): (2, 1, 4, 40),
        ("category", "US", "Home"): (1, 1, 1, 10),
        ("category", "UK", "Kitchen"): (1, 1, 1, 10),
        ("country", "US", None): (2, 1, 5, 50),
        ("country", "UK", None): (1, 1, 1, 10),
        ("month", None, None): (3, 2, 6, 60),
        ("total", None, None): (3, 2, 6, 60),
    }


def test_rolling_sums_drop_sales_at_window_boundaries(trade):
    trend = sales.compute_daily_trend(
        *trade, Period(date(2024, 3, 1), date(2025, 2, 28))
    )
    revenue_cols = (
        "revenue",
        "revenue_7d",
        "revenue_28d",
        "revenue_ytd",
        "revenue_year_ago",
    )
    revenue_by_day = collect_as_map(
        trend.filter("currency = 'USD'"), "day", revenue_cols
    )
    assert len(revenue_by_day) == 365
    assert revenue_by_day[date(2024, 3, 7)] == (0, 40, 40, 40, None)
    assert revenue_by_day[date(2024, 3, 8)] == (10, 10, 50, 50, None)
    assert revenue_by_day[date(2024, 3, 29)] == (0, 0, 10, 50, None)
    assert revenue_by_day[date(2025, 2, 28)] == (0, 0, 0, 0, 40)


def test_product_sales_exclude_cancellations_and_unsold_product_has_null_rate(
    shop, trade
):
    summary = products.summarise_products(
        shop.products(product(), product("vase")), *trade
    )
    metric_cols = (
        "delivered_lines",
        "items_sold",
        "revenue_usd",
        "cancellation_rate",
        "last_sold_at",
    )
    assert collect_as_map(summary, "product_id", metric_cols) == {
        "mug": (3, 5, 50, 0.25, at("2024-03-08")),
        "vase": (0, 0, 0, None, None),
    }


def test_cohort_size_includes_customers_without_orders(shop):
    accounts = shop.customers(*map(customer, ("ann", "ann", "bob", "cat", "dan")))
    orders = make_orders_on_days(
        "ann", "2023-01-31", "2023-03-01", "2023-03-02"
    ) + make_orders_on_days("bob", "2023-03-31")
    retention = cohorts.retention_by_cohort(accounts, shop.orders(*orders))
    metric_cols = ("active_customers", "cohort_size", "retention_rate")
    assert collect_as_map(retention, "months_since", metric_cols) == {
        0: (1, 4, 0.25),
        2: (2, 4, 0.5),
    }


def test_customers_migrate_between_segments_as_orders_accumulate(shop):
    orders = make_orders_on_days(
        "ann", "2023-06-01", "2024-06-01"
    ) + make_orders_on_days("bob", "2024-01-01", "2025-01-01")
    migrations = customers.count_segment_migrations(
        shop.customers(*map(customer, ("ann", "bob", "cat"))),
        shop.orders(*orders),
        shop.lines(*(line(row["order_id"], 250.0) for row in orders)),
        date(2024, 1, 1),
        date(2025, 1, 1),
    )
    assert collect_as_map(
        migrations, ("from_segment", "to_segment"), ("customers", "share")
    ) == {
        ("one_time", "high_value"): (1, 1),
        ("no_orders", "one_time"): (1, 0.5),
        ("no_orders", "no_orders"): (1, 0.5),
    }


@pytest.fixture(scope="module")
def amendments(shop):
    """Order 1 is resent unchanged and then cancelled, order 2 moves to April, and order 5 is new."""
    return shop.order_updates(
        *[version(order("1", status="cancelled"), 1, "2024-04-02")] * 2,
        version(order("1"), 2, "2024-04-01"),
        version(order("2", placed_at=at("2024-04-08")), 3, "2024-04-09"),
        version(order("5", status="pending"), 4, "2024-04-09"),
    )


def test_transitions_compare_each_update_with_previous_version(trade, amendments):
    transitions = changes.count_transitions(trade[0], amendments)
    metric_cols = ("is_new_order", "updates", "unchanged", "moved")
    assert collect_as_map(transitions, ("from_status", "to_status"), metric_cols) == {
        ("delivered", "delivered"): (False, 2, 1, 1),
        ("delivered", "cancelled"): (False, 1, 0, 0),
        (None, "pending"): (True, 1, 0, 0),
    }


def test_revenue_is_restated_in_original_and_new_month(trade, amendments):
    restated = changes.restate_revenue(trade[0], amendments, trade[1])
    metric_cols = ("reported_revenue", "current_revenue", "restatement")
    assert collect_as_map(restated, ("month", "currency"), metric_cols) == {
        (date(2024, 3, 1), "USD"): (50, 0, -50),
        (date(2024, 3, 1), "GBP"): (7.9, 7.9, 0),
        (date(2024, 4, 1), "USD"): (0, 10, 10),
    }
