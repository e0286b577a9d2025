"""Test boundary conditions in the intermediate models and marts."""

from __future__ import annotations

from tests.compare import collect_as_map, collect_records
from tests.rows import at, customer, line, order
from tillhouse.models import marts
from tillhouse.models.categories import summarise_order_contents, rank_categories
from tillhouse.models.intermediate import summarise_customers

# Each case holds an order's (category, line_total) pairs and the expected category ranking.
RANKING_CASES = {
    "greater revenue": (
        [("Home", 5.0), ("Kitchen", 3.0), ("Kitchen", 3.0)],
        ["Kitchen", "Home"],
    ),
    "tie in cents": (
        [("Kitchen", 0.1), ("Kitchen", 0.2), ("Home", 0.3)],
        ["Home", "Kitchen"],
    ),
    "unknown revenue": ([("Home", 5.0), ("Kitchen", None)], ["Kitchen", "Home"]),
    "null ties": ([(None, 5.0), ("Stationery", 5.0)], ["Stationery", None]),
    "null wins": ([(None, 6.0), ("Home", 5.0)], [None, "Home"]),
    "unlisted ties": (
        [("home", 5.0), ("Home", 5.0), ("Garden", 5.0)],
        ["Garden", "Home", "home"],
    ),
    "all negative": ([("Home", -2.0), ("Kitchen", -1.0)], ["Kitchen", "Home"]),
}


def test_categories_rank_by_revenue_then_name(shop):
    lines_df = shop.lines(
        *(
            line(case, total, category=category)
            for case, (order_lines, _) in RANKING_CASES.items()
            for category, total in order_lines
        )
    )
    assert collect_as_map(
        rank_categories(lines_df), ("order_id", "rn"), "category"
    ) == {
        (case, rank): category
        for case, (_, ranking) in RANKING_CASES.items()
        for rank, category in enumerate(ranking, start=1)
    }
    assert collect_as_map(
        summarise_order_contents(lines_df), "order_id", "primary_category"
    ) == {case: ranking[0] for case, (_, ranking) in RANKING_CASES.items()}


def test_order_facts_count_calendar_days_and_start_weeks_on_monday(shop):
    sunday_order = order(
        "1", placed_at=at("2023-01-01 23:00"), delivered_at=at("2023-01-02 01:00")
    )
    lines_df = shop.lines(line("1", 0.1, quantity=2), line("1", 0.2))
    sales_df = marts.categorised_sales(shop.orders(sunday_order), lines_df)
    facts_df = marts.order_facts(
        sales_df, shop.customers(customer(registered_at=at("2023-01-04")))
    )
    assert collect_records(facts_df) == [
        sunday_order
        | {
            "days_to_deliver": 1,
            "days_since_registration": -3,
            "order_total": 0.3,
            "total_items": 3,
            "total_lines": 2,
            "primary_category": "Kitchen",
            "placed_date": at("2023-01-01"),
            "placed_week": at("2022-12-26"),
            "placed_month": at("2023-01-01"),
            "placed_day_of_week": 0,
            "placed_month_number": 1,
            "placed_year": 2023,
        }
    ]


def test_orders_without_lines_or_customer_are_retained_with_nulls(shop):
    orders_df = shop.orders(order("1", "nobody"), order("2", None))
    sales_df = marts.categorised_sales(orders_df, shop.lines(line(None)))
    facts_df = marts.order_facts(sales_df, shop.customers(customer()))
    null_columns = (
        "order_total",
        "total_lines",
        "primary_category",
        "days_since_registration",
    )
    assert collect_as_map(facts_df, "order_id", null_columns) == {
        "1": (None,) * 4,
        "2": (None,) * 4,
    }


def test_duplicate_rows_fan_out_in_all_marts(shop):
    order_line = line("1", 10.0)
    sales_df = marts.categorised_sales(
        shop.orders(*[order("1")] * 3), shop.lines(order_line, order_line)
    )
    customers_df = shop.customers(*[customer()] * 5)
    metrics = ("total_orders", "total_revenue", "avg_order_value")
    expected = dict(zip(metrics, (15, 300.0, 20.0)))
    assert marts.order_facts(sales_df, customers_df).count() == 15
    assert collect_records(
        marts.daily_sales(sales_df, customers_df).select(*metrics)
    ) == [expected]
    assert (
        collect_records(
            marts.customer_dimension(sales_df, customers_df).select(*metrics)
        )
        == [expected] * 5
    )


def test_customer_segments_at_threshold_boundaries(shop):
    histories = {
        "never": [],
        "one large": [("delivered", 1000.0)],
        "on the threshold": [("delivered", 499.9), ("DELIVERED", 0.1)],
        "a cent short": [
            ("delivered", 499.9),
            ("delivered", 0.09),
            ("cancelled", 50.0),
        ],
        "only cancelled": [("cancelled", 600.0), ("cancelled", 600.0)],
        "no totals": [("delivered", None)],
    }
    orders = [
        (f"{customer_id} {index}", customer_id, status, total)
        for customer_id, history in histories.items()
        for index, (status, total) in enumerate(history)
    ]
    sales_df = marts.categorised_sales(
        shop.orders(
            *(
                order(order_id, customer_id, status=status)
                for order_id, customer_id, status, _ in orders
            )
        ),
        shop.lines(*(line(order_id, total) for order_id, _, _, total in orders)),
    )
    customers_df = shop.customers(*map(customer, histories))
    dimension_df = marts.customer_dimension(sales_df, customers_df)
    columns = ("customer_segment", "total_revenue", "avg_order_value")
    assert collect_as_map(dimension_df, "customer_id", columns) == {
        "never": ("no_orders", 0.0, None),
        "one large": ("one_time", 1000.0, 1000.0),
        "on the threshold": ("high_value", 500.0, 250.0),
        "a cent short": ("repeat", 499.99, 249.995),
        "only cancelled": ("repeat", 0.0, None),
        "no totals": ("one_time", 0.0, None),
    }
    revenue = collect_as_map(
        summarise_customers(sales_df, customers_df), "customer_id", "total_revenue"
    )
    assert (revenue["only cancelled"], revenue["no totals"]) == (0.0, None)


def test_customer_dimension_has_one_row_per_customer_and_order_market(shop):
    orders_df = shop.orders(order("1"), order("2", country="UK", currency="GBP"))
    sales_df = marts.categorised_sales(
        orders_df, shop.lines(line("1", 10.0), line("2", 7.9))
    )
    dimension_df = marts.customer_dimension(sales_df, shop.customers(customer()))
    assert collect_as_map(
        dimension_df, "total_revenue", ("country", "customer_segment")
    ) == {
        10.0: ("US", "one_time"),
        7.9: ("US", "one_time"),
    }
