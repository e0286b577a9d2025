"""Tests that data quality checks pass on clean data and count injected errors exactly."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_as_map, collect_records
from tests.rows import (
    at,
    clean_sources,
    customer,
    line,
    order,
    payment,
    product,
    write_sources,
)
from tillhouse.quality import contracts, suites
from tillhouse.quality.data_tests import declare_tests, find_failing_values, run_tests
from tillhouse.quality.freshness import check_freshness
from tillhouse.quality.profile import profile_columns
from tillhouse.quality.quarantine import quarantine_orders
from tillhouse.quality.reconciliation import (
    build_revenue_bridge,
    compare_builds,
    reconcile_payments,
)
from tillhouse.quality.schemas import contract_schema_check
from tillhouse.sources import declared

ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("clean"), clean_sources())


def test_suites_declare_expected_test_counts():
    assert (len(suites.STAGING_TESTS), len(suites.MODEL_TESTS)) == (40, 24)
    counts_by_kind = Counter(test.kind for test in suites.ALL_TESTS)
    assert counts_by_kind == {
        "unique": 10,
        "not_null": 41,
        "accepted_values": 9,
        "relationships": 4,
    }


def test_clean_sources_pass_all_data_tests(spark, clean_dir):
    assert [
        row["status"] for row in collect_records(suites.dq_report(spark, clean_dir))
    ] == ["pass"] * 64


def test_clean_sources_have_no_contract_violations(spark, clean_dir):
    report = collect_records(contracts.contract_report(spark, clean_dir))
    assert {(row["checked"], row["violations"]) for row in report} == {(1, 0)}


def test_failure_counts_for_each_data_test_kind(spark):
    codes = ["a", "a", "a", "b", "x", "x", "", None, None]
    models = {
        "child": spark.createDataFrame(pa.table({"code": codes})),
        "parent": spark.createDataFrame(pa.table({"code": ["a", "a", "b", "c", None]})),
    }
    tests = declare_tests(
        "child",
        unique=["code"],
        not_null=["code"],
        accepted_values={"code": ["a", "it's"]},
        relationships={"code": "parent"},
    )
    failures = collect_as_map(run_tests(tests, models), "test", "failures")
    assert failures == {
        "unique": 2,
        "not_null": 2,
        "accepted_values": 3,
        "relationships": 3,
    }
    assert collect_as_map(
        find_failing_values(tests[-1:], models), "value", "row_count"
    ) == {"x": 2, "": 1}


def test_duplicate_test_declaration_raises(shop):
    with pytest.raises(ValueError, match="more than once"):
        run_tests(
            declare_tests("orders", unique=["order_id"] * 2), {"orders": shop.orders()}
        )


@pytest.mark.parametrize(
    ("limit", "within", "beyond"), [(24, "pass", "warn"), (48, "warn", "error")]
)
def test_freshness_allows_age_equal_to_threshold(shop, limit, within, beyond):
    # DST starts in the session time zone between the row timestamps and the check time.
    now = at("2023-10-01 12:00")
    cutoff = now - timedelta(hours=limit)
    rows = {
        declared.CUSTOMERS: customer(registered_at=cutoff),
        declared.ORDERS: order("1", placed_at=cutoff - ONE_MICROSECOND),
        declared.PAYMENTS: payment("1", paid_at=None),
    }
    report = check_freshness(
        {source: shop.raw(source, [row]) for source, row in rows.items()}, now
    )
    assert collect_as_map(report, "source", ("status", "age_hours")) == {
        "customers": (within, limit),
        "orders": (beyond, pytest.approx(limit)),
        "payments": ("error", None),
    }


def test_converted_price_has_half_cent_tolerance(shop):
    # 12.50 USD converts to 9.875 GBP.
    lines = shop.lines(
        *(line("1", price) for price in (9.86, 9.87, 9.88, 9.89)), line("2", 1.0)
    )
    orders = shop.orders(order("1", currency="GBP"), order("2", currency="EUR"))
    report = contracts.check_order_lines(
        lines, orders, shop.products(product(base_price_usd=12.5))
    )
    assert collect_as_map(report, "rule", ("checked", "violations"))[
        "unit_price_converted"
    ] == (4, 2)


def test_schema_check_reports_missing_and_mistyped_columns(spark, tmp_path):
    source_dir = write_sources(tmp_path, clean_sources())
    legacy_order = order("1", None, placed_at="2024-03-01", num_items=3)
    del legacy_order["status"]
    orders = pa.Table.from_pylist(
        [legacy_order, legacy_order | {"customer_id": "ann", "delivered_at": None}]
    )
    pq.write_table(orders, declared.ORDERS.path(source_dir))
    report = contract_schema_check(spark, source_dir)
    findings = report.filter("table_name = 'raw_orders' AND status != 'pass'")
    assert collect_as_map(
        findings, "column_name", ("found_type", "null_rows", "status")
    ) == {
        "customer_id": ("string", 1, "has_nulls"),
        "placed_at": ("string", 0, "wrong_type"),
        "status": ("absent", None, "wrong_type"),
        "num_items": ("integer", 0, "wrong_type"),
    }


def test_quarantine_preserves_raw_values_and_rerun_overwrites_both_tables(
    spark, tmp_path, target
):
    valid_order = order("good", status="DELIVERED")
    invalid_order = order("bad", "nobody", status="Lost", placed_at=None)

    def run_quarantine(run_name, *orders):
        sources = {
            declared.CUSTOMERS: [customer(), customer()],
            declared.ORDERS: orders,
        }
        quarantine_orders(spark, write_sources(tmp_path / run_name, sources), target)
        return [
            collect_records(spark.table(f"RAW.ORDERS_{suffix}"))
            for suffix in ("ACCEPTED", "QUARANTINE")
        ]

    reasons = ["bad_code", "bad_delivery", "no_placed_at", "unknown_customer"]
    assert run_quarantine("first", valid_order, valid_order, invalid_order) == [
        [valid_order],
        [invalid_order | {"copies": 1, "reasons": reasons}],
    ]
    assert run_quarantine("second", order("other")) == [[order("other")], []]


def test_reconciliation_classifies_every_payment_outcome(shop):
    payments_by_outcome = {
        "matched": [payment("matched", 0.1), payment("matched", 0.2, status="refunded")]
        * 2,
        "underpaid": [payment("underpaid", 0.29)],
        "overpaid": [payment("overpaid", 0.3), payment("overpaid", 0.3)],
        "currency_mismatch": [payment("currency_mismatch", 0.3, currency=None)],
        "unpaid": [],
        "not_due": [],
        "unexpected_payment": [payment("unexpected_payment", 0.3)],
        "unknown_order": [payment("unknown_order", 0.3), payment(None)],
    }
    status_overrides = {"not_due": "cancelled", "unexpected_payment": None}
    orders = [
        order(name, status=status_overrides.get(name, "delivered"))
        for name in list(payments_by_outcome)[:-1]
    ]
    report = reconcile_payments(
        shop.orders(*orders),
        shop.lines(*(line(name, 0.3) for name in payments_by_outcome)),
        shop.payments(*(row for rows in payments_by_outcome.values() for row in rows)),
    )
    assert collect_as_map(report, "order_id", "outcome") == {
        name: name for name in payments_by_outcome
    }


@pytest.mark.parametrize(
    ("status", "paid", "outcome", "broken"),
    [
        ("delivered", [payment("1", 4.0), payment("1", 6.0)], "matched", {}),
        ("delivered", [payment("1", 4.0)], "underpaid", {"amount_matches_lines": 1}),
        ("delivered", [payment("1", None)], "underpaid", {"amount_matches_lines": 1}),
        (
            "delivered",
            [payment("1"), payment("1")],
            "overpaid",
            {"amount_matches_lines": 2},
        ),
        ("delivered", [payment(None)], "unpaid", {"order_known": 1}),
        ("cancelled", [payment("1")], "unexpected_payment", {"order_delivered": 1}),
        (None, [payment("1")], "unexpected_payment", {"order_delivered": 1}),
    ],
)
def test_payment_contract_rules_agree_with_reconciliation(
    shop, status, paid, outcome, broken
):
    orders = shop.orders(order("1", status=status))
    lines = shop.lines(line("1"))
    payments = shop.payments(*paid)
    report = contracts.check_payments(
        payments, contracts.summarise_orders(orders, lines)
    )
    assert (
        collect_as_map(report.filter("violations > 0"), "rule", "violations") == broken
    )
    assert reconcile_payments(orders, lines, payments).first().outcome == outcome


def test_revenue_bridge_attributes_revenue_to_each_duplicate_source(shop):
    bridge = build_revenue_bridge(
        shop.orders(*[order("1")] * 3),
        shop.lines(*[line("1", 10.0)] * 2),
        shop.customers(*[customer()] * 5),
    )
    assert tuple(bridge.first()) == ("USD", 1, 10.0, 10.0, 40.0, 240.0, 300.0)


def test_builds_are_compared_as_multisets(spark):
    def make_df(*values):
        return spark.createDataFrame(pa.table({"value": values}))

    other_builds = {
        "shuffled": make_df(None, "b", "a", "a"),
        "changed": make_df("a", None, None, "b", "c"),
    }
    report = compare_builds(make_df("a", "a", "b", None), other_builds)
    assert collect_as_map(
        report, "comparison", ("only_left", "only_right", "is_equal")
    ) == {
        "shuffled": (0, 0, True),
        "changed": (1, 2, False),
    }


def test_profile_counts_code_points_and_compares_numbers_by_value(spark):
    table = pa.table({"text": ["𠮷𠮷", "", "", None], "number": [0.0, -0.0, 0.0, 1.5]})
    profile = profile_columns({"rows": spark.createDataFrame(table)})
    metric_cols = ("null_rows", "distinct_values", "top_value_rows", "max_length")
    assert collect_as_map(profile, "column_name", metric_cols) == {
        "text": (1, 2, 2, 2),
        "number": (0, 2, 3, None),
    }
