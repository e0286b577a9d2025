"""Tests that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

import pytest

from tests.compare import run_sql_definition, collect_as_map, collect_records
from tillhouse.analytics import sketches


@pytest.fixture(params=["awkward_dir", "large_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_active_buyer_estimates_are_within_five_percent(spark, source_dir):
    window_cols = ("active_1d", "active_30d", "active_365d")
    actual = collect_as_map(
        sketches.approx_active_customers(spark, source_dir),
        ("day", "country"),
        window_cols,
    )
    exact = run_sql_definition("_exact_active_buyers", source_dir)
    assert len(actual) == len(exact) == 731 * 4
    for row in exact:
        for estimate, exact_count in zip(
            actual[row["day"], row["country"]], map(row.get, window_cols)
        ):
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            ), row


def test_quantiles_are_observed_totals_within_rank_error(spark, source_dir):
    estimates = sketches.approx_order_value_quantiles(spark, source_dir)
    actual = collect_as_map(
        estimates, ("month", "currency"), ("orders", "p50", "p90", "p99")
    )
    exact = run_sql_definition("_order_totals_by_month", source_dir)
    assert len(actual) == len(exact)
    for row in exact:
        order_count, *quantiles = actual[row["month"], row["currency"]]
        assert order_count == len(row["totals"])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in row["totals"]
            assert (
                sum(total < value for total in row["totals"])
                <= (probability + 0.005) * order_count
            )
            assert (
                sum(total <= value for total in row["totals"])
                >= (probability - 0.005) * order_count
            )


def test_best_sellers_have_no_false_negatives(spread_out, source_dir):
    line_counts = {
        row["product_id"]: row["lines"]
        for row in run_sql_definition("_lines_per_product", source_dir)
    }
    total_lines = sum(line_counts.values())
    actual = collect_records(sketches.approx_best_sellers(spread_out, source_dir))
    heavy_hitters = {
        product_id
        for product_id, count in line_counts.items()
        if count >= 0.005 * total_lines
    }
    assert heavy_hitters <= {row["product_id"] for row in actual}
    for row in actual:
        assert row["total_lines"] == total_lines
        assert line_counts[row["product_id"]] >= 0.004 * total_lines
        assert (
            abs(row["estimated_lines"] - line_counts[row["product_id"]])
            <= 0.001 * total_lines
        )


def test_best_sellers_are_detected_when_cardinality_exceeds_sketch_capacity(spread_out):
    # Three products have 1% of the rows each. The other 388,000 have one row each, far
    # exceeding the sketch's 14,000 counters.
    product_id_expr = (
        "CAST(if(id % 100 < 3, id % 100, id + 100) AS STRING) AS product_id"
    )
    lines = spread_out.range(400_000, numPartitions=4).selectExpr(product_id_expr)
    actual = collect_as_map(
        sketches.estimate_best_sellers(lines, 0.005), "product_id", "estimated_lines"
    )
    assert actual == pytest.approx(
        {"0": 4000, "1": 4000, "2": 4000}, abs=400_000 * 0.005 / 20
    )
