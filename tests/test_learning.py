"""Test that the ML models beat simple baselines on holdout orders without data leakage."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, time
from functools import partial
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.awkward import generate_edge_case_sources
from tests.compare import (
    assert_matches_sql_definition,
    run_sql_definition,
    collect_as_map,
)
from tests.rows import clean_sources, line, order, product, write_sources
from tillhouse.jobs import JOBS
from tillhouse.learning import buyers, forecast, recommendations
from tillhouse.session import run_concurrently
from tillhouse.shop import REPORTING_DATE
from tillhouse.sources import declared

# Each model's key columns, prediction column and training cut-off date (exclusive).
MODELS = {
    "churn_prediction": (["customer_id"], "churn_probability", buyers.CUT_OFF),
    "customer_value_forecast": (["customer_id"], "predicted_usd", buyers.CUT_OFF),
    "daily_demand_forecast": (["country", "day"], "forecast_orders", forecast.CUT_OFF),
    "cancellation_risk": (["order_id"], "cancel_probability", buyers.CUT_OFF),
    "customer_behaviour_clusters": (["customer_id"], "cluster", REPORTING_DATE),
    "product_recommendations": (
        ["customer_id", "rank"],
        "product_id",
        recommendations.CUT_OFF,
    ),
}

# The SQL definition of each model's non-prediction columns.
OUTCOMES = {
    "churn_prediction": "_churn_outcomes",
    "customer_value_forecast": "_spending_outcomes",
    "daily_demand_forecast": "_demand_outcomes",
    "cancellation_risk": "_cancellation_outcomes",
    "customer_behaviour_clusters": "_buyer_traits",
}


def run_models(spark, get_source_dir):
    def run_model(name):
        pdf = JOBS[name](spark, get_source_dir(name)).toArrow().to_pandas()
        return pdf.sort_values(MODELS[name][0], ignore_index=True)

    return dict(zip(MODELS, run_concurrently(spark, run_model, MODELS)))


@pytest.fixture(scope="module", params=["small_dir", "large_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def learned(spark, sample_dir):
    return run_models(spark, lambda _: sample_dir)


@pytest.fixture(scope="module")
def on_awkward_rows(spark, awkward_dir):
    return run_models(spark, lambda _: awkward_dir)


@pytest.fixture(scope="module")
def with_another_future(spark, tmp_path_factory):
    """Run models on reversed edge-case rows, with new outcomes and orders from the cut-off on."""
    base_dir = tmp_path_factory.mktemp("futures")

    def write_perturbed_sources(name):
        cutoff = datetime.combine(MODELS[name][2], time())
        tables = {
            source: rows[::-1] for source, rows in generate_edge_case_sources().items()
        }
        flipped_status = {"delivered": "cancelled", "cancelled": "delivered"}
        orders = [
            (
                row
                | {
                    "status": flipped_status.get(row["status"], row["status"]),
                    "delivered_at": None,
                }
                if row["placed_at"] and row["placed_at"] >= cutoff
                else row
            )
            for row in tables[declared.ORDERS]
        ]
        # An order's cancellation risk may depend on earlier orders, so only change its outcomes.
        if name != "cancellation_risk":
            orders += [order(f"new{n}", f"c{n}", placed_at=cutoff) for n in range(50)]
            tables[declared.ORDER_LINES] += [
                line(f"new{n}", product_id="p9") for n in range(50)
            ]
        return write_sources(base_dir / name, tables | {declared.ORDERS: orders})

    return run_models(spark, write_perturbed_sources)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def split_purchases_at_cutoff(source_dir):
    """Return each customer's purchased products before the cut-off, and on or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_sql_definition("_purchases", source_dir):
        (history if row["is_history"] else holdout)[row["customer_id"]].add(
            row["product_id"]
        )
    return history, holdout


def test_churn_prediction_meets_recency_baseline_auc_and_is_calibrated(learned):
    pdf = learned["churn_prediction"]
    baseline_auc = area_under_curve(pdf.recency_days, pdf.churned)
    assert area_under_curve(pdf.churn_probability, pdf.churned) >= baseline_auc
    assert pdf.churn_probability.mean() == pytest.approx(pdf.churned.mean(), abs=0.07)


def test_value_forecast_top_decile_meets_past_spend_baseline(learned):
    pdf = learned["customer_value_forecast"]
    decile_size = math.ceil(len(pdf) / 10)
    top_predicted, top_baseline = (
        pdf.nlargest(decile_size, col) for col in ("predicted_usd", "past_usd")
    )
    assert top_predicted.actual_usd.sum() >= top_baseline.actual_usd.sum()
    assert pdf.predicted_usd.sum() == pytest.approx(pdf.actual_usd.sum(), rel=0.3)


def test_demand_forecast_beats_recent_mean_baseline(learned):
    pdf = learned["daily_demand_forecast"]
    abs_errors = (
        pdf[["forecast_orders", "baseline_orders"]].sub(pdf.actual_orders, axis=0).abs()
    )
    assert len(pdf) == 3 * 61
    assert abs_errors.forecast_orders.sum() <= 0.7 * abs_errors.baseline_orders.sum()


def test_cancellation_risk_beats_random_auc_and_is_calibrated(learned):
    pdf = learned["cancellation_risk"]
    assert area_under_curve(pdf.cancel_probability, pdf.is_cancelled) >= 0.6
    assert pdf.cancel_probability.mean() == pytest.approx(
        pdf.is_cancelled.mean(), abs=0.025
    )


def compute_centroid_distances(pdf):
    """Return each customer's squared distance to every cluster centroid and to the global mean."""
    log_features = np.log1p(
        pdf[["recency_days", "frequency", "revenue_usd"]].clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(pdf.cluster).mean()
    distances = pd.DataFrame(
        {
            n: ((scaled - centroid) ** 2).sum(axis=1)
            for n, centroid in centroids.iterrows()
        }
    )
    return distances, (scaled**2).sum(axis=1)


def test_five_clusters_explain_most_variance(learned):
    pdf = learned["customer_behaviour_clusters"]
    centroid_distances, global_distances = compute_centroid_distances(pdf)
    assert list(centroid_distances.columns) == [0, 1, 2, 3, 4]
    assert (
        centroid_distances.to_numpy()[pdf.index, pdf.cluster].sum()
        <= 0.35 * global_distances.sum()
    )


def test_customers_are_assigned_to_nearest_centroid(learned, on_awkward_rows):
    for results in (learned, on_awkward_rows):
        pdf = results["customer_behaviour_clusters"]
        assert (
            compute_centroid_distances(pdf)[0].idxmin(axis=1) == pdf.cluster
        ).mean() >= 0.95


def test_recommendations_beat_popularity_baseline(learned, sample_dir):
    history, holdout = split_purchases_at_cutoff(sample_dir)
    buyer_counts = Counter(item for purchased in history.values() for item in purchased)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = 0
    for customer_id, purchased in history.items():
        candidates = (item for item in best_sellers if item not in purchased)
        baseline_hits += len(holdout[customer_id].intersection(islice(candidates, 10)))
    rows = learned["product_recommendations"].itertuples()
    assert (
        sum(row.product_id in holdout[row.customer_id] for row in rows)
        >= 1.1 * baseline_hits
    )


def test_recommends_ten_unpurchased_products_when_available(
    on_awkward_rows, awkward_dir
):
    history, _ = split_purchases_at_cutoff(awkward_dir)
    sold_items = set().union(*history.values())
    pdf = on_awkward_rows["product_recommendations"]
    assert set(pdf.customer_id) <= set(history)
    assert any(len(sold_items - purchased) < 10 for purchased in history.values())
    for customer_id, purchased in history.items():
        customer_pdf = pdf[pdf.customer_id == customer_id]
        assert list(customer_pdf["rank"]) == list(
            range(1, min(10, len(sold_items - purchased)) + 1)
        )
        assert customer_pdf.product_id.is_unique
        assert set(customer_pdf.product_id) <= sold_items - purchased


@pytest.mark.parametrize("min_orders", [1, 2])
def test_recommendations_match_brute_force_rule_scoring(shop, min_orders):
    rng = Random(2)
    product_ids = [f"p{n:02}" for n in range(30)]
    basket_sizes = {(f"o{n}", f"c{n % 25}"): 1 + n % 25 // 2 for n in range(99)}
    baskets = {
        ids: set(rng.sample(product_ids, size)) for ids, size in basket_sizes.items()
    }
    purchases = defaultdict(set)
    for (_, customer_id), basket in baskets.items():
        purchases[customer_id] |= basket
    buyer_counts = Counter(item for items in purchases.values() for item in items)
    sold_items = set(buyer_counts)
    pair_counts = Counter(
        (a, b) for basket in baskets.values() for a in basket for b in basket
    )

    def sort_key(customer_id, item):
        rules = (
            (pair_counts[lhs, item], pair_counts[lhs, lhs])
            for lhs in purchases[customer_id]
        )
        max_confidence = max(
            (n_pair / n_lhs for n_pair, n_lhs in rules if n_pair >= min_orders),
            default=0,
        )
        return (
            -(buyer_counts[item] / len(purchases) + max_confidence),
            -buyer_counts[item],
            item,
        )

    recommendations_df = recommendations.recommend(
        shop.orders(*(order(*ids) for ids in baskets)),
        shop.lines(
            *(line(ids[0], product_id=item) for ids in baskets for item in baskets[ids])
        ),
        shop.products(*map(product, product_ids)),
        recommendations.CUT_OFF,
        count=2,
        min_orders=min_orders,
    )
    assert collect_as_map(
        recommendations_df, ("customer_id", "rank"), "product_id"
    ) == {
        (customer_id, rank): item
        for customer_id in purchases
        for rank, item in zip(
            (1, 2),
            sorted(
                sold_items - purchases[customer_id], key=partial(sort_key, customer_id)
            ),
        )
    }


@pytest.mark.parametrize("name", OUTCOMES)
def test_non_prediction_columns_match_sql_definition(
    on_awkward_rows, awkward_dir, name
):
    outcomes_pdf = on_awkward_rows[name].drop(columns=MODELS[name][1])
    assert_matches_sql_definition(
        pa.Table.from_pandas(outcomes_pdf), OUTCOMES[name], awkward_dir
    )


def test_predictions_stay_in_range_on_edge_case_data(on_awkward_rows):
    assert on_awkward_rows["churn_prediction"].churn_probability.between(0, 1).all()
    assert on_awkward_rows["cancellation_risk"].cancel_probability.between(0, 1).all()
    for name in ("customer_value_forecast", "daily_demand_forecast"):
        assert on_awkward_rows[name][MODELS[name][1]].between(0, math.inf, "left").all()


@pytest.mark.parametrize("name", MODELS)
def test_predictions_ignore_future_data_and_row_order(
    on_awkward_rows, with_another_future, name
):
    key_columns, prediction_column, _ = MODELS[name]
    columns = [*key_columns, prediction_column]
    assert len(on_awkward_rows[name]) > 0
    assert with_another_future[name][columns].equals(on_awkward_rows[name][columns])


def test_models_run_without_any_orders(spark, empty_dir):
    results = run_models(spark, lambda _: empty_dir)
    assert results.pop("daily_demand_forecast").forecast_orders.tolist() == [0.0] * 183
    assert all(pdf.empty for pdf in results.values())


def test_models_run_on_a_single_order(spark, tmp_path):
    source_dir = write_sources(tmp_path, clean_sources())
    results = run_models(spark, lambda _: source_dir)
    assert results["customer_behaviour_clusters"].cluster.tolist() == [0]
    assert results["churn_prediction"].churn_probability.between(0, 1).tolist() == [
        True
    ]
