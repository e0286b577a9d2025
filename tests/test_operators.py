"""Test the generic operators against brute-force implementations on skewed input."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, collect_as_map, collect_records
from tillhouse.operators.baskets import index_baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import records_to_df, explode_range
from tillhouse.operators.itemsets import (
    SMALL_BASKET_SIZE,
    frequent_pairs,
    frequent_sets,
)
from tillhouse.operators.joins import lookup, tiled_join
from tillhouse.operators.network import count_neighbours, page_rank
from tillhouse.operators.ordered import (
    NextNonNull,
    PreviousNonNull,
    RunningSum,
    sort_into_slices,
    row_number,
)
from tillhouse.operators.quantiles import with_quantile_scores


def make_baskets(spark, contents):
    rows = [
        {"basket": n, "item": item}
        for n, items in enumerate(contents)
        for item in items
    ]
    return index_baskets(records_to_df(spark, rows))


@pytest.fixture(scope="module")
def contents():
    """Generate small baskets sharing a best seller, large overlapping ones and a chain of pairs."""
    rng = Random(1)
    small = [{0, *rng.sample(range(12), rng.randrange(5))} for _ in range(60)]
    large = [
        set(rng.sample(range(60), SMALL_BASKET_SIZE + extra)) for extra in (1, 1, 3, 4)
    ]
    chain = [set(pair) for pair in pairwise(range(400, 425))]
    return [*small, *large, set(range(300)), set(range(50, 330)), *chain, {999}]


@pytest.fixture(scope="module")
def baskets(spark, contents):
    return make_baskets(spark, contents)


def test_lookup_matches_null_keys_only_when_null_safe(spark):
    df = records_to_df(spark, [{"key": "a"}, {"key": ""}, {"key": None}])
    lookup_df = records_to_df(
        spark, [{"key": "a", "value": 1}, {"key": None, "value": 2}]
    )
    assert collect_as_map(lookup(df, lookup_df, "key"), "key", "value") == {
        "a": 1,
        "": None,
        None: None,
    }
    null_safe_df = lookup(df, lookup_df, "key", nulls_match=True)
    assert collect_as_map(null_safe_df, "key", "value") == {"a": 1, "": None, None: 2}


def test_tiled_join_distributes_skewed_key_across_partitions(spread_out):
    df = spread_out.range(2000).selectExpr("id", "'hot' AS key", "2000 AS size")
    joined_df = tiled_join(
        df.filter("id < 40"), df.withColumnRenamed("id", "other"), "key", "size"
    )
    partition_by_pair = collect_as_map(
        joined_df.withColumn("task", F.spark_partition_id()), ("id", "other"), "task"
    )
    assert len(partition_by_pair) == 40 * 2000
    assert len(set(partition_by_pair.values())) > 2


def test_explode_range_spans_block_boundaries(spark):
    limits_df = records_to_df(spark, [{"limit": 1}, {"limit": 4096}, {"limit": 9000}])
    sums_df = (
        explode_range(limits_df, "limit", "n")
        .groupBy("limit")
        .agg(F.sum("n").alias("sum"))
    )
    assert collect_as_map(sums_df, "limit", "sum") == {
        n: n * (n + 1) // 2 for n in (1, 4096, 9000)
    }


def test_sliced_measures_match_native_window_functions(spread_out):
    rng = Random(2)
    df = records_to_df(
        spread_out,
        [
            {
                "key": rng.choice(["hot", "hot", None, str(rng.randrange(40))]),
                "time": rng.choice([None, *range(20)]),
                "id": row_id,
                "kind": rng.choice(["x", "y", None]),
                "value": rng.choice([None, -5, 1, 7]),
                "rare": row_id if row_id % 97 == 0 else None,
            }
            for row_id in range(600)
        ],
    )
    ordered = sort_into_slices(df, ["key"], ["time", "id"])
    assert ordered.sliced.filter("key = 'hot'").select("_slice").distinct().count() > 3
    result = ordered.with_measures(
        number=row_number(),
        total=RunningSum(F.col("value"), per=("kind",)),
        before=PreviousNonNull(F.col("rare")),
        after=NextNonNull(F.col("rare")),
    )
    key_window = Window.partitionBy("key").orderBy("time", "id")
    kind_window = Window.partitionBy("key", "kind").orderBy("time", "id")
    expected_columns = {
        "number": F.row_number().over(key_window).cast("bigint"),
        "total": F.coalesce(F.sum("value").over(kind_window), F.lit(0)),
        "before": F.last("rare", True).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "after": F.first("rare", True).over(
            key_window.rowsBetween(1, Window.unboundedFollowing)
        ),
    }
    assert_tables_equal(result.rows, df.withColumns(expected_columns))


def test_quantile_scores_count_strictly_smaller_values(spread_out):
    rng = Random(3)
    rows = [
        {"id": row_id, "key": key, "value": int(rng.expovariate(0.1))}
        for row_id, key in enumerate(rng.choices(["a", "a", "b", None], k=300))
    ]
    scored_df = with_quantile_scores(
        records_to_df(spread_out, rows), "key", {"score": F.col("value")}, 5
    )

    def compute_score(row):
        group_values = [other["value"] for other in rows if other["key"] == row["key"]]
        return 1 + 5 * sum(value < row["value"] for value in group_values) // len(
            group_values
        )

    assert collect_as_map(scored_df, "id", "score") == {
        row["id"]: compute_score(row) for row in rows
    }


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(4).sample(range(40), 40)
    edges = [*pairwise(chain), *((150, leaf) for leaf in range(100, 200)), (500, 500)]
    components_df = connected_components(
        records_to_df(spark, [{"a": a, "b": b} for a, b in edges])
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)
    assert collect_as_map(components_df, "node", "root") == expected


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force(baskets, contents, min_baskets):
    pair_counts = Counter(
        pair for items in contents for pair in combinations(sorted(items), 2)
    )
    pairs_df = frequent_pairs(baskets, min_baskets).selectExpr(
        "least(a.name, b.name) AS low", "greatest(a.name, b.name) AS high", "together"
    )
    assert collect_as_map(pairs_df, ("low", "high"), "together") == {
        pair: count for pair, count in pair_counts.items() if count >= min_baskets
    }


def test_frequent_sets_match_brute_force(baskets, contents):
    expected = {}

    def extend_itemset(itemset, supporting_baskets):
        if len(itemset) >= 3:
            expected[itemset] = len(supporting_baskets)
        for item in sorted(set().union(*supporting_baskets)):
            matching_baskets = [
                basket for basket in supporting_baskets if item in basket
            ]
            if (not itemset or item > itemset[-1]) and len(matching_baskets) >= 4:
                extend_itemset((*itemset, item), matching_baskets)

    extend_itemset((), contents)
    actual = collect_records(frequent_sets(baskets, min_baskets=4, min_items=3))
    assert sorted((tuple(r["names"]), r["together"]) for r in actual) == sorted(
        expected.items()
    )
    assert max(map(len, expected)) >= 4


def build_cooccurrence_matrix(contents):
    """Return the co-occurring items and a matrix of shared basket counts for each pair."""
    items = sorted(set().union(*(basket for basket in contents if len(basket) > 1)))
    incidence = np.array(
        [[item in basket for basket in contents] for item in items], dtype=float
    )
    weights = incidence @ incidence.T
    np.fill_diagonal(weights, 0)
    return items, weights


def collect_by_item_name(baskets, df, column):
    return collect_as_map(
        baskets.describe(df, "item").select("item.name", column), "name", column
    )


def test_neighbour_counts_match_brute_force(baskets, contents):
    items, weights = build_cooccurrence_matrix(contents)
    expected = dict(zip(items, (weights > 0).sum(axis=0)))
    assert (
        collect_by_item_name(baskets, count_neighbours(baskets), "neighbours")
        == expected
    )


def test_page_rank_matches_exact_solution_within_tolerance(
    baskets, contents, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.network._SLICE_ROWS", 5)
    items, weights = build_cooccurrence_matrix(contents)
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    expected = dict(
        zip(items, np.linalg.solve(coefficients, np.full(len(items), 0.15)))
    )
    scores = collect_by_item_name(baskets, page_rank(baskets, 0.85, 0.001), "score")
    assert scores == pytest.approx(expected, rel=0.001)


def test_page_rank_excludes_isolated_items(spark):
    assert page_rank(make_baskets(spark, [{1}, {1}, {2}]), 0.85, 0.001).isEmpty()
