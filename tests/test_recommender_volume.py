"""Tests that recommender partition sizes stay bounded as purchase volume grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.volumes import collect_shuffle_metrics
from tillhouse.learning import recommendations


def test_partition_count_scales_with_candidate_count(spark, monkeypatch):
    # All 300 buyers purchased the best seller, and buyer 0 purchased 100 other products.
    purchases = spark.range(400).selectExpr(
        "if(id < 300, id, 0) AS buyer", "greatest(id - 298, 1) given"
    )
    popularity_ranking = spark.range(1, 201).selectExpr(
        "id AS product_id", "id AS place", "1 / id AS score"
    )
    rules = spark.range(4).selectExpr(
        "1L AS given", "0 AS band", "id + 99 AS place", "1D AS score"
    )

    def build_recommendations():
        return recommendations._select_top_candidates(
            recommendations._get_initial_candidates(
                purchases, popularity_ranking, rules, 2
            ),
            purchases,
            2,
        )

    baseline = build_recommendations()
    monkeypatch.setattr(recommendations, "_TASK_OFFERS", 120)
    monkeypatch.setattr(recommendations, "_CHART_HEAD", 5)
    repartitioned = build_recommendations()
    assert sorted(repartitioned.collect()) == sorted(baseline.collect())
    assert [
        row.place for row in repartitioned.filter(F.col("buyer") == 0).collect()
    ] == [102, 103]
    _, largest_shuffle_partitions = max(
        zip(
            collect_shuffle_metrics([repartitioned]),
            collect_shuffle_metrics([repartitioned], "numPartitions"),
        )
    )
    assert largest_shuffle_partitions == 20
