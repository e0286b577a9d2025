"""Behavioural segmentation of buyers using k-means clustering rather than fixed thresholds."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_between, date_literal
from tillhouse.functions.money import sum_in_usd
from tillhouse.learning.linear import STABLE_DECIMALS
from tillhouse.models.orders import get_purchases
from tillhouse.models.staging import StagedTables
from tillhouse.session import materialize
from tillhouse.shop import REPORTING_DATE

_FEATURE_COLUMNS = ("recency_days", "frequency", "revenue_usd")

# K-means has converged once no centroid moves further than this, in standard deviations.
_TOLERANCE = 0.005

# Initial centroids are fitted on a grid with this many cells per standard deviation, so few
# passes over the full dataset are needed. Each cell is weighted by its buyer count.
_CELLS_PER_UNIT = 25
_GRID_PARTITIONS = 8


def _standardise_features(buyers: DataFrame) -> list[Column]:
    """Log-transform and scale each feature to mean 0 and variance 1. Constant features become 0."""
    log_features = [
        F.log1p(F.greatest(column, F.lit(0))) for column in _FEATURE_COLUMNS
    ]
    stats = buyers.agg(
        *(
            F.array(
                *(
                    F.round(agg_fn(feature), STABLE_DECIMALS)
                    for agg_fn in (F.avg, F.stddev_pop)
                )
            )
            for feature in log_features
        )
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]


def _centroid(features: Sequence[Column]) -> Column:
    return F.array(*(F.round(F.avg(feature), STABLE_DECIMALS) for feature in features))


def _initialise_centroids(
    buyers: DataFrame, features: Sequence[Column], clusters: int, seed: int
) -> list[list[float]]:
    cell = F.array(*(F.floor(feature * _CELLS_PER_UNIT) for feature in features))
    # KMeans samples initial centroids per partition, so keep partitioning and order deterministic.
    grid = materialize(
        buyers.groupBy(cell.alias("cell"))
        .agg(F.count("*").alias("count"), _centroid(features).alias("mean"))
        .repartition(_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector("mean"))
    )
    if len(first_cells := grid.take(clusters + 1)) <= clusters:
        return sorted(cell["mean"] for cell in first_cells) or [[0.0] * len(features)]
    kmeans = KMeans(
        k=clusters, weightCol="count", seed=seed, maxIter=100, tol=_TOLERANCE
    )
    return sorted(
        c.round(STABLE_DECIMALS).tolist() for c in kmeans.fit(grid).clusterCenters()
    )


def _refine_centroids(
    buyers: DataFrame, features: Sequence[Column], centroids: list[list[float]]
) -> list[list[float]]:
    """Run Lloyd's algorithm over all buyers until convergence, dropping empty clusters."""
    while True:
        means = dict(
            buyers.groupBy(_nearest_centroid_index(features, centroids))
            .agg(_centroid(features))
            .collect()
        )
        max_shift = max(
            (math.dist(centroids[i], mean) for i, mean in means.items()), default=0
        )
        centroids = sorted(means.values()) or centroids
        if max_shift <= _TOLERANCE:
            return centroids


def _nearest_centroid_index(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance(centroid: Sequence[float]) -> Column:
        return sum((feature - value) ** 2 for feature, value in zip(features, centroid))

    distances = F.array(*map(squared_distance, centroids))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def cluster_buyers(
    orders: DataFrame, lines: DataFrame, as_of: date, clusters: int, seed: int
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend in US dollars (RFM) using k-means.

    Clusters are numbered from 0, starting with the most recently active buyers.
    """
    buyers = materialize(
        get_purchases(orders, lines, before=as_of)
        .groupBy("customer_id")
        .agg(
            days_between(F.max("placed_at"), date_literal(as_of)).alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_in_usd(F.col("cents")).alias("revenue_usd"),
        )
    )
    features = _standardise_features(buyers)
    centroids = _refine_centroids(
        buyers, features, _initialise_centroids(buyers, features, clusters, seed)
    )
    return buyers.withColumn("cluster", _nearest_centroid_index(features, centroids))


def customer_behaviour_clusters(
    spark: SparkSession,
    source_dir: str,
    as_of: date = REPORTING_DATE,
    clusters: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster buyers by purchasing behaviour, as an alternative to the four fixed segments."""
    staged = StagedTables(spark, source_dir)
    return cluster_buyers(staged.orders, staged.lines, as_of, clusters, seed)
