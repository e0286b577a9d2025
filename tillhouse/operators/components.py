"""Connected components of a graph given as a DataFrame of edges.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). A chain of n nodes takes about log(n) iterations, and the edge
count never grows. A node's neighbours are never collected: each step is an aggregate and a join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_records
from tillhouse.operators.joins import lookup
from tillhouse.session import new_scratch_folder, write_and_read


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node in its component. Roots get no row.

    The two columns of `edges` hold the endpoints of an edge, in either order.
    """
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    ).filter(F.col("node") != F.col("root"))
    scratch_dir = new_scratch_folder(edges.sparkSession)
    for iteration in count():
        # Unlike a checkpoint, a file resets Spark's size estimate, which squares at each join.
        directed_edges = write_and_read(
            directed_edges.distinct(), f"{scratch_dir}/links_{iteration % 2}"
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    next_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return lookup(edges, next_roots, "root").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return lookup(edges, _min_root_per_node(edges), "node").select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        explode_records(
            [
                {"end": F.col(column), "has_root": F.lit(column == "node")}
                for column in ("node", "root")
            ]
        )
    )
    is_unconverged = F.bool_or("has_root") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
