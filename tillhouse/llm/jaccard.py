"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008). With shingles
sorted by ascending frequency, two similar texts must share a token in their prefixes. Candidate
pairs are pruned by length, token position and upper bounds on the remaining overlap, and each
remaining pair is verified once. Exact duplicates are collapsed into a single node throughout.

Connected components are computed without enumerating the pairs within them. Each node is first
compared with its most likely cluster centres, which connects most of a large component in linear
time. All cross-component candidates are then checked, so no edge between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.aggregates import or_zero
from tillhouse.llm.expressions import digest
from tillhouse.llm.rows import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
    with_lookup_columns,
)
from tillhouse.llm.shingles import (
    COUNTS_SCHEMA,
    PARITY_WORDS,
    SUMMARY_SCHEMA,
    add_counts,
    count_cells,
    rank_by_rarity,
    jaccard_similarities,
    summarise_shingles,
)
from tillhouse.llm.storage import Materializer, materialize_table, workspace
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import explode_records, empty, union_by_name
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import top_n_per_group
from tillhouse.session import get_shuffle_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Approximate side length of the square tiles used to compare nodes that share a shingle.
_TILE = 256

# A node's tokens may have different centres, so a centre remains a candidate even if it covers
# only one in this many tokens. The node is then compared with the nearest few candidates.
_CANDIDATE_CENTRES = 16
_MAX_CENTRE_ATTEMPTS = 4

# The centre search is no longer worth its cost once at most this many pairs per posting remain.
_PAIRS_PER_POSTING = 1000

_PAIR_COLUMNS = ["one", "other"]
_PARITY_COLUMNS = [f"parity_{word}" for word in range(PARITY_WORDS)]
_PROFILE_COLUMNS = ["node", "position", "size", "reach", "suffix", *_PARITY_COLUMNS]


def with_component_ids(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the minimum `doc_id` in the row's connected component.

    Two documents are connected if their shingle sets have a Jaccard similarity of at least
    `threshold`. Text is split on ASCII whitespace and ASCII-lowercased, and a text with fewer than
    `shingle_words` words forms a single shingle. Shingles are compared by their 64-bit hashes.

    A null or blank text has no shingles and no edges, so it keeps its own id. Matching uses only
    the text: duplicate rows get the same result, and a row with a null id gets the id of its
    component, if there is one.
    """
    with workspace(docs.sparkSession) as materialize:
        index = _PrefixIndex.build(docs, shingle_words, threshold, materialize)
        nodes = lookup(index.nodes(), _find_component_roots(index, materialize), "node")
        components = materialize(nodes.withColumn("root", F.coalesce("root", "node")))
        min_ids = components.groupBy("root").agg(F.min("doc_id").alias("least"))
        component_ids = materialize_table(
            lookup(components, min_ids, "root").select("digest", "size", "least")
        )
    return with_lookup_columns(
        docs,
        component_ids,
        {"digest": digest("text")},
        lambda matched: {
            "n_shingles": matched.size,
            "component_id": F.when(matched.size > 0, matched.least).otherwise(
                F.col("doc_id")
            ),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving the columns of `docs`.

    Components come from `with_component_ids`. Rows are deduplicated on id and text. If several
    texts share the minimum id, or the component has no ids, one row is kept for each such text.
    """
    required_columns = ("doc_id", "text")
    components = with_component_ids(
        pack_passthrough_columns(docs, required_columns), shingle_words, threshold
    )
    representatives = components.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    deduplicated = representatives.withColumn("digest", digest("text")).dropDuplicates(
        ["doc_id", "digest"]
    )
    return unpack_passthrough_columns(deduplicated, docs, required_columns)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return all similar pairs of distinct texts as `doc_id`, `other_id` and `similarity`.

    Exact duplicates are represented by their minimum id. A component of n near duplicates can have
    O(n^2) pairs, so prefer `with_component_ids` (same matching rules) if you only need components.
    """
    with workspace(docs.sparkSession) as materialize:
        edges = _find_all_edges(
            _PrefixIndex.build(docs, shingle_words, threshold, materialize), materialize
        )
        ids = F.sort_array(F.array("one.doc_id", "other.doc_id"))
        return materialize_table(
            edges.select(ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity")
        )


def with_link_counts(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `n_links`, the number of other similar rows. As expensive as `find_similar_pairs`."""
    with workspace(docs.sparkSession) as materialize:
        index = _PrefixIndex.build(docs, shingle_words, threshold, materialize)
        endpoints = [
            {"digest": F.col(f"{src}.digest"), "links": F.col(f"{dst}.copies")}
            for src, dst in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
        ]
        duplicate_counts = (
            index.nodes().filter("size > 0").selectExpr("digest", "copies - 1 AS links")
        )
        partial_counts = union_by_name(
            [
                duplicate_counts,
                _find_all_edges(index, materialize).select(explode_records(endpoints)),
            ]
        )
        counts = materialize_table(
            partial_counts.groupBy("digest").agg(F.sum("links").alias("links"))
        )
    return with_lookup_columns(
        docs,
        counts,
        {"digest": digest("text")},
        lambda matched: {"n_links": or_zero(matched.links)},
    )


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index of the prefix tokens shared by multiple nodes, with one node per distinct text.

    Each posting holds the `token`, its `position` and the node's profile: `size`, the parity words,
    `suffix` (the number of shingles after the prefix) and `reach` (the number of shingles from the
    first shared token onwards).
    """

    width: int
    threshold: Fraction
    texts: DataFrame
    summaries: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        width: int,
        min_similarity: float,
        materialize: Materializer,
    ) -> _PrefixIndex:
        if width < 1 or not 0 < min_similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )
        threshold = Fraction(min_similarity).limit_denominator()
        distinct_texts = docs.groupBy(digest("text").alias("digest")).agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.any_value("text").alias("text"),
        )
        texts = materialize(
            distinct_texts.withColumn("node", F.monotonically_increasing_id())
        )
        counts = texts.select("text").mapInArrow(
            partial(count_cells, width=width), COUNTS_SCHEMA
        )
        # Safe to collect: the count table has a fixed size (16 MB once converted to ranks).
        blocks = (
            counts.repartition("block").mapInArrow(add_counts, COUNTS_SCHEMA).collect()
        )
        ranks = docs.sparkSession.sparkContext.broadcast(rank_by_rarity(blocks))
        summaries = materialize(
            texts.select("node", "text").mapInArrow(
                lambda batches: summarise_shingles(
                    batches, width, threshold, ranks.value
                ),
                SUMMARY_SCHEMA,
            )
        )
        ranks.destroy()
        return cls(
            width,
            threshold,
            texts,
            summaries,
            materialize(_build_postings(summaries, materialize)),
        )

    def nodes(self) -> DataFrame:
        """Return each `node` with its `digest`, minimum `doc_id`, number of `copies` and `size`."""
        return self.texts.drop("text").join(
            self.summaries.select("node", "size"), "node"
        )

    def candidates(
        self, token_matches: DataFrame, tokens_per_row: int = 1
    ) -> DataFrame:
        """Return the node pairs that pass the filters, given one row per pair and shared token.

        Each row has the nodes `one` and `other`, and their profiles aliased by `_alias_join_side`.

        Each filter is an upper bound on the overlap. The overlap cannot exceed either set's
        `reach`, which limits both the length difference and the position of the first shared token.
        Overlap beyond the shared prefix tokens is bounded by the number of shingles after the last
        of those tokens, and by the longer suffix.

        If the input covers only some of a pair's tokens, each row counts as `tokens_per_row` tokens.
        """
        numerator, denominator = self.threshold.as_integer_ratio()

        def meets_threshold(overlap: Column, total_size: Column) -> Column:
            return overlap * (numerator + denominator) >= total_size * numerator

        sizes = _left_right_columns("size")
        positions = _left_right_columns("position")
        hamming_distance = sum(
            F.bit_count(a.bitwiseXOR(b))
            for a, b in map(_left_right_columns, _PARITY_COLUMNS)
        )
        filtered_matches = token_matches.filter(
            meets_threshold(F.least(*_left_right_columns("reach")), sum(sizes))
            & meets_threshold(
                F.shiftright(sum(sizes) - hamming_distance, 1), sum(sizes)
            )
        )
        n_remaining = F.least(
            *(size - position - 1 for size, position in zip(sizes, positions))
        )
        pairs = filtered_matches.groupBy(_PAIR_COLUMNS).agg(
            (F.count("*") * tokens_per_row).alias("shared"),
            F.min(
                F.least(n_remaining, F.greatest(*_left_right_columns("suffix")))
            ).alias("rest"),
            F.max(sum(sizes)).alias("sizes"),
            F.max(hamming_distance).alias("distance"),
        )
        return pairs.filter(
            meets_threshold(F.col("shared") + F.col("rest"), F.col("sizes"))
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs meeting the threshold, with their `similarity`. `other` may be skewed."""
        width, threshold = self.width, self.threshold
        jaccard_udf = F.arrow_udf(
            lambda a, b: jaccard_similarities(a, b, width, threshold), "double"
        )
        for endpoint in _PAIR_COLUMNS:
            texts = self.texts.select(
                F.col("node").alias(endpoint), F.col("text").alias(f"{endpoint}_text")
            )
            pairs = lookup(pairs, texts, endpoint, "inner")
        # Mark the UDF nondeterministic so Spark does not inline it into the filter and run it twice.
        similarity = jaccard_udf.asNondeterministic()("one_text", "other_text")
        return pairs.select(*_PAIR_COLUMNS, similarity.alias("similarity")).dropna()


def _alias_join_side(name: str, columns: Sequence[str]) -> list[Column]:
    """Prefix `columns` with `name` for one side of a self-join.

    The columns are kept flat rather than nested in a struct, because Spark's optimizer infers
    exponentially many constraints for a filter on many fields of one struct.
    """
    return [F.col(column).alias(f"{name}_{column}") for column in columns]


def _left_right_columns(column: str) -> tuple[Column, Column]:
    return F.col(f"left_{column}"), F.col(f"right_{column}")


def _build_postings(summaries: DataFrame, materialize: Materializer) -> DataFrame:
    entries = summaries.select(
        "node", F.posexplode("prefix").alias("position", "token")
    )
    shared_tokens = materialize(
        entries.groupBy("token").count().filter("count > 1").select("token")
    )
    entry = F.struct("token", "position")
    entries_by_node = (
        lookup(entries, shared_tokens, "token", "semi")
        .groupBy("node")
        .agg(F.min("position").alias("first"), F.collect_list(entry).alias("entries"))
    )
    return summaries.join(entries_by_node, "node").select(
        F.inline("entries"),
        "node",
        "size",
        (F.col("size") - F.col("first")).alias("reach"),
        (F.col("size") - F.size("prefix")).alias("suffix"),
        *(
            F.col("parity")[word].alias(name)
            for word, name in enumerate(_PARITY_COLUMNS)
        ),
    )


def _find_component_roots(index: _PrefixIndex, materialize: Materializer) -> DataFrame:
    """Return the component `root` of each `node` that is connected to a node with a smaller id."""
    checked_pairs = edges = empty(
        index.texts.sparkSession, StructType.fromDDL("one long, other long")
    )

    def verify_new_pairs(pairs: DataFrame) -> DataFrame:
        nonlocal checked_pairs
        new_pairs = materialize(
            pairs.select(_PAIR_COLUMNS).join(checked_pairs, _PAIR_COLUMNS, "anti")
        )
        checked_pairs = union_by_name(
            [checked_pairs, new_pairs, new_pairs.toDF(*_PAIR_COLUMNS[::-1])]
        )
        return (
            new_pairs
            if new_pairs.isEmpty()
            else materialize(index.verified(new_pairs).select(_PAIR_COLUMNS))
        )

    pending_postings, prev_n_pairs = index.postings, math.inf
    for attempt in count():
        candidates = index.candidates(
            _generate_centre_candidates(pending_postings, attempt), _CANDIDATE_CENTRES
        )
        edges = edges.union(
            verify_new_pairs(
                top_n_per_group(
                    candidates, _MAX_CENTRE_ATTEMPTS, ["one"], ["distance", "other"]
                )
            )
        )
        roots = connected_components(edges)
        pending_postings = materialize(
            _get_cross_component_postings(index.postings, roots)
        )
        n_postings, n_pairs = pending_postings.agg(
            F.count("*"), or_zero(F.sum("n_outsiders"))
        ).first()
        if n_pairs <= _PAIRS_PER_POSTING * n_postings or n_pairs > prev_n_pairs / 2:
            break
        prev_n_pairs = n_pairs

    cross_edges = verify_new_pairs(
        index.candidates(_generate_tiled_candidates(pending_postings))
    )
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(roots.union(cross_edges))
    )


def _find_all_edges(index: _PrefixIndex, materialize: Materializer) -> DataFrame:
    """Return each edge once, with the full node record of each endpoint as a struct."""
    empty_roots = empty(
        index.texts.sparkSession, StructType.fromDDL("node long, root long")
    )
    token_matches = _generate_tiled_candidates(
        materialize(_get_cross_component_postings(index.postings, empty_roots))
    )
    edges = materialize(
        index.verified(
            materialize(index.candidates(token_matches).select(_PAIR_COLUMNS))
        )
    )
    for endpoint in _PAIR_COLUMNS:
        nodes = index.nodes().select(
            F.col("node").alias(endpoint), F.struct("*").alias("whole")
        )
        edges = (
            lookup(edges, nodes, endpoint, "inner")
            .drop(endpoint)
            .withColumnRenamed("whole", endpoint)
        )
    return edges


def _generate_centre_candidates(postings: DataFrame, attempt: int) -> DataFrame:
    """Pair each posting with its token's centre: earliest position on attempt 0, then by hash."""
    priority = F.col("position") if attempt == 0 else F.lit(0)
    sort_key = F.struct(
        priority.alias("unusual"), F.xxhash64(F.lit(attempt), "node"), *_PROFILE_COLUMNS
    )
    centres = (
        postings.groupBy("token")
        .agg(F.min(sort_key).alias("best"))
        .select("token", "best.*")
    )
    token_matches = lookup(
        postings.select("token", *_alias_join_side("left", _PROFILE_COLUMNS)),
        centres.select("token", *_alias_join_side("right", _PROFILE_COLUMNS)),
        "token",
        "inner",
    )
    return token_matches.withColumnsRenamed(
        {"left_node": "one", "right_node": "other"}
    ).filter("one != other")


def _get_cross_component_postings(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the postings of tokens that span multiple components.

    `is_outsider` flags postings outside their token's largest component (`group`). Every
    cross-component pair includes one, so pairs within the largest component are never generated.
    """
    labelled_postings = lookup(postings, roots, "node").withColumn(
        "group", F.coalesce("root", "node")
    )
    cross_component_tokens = (
        labelled_postings.groupBy("token", "group")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("group", "count").alias("largest"),
            F.sum("count").alias("n_postings"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
        .filter("n_outsiders > 0")
    )
    is_outside_largest = (F.col("group") != F.col("largest")).alias("is_outsider")
    return lookup(labelled_postings, cross_component_tokens, "token", "inner").select(
        "token",
        "n_postings",
        "n_outsiders",
        "group",
        is_outside_largest,
        *_PROFILE_COLUMNS,
    )


def _generate_tiled_candidates(postings: DataFrame) -> DataFrame:
    """Return a row per token and cross-component node pair, with the larger node id as `one`."""
    join_keys = ["token", "row", "column"]
    profile_columns = ["group", "is_outsider", *_PROFILE_COLUMNS]

    def hash_to_tile(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_column) / _TILE))

    def explode_tiles(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_column) / _TILE) - 1))

    left = postings.filter("is_outsider").select(
        "token",
        hash_to_tile("n_outsiders").alias("row"),
        explode_tiles("n_postings").alias("column"),
        *_alias_join_side("left", profile_columns),
    )
    right = postings.select(
        "token",
        explode_tiles("n_outsiders").alias("row"),
        hash_to_tile("n_postings").alias("column"),
        *_alias_join_side("right", profile_columns),
    )
    # Repartition and hint a sort-merge join, or Spark would coalesce or broadcast the small tiles.
    repartitioned = left.repartition(
        get_shuffle_partitions(postings.sparkSession), *join_keys
    )
    nodes = _left_right_columns("node")
    return (
        repartitioned.join(right.hint("merge"), join_keys)
        .filter(
            "left_group != right_group AND (left_node > right_node OR NOT right_is_outsider)"
        )
        .withColumns({"one": F.greatest(*nodes), "other": F.least(*nodes)})
    )
