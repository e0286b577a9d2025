"""Exact substring deduplication using a depth-limited suffix sort.

Suffixes that are still tied after `window` bytes are exactly the repeated windows, so no full
suffix array is needed (compare Lee et al., "Deduplicating training data makes language models
better", 2022). The sort is a most-significant-digit radix sort within buckets partitioned by Spark.

Shuffling every suffix would move a hundred times the corpus size. Buckets are therefore keyed by a
window's anchor (see `suffixes`), so that adjacent windows are shuffled as one segment, and an
initial hash-only pass drops singleton buckets. Hashes only determine which windows are compared;
equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import bind, or_empty
from tillhouse.llm.rows import with_lookup_columns
from tillhouse.llm.storage import Materializer, materialize_table, workspace
from tillhouse.llm.suffixes import (
    ANCHOR_SCHEMA,
    DOCUMENT_COLUMNS,
    MAX_WINDOW,
    POSITION_COLUMNS,
    SEGMENT_SCHEMA,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    cut_segments,
    find_anchors,
    find_repeats,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import lookup


def remove_repeated_substrings(
    docs: DataFrame, window: int = 100, bucket_limit: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a `window` of UTF-8 bytes that has an earlier occurrence.

    Earlier means a smaller `doc_id`, or a smaller offset in the same text. Windows may overlap but
    never cross texts, and all are matched against the original input. Adds `n_bytes`, the maximal
    `removed_spans` as [`start`, `end`) byte offsets, and `kept_bytes`, which is binary because a
    span boundary may fall inside a multi-byte character.

    Null text is treated as empty. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Rows with a null id cannot be
    ordered, so they are left intact and do not affect other rows.

    No task holds more than `bucket_limit` segments of one bucket. This never affects the result.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"A window must have 1 to {MAX_WINDOW} bytes")
    texts = docs.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= window)
    ).select(
        *(key.alias(name) for name, key in _document_key_columns().items()),
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("bytes"),
    )
    with workspace(docs.sparkSession) as materialize:
        candidates = _find_candidate_passages(texts, window, materialize)
        repeats = union_by_name(
            _find_repeated_windows(candidates, window, materialize, bucket_limit)
        )
        removed_spans = materialize_table(_merge_byte_spans(repeats, window))

    def derive_columns(match: Column) -> dict[str, Column]:
        content = or_empty("text").cast("binary")
        spans = F.coalesce(match.spans, F.array())
        return {
            "n_bytes": F.length(content).cast("long"),
            "removed_spans": spans,
            "kept_bytes": bind(
                content, lambda text_bytes: _remove_spans(text_bytes, spans)
            ),
        }

    return with_lookup_columns(
        docs, removed_spans, _document_key_columns(), derive_columns
    )


def _document_key_columns() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id").cast("long"), "variant": F.xxhash64("text")}


def _anchor_lengths(window: int) -> list[int]:
    """Return the anchor lengths to try, in ascending order and ending with `window`.

    Shorter anchors produce fewer segments; longer ones produce smaller buckets.
    """
    return sorted({max(window // 3, 1), max(window * 4 // 5, 1), window})


def _find_frequent_anchors(segments: DataFrame, threshold: int) -> DataFrame:
    return (
        segments.groupBy("anchor")
        .count()
        .filter(F.col("count") > threshold)
        .select("anchor")
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, materialize: Materializer
) -> DataFrame:
    """The parts of the texts whose windows have an anchor that occurs more than once."""
    anchor_fn = partial(find_anchors, window=window, anchor=_anchor_lengths(window)[0])
    with workspace(texts.sparkSession) as materialize_temp:
        anchors = materialize_temp(texts.mapInArrow(anchor_fn, ANCHOR_SCHEMA))
        shared_anchors = lookup(
            anchors,
            materialize_temp(_find_frequent_anchors(anchors, 1)),
            "anchor",
            "semi",
        )
        candidate_spans = materialize(_merge_byte_spans(shared_anchors, window))

    def extract_passage(span: Column) -> Column:
        content = F.substring("bytes", span.start + 1, span.end - span.start)
        return F.struct(span.start.alias("start"), content.alias("bytes"))

    matched_df = lookup(texts, candidate_spans, DOCUMENT_COLUMNS, "inner")
    return matched_df.select(
        *DOCUMENT_COLUMNS, F.inline(F.transform("spans", extract_passage))
    )


def _find_repeated_windows(
    passages: DataFrame, window: int, materialize: Materializer, bucket_limit: int
) -> Iterator[DataFrame]:
    """Yield spans of repeated windows, repartitioning oversized buckets by longer anchors."""
    for anchor_length in _anchor_lengths(window):
        segment_fn = partial(cut_segments, window=window, anchor=anchor_length)
        segments = materialize(passages.mapInArrow(segment_fn, SEGMENT_SCHEMA))
        yield segments.filter(F.col("bytes").isNull()).select(SPAN_COLUMNS)

        segments = segments.filter(F.col("bytes").isNotNull())
        hot_anchors = materialize(_find_frequent_anchors(segments, bucket_limit))
        buckets = lookup(segments, hot_anchors, "anchor", "anti").repartition("anchor")
        yield buckets.sortWithinPartitions("anchor", *POSITION_COLUMNS).mapInArrow(
            partial(find_repeats, window=window), SPAN_SCHEMA
        )
        if hot_anchors.isEmpty():
            return

        skewed_df = materialize(
            _nullify_duplicate_bytes(lookup(segments, hot_anchors, "anchor", "semi"))
        )
        yield skewed_df.filter(F.col("bytes").isNull()).select(SPAN_COLUMNS)
        passages = skewed_df.filter(F.col("bytes").isNotNull())


def _nullify_duplicate_bytes(segments: DataFrame) -> DataFrame:
    """Set `bytes` to null in segments that duplicate an earlier segment."""
    position = F.struct(*POSITION_COLUMNS)
    first_occurrences = segments.groupBy("bytes").agg(F.min(position).alias("first"))
    return lookup(segments, first_occurrences, "bytes").select(
        *SPAN_COLUMNS, F.when(position == F.col("first"), F.col("bytes")).alias("bytes")
    )


def _merge_byte_spans(window_spans: DataFrame, window: int) -> DataFrame:
    """Merge each document's disjoint spans of windows into the maximal byte `spans` they cover."""

    def get_start(packed: Column) -> Column:
        return F.shiftright(packed, 32)

    def get_end(packed: Column) -> Column:
        return get_start(packed) + packed.bitwiseAND(2**32 - 1) + (window - 1)

    def merge_spans(spans: Column) -> Column:
        def has_gap(earlier: Column, later: Column) -> Column:
            return F.coalesce(get_end(earlier) < get_start(later), F.lit(True))

        return F.zip_with(
            F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span)),
            F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1))),
            lambda first, last: F.struct(
                get_start(first).alias("start"), get_end(last).alias("end")
            ),
        )

    # Pack the start and count into one long, which is far cheaper to collect and sort than a struct.
    packed = F.collect_set(F.shiftleft("start", 32) + F.col("n_windows"))
    grouped_df = window_spans.groupBy(DOCUMENT_COLUMNS).agg(
        F.sort_array(packed).alias("packed")
    )
    return grouped_df.select(
        *DOCUMENT_COLUMNS, bind(F.col("packed"), merge_spans).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. Casting to string and back preserves arbitrary bytes."""
    gaps = F.zip_with(
        F.array_prepend(spans.end, F.lit(0).cast("long")),
        F.array_append(spans.start, F.length(content).cast("long")),
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")
