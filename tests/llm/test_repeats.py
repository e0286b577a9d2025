"""Test substring deduplication against a reference that looks up every window in a set."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    create_docs_with_ids,
    generate_text,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.repeats import remove_repeated_substrings
from tillhouse.llm.suffixes import cut_segments, radix_sort


def remove_repeats_reference(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    seen, results = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window))
            seen.add(data[start : start + window])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
        )
    return results


def outcome(row: dict) -> tuple[list, bytes]:
    return [(span["start"], span["end"]) for span in row["removed_spans"]], row[
        "kept_bytes"
    ]


def generate_overlapping_texts() -> list[str | None]:
    rng = random.Random(4)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 300)
    long_text = generate_text(rng, 50_000)
    overlapping = [
        f"{generate_text(rng, n)} {passage[: 80 + 7 * n]} {generate_text(rng, 9)}"
        for n in range(30)
    ]
    periodic = [
        "a" * 500,
        "ab" * 90,
        "é" * 120,
        "To be " * 70 + "end",
        "x" * 100,
        "x" * 101,
    ]
    short_texts = [None, "", passage[:40], "y" * 99, "y" * 99]
    copies = [
        original,
        original,
        replace_random_words(rng, original, 5),
        original[::-1],
    ]
    return [
        *overlapping,
        *periodic,
        *short_texts,
        *copies,
        long_text + long_text[110_000:135_000],
        long_text[100_000:],
    ]


@pytest.mark.parametrize("bucket_limit", [20_000, 2])
def test_substring_removal_matches_reference(spread_out, bucket_limit):
    texts = generate_overlapping_texts()
    result = remove_repeated_substrings(
        create_docs_with_ids(spread_out, texts), bucket_limit=bucket_limit
    )
    assert [
        outcome(row) for row in collect_records(result, "doc_id")
    ] == remove_repeats_reference(texts, 100)


def test_edge_case_rows_with_short_window(spark):
    rows = [
        (2, "xxabcdexx"),
        (1, "abcde"),
        (1, "abcde"),
        (None, "abcde"),
        (None, "vwxyz"),
        (3, "vwxyz"),
        (4, None),
        (5, "12345."),
        (5, "12345,"),
        (6, "abcdé"),
        (7, "abcdè"),
    ]
    actual = collect_records(
        remove_repeated_substrings(
            add_conflicting_columns(table(spark, rows), "n_bytes"), window=5
        )
    )
    kept_bytes_by_id = {
        doc_id: sorted(r["kept_bytes"] for r in actual if r["doc_id"] == doc_id)
        for doc_id, _ in rows
    }
    assert kept_bytes_by_id.pop(5) in ([b",", b"12345."], [b".", b"12345,"])
    assert kept_bytes_by_id == {
        1: [b"abcde", b"abcde"],
        2: [b"xxxx"],
        None: [b"abcde", b"vwxyz"],
        3: [b"vwxyz"],
        4: [b""],
        6: ["abcdé".encode()],
        7: [b"\xa8"],
    }
    assert [row["n_bytes"] for row in actual] == [
        len((r["text"] or "").encode()) for r in actual
    ]
    assert_conflicting_columns_preserved(actual)


def test_empty_input(spark):
    assert remove_repeated_substrings(table(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(st.text("ab", max_size=120), st.integers(1, 20))
def test_radix_sort_returns_only_repeated_windows_in_order(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    starts = np.arange(len(windows))
    sorted_starts, group_ids = radix_sort(
        np.frombuffer(text.encode(), np.uint8), starts, 0 * starts, depth
    )
    repeated_starts = [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert sorted_starts.tolist() == sorted(repeated_starts, key=windows.__getitem__)
    distinct_windows = sorted({windows[start] for start in repeated_starts})
    assert group_ids.tolist() == [
        distinct_windows.index(windows[start]) + 1 for start in sorted_starts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=60), max_size=6),
    st.integers(1, 12),
    st.integers(0, 12),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length, extra_length
):
    window = anchor_length + extra_length
    zeros = np.zeros(len(texts), np.int64)
    content = pa.array([text.encode() for text in texts], pa.binary())
    batch = {
        "doc_id": np.arange(len(texts)),
        "variant": zeros,
        "start": zeros,
        "bytes": content,
    }
    positions, anchors = [], {}
    for segments in cut_segments([pa.record_batch(batch)], window, anchor_length):
        for row in segments.to_pylist():
            for start in range(row["start"], row["start"] + row["n_windows"]):
                positions.append((row["doc_id"], start))
                window_text = texts[row["doc_id"]][start : start + window]
                assert anchors.setdefault(window_text, row["anchor"]) == row["anchor"]
    assert positions == [
        (i, offset)
        for i, t in enumerate(texts)
        for offset in range(len(t) - window + 1)
    ]
