"""Test sketch estimates against exact metrics computed from the full shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    TEXT_WITH_SOURCE_SCHEMA,
    assert_conflicting_columns_preserved,
    replace_random_words,
    generate_text,
    shingles,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.fingerprints import Sketcher, from_hex, to_hex

SKETCHER = Sketcher()


def estimate_overlap_metrics(spark, pairs):
    pairs_df = table(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string",
    )
    left, right = F.col("one"), F.col("other")
    sketches_df = pairs_df.withColumns(
        {"one": SKETCHER.sketch("a"), "other": SKETCHER.sketch("b")}
    )
    metrics = F.array(
        SKETCHER.resemblance(left, right),
        SKETCHER.containment(left, right),
        SKETCHER.distinct_shingles(left),
    )
    return [
        row["figures"]
        for row in collect_records(
            sketches_df.select("n", metrics.alias("figures")), "n"
        )
    ]


def compute_exact_overlap_metrics(left, right):
    left = shingles(left, 5)
    right = shingles(right, 5)
    return [
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    ]


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(random.Random(1), 100)
    pairs = [
        (text, text.replace(" ", "\n ")),
        (text[:200], text),
        ("Two words", "two WORDS"),
    ]
    pairs += [("a b c d", "a b c d e"), ("ho " * 500, "ho " * 5)]
    assert estimate_overlap_metrics(spark, pairs) == [
        compute_exact_overlap_metrics(*pair) for pair in pairs
    ]


def test_estimates_are_within_error_bound_for_long_texts(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 2000) for _ in range(40)]
    pairs = [
        (t, f"{replace_random_words(rng, t, 10 * n)} {generate_text(rng, 500)}")
        for n, t in enumerate(texts)
    ]
    mean_squared_errors = [0.0, 0.0, 0.0]
    for estimated, pair in zip(estimate_overlap_metrics(spark, pairs), pairs):
        exact = compute_exact_overlap_metrics(*pair)
        errors = (
            estimated[0] - exact[0],
            estimated[1] - exact[1],
            estimated[2] / exact[2] - 1,
        )
        mean_squared_errors = [
            total + error**2 / len(pairs)
            for total, error in zip(mean_squared_errors, errors)
        ]
    assert max(mean_squared_errors) ** 0.5 <= 1.25 / SKETCHER.size**0.5


def test_handles_blank_texts_and_suffix_of_very_long_text(spark):
    long_text = generate_text(random.Random(1), 300_000)
    pairs = [
        (None, ""),
        (" \n", "word"),
        ("word", None),
        ("word", long_text),
        (long_text[-900_000:], long_text),
    ]
    *edge_case_metrics, suffix_metrics = estimate_overlap_metrics(spark, pairs)
    assert edge_case_metrics == [[1, 1, 0], [0, 1, 0], [0, 0, 1], [0, None, 1]]
    assert suffix_metrics == pytest.approx(
        compute_exact_overlap_metrics(*pairs[-1]), rel=0.25
    )


def test_merged_sketches_match_full_text_sketch(spread_out):
    words = generate_text(random.Random(1), 3000).split()
    parts = [" ".join(words[start : start + 1004]) for start in (0, 1000, 2000)]
    rows = [
        (0, " ".join(words), "whole"),
        (1, None, "none"),
        *((2, p, None) for p in parts * 2),
    ]
    sketches_df = SKETCHER.with_fingerprints(
        table(spread_out, rows, TEXT_WITH_SOURCE_SCHEMA)
    )
    sketches_by_source = collect_as_map(
        SKETCHER.merge_by(sketches_df, ["source"]), "source", "sketch"
    )
    merge_expr = SKETCHER.merge(
        *(SKETCHER.sketch(F.lit(part)) for part in parts), F.lit(None)
    )
    (merged_sketch,) = spread_out.range(1).select(from_hex(to_hex(merge_expr))).first()
    assert sketches_by_source == {
        "whole": merged_sketch,
        None: merged_sketch,
        "none": [],
    }
    assert len(merged_sketch) == SKETCHER.size


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        table(spark, [(1, "a"), (1, "a"), (None, None)]), "sketch"
    )
    actual = collect_records(SKETCHER.with_fingerprints(docs), "doc_id")
    assert [(len(row["sketch"]), row["n_shingles"]) for row in actual] == [
        (1, 1),
        (1, 1),
        (0, 0),
    ]
    assert_conflicting_columns_preserved(actual)
    assert collect_records(SKETCHER.with_fingerprints(table(spark, []))) == []
