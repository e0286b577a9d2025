"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    replace_random_words,
    create_docs_with_ids,
    generate_text,
    shingles,
    table,
    add_conflicting_columns,
)
from tillhouse.llm import jaccard
from tillhouse.llm.shingles import overlap_upper_bound


def compute_expected_edges(
    texts: list[str | None], width: int, threshold: str
) -> dict[tuple, float]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in enumerate(texts)
    ]
    return {
        (i, j): len(left & right) / len(left | right)
        for (i, left), (j, right) in combinations(shingle_sets, 2)
        if left and len(left & right) >= Fraction(threshold) * len(left | right)
    }


def compute_expected_components(n_docs: int, edges: dict[tuple, float]) -> list[int]:
    components = list(range(n_docs))
    for i, j in edges:
        low, high = sorted((components[i], components[j]))
        components = [
            low if component == high else component for component in components
        ]
    return components


def generate_similar_texts() -> list[str | None]:
    rng = random.Random(10)
    base_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 80)
    long_text = generate_text(rng, 20_000)
    near_duplicates = [
        replace_random_words(rng, base_text, 1 + n % 4) for n in range(70)
    ]
    edit_chain = [generate_text(rng, 100)]
    for _ in range(15):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    prefixed_texts = [
        f"{shared_prefix} {generate_text(rng, n)}" for n in range(1, 40, 3)
    ]
    # These have 8 to 11 three-word shingles, and a 9/10 overlap is exactly at the threshold.
    nested_texts = [" ".join("abcdefghijklm"[:length]) for length in range(10, 14)]
    edge_cases = [
        None,
        "",
        " \n",
        "Hi",
        "hi",
        "hi there",
        "HI\tthere ",
        "É",
        "é",
        "ho " * 40,
        "ho " * 9,
    ]
    texts = [
        *near_duplicates,
        *edit_chain,
        *prefixed_texts,
        *nested_texts,
        *edge_cases,
        long_text,
        replace_random_words(rng, long_text, 200),
        *near_duplicates[:3],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "threshold", "patience"), [(3, "0.9", 1000), (5, "0.8", 0)]
)
def test_connected_components_match_brute_force(
    spread_out, monkeypatch, width, threshold, patience
):
    monkeypatch.setattr(jaccard, "_TILE", 8)
    monkeypatch.setattr(jaccard, "_PAIRS_PER_POSTING", patience)
    texts = generate_similar_texts()
    components_df = jaccard.with_component_ids(
        create_docs_with_ids(spread_out, texts), width, float(threshold)
    )
    actual = collect_records(components_df, "doc_id")
    assert [row["n_shingles"] for row in actual] == [
        len(shingles(text, width)) for text in texts
    ]
    expected = compute_expected_components(
        len(texts), compute_expected_edges(texts, width, threshold)
    )
    assert [row["component_id"] for row in actual] == expected


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE", 8)
    texts = generate_similar_texts()
    first_occurrence_ids = {texts.index(text) for text in texts}
    expected = {
        ids: s
        for ids, s in compute_expected_edges(texts, 5, "0.8").items()
        if first_occurrence_ids.issuperset(ids)
    }
    pairs_df = jaccard.find_similar_pairs(create_docs_with_ids(spark, texts))
    assert collect_as_map(pairs_df, ("doc_id", "other_id"), "similarity") == expected


def test_link_counts_include_exact_duplicates(spark):
    texts = generate_similar_texts()
    endpoints = [
        doc_id for edge in compute_expected_edges(texts, 3, "0.9") for doc_id in edge
    ]
    link_counts_df = jaccard.with_link_counts(
        create_docs_with_ids(spark, texts), 3, 0.9
    )
    assert collect_as_map(link_counts_df, "doc_id", "n_links") == {
        i: endpoints.count(i) for i in range(len(texts))
    }


def test_keeps_one_row_per_component_with_edge_case_rows(spark):
    rows = [
        (3, "one two"),
        (2, "ONE two"),
        (2, "ONE two"),
        (None, "one two"),
        (None, "alone"),
        (4, "four"),
        (4, "vier"),
        (5, None),
        (6, ""),
    ]
    docs = add_conflicting_columns(table(spark, rows), "component_id")
    actual = collect_records(jaccard.drop_near_duplicates(docs), "doc_id", "text")
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        rows[n] for n in (1, 5, 6, 7, 8, 4)
    ]
    assert list(actual[0]) == docs.columns and actual[0]["component_id"] == "mine"
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert jaccard.with_component_ids(table(spark, [])).count() == 0


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 99), min_size=1), st.sets(st.integers(0, 99), min_size=1))
def test_suffix_filter_never_underestimates_overlap(left, right):
    bound = overlap_upper_bound(np.array(sorted(left)), np.array(sorted(right)))
    assert len(left & right) <= bound <= min(len(left), len(right))
