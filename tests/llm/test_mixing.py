"""Test source mixing against hand-computed targets and check that the blocks add up to them."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    TEXT_WITH_SOURCE_SCHEMA,
    assert_conflicting_columns_preserved,
    split_words,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.mixing import MixConfig, plan_mix, assign_weights_round_robin
from tillhouse.llm.shards import sample_source_counts, permute

WEIGHT_SCHEMA = "source string, weight double"
RECIPE = MixConfig(block_words=7, shard_blocks=10)

# Weights 1, 2, 3, 1, 2 initially split the 10,000 words into 1,111 per weight unit. Sources b, c
# and é are capped at three times their size, leaving 9,100 words for the three units of a and null.
SIZES = {"a": 7000, "b": 100, "c": 0, "é": 200, None: 2700}
TARGETS = {"a": 9100 / 3, "b": 300, "c": 0, "é": 600, None: 2 * 9100 / 3}


def generate_position_tagged_rows() -> list[tuple]:
    """Generate documents in which each word encodes its document id and position."""
    rng, rows = random.Random(5), []
    for source, size in SIZES.items():
        boundaries = sorted([0, size, *(rng.randint(0, size) for _ in range(20))])
        for start, end in zip(boundaries, boundaries[1:]):
            text = "".join(
                f"{len(rows)}:{position}" + rng.choice(" \n")
                for position in range(end - start)
            )
            rows.append((len(rows), f" {text}", source))
    return [*rows, (len(rows), None, "a")]


@pytest.fixture(scope="module")
def mix(spread_out):
    docs = add_conflicting_columns(
        table(spread_out, generate_position_tagged_rows(), TEXT_WITH_SOURCE_SCHEMA),
        "size",
        "epoch",
    )
    return plan_mix(docs, assign_weights_round_robin(docs), RECIPE)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_records(mix.usage(), "doc_id")


@pytest.fixture(scope="module")
def blocks(mix):
    rows = collect_records(mix.blocks(), "shard", "slot")
    return [
        row | {"words": [w for p in row["parts"] for w in p["text"].split()]}
        for row in rows
    ]


def test_each_source_meets_its_target_word_count(usage):
    assert [row["size"] for row in usage] == [
        len(split_words(r[1])) for r in generate_position_tagged_rows()
    ]
    assert {row["source"]: row["source_size"] for row in usage} == SIZES
    assert {row["source"]: row["target"] for row in usage} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        assert sum(row["taken"] for row in usage if row["source"] == source) == round(
            target
        )
    assert all(row["taken"] <= 3 * row["size"] for row in usage)
    assert_conflicting_columns_preserved(usage)


def test_blocks_match_usage_and_exhaust_each_source_before_repeating(usage, blocks):
    word_counts_by_doc = Counter(
        int(word.partition(":")[0]) for block in blocks for word in block["words"]
    )
    assert word_counts_by_doc == Counter({row["doc_id"]: row["taken"] for row in usage})
    for source, epochs in {"a": {1}, "b": {3}, "é": {3}, None: {2, 3}}.items():
        source_blocks = [
            block["words"] for block in blocks if block["source"] == source
        ]
        assert (
            set(Counter(word for words in source_blocks for word in words).values())
            == epochs
        )
        assert sum(len(words) != RECIPE.block_words for words in source_blocks) <= max(
            epochs
        )


def test_shards_are_full_and_source_counts_have_multinomial_variance(blocks):
    shard_sizes = Counter(block["shard"] for block in blocks)
    expected_slots = [
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    ]
    assert [(block["shard"], block["slot"]) for block in blocks] == expected_slots
    assert set(shard_sizes.values()) == {9, 10}
    source_a_counts = Counter(
        block["shard"] for block in blocks if block["source"] == "a"
    )
    assert statistics.variance(
        source_a_counts[shard] for shard in shard_sizes
    ) == pytest.approx(2.1, rel=0.35)


def test_documents_match_block_words_and_preserve_whitespace(mix, blocks):
    actual = collect_records(mix.documents())
    texts = [text for _, text, _ in generate_position_tagged_rows()]
    word_counts = Counter(word for row in actual for word in row["text"].split())
    assert word_counts == Counter(word for block in blocks for word in block["words"])
    assert all(
        row["text"] == texts[row["doc_id"]] for row in actual if row["source"] == "b"
    )
    assert {row["epoch"] for row in actual} == {0, 1, 2}
    assert_conflicting_columns_preserved(actual)


def test_mix_plan_is_independent_of_row_order(spark, mix):
    docs = table(
        spark, generate_position_tagged_rows()[::-1], TEXT_WITH_SOURCE_SCHEMA
    ).repartition(3)
    reordered_mix = plan_mix(docs, assign_weights_round_robin(docs), RECIPE)
    assert collect_records(reordered_mix.slots, "shard", "slot") == collect_records(
        mix.slots, "shard", "slot"
    )
    assert collect_as_map(reordered_mix.layout, "doc_id", "offset") == collect_as_map(
        mix.layout, "doc_id", "offset"
    )


def test_handles_edge_case_rows_and_weights(spark):
    long_text = "word " * 100_000
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, long_text, "y"),
        (3, "d", "w"),
    ]
    weights = table(
        spark,
        [("x", 1.0), ("x", 9.0), ("y", 1.0), ("y", None), ("z", 5.0)],
        WEIGHT_SCHEMA,
    )
    actual = collect_records(
        plan_mix(table(spark, rows, TEXT_WITH_SOURCE_SCHEMA), weights).usage(), "doc_id"
    )
    assert [row["taken"] for row in actual] == [6, 6, 100_006 - 15, 0, 3]


def test_handles_empty_input(spark):
    docs = table(spark, [], TEXT_WITH_SOURCE_SCHEMA)
    mix = plan_mix(docs, assign_weights_round_robin(docs))
    assert (
        collect_records(mix.usage())
        == collect_records(mix.documents())
        == collect_records(mix.blocks())
        == []
    )


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    indices = np.arange(size)
    permutations = [
        permute(indices, np.full(size, size), np.full(size, key)) for key in (-1, 7)
    ]
    assert all(sorted(permutation) == indices.tolist() for permutation in permutations)
    assert size < 16 or (permutations[0] != permutations[1]).mean() > 0.5


def test_sampled_counts_never_exceed_available_counts():
    available_counts = np.array([3, 0, 40, 1])
    for seed in range(50):
        counts = sample_source_counts(np.random.default_rng(seed), 42, available_counts)
        assert counts.sum() == 42 and (counts <= available_counts).all()
