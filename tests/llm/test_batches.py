"""Test that per-document results do not depend on how the documents are batched."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import shingles, split_words
from tillhouse.llm.batches import TokenizedBatch, iter_text_chunks
from tillhouse.llm.importance import sum_log_ratios
from tillhouse.llm.markers import ToxicityMarkers
from tillhouse.llm.shingles import shingle_sets

BATCHES = st.lists(st.none() | st.text("aAb é\n\t!\x00\xa0😀", max_size=20), max_size=6)


def make_sliced_batch(texts):
    """Return `texts` as a slice of a larger array, since Arrow batches can have an offset."""
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@settings(deadline=None, database=None)
@given(BATCHES)
def test_splits_words_on_ascii_whitespace(texts):
    actual = []
    for batch in map(TokenizedBatch.of, iter_text_chunks(make_sliced_batch(texts))):
        words = batch.distinct.take(batch.ids).to_pylist()
        actual += [
            words[start:end] for start, end in zip(batch.offsets, batch.offsets[1:])
        ]
    assert actual == [split_words(text) for text in texts]


@settings(deadline=None, database=None)
@given(BATCHES, st.integers(1, 5))
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed = [
        set(hashes.tolist()) for hashes in shingle_sets(make_sliced_batch(texts), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@settings(deadline=None, database=None)
@given(BATCHES)
@example([None])
@example(["ends with a line feed\n"])
def test_log_weight_is_independent_of_batching(texts):
    log_ratios = np.linspace(-1, 1, 64)
    unbatched = [
        sum_log_ratios(make_sliced_batch([" ".join(split_words(t))]), log_ratios)[0]
        for t in texts
    ]
    batched = sum_log_ratios(make_sliced_batch(texts), log_ratios).to_pylist()
    assert batched == pytest.approx([weight.as_py() for weight in unbatched])
    assert [weight is not None for weight in batched] == [
        bool(split_words(t)) for t in texts
    ]


@settings(deadline=None, database=None)
@given(BATCHES)
@example([None])
@example(["a !", "a-word-of-over-sixteen-bytes\n"])
def test_toxicity_is_independent_of_batching_and_case(texts):
    buckets = np.arange(0, 1 << 20, 3)
    markers = ToxicityMarkers(
        buckets, np.linspace(0, 1, len(buckets)), excess=0.5, prior_log_odds=-1
    )
    unbatched = [
        markers.probabilities(make_sliced_batch([text and text.lower()]))[0]
        for text in texts
    ]
    batched = markers.probabilities(make_sliced_batch(texts)).to_pylist()
    assert batched == pytest.approx([toxicity.as_py() for toxicity in unbatched])
    assert [value is not None for value in batched] == [
        bool(split_words(t)) for t in texts
    ]
