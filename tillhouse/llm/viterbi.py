"""Batched Viterbi segmentation, vectorised over the lattices of all words of the same length.

In a unigram model, an edge takes the score of its piece. A BPE model has no such scores, but its
encoding is the unique segmentation in which no two adjacent pieces merge across their boundary
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). An edge therefore scores 0 if
no merge crosses the boundary with the best preceding piece and negative infinity otherwise, so the
best path is the BPE encoding.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.batches import GOLDEN_GAMMA, iter_run_bounds
from tillhouse.llm.vocabulary import MISSING_ID, Vocabulary

_MEMO_BITS = 20


class Segmenter:
    """Splits words into vocabulary pieces, caching the BPE merge check for adjacent pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def segment(self, char_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Map `hash_code_points` output to the piece ending at each character, or `MISSING_ID`."""
        pieces = np.empty(len(char_hashes), np.int32)
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        for start, end in iter_run_bounds(lengths[length_order]):
            words = length_order[start:end]
            positions = offsets[words] + np.arange(lengths[words[0]])[:, None]
            pieces[positions] = self._best_paths(char_hashes[positions])
        return pieces

    def _best_paths(self, char_hashes: np.ndarray) -> np.ndarray:
        """Segment equal-length words, given one row per position and one column per word."""
        vocabulary, (length, n_words) = self._vocabulary, char_hashes.shape
        best_scores = np.zeros((length + 1, n_words), np.float32)
        pieces = np.full((length + 1, n_words), MISSING_ID, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        zero_row = np.zeros((1, n_words), np.uint64)
        words = np.arange(n_words)

        # One row per substring ending at `end`. The longest comes first, so it wins ties.
        hashes = zero_row[:0]
        for end in range(1, length + 1):
            hashes = (
                np.concatenate([hashes, zero_row])[-vocabulary.longest :] * GOLDEN_GAMMA
            )
            hashes += char_hashes[end - 1]
            ids = vocabulary.find(hashes)
            start = end - len(hashes)
            ids[-1, ids[-1] == MISSING_ID] = vocabulary.unknown_id
            path_scores = best_scores[start:end] + self._edge_scores(
                pieces[start:end], ids
            )
            best_edge = path_scores.argmax(axis=0)
            best_scores[end], pieces[end] = (
                path_scores[best_edge, words],
                ids[best_edge, words],
            )
            backpointers[end] = start + best_edge

        path = np.full_like(pieces, MISSING_ID)
        ends = np.full(n_words, length)
        while len(words):
            path[ends, words] = pieces[ends, words]
            ends = backpointers[ends, words]
            ends, words = ends[ends > 0], words[ends > 0]
        return path[1:]

    def _edge_scores(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        if self._vocabulary.derivations is None:
            return self._vocabulary.scores[ids]
        allowed = (ids != MISSING_ID).ravel()
        edges = np.flatnonzero(allowed & (prev_ids != MISSING_ID).ravel())
        allowed[edges] = self._stay_apart(prev_ids.ravel()[edges], ids.ravel()[edges])
        return np.where(allowed, np.float32(0), np.float32(-np.inf)).reshape(ids.shape)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoise `_replay` in a fixed-size cache, packing each pair and result into an integer."""
        pairs = left.astype(np.int64) << 31 | right
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _MEMO_BITS).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = pairs[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether both pieces are fully merged before any merge crosses their boundary."""
        vocabulary = self._vocabulary
        stages = self._vocabulary.derivations
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step = np.zeros_like(left)
        right_step = np.zeros_like(right)
        while len(pending):
            left_stage = stages[left[pending], left_step[pending]]
            right_stage = stages[right[pending], right_step[pending]]
            last = left_stage["last"]
            first = right_stage["first"]
            merged_hashes = (
                vocabulary.hashes[last] * vocabulary.shifts[first]
                + vocabulary.hashes[first]
            )
            boundary_score = vocabulary.scores[vocabulary.find(merged_hashes)]
            left_score = left_stage["next_score"]
            right_score = right_stage["next_score"]
            compatible[pending] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                compatible[pending] & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return compatible
