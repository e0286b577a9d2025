"""Executor-side helpers for the Jaccard join: shingling, frequency ordering and set comparison.

A shingle is a 64-bit hash. Its leading bits select one of a fixed number of cells, and document
frequency is counted per cell. The table size is independent of the corpus, and collisions can only
overestimate a frequency. The join is exact under any ordering; a good one only reduces the number
of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import TokenizedBatch, flag_changed_rows, iter_text_chunks

Batches = Iterable[pa.RecordBatch]

PARITY_WORDS = 8

COUNTS_SCHEMA = "block long, counts binary"
SUMMARY_SCHEMA = "node long, size long, prefix array<long>, parity array<long>"

_CELL_BITS = 22
_REST_BITS = 64 - _CELL_BITS

# The count table is split into this many blocks, each summed by a separate task.
_BLOCKS = 64
_BLOCK_CELLS = (1 << _CELL_BITS) // _BLOCKS

# Distance, in shingles, between the pivots of the suffix filter.
_PIVOT_SPACING = 8


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle, and one without words has none.
    """
    for chunk in iter_text_chunks(texts):
        words = TokenizedBatch.of(pc.ascii_lower(chunk))
        hashes = next(islice(words.ngrams(words.hashes()), width - 1, None))
        for start, end in pairwise(words.offsets.tolist()):
            shingles = np.sort(hashes[max(start, min(start + width, end) - 1) : end])
            yield shingles[flag_changed_rows(shingles)]


def count_cells(texts: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each cell within one partition."""
    counts = np.zeros(1 << _CELL_BITS, np.int64)
    for batch in texts:
        for shingles in shingle_sets(batch["text"], width):
            counts[shingles >> _REST_BITS] += 1
    yield from _compress_counts(enumerate(counts.reshape(_BLOCKS, _BLOCK_CELLS)))


def add_counts(partial_counts: Batches) -> Iterator[pa.RecordBatch]:
    """Sum the partial counts, yielding one row per block."""
    sums = {}
    for batch in partial_counts:
        for block, counts in zip(batch["block"].to_pylist(), batch["counts"]):
            sums[block] = sums.get(block, 0) + _decompress_counts(counts.as_buffer())
    yield from _compress_counts(sums.items())


def rank_by_rarity(blocks: Iterable[tuple[int, bytes]]) -> np.ndarray:
    """Return the rank of each cell by ascending frequency."""
    counts = np.zeros((_BLOCKS, _BLOCK_CELLS), np.int64)
    for block, compressed in blocks:
        counts[block] = _decompress_counts(compressed)
    ranks = np.empty(counts.size, np.uint32)
    ranks[np.argsort(counts, axis=None)] = np.arange(counts.size, dtype=np.uint32)
    return ranks


def _compress_counts(
    blocks: Iterable[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for block, counts in blocks:
        if counts.any():
            compressed = pa.compress(counts, "zstd", asbytes=True)
            yield pa.record_batch({"block": [block], "counts": [compressed]})


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(pa.decompress(compressed, 8 * _BLOCK_CELLS, "zstd"), np.int64)


def summarise_shingles(
    texts: Batches, width: int, threshold: Fraction, ranks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute each `node`'s shingle count, prefix of rarest shingles and parity bitmap.

    The prefix is just long enough that any two sets meeting the threshold have overlapping
    prefixes. Each shingle flips one parity bit, so the Hamming distance between two bitmaps is a
    lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * PARITY_WORDS
    long_array_type = pa.list_(pa.int64())
    for batch in texts:
        sizes, prefixes, parities = [], [], []
        for shingles in shingle_sets(batch["text"], width):
            size = len(shingles)
            rank = ranks[shingles >> _REST_BITS].astype(np.uint64)
            tokens = np.sort(rank << _REST_BITS | shingles & (1 << _REST_BITS) - 1)
            max_unmatched = (
                size
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            flips = np.bincount((shingles % n_bits).view(np.int64), minlength=n_bits)
            sizes.append(size)
            prefixes.append(tokens[: max_unmatched + 1].astype(np.int64))
            parities.append(np.packbits(flips & 1).view(np.int64))
        yield pa.record_batch(
            {
                "node": batch["node"],
                "size": pa.array(sizes, pa.int64()),
                "prefix": pa.array(prefixes, long_array_type),
                "parity": pa.array(parities, long_array_type),
            }
        )


def jaccard_similarities(
    left_texts: pa.Array, right_texts: pa.Array, width: int, threshold: Fraction
) -> pa.Array:
    """Return the Jaccard similarity of each pair of non-blank texts, or null below `threshold`."""
    pairs = zip(shingle_sets(left_texts, width), shingle_sets(right_texts, width))
    return pa.array(
        [_jaccard_similarity(left, right, threshold) for left, right in pairs],
        pa.float64(),
    )


def _jaccard_similarity(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> float | None:
    total_size = len(left) + len(right)
    min_overlap = -(
        -total_size
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )
    if overlap_upper_bound(left, right) < min_overlap:
        return None
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap / (total_size - overlap) if overlap >= min_overlap else None


def overlap_upper_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted shingle sets.

    Both are split at the same pivots, and each pair of slices overlaps by at most the smaller size.
    """
    left_splits = np.arange(0, len(left), _PIVOT_SPACING)
    right_splits = np.searchsorted(right, left[left_splits])
    return np.minimum(
        np.diff(left_splits, append=len(left)), np.diff(right_splits, append=len(right))
    ).sum()
