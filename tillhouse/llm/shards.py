"""Executor-side helpers for data mixing: assigning draws to shards and permuting block indices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import GOLDEN_GAMMA, flag_changed_rows, concat_ranges, mix64

SLOT_SCHEMA = (
    "shard long, slot long, source string, epoch long, block long, length long"
)

_FEISTEL_ROUNDS = 6


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of range(size) selected by its key.

    Uses a Feistel network over a fixed, even bit width, with cycle walking for out-of-range
    results. The permutation is never materialized, so sizes can be arbitrarily large.
    """
    values, sizes, keys = (
        column.astype(np.uint64) for column in (indices, sizes, keys)
    )
    half_widths = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        key = keys[pending]
        mask = (1 << half_width) - 1
        left = values[pending] >> half_width
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix64(key + right) & mask)
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def sample_source_counts(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample a multinomial count per source, weighted by and capped at its `available` draws."""
    counts = np.zeros_like(available)
    while n_unfilled := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def assign_shard_slots(draws: pa.Table, n_shards: int, seed: int) -> pa.Table:
    """Assign a shard, slot and source block to each draw in one `run` of shards.

    A draw refers to a position (`place`) in an `epoch` of its source. The epoch's `n_full` full
    blocks are permuted by its `key`; a partial final block stays in the last position.
    """
    draws = draws.sort_by(
        [(column, "ascending") for column in ("source", "epoch", "place")]
    )
    run = draws["run"][0].as_py()
    rng = np.random.default_rng([seed, run])
    sources = (
        draws["source"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices
    )
    available = np.diff(
        np.flatnonzero(flag_changed_rows(sources.to_numpy())), append=len(sources)
    )
    shard_sizes = np.diff(np.arange(n_shards + 1) * len(sources) // n_shards)

    source_by_slot = []
    for n_slots in shard_sizes:
        counts = sample_source_counts(rng, n_slots, available)
        available = available - counts
        source_by_slot.append(
            rng.permutation(np.repeat(np.arange(len(counts)), counts))
        )
    slot_by_draw = np.argsort(np.concatenate(source_by_slot), kind="stable")

    blocks, n_full, keys = (
        draws[name].to_numpy().copy() for name in ("place", "n_full", "key")
    )
    is_full = blocks < n_full
    blocks[is_full] = permute(blocks[is_full], n_full[is_full], keys[is_full])
    return pa.table(
        {
            "shard": np.repeat(run * n_shards + np.arange(n_shards), shard_sizes)[
                slot_by_draw
            ],
            "slot": concat_ranges(np.zeros_like(shard_sizes), shard_sizes)[
                slot_by_draw
            ],
            "source": draws["source"],
            "epoch": draws["epoch"],
            "block": blocks,
            "length": draws["length"],
        }
    )
