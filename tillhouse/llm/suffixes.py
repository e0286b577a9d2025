"""Task-level steps of the suffix sort: split text into segments and sort their windows.

A window is a suffix truncated to the sort depth. Its anchor (minimizer) is its fixed-length
substring with the smallest hash, so equal windows have equal anchors. Adjacent windows usually
share an anchor and are shuffled together as one text segment.

Each text row has its document's `doc_id` and `variant`, its `start` offset, and its `bytes`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    GOLDEN_GAMMA,
    flag_changed_rows,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    iter_run_bounds,
    mix64,
    to_bytes,
)

Batches = Iterable[pa.RecordBatch]

DOCUMENT_COLUMNS = ["doc_id", "variant"]
POSITION_COLUMNS = [*DOCUMENT_COLUMNS, "start"]
SPAN_COLUMNS = [*POSITION_COLUMNS, "n_windows"]

SPAN_SCHEMA = "doc_id long, variant long, start long, n_windows long"
ANCHOR_SCHEMA = f"{SPAN_SCHEMA}, anchor long"
SEGMENT_SCHEMA = f"{ANCHOR_SCHEMA}, bytes binary"

# Text is hashed in chunks that fit in the CPU cache. Any offset within a chunk fits in the mask.
_CHUNK_BYTES = 1 << 17
_POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_WINDOW = _CHUNK_BYTES

# One digit of the radix sort is a machine word.
_DIGIT_BYTES = 8

_POSITION_SORT_KEYS = [(column, "ascending") for column in POSITION_COLUMNS]


def find_anchors(texts: Batches, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Yield the span and anchor hash of each text segment."""
    for positions, data, offsets in _iter_chunks(texts, window):
        yield _split_into_segments(positions, data, offsets, window, anchor)[0]


def cut_segments(texts: Batches, window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """Yield segments with their `bytes`, set to null if the chunk has an earlier duplicate."""
    for positions, data, offsets in _iter_chunks(texts, window):
        segments, starts = _split_into_segments(
            positions, data, offsets, window, anchor
        )
        lengths = segments["n_windows"].to_numpy() + window - 1
        content = from_bytes(
            data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        segments = segments.append_column("bytes", content).sort_by(_POSITION_SORT_KEYS)
        _, is_duplicate = _find_duplicate_segments(segments)
        deduplicated_bytes = pc.if_else(is_duplicate, None, segments["bytes"])
        yield segments.drop_columns("bytes").append_column("bytes", deduplicated_bytes)


def find_repeats(segments: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield spans of windows seen earlier. `segments` must be sorted by anchor and position."""
    for batch in _rebatch_by_anchor(segments):
        is_first, is_duplicate = _find_duplicate_segments(batch)
        yield batch.select(SPAN_COLUMNS).filter(is_duplicate)
        yield _find_repeated_windows(batch.filter(is_first), window)


def radix_sort(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of `data` by their first `depth` bytes within ascending `groups`.

    Each pass splits the groups by the next digit, most significant first, and drops singleton
    groups. Returns the remaining start offsets and their groups, each of which now holds equal
    windows. The sort is stable.
    """
    all_digits = _radix_digits(data)
    for offset in range(0, depth, _DIGIT_BYTES):
        digits = all_digits[starts + offset] >> 8 * max(
            0, offset + _DIGIT_BYTES - depth
        )
        is_group_start = flag_changed_rows(groups)
        inversions = np.flatnonzero((digits[1:] < digits[:-1]) & ~is_group_start[1:])
        # Most digits are constant within a group, so only sort the groups that are out of order.
        unsorted = np.flatnonzero(np.isin(groups, groups[inversions], kind="table"))
        order = unsorted[np.lexsort((digits[unsorted], groups[unsorted]))]
        starts = starts.copy()
        starts[unsorted], digits[unsorted] = starts[order], digits[order]
        is_group_start |= flag_changed_rows(digits)
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[has_match]
        groups = np.cumsum(is_group_start[has_match])
    return starts, groups


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian integer, which preserves sort order."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def _shift_positions(
    batch: pa.RecordBatch, indices: np.ndarray, shifts: np.ndarray
) -> pa.RecordBatch:
    """Return the positions of the rows at `indices`, with `start` advanced by `shifts`."""
    rows = batch.select(POSITION_COLUMNS).take(indices)
    return rows.select(DOCUMENT_COLUMNS).append_column(
        "start", pc.add(rows["start"], shifts)
    )


def _iter_chunks(
    texts: Batches, window: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield positions, bytes and offsets of text parts. Each window lies in exactly one part."""
    for batch in texts:
        data, offsets = to_bytes(batch["bytes"])
        n_parts = -(-np.maximum(np.diff(offsets) - window + 1, 0) // _CHUNK_BYTES)
        rows = np.repeat(np.arange(batch.num_rows), n_parts)
        shifts = concat_ranges(np.zeros_like(n_parts), n_parts) * _CHUNK_BYTES
        positions, starts = (
            _shift_positions(batch, rows, shifts),
            offsets[rows] + shifts,
        )
        ends = np.minimum(starts + _CHUNK_BYTES + window - 1, offsets[rows + 1])
        part_offsets = lengths_to_offsets(ends - starts)
        for first, last in iter_run_bounds(part_offsets[:-1] // _CHUNK_BYTES):
            parts = [
                data[start:end]
                for start, end in zip(starts[first:last], ends[first:last])
            ]
            yield positions[first:last], np.concatenate(parts), part_offsets[
                first : last + 1
            ] - part_offsets[first]


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding aggregate from `width` to `target_width` items."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _split_into_segments(
    positions: pa.RecordBatch,
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return runs of windows sharing an anchor (leftmost on ties) and their offsets in `data`."""
    hashes = mix64(_radix_digits(data) >> 8 * max(0, _DIGIT_BYTES - anchor))
    for step in _doubling_steps(_DIGIT_BYTES, anchor):
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * GOLDEN_GAMMA + hashes[
            step:
        ]
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor + 1):
        minima = np.minimum(minima[:-step], minima[step:])

    # Windows that would cross into the next part form separate runs, which are dropped.
    valid_ends = offsets[1:] - window + 1
    is_boundary = np.append(flag_changed_rows(minima[: valid_ends[-1]]), True)
    is_boundary[offsets[:-1]] = is_boundary[valid_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    parts = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < valid_ends[parts]
    starts = boundaries[:-1][in_bounds]
    parts = parts[in_bounds]
    segments = (
        _shift_positions(positions, parts, starts - offsets[parts])
        .append_column("n_windows", pa.array(np.diff(boundaries)[in_bounds]))
        .append_column(
            "anchor", pa.array(hashes[minima[starts] & _POSITION_MASK].view(np.int64))
        )
    )
    return segments, starts


def _find_duplicate_segments(segments: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flag first occurrences and duplicates at other positions, given segments in position order.

    A segment from a duplicate input row gets neither flag, as it shares the first one's position.
    """
    content_ids = segments["bytes"].dictionary_encode().indices.to_numpy()
    first = np.unique(content_ids, return_index=True)[1][content_ids]
    columns = (segments[column].to_numpy() for column in POSITION_COLUMNS)
    return first == np.arange(len(first)), np.any(
        [c != c[first] for c in columns], axis=0
    )


def _rebatch_by_anchor(segments: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no anchor is split across batches."""
    buffered = []
    for batch in segments:
        rows = pa.concat_batches([*buffered, batch])
        anchors = rows["anchor"].to_numpy()
        if split_index := np.searchsorted(anchors, anchors[-1]):
            yield rows[:split_index]
        buffered = [rows[split_index:]]
    yield from buffered


def _find_repeated_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    # Equal windows have their anchor at the same offset, so windows are unique within a segment.
    is_group_start = flag_changed_rows(segments["anchor"].to_numpy())
    segments = segments.filter(~(is_group_start & np.roll(is_group_start, -1)))
    data, offsets = to_bytes(segments["bytes"])
    counts = segments["n_windows"].to_numpy()
    is_new_anchor = flag_changed_rows(segments["anchor"].to_numpy())
    starts, groups = radix_sort(
        data,
        concat_ranges(offsets[:-1], counts),
        np.repeat(np.cumsum(is_new_anchor), counts),
        window,
    )
    repeats = np.sort(starts[~flag_changed_rows(groups)])
    rows = np.searchsorted(offsets, repeats, "right") - 1
    run_starts = np.flatnonzero(
        flag_changed_rows(rows, repeats - np.arange(len(repeats)))
    )
    spans = _shift_positions(
        segments, rows[run_starts], repeats[run_starts] - offsets[rows[run_starts]]
    )
    return spans.append_column(
        "n_windows", pa.array(np.diff(run_starts, append=len(repeats)))
    )
