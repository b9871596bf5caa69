"""NumPy helpers for ragged arrays, stored as a flat array of values plus offsets.

Segment `i` is `values[offsets[i]:offsets[i + 1]]`, as in Arrow's list layout.
"""

from collections.abc import Iterator

import numpy as np

# The multipliers of the SplitMix64 finaliser, and its increment (2**64 over the golden ratio).
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_TABLE_SLOTS_PER_VALUE = 4


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser, so each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Return the sum of each segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def distinct_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of a non-negative integer array.

    Uses a lookup table, and falls back to sorting only if the values are too sparse.
    """
    size = values.max(initial=0) + 1
    if size > _TABLE_SLOTS_PER_VALUE * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(size, bool)
    index_by_value = np.empty(size, np.int32)
    is_present[values] = True
    distinct = np.flatnonzero(is_present)
    index_by_value[distinct] = np.arange(len(distinct))
    return distinct, index_by_value.take(values)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def run_minimum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum of each run, repeated for every value in the run."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose size exceeds `limit` by at most their last item."""
    offsets = run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, offsets, offsets[1:])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is True outside the given sorted, disjoint spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:] * GOLDEN_RATIO_64
        width += step
    return mix64(hashes)
