"""Minimizer-based suffix sampling that covers every repeated substring of a given length.

Each sliding *window* of that length has an *anchor* (its minimizer): the substring of length
`anchor_bytes` with the smallest hash, taking the leftmost on ties. The anchor depends only on the
window's bytes, so identical windows have identical anchors and adjacent windows usually share one.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from driftwatch.llm.arrays import GOLDEN_RATIO_64, mix64, run_bounds, uncovered_mask
from driftwatch.llm.text import sliding_uint64_view

MAX_WINDOW_BYTES = 2**12

# A rank packs a 16-bit hash above a 16-bit position, so windows are chunked to make positions fit.
_CHUNK_SIZE = 2**15


class AnchoredSuffixes(NamedTuple):
    """Suffixes at anchor positions. `starts` and `ends` span the windows that share each anchor."""

    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Self:
        """Select suffixes by index array, boolean mask or slice."""
        return self._make(column[indexer] for column in self)


@dataclass(frozen=True)
class AnchorSelector:
    """Selects the anchor of each sliding window of `window_bytes` bytes."""

    window_bytes: int

    def __post_init__(self) -> None:
        if not 1 <= self.window_bytes <= MAX_WINDOW_BYTES:
            raise ValueError(f"a repeat has between 1 and {MAX_WINDOW_BYTES} bytes")

    @property
    def anchor_bytes(self) -> int:
        """The length of an anchor in bytes."""
        return self.window_bytes - self.reach

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.window_bytes * 4 // 9

    def expected_suffixes(self, text_bytes: int) -> int:
        """Estimate the number of suffixes sampled from `text_bytes` bytes of text."""
        return 2 * text_bytes // (self.reach + 2)

    def window_starts(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of start positions whose window fits within one space-terminated text."""
        tail_starts = np.maximum(offsets[1:] - self.window_bytes, offsets[:-1])
        return uncovered_mask(tail_starts, offsets[1:], offsets[-1])

    def suffixes(
        self, data: np.ndarray, is_window_start: np.ndarray
    ) -> AnchoredSuffixes:
        """Return the suffixes at the anchors of the windows selected by `is_window_start`."""
        chunks = [(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))]
        for offset in range(0, len(data) - self.window_bytes + 1, _CHUNK_SIZE):
            hashes = self._anchor_hashes(
                data[offset : offset + _CHUNK_SIZE + self.window_bytes - 1]
            )
            anchors = self._leftmost_least(hashes)
            is_valid = is_window_start[offset : offset + len(anchors)]
            runs = run_bounds(anchors, is_valid)
            is_valid_run = is_valid[runs[:-1]]
            first_idx = runs[:-1][is_valid_run]
            last_idx = runs[1:][is_valid_run] - 1
            positions = anchors[first_idx].astype(np.int64)
            ends = offset + last_idx + self.window_bytes
            chunks.append(
                (offset + positions, offset + first_idx, ends, mix64(hashes[positions]))
            )
        return AnchoredSuffixes(*map(np.concatenate, zip(*chunks, strict=True)))

    def surroundings(self, data: np.ndarray, suffixes: AnchoredSuffixes) -> np.ndarray:
        """Return a zero-padded row of window bytes per suffix, with the anchor at index `reach`."""
        width = self.reach + self.window_bytes
        rows = sliding_window_view(np.pad(data, (self.reach, width)), width)[
            suffixes.places
        ]
        offsets = np.arange(-self.reach, self.window_bytes, dtype=np.int16)
        rows *= offsets >= (suffixes.starts - suffixes.places).astype(np.int16)[:, None]
        rows *= offsets < (suffixes.ends - suffixes.places).astype(np.int16)[:, None]
        return rows

    def leading_bytes(self, contexts: np.ndarray) -> np.ndarray:
        """Return each suffix's anchor as a fixed-width byte string that NumPy can compare."""
        anchors = contexts[:, self.reach : self.reach + self.anchor_bytes]
        return np.ascontiguousarray(anchors).view(f"S{self.anchor_bytes}").ravel()

    def _anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        size = self.anchor_bytes
        count = len(data) - self.anchor_bytes + 1
        words = sliding_uint64_view(data) & np.uint64(256 ** min(size, 8) - 1)
        words *= GOLDEN_RATIO_64
        words ^= words >> 32
        hashes = words[:count] * GOLDEN_RATIO_64
        for offset in range(size - 8, 0, -8):
            hashes += words[offset : offset + count]
            hashes *= GOLDEN_RATIO_64
        return hashes

    def _leftmost_least(self, hashes: np.ndarray) -> np.ndarray:
        ranks = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
            len(hashes), dtype=np.uint32
        )
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width += step
        return ranks.astype(np.uint16)
