"""Flat-array representations of text batches as bytes, words or characters."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftwatch.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    slice_by_size,
    segment_sums,
)

SPACE = ord(" ")
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Added to each row's text length so that a byte limit also bounds the row count.
ROW_OVERHEAD_BYTES = 64

_GOLDEN_RATIO_32 = np.uint32(GOLDEN_RATIO_64 >> 32)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_flat_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts like `to_flat_bytes`, appending a space to each as a delimiter."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    return to_flat_bytes(pc.binary_join_element_wise(filled, empty, space))


def row_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's byte length plus the per-row overhead, for size-based chunking."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` bytes without splitting individual texts."""
    return (texts[chunk] for chunk in slice_by_size(row_sizes(texts), chunk_bytes))


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Group sorted flat-array spans into one list per text, with offsets relative to that text."""
    list_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(list_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words. In `data`, exactly one space follows each word."""

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: np.ndarray | None = None) -> Self:
        """Split on ASCII whitespace, first mapping each byte through `translation_table` if given."""
        data, bounds = to_space_delimited_bytes(texts)
        if translation_table is not None:
            data = translation_table.take(data)
        is_whitespace = (data == SPACE) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts, ends = transitions[::2], transitions[1::2]
        is_whitespace[ends] = False
        data = data[~is_whitespace]
        offsets = lengths_to_offsets(ends - starts + 1)
        data[offsets[1:] - 1] = SPACE
        return cls(data, offsets, np.searchsorted(starts, bounds))

    @classmethod
    def of_data(cls, data: np.ndarray) -> Self:
        """Build from a single text in which each word is already followed by exactly one space."""
        offsets = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(data, offsets, np.array([0, len(offsets) - 1]))

    def as_arrow(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return from_flat_bytes(self.data, self.offsets)

    def of_text(self, index: int) -> bytes:
        """Return the words of the text at `index`, each with its trailing space."""
        start, end = self.offsets[self.bounds[index : index + 2]]
        return self.data[start:end].tobytes()

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each `length`-word window within a text, and per-text bounds."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)

    def hashes(self, lanes: int = 1) -> list[np.ndarray]:
        """Compute `lanes` independent 64-bit hashes of each word."""
        lengths = np.diff(self.offsets)
        chunk_counts = (lengths + 7) // 8
        remaining_bytes = np.repeat(lengths, chunk_counts) - 8 * concat_ranges(
            0, chunk_counts
        )
        chunks = sliding_uint64_view(self.data)[
            np.repeat(self.offsets[1:], chunk_counts) - remaining_bytes
        ]
        chunks <<= (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        chunks, bounds = mix64(chunks), lengths_to_offsets(chunk_counts)
        salts = (
            (remaining_bytes * lanes + lane).astype(np.uint64) * GOLDEN_RATIO_64
            for lane in range(lanes)
        )
        return [segment_sums(mix64(chunks + salt), bounds, np.uint64) for salt in salts]


@dataclass(frozen=True)
class Characters:
    """Code points of texts padded with a space on each side. C0 control characters become spaces."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Decode texts into code points. The input must not contain nulls."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return cls(
            np.maximum(code_points, SPACE),
            lengths_to_offsets(np.fromiter(map(len, padded), np.int64)),
        )

    def gram_buckets(
        self, ngram_sizes: range, hash_bits: int, in_words: bool = False
    ) -> Iterator[np.ndarray]:
        """For each n-gram size, yield the hash bucket of the n-gram starting at each position.

        Bucket 0 marks an invalid n-gram: one that extends past the end of its text or, with
        `in_words`, contains an interior space.
        """
        count = len(self.points)
        code_points = np.concatenate(
            [self.points, np.zeros(ngram_sizes.stop, np.uint32)]
        )
        hashes = np.zeros(count, np.uint32)
        is_valid = np.ones(count, bool)
        for size in range(1, ngram_sizes.stop):
            hashes ^= code_points[size - 1 :][:count]
            hashes *= _GOLDEN_RATIO_32
            if size in ngram_sizes:
                yield np.maximum(hashes >> (32 - hash_bits), 1) * is_valid
            is_valid[np.maximum(self.bounds[1:] - size, 0)] = False
            if in_words and size > 1:
                is_valid &= code_points[size - 1 :][:count] != SPACE
