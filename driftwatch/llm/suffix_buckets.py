"""Sorting suffixes in buckets between sampled splitters, to find which repeat an earlier text.

Suffixes that begin like a splitter are dealt over all the buckets beside it, so a passage that is
in millions of documents burdens none of them. Each bucket settles what it can see. Of the windows
that other buckets may hold too, it hands on its earliest, to be compared across the boundaries.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from driftwatch.llm.anchors import AnchorSelector, AnchoredSuffixes
from driftwatch.llm.arrays import (
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    run_minimum,
    slice_by_size,
)
from driftwatch.llm.blocks import (
    DocumentBlocks,
    TaskSizes,
    process_shard_messages,
    content,
    message_schema,
    pack_messages,
    entry_senders,
)
from driftwatch.llm.multikey_quicksort import multikey_quicksort
from driftwatch.llm.tasks import Batches
from driftwatch.llm.text import to_flat_bytes
from driftwatch.session import collect_bounded

# Splitters travel with every task. Beyond so many ranges, each is cut further by a hash.
MAX_RANGES = 2**14
SAMPLES_PER_RANGE = 32

_SUFFIX_FIELDS = ("surroundings", "doc_ids", "places", "extents")
_UNRESOLVED_FIELDS = ("windows", "doc_ids", "blocks")
_BUCKET_RESULT_SCHEMA = message_schema("spans", *_UNRESOLVED_FIELDS)
_SPAN_DTYPE = np.dtype([("start", np.int32), ("length", np.int16)])

SUFFIX_SCHEMA = message_schema(*_SUFFIX_FIELDS)


class _BucketedSuffixes(NamedTuple):
    """Suffixes as their bucket gets them. `extents` bound their windows, counted from `places`."""

    surroundings: np.ndarray
    doc_ids: np.ndarray
    blocks: np.ndarray
    places: np.ndarray
    extents: np.ndarray

    @classmethod
    def opened(cls, packed: pa.RecordBatch) -> Self:
        letters = _recode_messages(packed, zstandard.ZstdDecompressor().decompress)
        places = content(letters, "places", np.int32)
        return cls(
            content(letters, "surroundings", np.uint8).reshape(len(places), -1),
            content(letters, "doc_ids", np.int64),
            entry_senders(letters, "places", np.int32),
            places,
            content(letters, "extents", np.int16).reshape(-1, 2),
        )

    def take(self, chosen: np.ndarray | slice) -> Self:
        return self._make(column[chosen] for column in self)


@dataclass(frozen=True)
class SuffixBuckets:
    """Ranges of leading bytes, each cut into `fan` buckets. One sort takes `capacity` suffixes."""

    anchoring: AnchorSelector
    splitters: np.ndarray
    fan: int
    capacity: int

    @classmethod
    def sampled_from(
        cls, blocks: DocumentBlocks, anchoring: AnchorSelector, sizes: TaskSizes
    ) -> Self:
        """Takes the splitters from the anchors of windows drawn evenly from all the text."""
        # A suffix is heavier than a counter, and buckets are planned to be at most half full.
        capacity = max(sizes.shard_entries // 2, 1)
        load = 4 * anchoring.expected_suffixes(blocks.entries)
        wanted = sizes.shards(blocks.stored.sparkSession, load)
        fan = math.ceil(wanted / MAX_RANGES)
        range_count = math.ceil(wanted / fan)
        samples = SAMPLES_PER_RANGE * range_count
        rate = samples / max(blocks.entries, samples)

        def drawn(block: int, rows: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {"anchor": _sample_anchors(rows["text"], anchoring, rate, block)}
            )

        found = collect_bounded(
            blocks.map(drawn, "anchor binary"), 8 * samples, "sampled suffixes"
        )
        sample = np.sort(
            np.array([bytes(row[0]) for row in found], f"S{anchoring.anchor_bytes}")
        )
        ranks = np.arange(1, range_count if found else 0) * len(sample) // range_count
        return cls(anchoring, sample[ranks], fan, capacity)

    @property
    def count(self) -> int:
        """The number of buckets."""
        return (len(self.splitters) + 1) * self.fan

    def letters(
        self,
        block: int,
        data: np.ndarray,
        suffixes: AnchoredSuffixes,
        doc_ids: np.ndarray,
    ) -> pa.RecordBatch:
        """Deals a block's suffixes to their buckets, a bounded number at a time."""
        starts = range(0, max(len(doc_ids), 1), self.capacity)
        parts = (slice(start, start + self.capacity) for start in starts)
        return pa.concat_batches(
            [
                self._letters(block, data, suffixes.take(some), doc_ids[some])
                for some in parts
            ]
        )

    def repeats(self, letters: DataFrame) -> DataFrame:
        """Letters that tell each block which of its spans a smaller `doc_id` holds too."""
        verdicts = process_shard_messages(
            letters, self.count, self._sort, _BUCKET_RESULT_SCHEMA, readings=1
        )
        return process_shard_messages(
            verdicts, self.count, self._compare_across, message_schema("spans")
        )

    def _sort(self, bucket: int, readings: Iterator[Batches]) -> Batches:
        """Finds a bucket's repeats. If it overflows, its parts are compared like buckets."""
        held, overflowed = [], False
        for letters in next(readings):
            sizes = np.array(
                [*map(zstandard.frame_content_size, letters["places"].to_pylist())]
            )
            for some in slice_by_size(
                sizes // np.int32().itemsize, self.capacity // 4 + 1
            ):
                if sum(len(part.places) for part in held) >= self.capacity:
                    overflowed = True
                    yield from self._sort_suffixes(bucket, held, overflowed)
                held.append(_BucketedSuffixes.opened(letters[some]))
        yield from self._sort_suffixes(bucket, held, overflowed)

    def _compare_across(self, shard: int, readings: Iterator[Batches]) -> Batches:
        """Settles the windows that several buckets may hold, and passes on what they settled."""
        size = self.anchoring.window_bytes
        windows = np.zeros((0, size), np.uint8)
        firsts = np.zeros(0, np.int64)
        for letters in next(readings):
            windows = np.vstack(
                [windows, content(letters, "windows", np.uint8).reshape(-1, size)]
            )
            doc_ids = np.append(firsts, content(letters, "doc_ids", np.int64))
            order, equals = multikey_quicksort(windows)
            windows = windows[order[equals[:-1]]]
            firsts = np.minimum.reduceat(doc_ids[order], equals[:-1])
        for letters in next(readings):
            yield _build_replies(letters.filter(letters["windows"].is_null()))
            rest, string = letters.drop_null(), f"S{size}"
            ranks = np.searchsorted(
                windows.view(string).ravel(), content(rest, "windows", string)
            )
            is_copy = content(rest, "doc_ids", np.int64) > firsts[ranks]
            blocks = content(rest, "blocks", np.int64)
            spans = content(rest, "spans", _SPAN_DTYPE)
            yield pack_messages(blocks[is_copy], shard, spans=spans[is_copy])

    def _letters(
        self,
        block: int,
        data: np.ndarray,
        suffixes: AnchoredSuffixes,
        doc_ids: np.ndarray,
    ) -> pa.RecordBatch:
        surroundings = self.anchoring.surroundings(data, suffixes)
        lowest, highest = self._ranges(self.anchoring.leading_bytes(surroundings))
        draws = np.where(
            highest > lowest, mix64(suffixes.places + block), suffixes.hashes
        )
        choices = (highest - lowest + 1) * self.fan
        extents = (
            np.column_stack([suffixes.starts, suffixes.ends]) - suffixes.places[:, None]
        )
        letters = pack_messages(
            lowest * self.fan + draws.astype(np.uint32) % choices,
            block,
            surroundings=surroundings,
            doc_ids=doc_ids,
            places=suffixes.places.astype(np.int32),
            extents=extents.astype(np.int16),
        )
        # The shuffle's own codec gains little on snippets of text.
        return _recode_messages(letters, zstandard.ZstdCompressor(level=1).compress)

    def _ranges(self, anchors: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(self.splitters, anchors, side) for side in ("left", "right")
        ]

    def _sort_suffixes(
        self, bucket: int, held: list[_BucketedSuffixes], overflowed: bool
    ) -> Batches:
        """Empties `held`. A suffix that equals an earlier document's loses all its windows."""
        suffixes = _BucketedSuffixes(*map(np.concatenate, zip(*held, strict=True)))
        held.clear()
        before, onward = np.hsplit(suffixes.surroundings, [self.anchoring.reach])
        order, equals = multikey_quicksort(
            np.hstack([onward, before, suffixes.extents.view("u1")])
        )
        doc_ids = suffixes.doc_ids[order]
        is_copy = doc_ids > run_minimum(doc_ids, equals)
        copies = order[is_copy]
        spans = _encode_spans(*(suffixes.places[copies] + suffixes.extents[copies].T))
        yield _build_resolved_messages(bucket, suffixes.blocks[copies], spans)

        # The others can share single windows, with suffixes that have the same leading bytes.
        suffixes = suffixes.take(order[~is_copy])
        anchors = self.anchoring.leading_bytes(suffixes.surroundings)
        runs = run_bounds(anchors)
        on_boundary = np.less(*self._ranges(anchors[runs[:-1]])) | overflowed
        matters = on_boundary | (np.diff(runs) > 1)
        firsts, counts, on_boundary = (
            c[matters] for c in (runs[:-1], np.diff(runs), on_boundary)
        )
        limit = self.capacity // (self.anchoring.reach + 1) + 1
        for some in slice_by_size(counts, limit):
            members = concat_ranges(firsts[some], counts[some])
            is_open = np.repeat(
                on_boundary[some] | (counts[some] > limit), counts[some]
            )
            for start in range(0, len(members), 2 * limit):
                part = slice(start, start + 2 * limit)
                yield from self._sort_windows(
                    bucket, suffixes.take(members[part]), is_open[part]
                )

    def _sort_windows(
        self, bucket: int, suffixes: _BucketedSuffixes, is_open: np.ndarray
    ) -> Batches:
        """Decides window by window, and hands on the first ones of the suffixes that are open."""
        size, (first, end) = self.anchoring.window_bytes, suffixes.extents.T.astype(
            np.int64
        )
        counts = end - first - size + 1
        owner = segment_ids(counts)
        shift = concat_ranges(first, counts)
        shifted = sliding_window_view(suffixes.surroundings, size, axis=1)
        windows = shifted[owner, shift + self.anchoring.reach]
        order, equals = multikey_quicksort(windows)
        starts = suffixes.places[owner] + shift
        doc_ids = suffixes.doc_ids[owner]
        blocks = suffixes.blocks[owner]
        is_copy = np.empty(len(order), bool)
        is_copy[order] = doc_ids[order] > run_minimum(doc_ids[order], equals)
        runs = run_bounds(owner, is_copy)
        firsts = runs[:-1][is_copy[runs[:-1]]]
        lasts = runs[1:][is_copy[runs[:-1]]] - 1
        yield _build_resolved_messages(
            bucket, blocks[firsts], _encode_spans(starts[firsts], starts[lasts] + size)
        )

        left = np.flatnonzero(is_open[owner] & ~is_copy)
        yield pack_messages(
            mix64(windows[left] @ mix64(np.arange(size) + 1)) % np.uint64(self.count),
            bucket,
            spans=_encode_spans(starts[left], starts[left] + size),
            windows=windows[left],
            doc_ids=doc_ids[left],
            blocks=blocks[left],
        )


def decode_spans(repeats: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the spans that the letters from `Buckets.repeats` name."""
    spans = content(repeats, "spans", _SPAN_DTYPE)
    starts = spans["start"].astype(np.int64)
    return starts, starts + spans["length"]


def _sample_anchors(
    texts: pa.Array, anchoring: AnchorSelector, rate: float, seed: int
) -> pa.Array:
    data, bounds = to_flat_bytes(texts)
    size = anchoring.window_bytes
    random = np.random.default_rng(seed)
    reached = lengths_to_offsets(np.maximum(np.diff(bounds) - size + 1, 0))
    draws = random.integers(
        max(reached[-1], 1), size=random.binomial(reached[-1], rate)
    )
    text = np.searchsorted(reached, draws, "right") - 1
    windows = data[
        concat_ranges(bounds[text] + draws - reached[text], np.full(len(draws), size))
    ]
    suffixes = anchoring.suffixes(windows, np.arange(len(windows)) % size == 0)
    anchors = anchoring.leading_bytes(anchoring.surroundings(windows, suffixes))
    return pa.array(anchors.tolist(), pa.binary())


def _recode_messages(
    letters: pa.RecordBatch, recode: Callable[[bytes], bytes]
) -> pa.RecordBatch:
    contents = {
        name: [*map(recode, letters[name].to_pylist())] for name in _SUFFIX_FIELDS
    }
    return pa.record_batch(
        {name: letters[name] for name in ("addressee", "sender")} | contents
    )


def _encode_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = np.empty(len(starts), _SPAN_DTYPE)
    spans["start"], spans["length"] = starts, ends - starts
    return spans


def _build_resolved_messages(
    bucket: int, blocks: np.ndarray, spans: np.ndarray
) -> pa.RecordBatch:
    """Letters that the comparison across boundaries only has to return, to the spans' blocks."""
    letters = _build_replies(pack_messages(blocks, bucket, spans=spans))
    for name in _UNRESOLVED_FIELDS:
        letters = letters.append_column(name, pa.nulls(letters.num_rows))
    return letters


def _build_replies(letters: pa.RecordBatch) -> pa.RecordBatch:
    swapped = letters.select(["sender", "addressee", "spans"])
    return swapped.rename_columns(["addressee", "sender", "spans"])
