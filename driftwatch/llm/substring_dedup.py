"""Deduplication of word windows with a count-min sketch prefilter.

The first pass adds every window in the corpus to the sketch. The second groups only the candidate
duplicates by a 128-bit digest of their words, which eliminates the sketch's false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from driftwatch.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    run_bounds,
    segment_sums,
    uncovered_mask,
    window_hashes,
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
from driftwatch.llm.count_min import COUNTERS_PER_KEY, SKETCH_SCHEMA, CountMinSketch
from driftwatch.llm.tasks import Batches
from driftwatch.llm.text import (
    SPANS_TYPE,
    Words,
    from_flat_bytes,
    to_flat_bytes,
    group_spans_by_text,
)

RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string"
)


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 35,
    *,
    counters_per_window: float = COUNTERS_PER_KEY,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    the first, those within one document and those in duplicate rows. Texts shorter than a window
    keep all their words, and `doc_id` is ignored. Adds `n_words`, `n_removed`, `removed_spans`
    (half-open word offsets) and `kept_text` (the remaining words, joined by single spaces).

    Lowering `counters_per_window` shifts work to the second pass without changing the result. A
    false match requires a digest collision, with probability below 10**-12 for 10**13 windows.
    """
    if window_words < 1:
        raise ValueError("a window holds at least one word")

    def count_windows(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        return batch, len(Words.of(batch["text"]).windows(window_words)[0])

    def sketch_block(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        positions, digest_halves = _compute_window_digests(batch["text"], window_words)
        return sketch.sketch(block_id, next(digest_halves), positions)

    def find_candidates(
        block_id: int, batch: pa.RecordBatch, estimates: pa.RecordBatch
    ) -> pa.RecordBatch:
        positions, (upper, lower) = _compute_window_digests(batch["text"], window_words)
        candidates = sketch.repeated(upper, positions, estimates)
        digests = np.column_stack([upper[candidates], lower[candidates]])
        return _build_candidate_messages(
            block_id, digests, positions[candidates], sketch.shards
        )

    def remove_duplicates(batch: pa.RecordBatch, duplicates: pa.RecordBatch) -> list:
        return _remove_windows(
            batch["text"], content(duplicates, "places", np.int32), window_words
        )

    blocks = DocumentBlocks.of(docs, sizes, count_windows)
    sketch = CountMinSketch.sized_for(
        docs.sparkSession, blocks.entries, sizes, counters_per_window
    )
    estimates = sketch.merge(blocks.map(sketch_block, SKETCH_SCHEMA))
    messages = blocks.map_with(
        estimates, find_candidates, message_schema("digests", "counts", "places")
    )
    duplicates = process_shard_messages(
        messages,
        sketch.shards,
        _confirm_duplicates,
        message_schema("places"),
        readings=1,
    )
    return blocks.with_columns(duplicates, remove_duplicates, RESULT_SCHEMA)


def _compute_window_digests(
    texts: pa.Array, window_words: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the window start positions and a lazy iterator over the two digest halves."""
    words = Words.of(texts)
    positions, _ = words.windows(window_words)
    return positions, (
        window_hashes(hashes, window_words)[positions]
        for hashes in words.hashes(lanes=2)
    )


def _flag_duplicate_digests(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: each digest's first occurrence, and digests that occur more than once."""
    order = np.lexsort(digests.T)
    bounds = run_bounds(*digests[order].T)
    is_first, is_duplicate = np.zeros((2, len(digests)), bool)
    is_first[order[bounds[:-1]]] = True
    is_duplicate[order] = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    return is_first, is_duplicate


def _build_candidate_messages(
    block_id: int, digests: np.ndarray, positions: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Route each digest to its shard once, spreading later occurrences evenly with zeroed digests."""
    is_first, is_duplicate = _flag_duplicate_digests(digests)
    target_shards = np.where(
        is_first, digests[:, 1], positions.astype(np.uint64)
    ) % np.uint64(num_shards)
    return pack_messages(
        target_shards,
        block_id,
        digests=digests * is_first[:, None],
        counts=is_duplicate.astype(np.uint8) + 1,
        places=positions.astype(np.int32),
    )


def _confirm_duplicates(shard: int, readings: Iterator[Batches]) -> Batches:
    """Send each block the positions of its confirmed duplicate windows."""
    buffered = []
    for messages in next(readings):
        digests = content(messages, "digests", np.uint64).reshape(-1, 2)
        block_ids = entry_senders(messages, "places", np.int32)
        positions = content(messages, "places", np.int32)
        is_first, is_duplicate = _flag_duplicate_digests(digests)
        is_duplicate |= content(messages, "counts", np.uint8) > 1
        yield pack_messages(
            block_ids[is_duplicate], shard, places=positions[is_duplicate]
        )
        buffered.append(
            (
                digests[is_first],
                block_ids[is_first],
                positions[is_first],
                is_duplicate[is_first],
            )
        )
    digests, block_ids, positions, already_emitted = map(
        np.concatenate, zip(*buffered, strict=True)
    )
    if len(buffered) > 1:
        is_duplicate = _flag_duplicate_digests(digests)[1] & ~already_emitted
        yield pack_messages(
            block_ids[is_duplicate], shard, places=positions[is_duplicate]
        )


def _remove_windows(texts: pa.Array, positions: np.ndarray, window_words: int) -> list:
    words = Words.of(texts)
    # Leave a one-position gap between texts so that spans from adjacent texts are never merged.
    padded_bounds = words.bounds + np.arange(len(words.bounds))
    padded_positions = positions + np.searchsorted(words.bounds, positions, "right") - 1
    starts, ends = merge_spans(padded_positions, padded_positions + window_words)
    padding = np.searchsorted(padded_bounds, starts, "right") - 1
    keep_mask = uncovered_mask(starts - padding, ends - padding, words.bounds[-1])
    n_words = np.diff(words.bounds)
    n_kept = segment_sums(keep_mask, words.bounds, np.int64)
    data, offsets = to_flat_bytes(words.as_arrow().filter(keep_mask))
    kept_texts = pc.binary_slice(
        from_flat_bytes(data, offsets[lengths_to_offsets(n_kept)]), 0, -1
    )
    spans = group_spans_by_text(starts, ends, padded_bounds)
    return [n_words, n_words - n_kept, spans, kept_texts.view(pa.large_string())]
