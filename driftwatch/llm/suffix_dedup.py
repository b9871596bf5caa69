"""Deduplication of passages against earlier documents, using a distributed sparse suffix array.

1. Select only suffixes that start at anchors (see `anchors`) and whose prefix may occur in another
   document. Neither filter causes false negatives.
2. Range-partition the suffixes by prefix using sampled splitters (see `suffix_buckets`).
3. Sort each bucket with multikey quicksort, which places every duplicate next to its source.
4. Run a cross-bucket comparison for candidates whose source may be in another bucket.

Every match is verified by exact byte comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftwatch.llm.anchors import AnchorSelector, AnchoredSuffixes
from driftwatch.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    segment_sums,
    uncovered_mask,
)
from driftwatch.llm.blocks import DocumentBlocks, TaskSizes
from driftwatch.llm.count_min import SKETCH_SCHEMA, CountMinSketch
from driftwatch.llm.suffix_buckets import SUFFIX_SCHEMA, SuffixBuckets, decode_spans
from driftwatch.llm.text import (
    SPANS_TYPE,
    from_flat_bytes,
    to_flat_bytes,
    to_space_delimited_bytes,
    group_spans_by_text,
)

RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove passages of at least `min_bytes` UTF-8 bytes that also occur under a smaller `doc_id`.

    Matches are found in the original input and never span documents. Rows with the same `doc_id`
    are not deduplicated against each other, and a null `doc_id` sorts last. Adds `n_bytes`,
    `n_removed`, `removed_spans` (maximal, half-open byte ranges) and `kept_bytes`. With
    `whole_characters`, partially matched characters are removed in full so the output is valid UTF-8.
    """
    selector = AnchorSelector(min_bytes)

    def sketch_block(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        _, suffixes, doc_ids = _extract_anchored_suffixes(batch, selector)
        return sketch.sketch(block_id, suffixes.hashes, doc_ids)

    def route_candidates(
        block_id: int, batch: pa.RecordBatch, estimates: pa.RecordBatch
    ) -> pa.RecordBatch:
        data, suffixes, doc_ids = _extract_anchored_suffixes(batch, selector)
        candidates = sketch.repeated(suffixes.hashes, doc_ids, estimates)
        return buckets.letters(
            block_id, data, suffixes.take(candidates), doc_ids[candidates]
        )

    def remove_duplicates(batch: pa.RecordBatch, duplicates: pa.RecordBatch) -> list:
        return _remove_spans(batch["text"], *decode_spans(duplicates), whole_characters)

    blocks = DocumentBlocks.of(
        docs, sizes, lambda batch: (batch, len(to_flat_bytes(batch["text"])[0]))
    )
    suffix_count = selector.expected_suffixes(blocks.entries)
    sketch = CountMinSketch.sized_for(docs.sparkSession, suffix_count, sizes)
    buckets = SuffixBuckets.sampled_from(blocks, selector, sizes)
    estimates = sketch.merge(blocks.map(sketch_block, SKETCH_SCHEMA))
    duplicates = buckets.repeats(
        blocks.map_with(estimates, route_candidates, SUFFIX_SCHEMA)
    )
    return blocks.with_columns(duplicates, remove_duplicates, RESULT_SCHEMA)


def _extract_anchored_suffixes(
    batch: pa.RecordBatch, selector: AnchorSelector
) -> tuple[np.ndarray, AnchoredSuffixes, np.ndarray]:
    """Return a block's bytes, its anchored suffixes and the `doc_id` of each suffix."""
    data, bounds = to_space_delimited_bytes(batch["text"])
    suffixes = selector.suffixes(data, selector.window_starts(bounds))
    doc_ids = (
        batch["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    )
    return (
        data,
        suffixes,
        np.repeat(doc_ids, np.diff(np.searchsorted(suffixes.starts, bounds))),
    )


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, whole_characters: bool
) -> list:
    data, bounds = to_space_delimited_bytes(texts)
    if whole_characters:
        # A UTF-8 character has up to three continuation bytes, each of the form 10xxxxxx.
        for _ in range(3):
            starts = starts - (data[starts] >> 6 == 2) * ~np.isin(starts, bounds)
            ends = ends + (data[ends] >> 6 == 2)
    starts, ends = merge_spans(starts, ends)
    keep_mask = uncovered_mask(starts, ends, len(data))
    keep_mask[bounds[1:] - 1] = False
    n_bytes = np.diff(bounds) - 1
    n_removed = segment_sums(ends - starts, np.searchsorted(starts, bounds), np.int64)
    kept_bytes = from_flat_bytes(
        data[keep_mask], lengths_to_offsets(n_bytes - n_removed)
    )
    return [n_bytes, n_removed, group_spans_by_text(starts, ends, bounds), kept_bytes]
