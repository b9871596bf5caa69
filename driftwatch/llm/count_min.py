"""A sharded count-min sketch that scales with the corpus and is never loaded or sent in full.

The upper 32 bits of a key's hash select the shard, and the lower 32 bits select one counter in each
of its rows. Per-block sketches are almost empty, so they are shuffled in sparse form. Each shard
merges them into dense counters and replies to every block with that block's keys whose estimated
count exceeds one. The sketch never underestimates, so no duplicate key is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from driftwatch.llm.arrays import mix64, run_bounds
from driftwatch.llm.blocks import (
    TaskSizes,
    process_shard_messages,
    content,
    message_schema,
    pack_messages,
    entry_senders,
)
from driftwatch.llm.tasks import Batches

SKETCH_SCHEMA = message_schema("cells", "counts")

# Four rows with four counters per key give a false positive rate of about 1 in 400.
DEPTH = 4
COUNTERS_PER_KEY = 4.0


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: each shard has `DEPTH` rows of `width` counters."""

    shards: int
    width: int

    @classmethod
    def sized_for(
        cls,
        spark: SparkSession,
        n_keys: int,
        sizes: TaskSizes,
        counters_per_key: float = COUNTERS_PER_KEY,
    ) -> Self:
        """Size a sketch so that its false positive rate is independent of the number of keys."""
        n_shards = sizes.shards(spark, n_keys)
        return cls(n_shards, int(counters_per_key * n_keys / n_shards) + 1)

    def sketch(
        self, block_id: int, hashes: np.ndarray, owner_ids: np.ndarray
    ) -> pa.RecordBatch:
        """Encode a block's sketch as messages. Each key counts once per owner, capped at two."""
        _, _, addresses, is_duplicate = self._tally(hashes, owner_ids)
        counts = is_duplicate.astype(np.uint8) + 1
        return pack_messages(
            addresses >> 32, block_id, cells=addresses.astype(np.uint32), counts=counts
        )

    def merge(self, sketches_df: DataFrame) -> DataFrame:
        """Merge the per-block sketches and return the replies consumed by `repeated`."""
        return process_shard_messages(
            sketches_df, self.shards, self._merge_shard, message_schema("cells")
        )

    def repeated(
        self, hashes: np.ndarray, owner_ids: np.ndarray, replies: pa.RecordBatch
    ) -> np.ndarray:
        """Return a mask of the block's sketched keys whose estimated count exceeds one."""
        order, bounds, addresses, is_duplicate = self._tally(hashes, owner_ids)
        shard_ids = entry_senders(replies, "cells", np.uint32).astype(np.uint64)
        flagged_addresses = shard_ids << 32 | content(replies, "cells", np.uint32)
        is_duplicate[np.searchsorted(addresses, flagged_addresses)] = True
        mask = np.empty(len(hashes), bool)
        mask[order] = np.repeat(is_duplicate, np.diff(bounds))
        return mask

    def _tally(
        self, hashes: np.ndarray, owner_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        shard_ids = (hashes >> 32) * np.uint64(self.shards) >> 32
        addresses = shard_ids << 32 | hashes.astype(np.uint32)
        order = np.argsort(addresses)
        addresses = addresses[order]
        owner_ids = owner_ids[order]
        bounds = run_bounds(addresses)
        owner_changes = np.cumsum(np.diff(owner_ids, prepend=0) != 0)
        return (
            order,
            bounds,
            addresses[bounds[:-1]],
            owner_changes[bounds[1:] - 1] > owner_changes[bounds[:-1]],
        )

    def _merge_shard(self, shard: int, passes: Iterator[Batches]) -> Batches:
        counters = np.zeros((DEPTH, self.width), np.uint32)
        for messages in next(passes):
            hashes = mix64(content(messages, "cells", np.uint32))
            counts = content(messages, "counts", np.uint8).astype(np.uint32)
            for row in range(DEPTH):
                np.add.at(counters[row], self._columns(hashes, row), counts)
        for messages in next(passes):
            cells = content(messages, "cells", np.uint32)
            hashes = mix64(cells)
            candidates = np.flatnonzero(content(messages, "counts", np.uint8) == 1)
            for row in range(DEPTH):
                candidates = candidates[
                    counters[row][self._columns(hashes[candidates], row)] > 1
                ]
            yield pack_messages(
                entry_senders(messages, "cells", np.uint32)[candidates],
                shard,
                cells=cells[candidates],
            )

    def _columns(self, hashes: np.ndarray, row: int) -> np.ndarray:
        row_hashes = (hashes + np.uint64(row) * (hashes >> 32)) & np.uint64(2**32 - 1)
        return (row_hashes * np.uint64(self.width) >> 32).view(np.int64)
