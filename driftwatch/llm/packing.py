"""Pack documents into bounded-length token sequences in document ID order."""

import math
from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import concat_ranges
from driftwatch.llm.examples import hash_to_uniform
from driftwatch.llm.tasks import (
    Batches,
    broadcast,
    rebatch_by_text_bytes,
    repartition_by_shard,
    map_shards,
    sanitized_text,
)
from driftwatch.llm.text import ROW_OVERHEAD_BYTES, from_flat_bytes
from driftwatch.llm.token_ids import TokenEncoder
from driftwatch.operators.ordered import with_bins
from driftwatch.session import collect_bounded
from driftwatch.sources import files

CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,"
    " offset long"
)

# Shard boundaries are collected to the driver. Past this limit, shards grow and are streamed.
MAX_SHARDS = 2**15

_MIN_SHARDS, _MIN_SHARD_BYTES = 8, 2**21
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class SplitPenalties:
    """Costs of splitting a document, in padding tokens. Splits between documents are free.

    Sentences longer than `long_sentence` tokens may also be split every `forced_step` tokens.
    """

    between_sentences: int = 4
    inside_sentence: int = 24
    long_sentence: int = 64
    forced_step: int = 8


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of up to `capacity` tokens.

    Splits are optimal within each batch of `run_bytes` of text.
    """

    capacity: int = 2048
    end_id: int = 1
    penalties: SplitPenalties = SplitPenalties()
    run_bytes: int = 12 * 2**20

    def pack(self, docs: DataFrame, tokenizer_file: str) -> DataFrame:
        """Tokenize and pack documents, returning one row per document chunk in a sequence.

        Each document is encoded as its token IDs followed by `end_id`, so an empty document is just
        `end_id`. A chunk holds `length` of the document's `doc_tokens` tokens beginning at `start`,
        stored as little-endian 32-bit `ids`, and is placed at `offset` in its sequence. Sequence
        IDs increase with `doc_id` but are not contiguous. Null document IDs sort first, and rows
        with the same ID are all packed, ordered by text. The result is independent of the input
        partitioning.
        """
        spark = docs.sparkSession
        encoder_bc = broadcast(
            spark, TokenEncoder(files.read_text(spark, tokenizer_file))
        )

        def pack_shard(shard: int, batches: Batches) -> Batches:
            next_sequence_id = shard << 32
            for batch in rebatch_by_text_bytes(batches, self.run_bytes):
                chunks = self._pieces(batch, encoder_bc.value, next_sequence_id)
                next_sequence_id = chunks["sequence_id"][-1].as_py() + 1
                yield chunks

        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().alias("text")
        )
        boundaries = self._shard_edges(docs)
        range_key = F.coalesce(F.col("doc_id").cast("double"), F.lit(-math.inf))
        sharded = with_bins(
            texts.withColumn("place", range_key), {"place": boundaries}
        ).drop("place")
        repartitioned = repartition_by_shard(sharded, "place_bin", len(boundaries) + 1)
        return map_shards(
            repartitioned, ["place_bin", "doc_id", "text"], pack_shard, CHUNK_SCHEMA
        )

    def _shard_edges(self, docs: DataFrame) -> list[float]:
        """Return `doc_id` boundaries for similarly sized shards, most of which fit in one batch."""
        row_bytes = (
            F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
            + ROW_OVERHEAD_BYTES
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        target_shards = math.ceil(1.5 * total_bytes / self.run_bytes)
        num_shards = min(
            max(target_shards, min(total_bytes // _MIN_SHARD_BYTES, _MIN_SHARDS)),
            MAX_SHARDS,
        )
        num_samples = num_shards * _SAMPLES_PER_SHARD
        sampled_ids = docs.filter(
            hash_to_uniform("doc_id") * (total_bytes / num_samples) < row_bytes
        ).select("doc_id")
        rows = collect_bounded(
            sampled_ids.dropna().distinct(), 4 * num_samples, "sampled ids"
        )
        ids = sorted(float(row[0]) for row in rows)
        boundaries = {
            ids[shard * len(ids) // num_shards]
            for shard in range(1, num_shards if ids else 0)
        }
        return sorted(boundaries) or [float(2**64)]

    def _pieces(
        self, batch: pa.RecordBatch, encoder: TokenEncoder, first_sequence_id: int
    ) -> pa.RecordBatch:
        text_ids, text_bounds = encoder.encode(batch["text"])
        token_ids = np.insert(text_ids, text_bounds[1:], self.end_id).astype(
            "<u4", copy=False
        )
        doc_bounds = text_bounds + np.arange(len(text_bounds))
        ends_sentence = np.insert(
            encoder.ends_sentence(text_ids), text_bounds[1:], True
        )
        # Only the last of several consecutive sentence terminators counts as a boundary.
        ends_sentence[:-1] &= ~ends_sentence[1:]
        ends_sentence[doc_bounds[1:] - 1] = True
        positions, costs = self._candidates(
            np.flatnonzero(ends_sentence) + 1, doc_bounds
        )
        splits = find_optimal_splits(positions, costs, self.capacity)

        chunk_bounds = np.union1d(splits, doc_bounds)
        starts = chunk_bounds[:-1]
        doc_idx, sequence_idx = (
            np.searchsorted(bounds, starts, "right") - 1
            for bounds in (doc_bounds, splits)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts - doc_bounds[doc_idx],
                "length": np.diff(chunk_bounds),
                "ids": from_flat_bytes(token_ids, chunk_bounds * token_ids.itemsize),
                "doc_tokens": np.diff(doc_bounds)[doc_idx],
                "sequence_id": first_sequence_id + sequence_idx,
                "offset": starts - splits[sequence_idx],
            }
        )

    def _candidates(
        self, sentence_ends: np.ndarray, doc_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate split positions, at most `capacity` tokens apart, and their costs."""
        penalties = self.penalties
        lengths = np.diff(sentence_ends, prepend=0)
        step = min(penalties.forced_step, self.capacity)
        is_long = lengths > min(penalties.long_sentence, self.capacity)
        counts = np.where(is_long, -(-lengths // step), 1)
        steps_from_end = np.repeat(counts, counts) - 1 - concat_ranges(0, counts)
        positions = np.repeat(sentence_ends, counts) - step * steps_from_end
        costs = np.where(
            steps_from_end > 0, penalties.inside_sentence, penalties.between_sentences
        )
        costs[np.searchsorted(positions, doc_bounds[1:])] = 0
        return positions, costs


def find_optimal_splits(
    positions: np.ndarray, costs: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the splits from 0 to the last position that minimize padding plus split costs.

    `positions` must be ascending. Total padding is `capacity` per sequence minus the fixed token
    count, so the optimal path to a position extends the cheapest path ending at most `capacity`
    tokens before it. A monotonic queue keeps this sliding-window minimum at its front.
    """
    queue, backpointers = deque([(0, 0, -1)]), []
    for i, (position, cost) in enumerate(
        zip(positions.tolist(), costs.tolist(), strict=True)
    ):
        while queue[0][1] < position - capacity:
            queue.popleft()
        min_cost, _, prev_idx = queue[0]
        total_cost = min_cost + capacity + cost
        backpointers.append(prev_idx)
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position, i))
    path = [len(positions) - 1]
    while (prev_idx := backpointers[path[-1]]) >= 0:
        path.append(prev_idx)
    return np.append(0, positions[path[::-1]])
