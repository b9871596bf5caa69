"""Link distinct fingerprints within a Hamming distance by probing buckets and verifying matches.

Each fingerprint is indexed in one bucket per bit partition and probes the buckets within its
thresholds. Skewed buckets are split recursively by applying the pigeonhole principle to their
unconstrained bits until every bucket is small. Splitting never loses an edge.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import mix64, concat_ranges, slice_by_size
from driftwatch.llm.blocks import TaskSizes
from driftwatch.llm.components import EDGE_SCHEMA, contracted
from driftwatch.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SearchPlan,
    bit_flip_masks,
    mask_of,
)
from driftwatch.llm.tasks import Batches, repartition_by_shard, map_shards
from driftwatch.operators.lookup import Lookup
from driftwatch.session import checkpoint

BUCKET_SKEW_THRESHOLD = 1_024

_ENTRY_SCHEMA = (
    "bucket long, free_bits long, fingerprint long, listed boolean, probing boolean"
)
_CANDIDATES_PER_BATCH = 2**20


def find_hamming_edges(
    fingerprints: DataFrame,
    plan: SearchPlan,
    skew_threshold: int = BUCKET_SKEW_THRESHOLD,
) -> DataFrame:
    """Return edges between distinct `fingerprint` values.

    The edges form the same connected components as all pairs within `plan.distance` would.
    """

    def generate_entries(batches: Batches) -> Batches:
        for batch in batches:
            yield from _generate_bucket_entries(
                _column_as_uint64(batch, "fingerprint"), plan
            )

    entries = checkpoint(
        fingerprints.select("fingerprint").mapInArrow(generate_entries, _ENTRY_SCHEMA)
    )
    entries, num_entries = _split_skewed_buckets(entries, plan.distance, skew_threshold)
    num_shards = TaskSizes().shards(entries.sparkSession, num_entries)
    sharded = entries.drop("free_bits").withColumn(
        "shard", F.pmod("bucket", F.lit(num_shards))
    )

    def find_shard_edges(_: int, batches: Batches) -> Batches:
        return contracted(
            _find_close_pairs(pa.concat_batches(list(batches)), plan.distance)
        )

    # Checkpoint because a recomputed task may connect the same fingerprints with different edges.
    repartitioned = repartition_by_shard(sharded, "shard", num_shards)
    return checkpoint(
        map_shards(repartitioned, ["shard"], find_shard_edges, EDGE_SCHEMA)
    )


def _generate_bucket_entries(fingerprints: np.ndarray, plan: SearchPlan) -> Batches:
    for bits, thresholds in zip(
        plan.partitions, plan.thresholds(fingerprints), strict=True
    ):
        mask = np.uint64(mask_of(bits))
        yield _build_entry_batch(
            mix64(fingerprints & mask) + mask,
            ~mask,
            fingerprints,
            True,
            thresholds >= 0,
        )
        for radius in range(1, thresholds.max() + 1):
            flip_masks = bit_flip_masks(bits, radius)
            queries = fingerprints[thresholds >= radius]
            for chunk in slice_by_size(
                np.full(len(queries), len(flip_masks)), _CANDIDATES_PER_BATCH
            ):
                buckets = (
                    mix64((queries[chunk, None] & mask ^ flip_masks).ravel()) + mask
                )
                yield _build_entry_batch(
                    buckets,
                    ~mask,
                    np.repeat(queries[chunk], len(flip_masks)),
                    False,
                    True,
                )


def _split_skewed_buckets(
    entries: DataFrame, max_distance: int, skew_threshold: int
) -> tuple[DataFrame, int]:
    """Recursively split skewed buckets, returning the entries and an upper bound on their count."""
    bucket_sizes = (
        entries.filter(F.bit_count("free_bits") > max_distance)
        .groupBy("bucket")
        .count()
    )
    skewed_buckets = checkpoint(
        bucket_sizes.filter(F.col("count") > skew_threshold).select("bucket")
    )
    if skewed_buckets.isEmpty():
        return entries, entries.count()

    def split_batches(batches: Batches) -> Batches:
        return (
            part for batch in batches for part in _split_entries(batch, max_distance)
        )

    lookup = Lookup.of_stored(skewed_buckets)
    skewed_entries = lookup.join(entries, ["bucket"], "semi", "fingerprint")
    unskewed_entries = lookup.join(entries, ["bucket"], "anti", "fingerprint")
    rebucketed = checkpoint(skewed_entries.mapInArrow(split_batches, _ENTRY_SCHEMA))
    refined, refined_count = _split_skewed_buckets(
        rebucketed, max_distance, skew_threshold
    )
    return unskewed_entries.unionByName(refined), entries.count() + refined_count


def _split_entries(entries: pa.RecordBatch, max_distance: int) -> Batches:
    """Rebucket entries by splitting their free bits into `max_distance + 1` groups.

    Fingerprints within `max_distance` match exactly on at least one group.
    """
    free_bits = _column_as_uint64(entries, "free_bits")
    for free_mask in np.unique(free_bits):
        subset = entries.filter(free_bits == free_mask)
        fingerprints = _column_as_uint64(subset, "fingerprint")
        roles = _role_masks(subset)
        bits = [bit for bit in range(FINGERPRINT_BITS) if int(free_mask) >> bit & 1]
        for group in np.array_split(bits, max_distance + 1):
            mask = np.uint64(mask_of(group))
            buckets = mix64(
                mix64(_column_as_uint64(subset, "bucket") + mask) ^ fingerprints & mask
            )
            yield _build_entry_batch(buckets, free_mask & ~mask, fingerprints, *roles)


def _find_close_pairs(entries: pa.RecordBatch, max_distance: int) -> Batches:
    buckets = entries["bucket"].to_numpy()
    fingerprints = entries["fingerprint"].to_numpy()
    is_indexed, is_probe = _role_masks(entries)
    order = np.argsort(buckets)
    indexed_rows = order[is_indexed[order]]
    probe_rows = order[is_probe[order]]
    starts = np.searchsorted(buckets[indexed_rows], buckets[probe_rows], "left")
    counts = (
        np.searchsorted(buckets[indexed_rows], buckets[probe_rows], "right") - starts
    )
    for chunk in slice_by_size(counts, _CANDIDATES_PER_BATCH):
        queries = np.repeat(fingerprints[probe_rows[chunk]], counts[chunk])
        candidates = fingerprints[
            indexed_rows[concat_ranges(starts[chunk], counts[chunk])]
        ]
        distances = np.bitwise_count((queries ^ candidates).view(np.uint64))
        is_match = (distances <= max_distance) & (candidates < queries)
        yield pa.record_batch({"node": queries[is_match], "root": candidates[is_match]})


def _build_entry_batch(
    buckets: np.ndarray,
    free_bits: np.uint64,
    fingerprints: np.ndarray,
    is_indexed: np.ndarray | bool,
    is_probe: np.ndarray | bool,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets.view(np.int64),
            "free_bits": np.full(len(buckets), free_bits).view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
            "listed": np.full(len(buckets), is_indexed),
            "probing": np.full(len(buckets), is_probe),
        }
    )


def _role_masks(entries: pa.RecordBatch) -> list[np.ndarray]:
    return [
        entries[role].to_numpy(zero_copy_only=False) for role in ("listed", "probing")
    ]


def _column_as_uint64(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy().view(np.uint64)
