"""Exchange clustering over a sharded vocabulary (based on Uszkoreit and Brants, 2008).

Each shard stores its words' bigrams once. In each step it receives their neighbours' classes as
messages and reassigns its words using the class bigram counts, the only data collected to the
driver. Shards and messages are co-partitioned RDDs, so a step shuffles classes but never bigrams.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from driftwatch.llm.arrays import (
    lengths_to_offsets,
    distinct_numbers,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from driftwatch.llm.exchange_clustering import (
    CONVERGENCE_THRESHOLD,
    best_classes,
    log_likelihood,
)
from driftwatch.session import checkpoint

BIGRAMS_SCHEMA = "shard long, keys binary, counts binary"
WORDS_SCHEMA = "shard long, hashes binary, classes binary"

# Sentinel sender IDs for a shard's messages to itself: its word classes after and before a step.
_OWN, _EARLIER = -1, -2
_CELLS_PER_BATCH = 2**16
_SUMMED_AT_ONCE = 256

# A shard's packed arrays keyed by name, and its incoming messages keyed by sender.
_Shard = dict[str, bytes]
_Messages = dict[int, bytes]


class _StepStats(NamedTuple):
    """The class bigram counts after a step, and the number of words and tokens it reassigned."""

    table: np.ndarray
    moved_words: int
    moved_tokens: int


def pack_ints(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    downcast = values.astype(f"u{width}")
    planes = b"".join(
        (downcast >> 8 * byte_idx).astype(np.uint8) for byte_idx in range(width)
    )
    header = bytes([width]) + len(values).to_bytes(7)
    return header + pa.compress(planes, "zstd", asbytes=True)


def unpack_ints(data: bytes) -> np.ndarray:
    """Decode the output of `pack_ints` into an int64 array."""
    return _unpack_narrow_ints(data).astype(np.int64)


def _unpack_narrow_ints(data: bytes) -> np.ndarray:
    """Decode packed integers into the smallest unsigned dtype that holds them."""
    width, count = data[0], int.from_bytes(data[1:8])
    planes = pa.decompress(memoryview(data)[8:], width * count, "zstd", asbytes=True)
    *lower_planes, highest_plane = np.frombuffer(planes, np.uint8).reshape(width, count)
    values = highest_plane.astype(f"u{width}")
    for plane in reversed(lower_planes):
        values <<= 8
        values |= plane
    return values


def build_bigram_messages(
    sequence: np.ndarray, ids: np.ndarray, shard_offsets: np.ndarray
) -> pa.RecordBatch:
    """Count the bigrams in `ids[sequence]` and emit each count to the shards of both words.

    ID 0 marks the end of each text, and shard `s` owns the IDs from `shard_offsets[s]` up to
    `shard_offsets[s + 1]`. Each key encodes the word's index within its shard, whether the
    neighbour precedes it, and the neighbour's ID.
    """
    ids, ranks = np.unique(ids, return_inverse=True)
    tokens = ranks[sequence]
    pairs_by_side = [
        (2 * tokens + side) * len(ids) + np.roll(tokens, 2 * side - 1)
        for side in (0, 1)
    ]
    pairs, counts = np.unique(
        np.stack(pairs_by_side)[:, tokens > 0], return_counts=True
    )
    rows = pairs // len(ids)
    owner_shards = np.searchsorted(shard_offsets, ids, "right") - 1
    key_prefixes = (
        2 * (ids - shard_offsets[owner_shards])[:, None] + (0, 1)
    ) * shard_offsets[-1]
    shards = owner_shards.take(rows >> 1)
    keys = key_prefixes.take(rows) + ids.take(pairs - rows * len(ids))
    bounds = run_bounds(shards)
    runs = list(map(slice, bounds, bounds[1:]))
    return pa.record_batch(
        {
            "shard": shards[bounds[:-1]],
            "keys": [pack_ints(np.diff(keys[run], prepend=0)) for run in runs],
            "counts": [pack_ints(counts[run]) for run in runs],
        }
    )


def run_sharded_exchange(
    words: DataFrame,
    bigrams: DataFrame,
    shard_offsets: np.ndarray,
    class_bigrams: np.ndarray,
    max_sweeps: int,
) -> tuple[DataFrame, np.ndarray]:
    """Run exchange clustering and return the packed `classes` per `shard` and their bigram counts.

    `words` holds the initial classes and `class_bigrams` their bigram counts. Each sweep visits
    every word. Words are reassigned simultaneously; if that doesn't improve the likelihood, the
    step is rejected and retried on each half in turn. Words are split by hash so that the result
    is independent of the sharding.
    """
    shards = _materialize_shards(words, bigrams, shard_offsets)
    messages = shards.flatMap(_initial_messages).partitionBy(shards.getNumPartitions())
    step_rdds = []
    for _ in range(max_sweeps):
        moved_tokens = 0
        pending_groups = [(0, 0)]
        rejected = None
        while pending_groups:
            bits, hash_suffix = pending_groups.pop()
            if rejected is None:
                proposed = _run_exchange_step(
                    shards, messages, class_bigrams, bits, hash_suffix
                )
            else:
                proposed = _retry_partial_step(shards, rejected, bits, hash_suffix)
            step_rdds.append(proposed)
            stats = _tally(shards, proposed, class_bigrams)
            rejected = None
            if log_likelihood(stats.table) > log_likelihood(class_bigrams):
                messages = proposed
                class_bigrams = stats.table
                moved_tokens = moved_tokens + stats.moved_tokens
            elif stats.moved_words > 1 and bits < 63:
                pending_groups += [
                    (bits + 1, hash_suffix),
                    (bits + 1, hash_suffix | 1 << bits),
                ]
                rejected = proposed
        if moved_tokens <= CONVERGENCE_THRESHOLD * class_bigrams.sum():
            break
    classes = messages.filter(_is_self_message).mapValues(lambda message: message[1])
    classes_df = checkpoint(
        words.sparkSession.createDataFrame(classes, "shard long, classes binary")
    )
    for proposed in step_rdds:
        proposed.cleanShuffleDependencies()
    return classes_df, class_bigrams


def _materialize_shards(
    words: DataFrame, bigrams: DataFrame, shard_offsets: np.ndarray
) -> RDD:
    """Build each non-empty shard in its own partition and checkpoint it to shared storage."""

    def build_shard(
        number: int, records: Iterable[tuple]
    ) -> Iterator[tuple[int, _Shard]]:
        word_arrays = {}
        buffered = [np.zeros((2, 0), np.int64)]
        pending_size = 0
        for _, record in records:
            if record["keys"] is None:
                word_arrays = {
                    name: bytes(record[name]) for name in ("hashes", "classes")
                }
                continue
            buffered.append(
                np.stack(
                    [
                        unpack_ints(record["keys"]).cumsum(),
                        unpack_ints(record["counts"]),
                    ]
                )
            )
            pending_size += buffered[-1].size
            if pending_size > buffered[0].size:
                buffered = [_merge_counts(buffered)]
                pending_size = 0
        if word_arrays:
            yield number, word_arrays | _build_adjacency(
                number, *_merge_counts(buffered), shard_offsets
            )

    records = words.unionByName(bigrams, allowMissingColumns=True).rdd
    partitioned = records.map(lambda row: (row.shard, row.asDict())).partitionBy(
        len(shard_offsets) - 1
    )
    # Once the bigrams are partitioned, their upstream shuffle files can be removed to free space.
    partitioned.context.runJob(
        partitioned, lambda partition: [sum(1 for _ in partition)], [0]
    )
    records.cleanShuffleDependencies(blocking=True)
    shards = partitioned.mapPartitionsWithIndex(build_shard, preservesPartitioning=True)
    shards.checkpoint()
    # Any job writes the full checkpoint, so run on one partition to minimise recomputation.
    shards.context.runJob(shards, lambda partition: [sum(1 for _ in partition)], [0])
    partitioned.cleanShuffleDependencies(blocking=True)
    return shards


def _merge_counts(counted: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.concatenate(counted, axis=1)
    order = np.argsort(keys, kind="stable")
    bounds = run_bounds(keys[order])
    return np.stack(
        [keys[order[bounds[:-1]]], segment_sums(counts[order], bounds, np.int64)]
    )


def _build_adjacency(
    number: int, keys: np.ndarray, counts: np.ndarray, shard_offsets: np.ndarray
) -> _Shard:
    """Build both adjacency lists for each word and a routing table of shards that need its class.

    Each bigram is stored on the shards of both its words, so the classes a shard receives, ordered
    by sender, line up exactly with its distinct neighbours ordered by ID.
    """
    num_words = shard_offsets[number + 1] - shard_offsets[number]
    rows, ids = np.divmod(keys, shard_offsets[-1])
    is_other_word = ids != shard_offsets[number] + (rows >> 1)
    self_counts = np.zeros(num_words, np.int64)
    self_counts[rows[~is_other_word] >> 1] = counts[~is_other_word]
    rows = rows[is_other_word]
    counts = counts[is_other_word]
    neighbour_ids, indices = distinct_numbers(np.append(0, ids[is_other_word]))
    owner_shards = (np.searchsorted(shard_offsets, neighbour_ids, "right") - 1)[
        indices[1:]
    ]
    routes = np.sort((owner_shards * num_words + (rows >> 1))[owner_shards >= 0])
    arrays = {
        "itself": self_counts,
        "wanted": np.diff(routes[run_bounds(routes)[:-1]], prepend=0),
    }
    for side, name in enumerate(("following", "preceding")):
        side_edges = np.flatnonzero(rows & 1 == side)
        arrays[f"{name} lengths"] = np.bincount(
            rows[side_edges] >> 1, minlength=num_words
        )
        arrays[f"{name} places"] = indices[1:][side_edges]
        arrays[f"{name} counts"] = counts[side_edges]
    return {name: pack_ints(values) for name, values in arrays.items()}


def _initial_messages(numbered: tuple[int, _Shard]) -> Iterator[tuple]:
    number, shard = numbered
    return _letters(
        number, shard, _unpack_narrow_ints(shard["classes"]), shard["classes"]
    )


def _letters(
    number: int, shard: _Shard, classes: np.ndarray, old_classes: bytes
) -> Iterator[tuple]:
    """Yield messages that send each shard the classes of its words' neighbours in this shard.

    This shard also sends itself all of its current and previous classes.
    """
    yield number, (_OWN, pack_ints(classes))
    yield number, (_EARLIER, old_classes)
    target_shards, words = np.divmod(
        unpack_ints(shard["wanted"]).cumsum(), len(classes)
    )
    for start, end in itertools.pairwise(run_bounds(target_shards)):
        yield int(target_shards[start]), (number, pack_ints(classes[words[start:end]]))


def _is_self_message(addressed: tuple) -> bool:
    return addressed[1][0] == _OWN


def _map_shards_with_messages(
    shards: RDD, messages: RDD, func: Callable[[int, _Shard, _Messages], Iterator]
) -> RDD:
    """Apply `func` to each shard and its co-partitioned incoming messages."""

    def process_partition(number: int, addressed: Iterable[tuple]) -> Iterator:
        items = [item for _, item in addressed]
        inbox = dict(item for item in items if isinstance(item, tuple))
        for shard in (item for item in items if isinstance(item, dict)):
            yield from func(number, shard, inbox)

    combined = shards.union(messages).partitionBy(shards.getNumPartitions())
    return combined.mapPartitionsWithIndex(process_partition)


def _iter_neighbours(
    shard: _Shard, inbox: _Messages, *sides: str, of: np.ndarray | None = None
) -> Iterator[tuple]:
    """For each side, yield the number of neighbours per word, their classes and bigram counts.

    `of` is an optional boolean mask that selects the words to include.
    """
    senders = sorted(sender for sender in inbox if sender >= 0)
    neighbour_classes = np.concatenate(
        [
            np.zeros(1, np.uint8),
            *(_unpack_narrow_ints(inbox[sender]) for sender in senders),
        ]
    )
    for side in sides:
        lengths = unpack_ints(shard[f"{side} lengths"])
        indices = _unpack_narrow_ints(shard[f"{side} places"])
        counts = _unpack_narrow_ints(shard[f"{side} counts"])
        if of is not None and not of.all():
            edge_mask = np.repeat(of, lengths)
            lengths = lengths[of]
            indices = indices[edge_mask]
            counts = counts[edge_mask]
        yield lengths, neighbour_classes.take(indices), counts


def _active_word_mask(shard: _Shard, bits: int, hash_suffix: int) -> np.ndarray:
    return unpack_ints(shard["hashes"]) & (2**bits - 1) == hash_suffix


def _run_exchange_step(
    shards: RDD, messages: RDD, class_bigrams: np.ndarray, bits: int, hash_suffix: int
) -> RDD:
    """Reassign words whose lowest `bits` hash bits equal `hash_suffix` and return the messages."""

    def reassign_words(number: int, shard: _Shard, inbox: _Messages) -> Iterator[tuple]:
        is_active = _active_word_mask(shard, bits, hash_suffix)
        classes = unpack_ints(inbox[_OWN])
        neighbours = list(
            _iter_neighbours(shard, inbox, "following", "preceding", of=is_active)
        )
        self_counts = unpack_ints(shard["itself"])[is_active]
        classes[is_active] = _choices(
            neighbours, self_counts, classes[is_active], class_bigrams
        )
        return _letters(number, shard, classes, inbox[_OWN])

    return _map_shards_with_messages(shards, messages, reassign_words).partitionBy(
        shards.getNumPartitions()
    )


def _choices(
    neighbours: list[tuple],
    itself: np.ndarray,
    old_classes: np.ndarray,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    """Return each word's best class, given the output of `_iter_neighbours` for both sides.

    Most words occur only once. These are deduplicated by their own class and their two neighbours'
    classes, so only one representative per group is evaluated.
    """
    num_classes = len(class_bigrams)
    offsets = [lengths_to_offsets(lengths) for lengths, _, _ in neighbours]
    word_counts = segment_sums(neighbours[0][2], offsets[0], np.int64) + itself
    singletons = np.flatnonzero(word_counts == 1)
    representatives = np.arange(len(old_classes))
    context_keys = old_classes[singletons]
    for (_, classes, _), starts in zip(neighbours, offsets, strict=True):
        context_keys = context_keys * num_classes + classes[starts[singletons]]
    distinct_keys, group_ids = distinct_numbers(context_keys)
    group_representatives = np.empty(len(distinct_keys), np.int64)
    group_representatives[group_ids] = singletons
    representatives[singletons] = group_representatives[group_ids]

    def count_by_class(words: np.ndarray) -> Iterator[np.ndarray]:
        for (lengths, classes, counts), starts in zip(neighbours, offsets, strict=True):
            edges = concat_ranges(starts[words], lengths[words])
            cells = np.repeat(
                np.arange(len(words)) * num_classes, lengths[words]
            ) + classes.take(edges)
            yield np.bincount(
                cells, counts.take(edges), len(words) * num_classes
            ).reshape(-1, num_classes)

    # Batch words of similar frequency, since they share most of their log-count computations.
    to_evaluate = np.flatnonzero(representatives == np.arange(len(old_classes)))
    new_classes = old_classes.copy()
    to_evaluate = to_evaluate[np.argsort(word_counts[to_evaluate])]
    batch_size = max(_CELLS_PER_BATCH // num_classes, 1)
    for start in range(0, len(to_evaluate), batch_size):
        words = to_evaluate[start : start + batch_size]
        new_classes[words] = best_classes(
            *count_by_class(words), itself[words], old_classes[words], class_bigrams
        )
    return new_classes[representatives]


def _retry_partial_step(shards: RDD, rejected: RDD, bits: int, hash_suffix: int) -> RDD:
    """Retry a just-rejected `_run_exchange_step` on a subset of its words.

    The proposed classes are still valid, so they are reused rather than recomputed.
    """

    def reassign_words(number: int, shard: _Shard, inbox: _Messages) -> Iterator[tuple]:
        proposed_classes = _unpack_narrow_ints(inbox[_OWN])
        old_classes = _unpack_narrow_ints(inbox[_EARLIER])
        classes = np.where(
            _active_word_mask(shard, bits, hash_suffix), proposed_classes, old_classes
        )
        return _letters(number, shard, classes, inbox[_EARLIER])

    return _map_shards_with_messages(shards, rejected, reassign_words).partitionBy(
        shards.getNumPartitions()
    )


def _tally(shards: RDD, messages: RDD, old_bigrams: np.ndarray) -> _StepStats:
    """Recompute class bigram counts and count reassignments for the step that sent `messages`."""
    num_classes = len(old_bigrams)

    def count_shard(_: int, shard: _Shard, inbox: _Messages) -> Iterator[np.ndarray]:
        word_classes = unpack_ints(inbox[_OWN])
        self_counts = unpack_ints(shard["itself"])
        ((lengths, classes, counts),) = _iter_neighbours(shard, inbox, "following")
        cell_counts = np.bincount(
            np.repeat(word_classes * num_classes, lengths) + classes,
            counts,
            num_classes * num_classes,
        )
        cell_counts[:: num_classes + 1] += np.bincount(
            word_classes, self_counts, num_classes
        )
        moved_counts = (
            segment_sums(counts, lengths_to_offsets(lengths)) + self_counts
        )[word_classes != _unpack_narrow_ints(inbox[_EARLIER])]
        yield np.append(cell_counts, [len(moved_counts), moved_counts.sum()])

    partial_counts = _map_shards_with_messages(shards, messages, count_shard)
    totals = partial_counts.treeReduce(
        np.add, 1 + (shards.getNumPartitions() > _SUMMED_AT_ONCE)
    )
    new_bigrams = totals[:-2].reshape(num_classes, num_classes).copy()
    # Each class has equal incoming and outgoing counts, and any incoming transition that is not
    # from a word comes from the end-of-text marker.
    new_bigrams[0] = np.append(
        old_bigrams[0, 0], (new_bigrams.sum(axis=1) - new_bigrams.sum(axis=0))[1:]
    )
    return _StepStats(new_bigrams, int(totals[-2]), int(totals[-1]))
