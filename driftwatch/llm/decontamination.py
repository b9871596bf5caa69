"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item has little effect on the MinHash signature of a long document. Items are therefore
partitioned by shingle count, and for each partition documents are split into *tiles* of about that
size, each with its own signature (based on Zhu et al., "LSH Ensemble", 2016). If a fraction `t` of
an item's `q` shingles appears anywhere in a document, a hash function gives the item and some tile
the same MinHash value with probability at least `t * q / (q + tile - 1)`. This bound determines the
number of hash functions per partition. Candidates are then verified against the exact shingles.

An item shorter than a shingle is treated as a single shingle of its own length. It needs no
signature because every document window of that length is looked up directly.
"""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import (
    mix64,
    segment_ids,
    concat_ranges,
    run_bounds,
    window_hashes,
)
from driftwatch.llm.tasks import broadcast, sanitized_text, with_text_columns
from driftwatch.llm.text import SPACE, Words
from driftwatch.operators.lookup import Lookup
from driftwatch.session import checkpoint, collect_bounded

LEAKS_TYPE = "array<struct<item_id: long, containment: double>>"

# Lowercase ASCII letters and treat non-alphanumeric ASCII characters as word separators.
_BYTE_NORMALIZATION_TABLE = np.array(
    [ord(chr(byte).lower()) if chr(byte).isalnum() else SPACE for byte in range(128)]
    + list(range(128, 256)),
    np.uint8,
)

# Require several MinHash matches so that a single common phrase rarely produces a candidate.
_MIN_SIGNATURE_MATCHES = 3
_MAX_TILE_SIZE = 128
_INDEX_BYTES_PER_ITEM = 1_500
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for detecting benchmark items that have leaked into documents.

    An item has leaked if a document contains at least a `threshold` fraction of its distinct
    shingles. The false negative probability is at most `miss_rate`. The item index is broadcast, so
    items are searched in multiple blocks when it would exceed roughly `index_bytes`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-9
    index_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.miss_rate > 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold (up to 1), miss rate and shingle length must be positive"
            )

    def find_leaks(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Add `leaks`, a sorted array of each matched item's `item_id` and exact `containment`.

        Matching ignores ASCII case and punctuation. Items shorter than a shingle must match in
        full, and items with no words never match. Items that share a text are all reported, but
        duplicate item rows are reported only once.
        """
        distinct_items = items.select(
            F.col("item_id").cast("long"), sanitized_text().alias("text")
        ).distinct()
        estimated_bytes = F.sum(F.octet_length("text") + _INDEX_BYTES_PER_ITEM)
        num_blocks = math.ceil(
            (distinct_items.agg(estimated_bytes).first()[0] or 1) / self.index_bytes
        )
        if num_blocks == 1:
            return self._search(docs, distinct_items)

        # Checkpoint only the matches from each block, then join them back to the documents once.
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        digest = F.sha2(sanitized_text(), 256).alias("digest")
        leak = F.explode("leaks").alias("leak")
        block_results = (
            self._search(docs, distinct_items.filter(block_id == i))
            for i in range(num_blocks)
        )
        matches = (checkpoint(result.select(digest, leak)) for result in block_results)
        grouped = functools.reduce(lambda acc, df: acc.union(df), matches).groupBy(
            "digest"
        )
        leak_lookup = Lookup.of(
            grouped.agg(F.sort_array(F.collect_set("leak")).alias("leaks"))
        )
        keyed_docs = docs.drop("leaks").select(F.struct("*").alias("row"), digest)
        leaks = F.coalesce("leaks", F.array().cast(LEAKS_TYPE)).alias("leaks")
        return leak_lookup.join(keyed_docs, ["digest"], "left", "row.doc_id").select(
            "row.*", leaks
        )

    def shingle_hashes(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the 32-bit hash of every shingle and the per-text offsets into those hashes."""
        starts, bounds = words.windows(self.shingle_words)
        return (
            window_hashes(*words.hashes(), self.shingle_words)[starts].astype(
                np.uint32
            ),
            bounds,
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles of a space-separated text."""
        words = text.split()
        return set(
            zip(*(words[shift:] for shift in range(self.shingle_words)), strict=False)
        )

    def functions_needed(self, min_shingles: int, tile_size: int) -> int:
        """Return the hash function count that meets `miss_rate` for `min_shingles` or more."""
        p = self.threshold * min_shingles / (min_shingles + tile_size - 1)

        def miss_probability(trials: int) -> float:
            failing_counts = range(_MIN_SIGNATURE_MATCHES)
            return sum(
                math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
                for k in failing_counts
            )

        return next(
            n
            for n in itertools.count(_MIN_SIGNATURE_MATCHES)
            if miss_probability(n) <= self.miss_rate
        )

    def _search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        max_items = 2 * self.index_bytes // _INDEX_BYTES_PER_ITEM + 100
        index = ItemIndex.of(
            collect_bounded(items, max_items, "benchmark items in a block"), self
        )
        index_bc = broadcast(docs.sparkSession, index)
        return with_text_columns(
            docs,
            f"leaks {LEAKS_TYPE}",
            lambda texts: [index_bc.value.search(texts)],
            _CHUNK_BYTES,
        )


@dataclass(frozen=True)
class SizePartition:
    """MinHash index for items of similar size.

    Each key packs a hash function index (high 32 bits) and its MinHash value (low 32 bits).
    """

    tile: int
    functions: int
    keys: np.ndarray
    items: np.ndarray
    may_be_minimum: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, hashes: list[np.ndarray], tile_size: int, num_perm: int
    ) -> Self:
        """Build a partition from item indices and their shingle hashes."""
        starts = np.cumsum([0, *map(len, hashes[:-1])])
        flat_hashes = np.concatenate(hashes)
        minhashes = np.array(
            [
                np.minimum.reduceat(h, starts)
                for h in _iter_permuted_hashes(flat_hashes, num_perm)
            ]
        )
        keys = (np.arange(num_perm)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        prefilter = np.zeros(2 ** min((64 * keys.size).bit_length(), 24), bool)
        prefilter[minhashes % len(prefilter)] = True
        key_items = np.tile(items.astype(np.int32), num_perm)
        return cls(tile_size, num_perm, keys[order], key_items[order], prefilter)

    def candidates(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs with at least `_MIN_SIGNATURE_MATCHES` MinHash matches."""
        tile_counts = -(-np.diff(bounds) // self.tile)
        tile_to_text = segment_ids(tile_counts)
        positions = (
            bounds[tile_to_text]
            + self.tile * concat_ranges(0, tile_counts)
            + np.arange(self.tile)[:, None]
        )
        tile_hashes = hashes[np.minimum(positions, bounds[tile_to_text + 1] - 1)]
        minhashes = np.array(
            [
                permuted.min(axis=0)
                for permuted in _iter_permuted_hashes(tile_hashes, self.functions)
            ]
        )

        low_bits = minhashes & (len(self.may_be_minimum) - 1)
        perm_idx, tile_idx = np.nonzero(self.may_be_minimum.take(low_bits))
        keys = perm_idx << 32 | minhashes[perm_idx, tile_idx]
        starts = np.searchsorted(self.keys, keys)
        is_match = self.keys.take(starts, mode="clip") == keys
        text_idx, starts = np.divmod(
            np.unique(tile_to_text[tile_idx[is_match]] << 32 | starts[is_match]), 2**32
        )
        counts = np.searchsorted(self.keys, self.keys[starts], "right") - starts
        for start, end in itertools.pairwise(run_bounds(text_idx)):
            matched_items = self.items[
                concat_ranges(starts[start:end], counts[start:end])
            ]
            items, match_counts = np.unique(matched_items, return_counts=True)
            yield from (
                (text_idx[start], item)
                for item in items[match_counts >= _MIN_SIGNATURE_MATCHES]
            )


@dataclass(frozen=True)
class ShortItems:
    """Hash-sorted index of items with `length` words, where `length` is below the shingle size."""

    length: int
    keys: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: Words, length: int) -> Self:
        """Build an index of the texts with exactly `length` words."""
        items = np.flatnonzero(np.diff(words.bounds) == length)
        keys = window_hashes(*words.hashes(), length)[words.bounds[items]]
        order = np.argsort(keys)
        return cls(length, keys[order], items[order])

    def candidates(
        self, words: Words, word_hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return distinct (text, item) index pairs where a window hash matches the item's hash."""
        window_starts, bounds = words.windows(self.length)
        keys = window_hashes(word_hashes, self.length)[window_starts]
        key_starts = np.searchsorted(self.keys, keys)
        matches = np.flatnonzero(self.keys.take(key_starts, mode="clip") == keys)
        counts = (
            np.searchsorted(self.keys, keys[matches], "right") - key_starts[matches]
        )
        text_idx = np.repeat(np.searchsorted(bounds, matches, "right") - 1, counts)
        pairs = np.unique(
            text_idx << 32 | self.items[concat_ranges(key_starts[matches], counts)]
        )
        return zip(*np.divmod(pairs, 2**32), strict=True)


@dataclass(frozen=True)
class ItemIndex:
    """Search index for a block of items, storing each normalized text once with all of its IDs."""

    containment: ContainmentConfig
    texts: list[bytes]
    item_ids: list[list[int | None]]
    partitions: list[SizePartition]
    short_items: list[ShortItems]

    @classmethod
    def of(
        cls, items: Iterable[tuple[int | None, str]], config: ContainmentConfig
    ) -> Self:
        """Build an index from (item ID, text) pairs."""
        rows, ids_by_text = list(items), defaultdict(list)
        normalized = Words.of(
            pa.array([text for _, text in rows], pa.large_string()),
            _BYTE_NORMALIZATION_TABLE,
        )
        for i, (item_id, _) in enumerate(rows):
            ids_by_text[normalized.of_text(i)].append(item_id)
        texts = list(ids_by_text)
        words = Words.of(pa.array(texts, pa.large_binary()))
        hashes, bounds = config.shingle_hashes(words)
        shingle_counts = np.array(
            [len(config.shingles(text)) for text in texts], np.int64
        )
        tile_sizes = np.minimum(2 ** np.frexp(shingle_counts)[1], _MAX_TILE_SIZE)
        partitions = []
        for tile_size in np.unique(tile_sizes[shingle_counts > 0]).tolist():
            members = np.flatnonzero(tile_sizes == tile_size)
            num_perm = config.functions_needed(shingle_counts[members].min(), tile_size)
            member_hashes = [
                hashes[bounds[member] : bounds[member + 1]] for member in members
            ]
            partitions.append(
                SizePartition.of(members, member_hashes, tile_size, num_perm)
            )
        lengths = np.unique(np.diff(words.bounds)[shingle_counts == 0]).tolist()
        short_items = [ShortItems.of(words, length) for length in lengths if length > 0]
        return cls(config, texts, list(ids_by_text.values()), partitions, short_items)

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, float]]]:
        """Return the (item ID, containment) matches for each text."""
        words = Words.of(texts, _BYTE_NORMALIZATION_TABLE)
        candidates = defaultdict(list)
        hashes, bounds = self.containment.shingle_hashes(words)
        for partition in self.partitions:
            for text_idx, item in partition.candidates(hashes, bounds):
                candidates[text_idx].append(item)
        word_hashes = words.hashes() if self.short_items else []
        for short_index in self.short_items:
            for text_idx, item in short_index.candidates(words, *word_hashes):
                candidates[text_idx].append(item)
        verified = {
            i: self._verify(words.of_text(i), items) for i, items in candidates.items()
        }
        return [verified.get(i, []) for i in range(len(texts))]

    def _verify(self, text: bytes, items: list[int]) -> list[tuple[int | None, float]]:
        doc_shingles = self.containment.shingles(text)
        leaks = []
        for item in items:
            if item_shingles := self.containment.shingles(self.texts[item]):
                score = len(item_shingles & doc_shingles) / len(item_shingles)
            else:
                score = float(b" " + self.texts[item] in b" " + text)
            if score >= self.containment.threshold:
                leaks += [(item_id, score) for item_id in self.item_ids[item]]
        return sorted(
            set(leaks), key=lambda leak: (leak[0] is not None, leak[0] or 0, leak[1])
        )


def _iter_permuted_hashes(hashes: np.ndarray, num_perm: int) -> Iterator[np.ndarray]:
    """Yield the hashes under each MinHash permutation, overwriting the same buffer each time."""
    seeds = mix64(np.arange(1, num_perm + 1))
    result = np.empty_like(hashes)
    for multiplier, offset in seeds.view(np.uint32).reshape(-1, 2):
        np.multiply(hashes, multiplier | 1, out=result)
        result += offset
        yield result
