"""Near-duplicate detection using SimHash fingerprints."""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import segment_ids, concat_ranges
from driftwatch.llm.components import connected_components
from driftwatch.llm.hamming_links import find_hamming_edges
from driftwatch.llm.pigeonhole import SearchPlan, bit_matrix
from driftwatch.llm.tasks import with_text_columns
from driftwatch.llm.text import Words
from driftwatch.operators.lookup import Lookup
from driftwatch.session import checkpoint

SHINGLE_SEED = 42

_ROW_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings. Fingerprints within Hamming distance `max_distance` are near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 2

    def fingerprints(self, docs: DataFrame) -> DataFrame:
        """Add `fingerprint`, the strict bitwise majority of the shingles' XXH64 hashes.

        Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
        is counted. A text shorter than a shingle forms one shingle; a text with no words yields 0.
        """
        shingle_words = self.shingle_words
        return with_text_columns(
            docs, "fingerprint long", lambda texts: [_simhash(texts, shingle_words)]
        )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id`, `fingerprint` and `component_id` of each row.

        `component_id` is the smallest `doc_id` in the connected component. A row with a null
        `doc_id` forms edges like any other, but never supplies the component ID.
        """
        members = self._members(docs)
        return members.select(
            "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one row per component: a single copy of the row with the smallest `doc_id`."""
        members = self._members(docs).filter("members > 1")
        is_canonical = (F.col("first") == _canonical_sort_key()).alias("stays")
        key_counts = members.groupBy(
            F.xxhash64("doc_id").alias("id_hash"), "text_hash", is_canonical
        ).count()
        duplicate_lookup = Lookup.of(
            key_counts.filter("NOT stays OR count > 1").drop("count")
        )
        keyed_docs = docs.select(
            F.struct("*").alias("row"),
            F.xxhash64("doc_id").alias("id_hash"),
            _text_hash(),
        )
        # Exact duplicate rows can only be distinguished by their partition.
        flagged = duplicate_lookup.join(
            keyed_docs, _ROW_KEY, "left", F.spark_partition_id()
        )
        deduplicated = flagged.filter("stays IS NULL")
        if not duplicate_lookup.rows.filter("stays").isEmpty():
            deduplicated = deduplicated.unionByName(
                flagged.filter("stays").dropDuplicates(_ROW_KEY)
            )
        return deduplicated.select("row.*")

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's keys with its component's size (`members`) and canonical key (`first`)."""
        rows = checkpoint(
            self.fingerprints(docs).select("doc_id", _text_hash(), "fingerprint")
        )
        agg_exprs = F.min("first").alias("first"), F.sum("members").alias("members")
        singletons = rows.withColumns(
            {"first": _canonical_sort_key(), "members": F.lit(1)}
        )
        fingerprint_stats = checkpoint(
            singletons.groupBy("fingerprint").agg(*agg_exprs)
        )

        fingerprints = fingerprint_stats.select("fingerprint")
        edges = find_hamming_edges(
            fingerprints, SearchPlan.fitted_to(fingerprints, self.max_distance)
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
        self_loops = roots.select(F.col("root").alias("fingerprint"), "root").distinct()
        with_roots = fingerprint_stats.join(
            roots.unionByName(self_loops), "fingerprint", "left"
        )
        duplicates = with_roots.filter("root IS NOT NULL OR members > 1")
        components = checkpoint(
            duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
        )

        stats_by_root = Lookup.of(components.groupBy("root").agg(*agg_exprs))
        with_stats = stats_by_root.join(
            components.drop("first", "members"), ["root"], "inner", "fingerprint"
        )
        members = Lookup.of(with_stats.drop("root")).join(
            rows, ["fingerprint"], "left", "doc_id"
        )
        return members.withColumn(
            "first", F.coalesce("first", _canonical_sort_key())
        ).fillna({"members": 1})


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def _canonical_sort_key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("is_nameless"), "doc_id", "text_hash"
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = (
        words.offsets[
            first_words
            + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
        ]
        - 1
    )
    spans = map(slice, memoryview(words.offsets[first_words]), memoryview(ends))
    shingles = map(words.data.tobytes().__getitem__, spans)
    digests = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SHINGLE_SEED))
    hashes = np.fromiter(digests, "<u8", len(first_words))

    # Building a histogram of byte values takes an eighth of the work of counting each bit.
    bin_offsets = 256 * segment_ids(shingle_counts)
    byte_to_bits = bit_matrix(np.arange(256))[:, :8].astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
