"""Document scoring with a class-based bigram model trained on the corpus itself.

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

The vocabulary stays sharded across the cluster. Every word has its own exact count, class and
emission probability, and exchange clustering reassigns it based on its own bigrams. Classes are
initialized by clustering *units*: the end token, each frequent word, and suffix hash buckets
(`pools`) of the other words. An out-of-vocabulary word has no bigrams, so it takes the most common
class in its bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import lengths_to_offsets, mix64, segment_sums
from driftwatch.llm.blocks import (
    DocumentBlocks,
    TaskSizes,
    process_shard_messages,
    content,
    message_schema,
    pack_messages,
    entry_senders,
)
from driftwatch.llm.exchange_clustering import (
    count_class_bigrams,
    run_exchange_clustering,
)
from driftwatch.llm.sharded_exchange import (
    BIGRAMS_SCHEMA,
    WORDS_SCHEMA,
    build_bigram_messages,
    run_sharded_exchange,
    pack_ints,
    unpack_ints,
)
from driftwatch.llm.tasks import Batches, total_of
from driftwatch.llm.text import Words, to_flat_bytes
from driftwatch.session import checkpoint, cleanup_shuffles

RESULT_SCHEMA = (
    "n_tokens long, n_known long, train_tokens long, base_score double, score double,"
    " perplexity double"
)

# Unit bigram counts are collected as a single matrix of at most 128 MB.
MAX_UNITS = 4_096

_END_TOKEN_ID = 0
_VOCABULARY_RECIPIENT = -1


@dataclass(frozen=True)
class ClusteringConfig:
    """Model hyperparameters. `discount` is subtracted from each word count for smoothing.

    `frequent_words` and `pools` control initialization, not which words can be reassigned.
    """

    classes: int = 32
    frequent_words: int = 1_500
    pools: int = 512
    max_sweeps: int = 8
    discount: float = 0.75

    def __post_init__(self) -> None:
        if (
            self.classes < 2
            or self.pools < 1
            or self.frequent_words + self.pools >= MAX_UNITS
        ):
            raise ValueError(
                f"a model has two classes, a pool and at most {MAX_UNITS} units"
            )


def score_documents(
    docs_df: DataFrame,
    learn_from: Column | None = None,
    *,
    clustering: ClusteringConfig = ClusteringConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Train on the documents where `learn_from` is true (default: all), then score every document.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended, so an
    empty text has one token. Rows are not deduplicated. `text` is replaced by:

    - `learned`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens`;
    - `base_score`, the text's log10 probability under a unigram model with add-one smoothing;
    - `score`, the log10 probability under the class model, and its per-token `perplexity`.

    Both models treat out-of-vocabulary words as a single outcome (one per class in the class
    model). With no training data, the base score is 0 and all classes are equally likely.
    """
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    flagged_df = docs_df.withColumn("learned", is_training)
    flag_index = flagged_df.columns.index("learned")

    def tokenize_block(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
        words = Words.of(pc.ascii_lower(batch["text"]))
        encoded = words.as_arrow().dictionary_encode()
        tokens = pa.LargeListArray.from_arrays(words.bounds, encoded)
        tokenized = batch.append_column("tokens", tokens).append_column(
            "learned", batch.column(flag_index)
        )
        return tokenized.drop_columns("text"), len(encoded.dictionary)

    def score_block(batch: pa.RecordBatch, replies: pa.RecordBatch) -> list:
        tokens = _TokenizedBlock.of(batch)
        counts = np.zeros(len(tokens.words), np.int64)
        known_indices = content(replies, "entries", np.int32)
        counts[known_indices] = content(replies, "counts", np.int64)
        classes = model.class_of_unit[model.units.of(tokens.words)]
        classes[known_indices] = content(replies, "classes", np.uint16)
        return model.score(tokens, counts, classes)

    blocks = DocumentBlocks.of(flagged_df, sizes, tokenize_block)
    messages_df = _count_words(blocks, sizes)
    vocab_df = messages_df.filter(F.col("addressee") == _VOCABULARY_RECIPIENT)
    replies_df = messages_df.filter(F.col("addressee") != _VOCABULARY_RECIPIENT)
    model, classes_df = ClassModel.fitted_to(blocks, vocab_df, replies_df, clustering)
    counts_only_df = vocab_df.withColumns(
        {name: F.lit(b"") for name in ("entries", "places")}
    )
    classified_df = _with_classes(replies_df.unionByName(counts_only_df), classes_df)
    classified_df = classified_df.filter(F.col("addressee") != _VOCABULARY_RECIPIENT)
    return blocks.with_columns(
        classified_df, score_block, RESULT_SCHEMA, without=["text"]
    )


class _TokenizedBlock(NamedTuple):
    """A block encoded as token IDs: 0 is the end token, and its distinct `words` start at 1."""

    words: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray
    is_learned: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        encoded = batch["tokens"].values
        word_offsets = batch["tokens"].offsets.to_numpy()
        token_ids = np.insert(
            encoded.indices.to_numpy() + 1, word_offsets[1:], _END_TOKEN_ID
        )
        bounds = word_offsets + np.arange(len(word_offsets))
        is_training = batch["learned"].to_numpy(zero_copy_only=False)
        return cls(
            encoded.dictionary,
            token_ids,
            bounds,
            np.repeat(is_training, np.diff(bounds)),
        )


@dataclass(frozen=True)
class ClusteringUnits:
    """Unit ID mapping: 0 is the end token, followed by `frequent` words, then suffix buckets."""

    frequent: list[bytes]
    pools: int

    def __len__(self) -> int:
        return 1 + len(self.frequent) + self.pools

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit ID of each word. Words must include their trailing space."""
        data, offsets = to_flat_bytes(words)
        last_byte = data[offsets[1:] - 2]
        prev_byte = data[np.maximum(offsets[1:] - 3, offsets[:-1])]
        bucket = (
            mix64(256 * last_byte.astype(np.int64) + prev_byte) % np.uint64(self.pools)
        ).astype(np.int64)
        rank = (
            pc.index_in(words, pa.array(self.frequent, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        return 1 + np.where(rank >= 0, rank, len(self.frequent) + bucket)


@dataclass(frozen=True)
class ClassModel:
    """Model parameters, excluding per-word counts and classes. Size is independent of the corpus."""

    units: ClusteringUnits
    class_of_unit: np.ndarray
    transition_counts: np.ndarray
    words_in_class: np.ndarray
    discount: float

    @classmethod
    def fitted_to(
        cls,
        blocks: DocumentBlocks,
        vocab_df: DataFrame,
        replies_df: DataFrame,
        clustering: ClusteringConfig,
    ) -> tuple[Self, DataFrame]:
        """Cluster the units, then all words. Return the model and per-shard class assignments."""
        units = ClusteringUnits(
            _most_frequent_words(vocab_df, clustering.frequent_words), clustering.pools
        )
        n_units = len(units)

        def count_unit_bigrams(batches: Batches) -> np.ndarray:
            counts = np.zeros(n_units * n_units, np.int64)
            for tokens in map(_TokenizedBlock.of, batches):
                token_to_unit = np.append(_END_TOKEN_ID, units.of(tokens.words))
                unit_ids = token_to_unit[tokens.numbers[tokens.is_learned]]
                np.add.at(counts, np.roll(unit_ids, 1) * n_units + unit_ids, 1)
            return counts

        def count_class_members(batches: Batches) -> np.ndarray:
            counts = np.zeros((n_units, clustering.classes))
            for batch in batches:
                np.add.at(
                    counts,
                    (
                        units.of(_decode_words(batch)),
                        content(batch, "classes", np.uint16),
                    ),
                    1,
                )
            return counts

        unit_bigrams = blocks.total_of(count_unit_bigrams, n_units, n_units)
        initial_classes = run_exchange_clustering(
            unit_bigrams, clustering.classes, clustering.max_sweeps
        )
        class_bigrams = count_class_bigrams(
            unit_bigrams, initial_classes, clustering.classes
        )
        classes_df = _assign_initial_classes(vocab_df, units, initial_classes)
        shard_offsets = _shard_id_offsets(vocab_df)
        if shard_offsets[-1] > 1:
            bigrams_df = _count_word_bigrams(blocks, replies_df, shard_offsets)
            classes_df, class_bigrams = run_sharded_exchange(
                classes_df,
                bigrams_df,
                shard_offsets,
                class_bigrams,
                clustering.max_sweeps,
            )
        member_counts = total_of(
            _with_classes(vocab_df, classes_df),
            count_class_members,
            n_units,
            len(class_bigrams),
        )
        unit_classes = np.where(
            member_counts.any(axis=1), member_counts.argmax(axis=1), initial_classes
        )
        return (
            cls(
                units,
                unit_classes,
                class_bigrams,
                member_counts.sum(axis=0),
                clustering.discount,
            ),
            classes_df,
        )

    def transitions(self) -> np.ndarray:
        """Return `P(class | previous class)`, interpolated with the class priors (Witten-Bell)."""
        counts = self.transition_counts
        priors = (counts.sum(axis=0) + 1) / (counts.sum() + len(counts))
        prior_weight = np.count_nonzero(counts, axis=1, keepdims=True) + 1
        return (counts + prior_weight * priors) / (
            counts.sum(axis=1, keepdims=True) + prior_weight
        )

    def emissions(self, classes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return `P(word | class)` for the given classes and counts, using absolute discounting.

        The discounted mass plus one pseudocount is split evenly among the class's words and its
        out-of-vocabulary outcome.
        """
        smoothing_mass = (self.discount * self.words_in_class + 1) / (
            self.words_in_class + 1
        )
        smoothed_counts = (
            np.maximum(counts - self.discount, 0) + smoothing_mass[classes]
        )
        return smoothed_counts / (self.transition_counts.sum(axis=0) + 1)[classes]

    def score(
        self, tokens: _TokenizedBlock, word_counts: np.ndarray, word_classes: np.ndarray
    ) -> list:
        """Compute a block's result columns from the corpus counts and classes of its words."""
        log_emissions = np.log10(
            np.append(1, self.emissions(word_classes, word_counts))
        )
        class_ids = np.append(_END_TOKEN_ID, word_classes)[tokens.numbers]
        log_transitions = np.log10(self.transitions())[np.roll(class_ids, 1), class_ids]
        score = segment_sums(
            log_transitions + log_emissions[tokens.numbers], tokens.bounds
        )

        train_tokens = self.transition_counts.sum()
        end_count = self.transition_counts[:, _END_TOKEN_ID].sum()
        counts = np.append(end_count, word_counts)
        vocab_size = self.words_in_class.sum() + (end_count > 0)
        log_unigrams = np.log10((counts + 1) / (train_tokens + vocab_size + 1))
        n_tokens = np.diff(tokens.bounds)
        return [
            n_tokens,
            segment_sums((counts > 0)[tokens.numbers], tokens.bounds, np.int64),
            np.full(len(n_tokens), int(train_tokens)),
            segment_sums(log_unigrams[tokens.numbers], tokens.bounds),
            score,
            10 ** (-score / n_tokens),
        ]


def _count_words(blocks: DocumentBlocks, sizes: TaskSizes) -> DataFrame:
    """Return messages with the vocabulary, its counts, and each block's known-word positions."""
    n_shards = sizes.shards(blocks.stored.sparkSession, blocks.entries)

    def count_block_words(block_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
        words, token_ids, _, is_training = _TokenizedBlock.of(batch)
        (hashes,) = Words.of_data(to_flat_bytes(words)[0]).hashes()
        return pack_messages(
            hashes % np.uint64(n_shards),
            block_id,
            words=words,
            counts=np.bincount(token_ids[is_training], minlength=len(words) + 1)[
                1:
            ].astype(np.int32),
            entries=np.arange(len(words), dtype=np.int32),
        )

    messages_df = blocks.map(
        count_block_words, message_schema("words", "counts", "entries")
    )
    replies_df = process_shard_messages(
        messages_df,
        n_shards,
        _aggregate_shard_counts,
        message_schema("entries", "counts", "places"),
    )
    checkpointed_df = checkpoint(replies_df)
    cleanup_shuffles(replies_df)
    return checkpointed_df


def _aggregate_shard_counts(shard: int, readings: Iterator[Batches]) -> Batches:
    words = pa.array([], pa.large_binary())
    counts = np.zeros(0, np.int64)
    for messages in next(readings):
        new_counts = content(messages, "counts", np.int32)
        merged = pa.concat_arrays(
            [words, _decode_words(messages, "words").filter(new_counts > 0)]
        )
        merged = merged.dictionary_encode()
        totals = np.bincount(
            merged.indices.to_numpy(), np.append(counts, new_counts[new_counts > 0])
        )
        words = merged.dictionary
        counts = totals.astype(np.int64)
    for messages in next(readings):
        vocab_indices = (
            pc.index_in(_decode_words(messages, "words"), words)
            .fill_null(-1)
            .to_numpy()
        )
        is_known = vocab_indices >= 0
        entries = content(messages, "entries", np.int32)
        block_ids = entry_senders(messages, "entries", np.int32)[is_known]
        positions = vocab_indices[is_known].astype(np.int32)
        empty_counts = np.zeros((len(block_ids), 0), np.uint8)
        yield pack_messages(
            block_ids,
            shard,
            entries=entries[is_known],
            counts=empty_counts,
            places=positions,
        )
    recipients = np.full(len(words), _VOCABULARY_RECIPIENT)
    positions = np.arange(len(words), dtype=np.int32)
    yield pack_messages(
        recipients, shard, entries=words, counts=counts, places=positions
    )


def _shard_id_offsets(vocab_df: DataFrame) -> np.ndarray:
    """Return each shard's first word ID (1-based), followed by one past the last word ID."""
    bytes_by_shard = dict(vocab_df.select("sender", F.octet_length("places")).collect())
    lengths = [
        bytes_by_shard.get(shard, 0) // 4
        for shard in range(max(bytes_by_shard, default=0) + 1)
    ]
    return 1 + lengths_to_offsets(np.array(lengths))


def _assign_initial_classes(
    vocab_df: DataFrame, units: ClusteringUnits, unit_classes: np.ndarray
) -> DataFrame:
    def initialize_shards(batches: Batches) -> Batches:
        for shard in (
            batch[i : i + 1] for batch in batches for i in range(batch.num_rows)
        ):
            words = Words.of_data(content(shard, "entries", np.uint8))
            hashes = words.hashes()[0] >> 1
            classes = unit_classes[units.of(words.as_arrow())]
            yield pa.record_batch(
                {
                    "shard": shard["sender"],
                    "hashes": [pack_ints(hashes)],
                    "classes": [pack_ints(classes)],
                }
            )

    return vocab_df.mapInArrow(initialize_shards, WORDS_SCHEMA)


def _count_word_bigrams(
    blocks: DocumentBlocks, replies_df: DataFrame, shard_offsets: np.ndarray
) -> DataFrame:
    def count_block_bigrams(
        _: int, batch: pa.RecordBatch, replies: pa.RecordBatch
    ) -> pa.RecordBatch:
        words, token_ids, _, is_training = _TokenizedBlock.of(batch)
        global_ids = np.zeros(1 + len(words), np.int64)
        known_ids = 1 + content(replies, "entries", np.int32)
        global_ids[known_ids] = shard_offsets[
            entry_senders(replies, "places", np.int32)
        ] + content(replies, "places", np.int32)
        return build_bigram_messages(token_ids[is_training], global_ids, shard_offsets)

    return blocks.map_with(
        replies_df.drop("counts"), count_block_bigrams, BIGRAMS_SCHEMA
    )


def _with_classes(messages_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Replace `places` in each shard's messages with the words' `counts` and `classes`.

    `messages_df` must include the vocabulary rows, because only they store the counts.
    """

    def enrich_messages(messages: pa.Table, shard: pa.Table) -> pa.Table:
        counts = messages["counts"][
            pc.index(messages["addressee"], _VOCABULARY_RECIPIENT).as_py()
        ]
        lookups = {
            "counts": np.frombuffer(counts.as_py(), np.int64),
            "classes": unpack_ints(shard["classes"][0].as_py()).astype(np.uint16),
        }
        positions = [
            np.frombuffer(packed.as_py(), np.int32) for packed in messages["places"]
        ]
        enriched = messages.drop_columns(["counts", "places"])
        for name, values in lookups.items():
            column = pa.array(
                [values[indices].tobytes() for indices in positions],
                messages["places"].type,
            )
            enriched = enriched.append_column(name, column)
        return enriched

    cogrouped = messages_df.groupBy("sender").cogroup(classes_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        enrich_messages, message_schema("entries", "counts", "classes")
    )


def _most_frequent_words(vocab_df: DataFrame, limit: int) -> list[bytes]:
    sort_keys = [("count", "descending"), ("word", "ascending")]

    def select_top_words(batches: Batches) -> Batches:
        for batch in batches:
            words = _decode_words(batch).cast(pa.binary())
            word_counts = pa.record_batch(
                {"word": words, "count": content(batch, "counts", np.int64)}
            )
            yield word_counts.take(pc.select_k_unstable(word_counts, limit, sort_keys))

    candidates_df = vocab_df.mapInArrow(select_top_words, "word binary, count long")
    return [
        bytes(row.word)
        for row in candidates_df.orderBy(F.desc("count"), "word").take(limit)
    ]


def _decode_words(messages: pa.RecordBatch, column_name: str = "entries") -> pa.Array:
    return Words.of_data(content(messages, column_name, np.uint8)).as_arrow()
