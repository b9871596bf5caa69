"""A text classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams within words are hashed to rows of an embedding table.
A document is represented by its mean embedding, which a softmax layer maps to class probabilities.
Both layers are trained with stochastic gradient descent (Joulin et al., "Bag of Tricks for
Efficient Text Classification", 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import mix64, segment_sums, window_hashes
from driftwatch.llm.examples import sample_labelled_texts
from driftwatch.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    broadcast,
    total_of,
    with_text_columns,
)
from driftwatch.llm.text import Characters, Words, iter_text_chunks
from driftwatch.session import checkpoint

_END_OF_TEXT, _SAME_WORD_TWICE = mix64(np.array([1, 2]))


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes text features to embedding indices. Index 0 is padding and its embedding stays zero."""

    bits: int = 18
    gram_sizes: range = range(3, 6)

    def rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the embedding indices and per-text offsets for each feature type.

        The end-of-text marker counts as a word. All bigrams of two identical words share one index,
        so that repetition is learned once rather than separately for each word.
        """
        words = Words.of(texts)
        (hashes,) = words.hashes()
        unigrams = np.insert(hashes, words.bounds[1:], _END_OF_TEXT)
        yield self._rows_of(unigrams), words.bounds + np.arange(len(words.bounds))
        starts, offsets = words.windows(2)
        bigrams = np.where(
            hashes[:-1] == hashes[1:], _SAME_WORD_TWICE, window_hashes(hashes, 2)
        )
        yield self._rows_of(bigrams[starts]), offsets
        characters = Characters.of(texts)
        for indices in characters.gram_buckets(
            self.gram_sizes, self.bits, in_words=True
        ):
            yield indices, characters.bounds

    def _rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum((hashes >> (64 - self.bits)).astype(np.uint32), 1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each task runs SGD on about `shard_bytes` of examples."""

    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4_000
    learning_rate: float = 0.1
    shard_bytes: int = 8 * 2**20
    seed: int = 42


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted classifier.

    Averaging is linear, so the output layer is applied to the embedding table ahead of time:
    `row_logits[c, r]` is the logit of embedding `r` for class `c`.
    """

    subwords: SubwordFeaturizer
    row_logits: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `probabilities`, with one value per class. Empty texts are scored by the bias alone."""
        model = broadcast(docs.sparkSession, self)
        num_classes = len(self.bias)

        def score_batch(texts: pa.Array) -> list:
            flat_probs = model.value.probabilities(texts).ravel()
            return [pa.FixedSizeListArray.from_arrays(flat_probs, num_classes)]

        return with_text_columns(docs, "probabilities array<double>", score_batch)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a row of class probabilities for each text."""
        logits = np.zeros((len(self.bias), len(texts)))
        feature_counts = np.zeros(len(texts))
        for indices, offsets in self.subwords.rows(texts):
            feature_counts += segment_sums(indices > 0, offsets, np.int32)
            indices = indices.astype(np.intp)
            logits += [
                segment_sums(class_logits.take(indices), offsets)
                for class_logits in self.row_logits
            ]
        return _softmax((logits / np.maximum(feature_counts, 1)).T + self.bias)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    classes: int = 2,
    max_examples: int = 20_000,
    subwords: SubwordFeaturizer = SubwordFeaturizer(),
    descent: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the full text of at most `max_examples` labelled documents.

    `labels` holds a `doc_id` and a zero-based class; out-of-range values and nulls are ignored.
    Each task runs SGD on one shard of the examples, and the logits are averaged, which is
    equivalent to concatenating the embeddings. With no examples, all classes are equally likely.
    """
    valid_labels = labels.filter(F.col(label_col).cast("int").between(0, classes - 1))
    examples = checkpoint(
        sample_labelled_texts(docs, valid_labels, label_col, max_examples)
    )
    num_examples, text_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_shards = max(math.ceil((text_bytes or 0) / descent.shard_bytes), 1)
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)).cast("int")
    sharded = examples.repartitionById(num_shards, shard_id).sortWithinPartitions(
        "text", "label"
    )

    def fit_weighted_shard(batches: Batches) -> np.ndarray:
        bags, targets = [], []
        for batch in batches:
            bags += _iter_subword_bags(batch["text"], subwords)
            targets += batch["label"].to_pylist()
        return _run_gradient_descent(
            bags, targets, classes, 2**subwords.bits, descent
        ) * (len(bags) / num_examples)

    weights = total_of(sharded, fit_weighted_shard, classes, 2**subwords.bits + 1)
    return SubwordClassifier(
        subwords, weights[:, :-1].astype(np.float32), weights[:, -1]
    )


def _iter_subword_bags(
    texts: pa.Array, featurizer: SubwordFeaturizer
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct embedding indices and their weights in its mean embedding."""
    for chunk in iter_text_chunks(texts, CHUNK_BYTES):
        indices_by_type = [
            np.split(indices, offsets[1:-1])
            for indices, offsets in featurizer.rows(chunk)
        ]
        for text_indices in map(np.concatenate, zip(*indices_by_type, strict=True)):
            indices, counts = np.unique(
                text_indices[text_indices > 0], return_counts=True
            )
            yield indices, (counts / counts.sum()).astype(np.float32)


def _run_gradient_descent(
    bags: list, targets: list, classes: int, num_buckets: int, descent: TrainingConfig
) -> np.ndarray:
    """Run SGD and return one row per class: the logit of every embedding, followed by the bias."""
    rng = np.random.default_rng(descent.seed)
    embeddings = np.zeros((num_buckets, descent.dimensions), np.float32)
    output_weights = rng.normal(
        0, descent.dimensions**-0.5, (descent.dimensions, classes)
    )
    bias = np.zeros(classes)
    epochs = max(descent.epochs, math.ceil(descent.min_steps / len(bags)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for example_idx, lr in zip(
        order, np.linspace(descent.learning_rate, 0, len(order)), strict=True
    ):
        indices, weights = bags[example_idx]
        bag_embeddings = embeddings.take(indices, axis=0)
        mean_embedding = weights @ bag_embeddings
        error = _softmax(mean_embedding @ output_weights + bias)
        error[targets[example_idx]] -= 1
        # Scale the update so the mean embedding moves the same distance regardless of text length.
        step = (lr * output_weights @ error).astype(np.float32)
        embeddings[indices] = bag_embeddings - np.outer(
            weights / (weights @ weights), step
        )
        output_weights -= (
            lr
            * np.outer(mean_embedding, error)
            / max(mean_embedding @ mean_embedding, 1)
        )
        bias -= lr * error
    return np.vstack([embeddings @ output_weights, bias]).T


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
