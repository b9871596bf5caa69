"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
shared by two texts, and is normalized to 1 for identical texts. A one-vs-rest ridge regression is
solved for each language in the span of a few landmark texts (the Nystrom method). N-grams are
feature-hashed, so a batch of texts is a matrix and kernels are matrix products.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.examples import hash_to_uniform
from driftwatch.llm.tasks import (
    Batches,
    broadcast,
    total_of,
    sanitized_text,
    with_text_columns,
)
from driftwatch.llm.text import ROW_OVERHEAD_BYTES, Characters, iter_text_chunks
from driftwatch.operators.ordered import top_n_per_group
from driftwatch.session import checkpoint, collect_bounded, create_dataframe

UNDETERMINED = "und"

# Limits the size of the broadcast model, which holds one weight per language and n-gram bucket.
MAX_LANGUAGES = 512

_EXAMPLES_PER_TASK = 1_000
_MAX_MATRIX_CELLS = 2**24
_SOFTMAX_SHARPNESS = 4.0


@dataclass(frozen=True)
class SpectrumFeaturizer:
    """Featurizer that hashes lowercased n-grams of up to `longest` characters into buckets."""

    longest: int = 4
    bits: int = 16

    @property
    def piece_bytes(self) -> int:
        """Text chunk size in bytes that bounds the presence matrix, even for very short texts."""
        return max(_MAX_MATRIX_CELLS >> self.bits, 1) * ROW_OVERHEAD_BYTES

    def presence(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the n-gram buckets present in each text."""
        characters = Characters.of(pc.utf8_lower(texts))
        presence = np.zeros((len(texts), 2**self.bits), bool)
        row_starts = np.repeat(
            np.arange(len(texts)) << self.bits, np.diff(characters.bounds)
        )
        for buckets in characters.gram_buckets(range(1, self.longest + 1), self.bits):
            presence.ravel()[row_starts + buckets] = True
        presence[:, 0] = False
        return presence


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    `weights` is the product of the landmark features and their coefficients. Multiplying a text's
    features by it is equivalent to evaluating the kernel against every landmark, but much cheaper.
    """

    spectrum: SpectrumFeaturizer
    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and its `score` in [0, 1], a softmax over the regression outputs.

        Texts with no letters get `und` and a score of 0, as do all texts if the model is empty.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        model_bc = broadcast(docs.sparkSession, self)
        schema = "lang_pred string, score double"
        chunk_bytes = self.spectrum.piece_bytes
        predictions = with_text_columns(
            docs, schema, lambda texts: model_bc.value.guess(texts), chunk_bytes
        )
        return predictions.withColumns(
            {
                "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(_has_letter(), F.col("score")).otherwise(0.0),
            }
        )

    def regressions(self, texts: pa.Array) -> np.ndarray:
        """Return a decision score per text and language: near 1 for a match, near -1 otherwise."""
        presence = self.spectrum.presence(texts)
        return presence.astype(np.float32) @ self.weights / _row_norms(presence)

    def guess(self, texts: pa.Array) -> list:
        """Return the most likely language and its softmax score for each text."""
        scores = self.regressions(texts)
        exp_scores = np.exp(
            _SOFTMAX_SHARPNESS * (scores - scores.max(axis=1, keepdims=True))
        )
        return [
            pa.array(self.languages).take(scores.argmax(axis=1)),
            1 / exp_scores.sum(axis=1),
        ]


def train_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    *,
    max_examples: int = 8_000,
    landmarks: int = 256,
    ridge: float = 0.01,
    spectrum: SpectrumFeaturizer = SpectrumFeaturizer(),
) -> LanguageModel:
    """Fit a model on up to `max_examples` full texts, using `landmarks` of them as the basis.

    Both budgets are split evenly across languages, with at least one text per language. Texts with
    no label or no letters are ignored, and duplicates are dropped.
    """
    valid_docs = docs.filter(F.col(label_col).isNotNull() & _has_letter())
    labelled = valid_docs.select(
        F.col(label_col).cast("string").alias("name"), sanitized_text().alias("text")
    )
    languages, examples = _balanced_sample(labelled, max_examples)
    if not languages:
        return LanguageModel(spectrum, (), np.zeros((2**spectrum.bits, 0), np.float32))

    landmark_texts = examples.filter(
        F.col("rank") <= max(landmarks // len(languages), 1)
    )
    landmark_matrix = _collect_presence_matrix(
        landmark_texts, spectrum, max(landmarks, len(languages))
    )
    active_buckets = np.flatnonzero(landmark_matrix.any(axis=0))
    landmarks_bc = broadcast(
        docs.sparkSession, (active_buckets, landmark_matrix[:, active_buckets])
    )
    num_landmarks = len(landmark_matrix)
    targets = 2 * np.eye(len(languages)) - 1

    def compute_normal_equations(batches: Batches) -> np.ndarray:
        """Return `[K'K | K'Y]` for the examples' kernel matrix `K` and +1/-1 targets `Y`."""
        table = pa.Table.from_batches(batches)
        kernels = _kernel_matrix(
            table["text"].combine_chunks(), spectrum, *landmarks_bc.value
        )
        return kernels.T @ np.hstack([kernels, targets[table["language"].to_numpy()]])

    products = total_of(
        examples,
        compute_normal_equations,
        num_landmarks,
        num_landmarks + len(languages),
    )
    features = landmark_matrix[:, active_buckets] / _row_norms(landmark_matrix)
    system = products[:, :num_landmarks] + ridge * features @ features.T
    coefficients = np.linalg.lstsq(system, products[:, num_landmarks:], rcond=1e-12)[0]
    weights = np.zeros((2**spectrum.bits, len(languages)), np.float32)
    weights[active_buckets] = features.T @ coefficients
    return LanguageModel(spectrum, languages, weights)


def _has_letter() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))


def _balanced_sample(
    labelled: DataFrame, limit: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and a hash-ordered stratified sample with `language` and `rank`."""
    spark = labelled.sparkSession
    text_counts = labelled.groupBy("name").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    language_rows = sorted(collect_bounded(text_counts, MAX_LANGUAGES, "languages"))
    quota = max(limit // max(len(language_rows), 1), 1)
    indexed_rows = (
        {"language": i, **row.asDict()} for i, row in enumerate(language_rows)
    )
    language_lookup = F.broadcast(
        create_dataframe(spark, indexed_rows, "language int, name string, texts long")
    )
    sample_key = hash_to_uniform("text")
    downsampled = labelled.join(language_lookup, "name").filter(
        sample_key * F.col("texts") < 1.25 * quota + 100
    )
    ranked = top_n_per_group(
        downsampled.distinct(), ["language"], [sample_key, "text"], quota, "rank"
    )
    examples = ranked.select("language", "rank", "text").repartition(
        limit // _EXAMPLES_PER_TASK + 1
    )
    return tuple(row["name"] for row in language_rows), checkpoint(examples)


def _collect_presence_matrix(
    texts: DataFrame, spectrum: SpectrumFeaturizer, limit: int
) -> np.ndarray:
    def pack_presence_bits(chunk: pa.Array) -> list:
        return [
            [row.tobytes() for row in np.packbits(spectrum.presence(chunk), axis=1)]
        ]

    packed = with_text_columns(
        texts, "bits binary", pack_presence_bits, spectrum.piece_bytes
    ).select("bits")
    bitmaps = sorted(
        bytes(row.bits) for row in collect_bounded(packed, limit, "landmarks")
    )
    return np.array(
        [np.unpackbits(np.frombuffer(bits, np.uint8)) for bits in bitmaps], bool
    )


def _kernel_matrix(
    texts: pa.Array,
    spectrum: SpectrumFeaturizer,
    active_buckets: np.ndarray,
    landmark_matrix: np.ndarray,
) -> np.ndarray:
    """Compute the text-by-landmark kernel. `landmark_matrix` covers only `active_buckets`."""
    features, norms = [], []
    for presence in map(
        spectrum.presence, iter_text_chunks(texts, spectrum.piece_bytes)
    ):
        features.append(presence[:, active_buckets])
        norms.append(_row_norms(presence))
    landmark_columns = landmark_matrix.T.astype(np.float32)
    batches = np.array_split(
        np.vstack(features), len(texts) * len(active_buckets) // _MAX_MATRIX_CELLS + 1
    )
    counts = np.vstack(
        [batch.astype(np.float32) @ landmark_columns for batch in batches]
    )
    return counts / np.vstack(norms) / _row_norms(landmark_matrix).T


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([[np.count_nonzero(row)] for row in presence])
