"""Bounded, deterministic sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.tasks import sanitized_text

# Limits the size of the broadcast sample, which holds two numbers per row.
MAX_EXAMPLES = 1_000_000

_HASH_RANGE = 2**52


def hash_to_uniform(*key_cols: str) -> Column:
    """Hash the key columns to a deterministic pseudorandom value in [0, 1)."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(_HASH_RANGE)) / _HASH_RANGE


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample up to `limit` labelled documents, returning `doc_id`, `label` and the full `text`.

    Null IDs, null labels and duplicate rows are dropped. A document with two labels is an example
    of both. If several texts share an ID, the first in byte order is kept.
    """
    if not 0 < limit <= MAX_EXAMPLES:
        raise ValueError(f"a sample holds between 1 and {MAX_EXAMPLES:,} examples")
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    sample_key = hash_to_uniform("doc_id", "label")
    # Downsample first to limit the input to the task that merges each partition's top rows.
    downsampled = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * limit + 100
    )
    sampled_labels = F.broadcast(downsampled.orderBy(sample_key).limit(limit))
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.min(sanitized_text()).alias("text"))
