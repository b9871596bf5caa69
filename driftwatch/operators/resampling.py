"""Poisson bootstrap of scored examples, aggregated within each partition.

Each example gets a Poisson(1) weight in each resample, the standard way to sample with replacement
when no task sees all rows (Hanley and MacGibbon, 2006). Weights are derived from a hash of the
example, so every model version is evaluated on the same resamples. Examples are shuffled once, not
once per resample.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from driftwatch.session import register_module_by_value

register_module_by_value(__name__)

_COUNTS_SCHEMA = (
    "resample int, score double, positives bigint, negatives bigint, excess double"
)

# The Poisson(1) CDF scaled to the uint64 range, for inverse transform sampling.
_POISSON_THRESHOLDS = (
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(14)]) * 2.0**64
).astype(np.uint64)


def resampled_counts(
    scored_df: DataFrame, group_cols: Sequence[str], num_resamples: int
) -> DataFrame:
    """Compute class counts per group, `resample` and run of adjacent scores.

    Resample 0 is the original data. `scored_df` must have a non-null `score`, a boolean `positive`
    and `draw`, a 64-bit hash of the example. A batch's lowest and highest scores may also occur in
    adjacent batches, so each is kept as a separate run.
    """
    group_cols, order_cols = list(group_cols), [*group_cols, "score", "draw"]
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in scored_df.select(*group_cols).dtypes
    )

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, group_pdf in batch.groupby(group_cols, sort=False, dropna=False):
                runs_pdf = pd.concat(
                    _aggregate_score_runs(group_pdf, num_resamples), ignore_index=True
                )
                yield runs_pdf.assign(**dict(zip(group_cols, key)))

    partitioned_df = scored_df.select(*order_cols, "positive").repartitionByRange(
        *order_cols
    )
    return partitioned_df.sortWithinPartitions(*order_cols).mapInPandas(
        aggregate_batches, f"{_COUNTS_SCHEMA}, {key_schema}"
    )


def resample_weights(row_hashes: np.ndarray, num_resamples: int) -> np.ndarray:
    """Return the weight of each example (column) in each resample (row). Row 0 is all ones."""
    resample_ids = np.arange(num_resamples + 1, dtype=np.uint64)[:, None]
    # SplitMix64 generator, seeded with each example's hash.
    bits = row_hashes.astype(np.uint64) + resample_ids * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    weights = np.zeros(bits.shape, dtype=np.int8)
    for threshold in _POISSON_THRESHOLDS:
        weights += bits >= threshold
    weights[0] = 1
    return weights


def _aggregate_score_runs(
    pdf: pd.DataFrame, num_resamples: int
) -> Iterator[pd.DataFrame]:
    scores, start_indices = np.unique(pdf["score"].to_numpy(), return_index=True)
    weights = resample_weights(pdf["draw"].to_numpy(), num_resamples)
    is_positive = pdf["positive"].to_numpy()
    positives = np.add.reduceat(
        weights * is_positive, start_indices, axis=1, dtype=np.int32
    )
    negatives = np.add.reduceat(
        weights * ~is_positive, start_indices, axis=1, dtype=np.int32
    )
    edges = sorted({0, 1, len(scores) - 1, len(scores)})
    for start, end in zip(edges, edges[1:]):
        run_positives = positives[:, start:end]
        run_negatives = negatives[:, start:end]
        twice_negatives_below = (
            2 * run_negatives.cumsum(axis=1, dtype=np.int32) - run_negatives
        )
        twice_concordant = np.einsum(
            "ij,ij->i", run_positives, twice_negatives_below, dtype=np.int64
        )
        run_pdf = pd.DataFrame(
            {"resample": np.arange(num_resamples + 1), "score": scores[start]}
        )
        run_pdf = run_pdf.assign(
            positives=run_positives.sum(axis=1), negatives=run_negatives.sum(axis=1)
        )
        yield run_pdf.assign(
            excess=(twice_concordant - run_pdf.positives * run_pdf.negatives) / 2
        )
