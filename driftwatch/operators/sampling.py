"""Exact-size random samples that are deterministic across runs and partitionings.

Each row's id is hashed, and a sample consists of the rows with the lowest hashes. The cutoff is
found from histograms of the hashes, so selecting rows needs no sort or shuffle of the table.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.draws import draw
from driftwatch.operators.ordered import with_shuffled_row_numbers
from driftwatch.session import collect_bounded, get_shuffle_partitions

MAX_STRATA = 256

# Each pass splits the range containing the cutoff into at most 4,096 buckets.
_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)
_NUM_BUCKETS = 4096

Sizes = Mapping[Hashable, int]


def to_exact_fraction(value: float) -> Fraction:
    """Convert a float via its decimal form, so 0.2 is 1/5 and not the nearest binary fraction."""
    return Fraction(str(value))


def quota_sample_condition(
    df: DataFrame, row_hash: Column, stratum: Column, quota_fn: Callable[[Sizes], Sizes]
) -> Column:
    """Build a predicate that selects exactly each stratum's quota of rows, lowest hashes first.

    `quota_fn` receives the size of each stratum. Hashes must be distinct 64-bit integers and strata
    must be non-null. Takes two passes over the ids for a million rows, and four for a trillion.
    """
    remaining: dict[Hashable, int] = {}
    cutoffs: dict[Hashable, int] = {}
    candidates_df = df
    for shift in _BIT_SHIFTS:
        bucket = F.shiftright(row_hash, shift)
        histograms = _histograms(candidates_df, stratum, bucket)
        if shift == _BIT_SHIFTS[0]:
            remaining = dict(
                quota_fn(
                    {key: sum(counts.values()) for key, counts in histograms.items()}
                )
            )
        boundary_buckets = {}
        for key, histogram in histograms.items():
            for bucket_id, size in sorted(histogram.items()):
                if size > remaining[key]:
                    if remaining[key]:
                        boundary_buckets[key] = bucket_id
                    break
                remaining[key] -= size
                cutoffs[key] = ((bucket_id + 1) << shift) - 1
        if not boundary_buckets:
            return F.coalesce(
                row_hash <= _lookup_by_stratum(stratum, cutoffs), F.lit(False)
            )
        candidates_df = df.filter(
            bucket == _lookup_by_stratum(stratum, boundary_buckets)
        )
    raise ValueError("rows share an id, so no subset has exactly the wanted size")


def proportional_quotas(sizes: Sizes, fraction: float) -> Sizes:
    """Allocate `fraction` of all rows, rounded up, to strata by the largest remainder method."""
    total = sum(sizes.values())
    sample_size = math.ceil(to_exact_fraction(fraction) * total)
    quotas = {key: sample_size * size // total for key, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda key: (-(sample_size * sizes[key] % total), key)
    )
    for key in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[key] += 1
    return quotas


def is_held_out(
    df: DataFrame, row_id: str, label_col: str, test_size: float, seed: int
) -> Column:
    """Build a predicate that selects a `test_size` fraction of the rows, stratified by label."""
    row_hash = draw(row_id, seed, "split")
    return quota_sample_condition(
        df,
        row_hash,
        F.col(label_col),
        lambda sizes: proportional_quotas(sizes, test_size),
    )


def stratified_split(
    df: DataFrame, row_id: str, label_col: str, test_size: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Split the table into training and holdout sets, preserving class proportions."""
    is_holdout = is_held_out(df, row_id, label_col, test_size, seed)
    return df.filter(~is_holdout), df.filter(is_holdout)


def sample_without_replacement(
    df: DataFrame, row_id: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly `sample_size` distinct rows, or return all rows if there are fewer."""
    if sample_size < 0:
        raise ValueError(f"a sample can't have {sample_size} rows")
    row_hash = draw(row_id, seed, "sample")
    return df.filter(
        quota_sample_condition(
            df, row_hash, F.lit("all"), lambda _: {"all": sample_size}
        )
    )


def sample_with_replacement(
    df: DataFrame, row_id: str, sample_size: int | None, seed: int
) -> DataFrame:
    """Sample rows independently, numbered by `draw_no`. `sample_size=None` uses the row count."""
    if sample_size is not None and sample_size < 0:
        raise ValueError(f"a sample can't have {sample_size} rows")
    spark, row_count = df.sparkSession, df.count()
    if sample_size is None or row_count == 0:
        sample_size = row_count
    indices_df = spark.range(0, sample_size, 1, get_shuffle_partitions(spark)).select(
        F.col("id").alias("draw_no"),
        F.pmod(draw("id", seed, "bootstrap"), F.lit(max(row_count, 1))).alias("_place"),
    )
    numbered_df = with_shuffled_row_numbers(df, row_id, "_place")
    return indices_df.join(numbered_df, "_place").select("draw_no", *df.columns)


def _histograms(
    df: DataFrame, stratum: Column, bucket: Column
) -> dict[Hashable, dict[int, int]]:
    counts_df = df.groupBy(stratum.alias("stratum"), bucket.alias("part")).count()
    histograms: dict[Hashable, dict[int, int]] = defaultdict(dict)
    for key, bucket_id, size in collect_bounded(
        counts_df, MAX_STRATA * _NUM_BUCKETS, "histogram bars"
    ):
        histograms[key][bucket_id] = size
    if None in histograms:
        raise ValueError("the column to stratify by holds nulls")
    return histograms


def _lookup_by_stratum(stratum: Column, values: Mapping[Hashable, int]) -> Column:
    cases = (F.when(stratum == key, value) for key, value in values.items())
    return F.coalesce(*cases, F.lit(None).cast("bigint"))
