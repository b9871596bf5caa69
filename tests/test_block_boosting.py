"""Tests for training on tables too large for MLlib, using small tables and lowered size limits."""

import gc
import pickle
import weakref
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from driftwatch.operators import binned_trees, block_boosting
from driftwatch.operators.trees import score
from tests.support import make_person_rows


def make_income_rows(count):
    """Build rows whose income label depends on age and hours, with every 23rd label flipped."""
    rows = make_person_rows(
        count, age=lambda i: 20 + i % 41, hours_per_week=lambda i: 20 + i % 37
    )
    for row in rows:
        is_high_income = row["age"] + 2 * row["hours_per_week"] > 120
        row["income"] = int(is_high_income != (row["row_id"] % 23 == 0))
    return rows


@pytest.mark.parametrize("widths", [(64, 2, 16, 1, 30, 5, 64), (300, 7, 256), (4, 4)])
def test_bundled_features_produce_exact_per_feature_histograms(widths):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, widths, (500, len(widths))).T
    bins = bins.astype(np.min_scalar_type(max(widths) - 1))
    signs = rng.choice(np.int8([-1, 1]), 500)
    sample_mask = rng.random(500) < 0.8
    block = (bins, signs, np.zeros(500), sample_mask)
    splits = {0: (0, 1), 2: (1, 0)}
    leaves = [6, 1]
    expected = np.zeros((len(widths), 2, max(widths)), complex)
    for row, sign in zip(bins.T[sample_mask], signs[sample_mask]):
        leaf = 1 if row[0] <= 1 else 5 if row[1] <= 0 else 6
        if leaf in leaves:
            expected[range(len(widths)), leaves.index(leaf), row] += sign + 1j
    assert (
        binned_trees.histograms([block] * 2, splits, leaves, widths) == 2 * expected
    ).all()
    assert len(binned_trees.bundle_features(widths, 2**13)) < len(widths)


def test_processed_blocks_are_freed_without_garbage_collection():
    block_refs, live_counts = [], []

    def generate_blocks():
        for _ in range(9):
            bins = np.zeros((2, 5), np.uint8)
            block_refs.append(weakref.ref(bins))
            live_counts.append(sum(ref() is not None for ref in block_refs))
            yield bins, np.ones(5, np.int8), np.zeros(5), np.ones(5, bool)

    gc.disable()
    try:
        binned_trees.histograms(generate_blocks(), {0: (0, 1)}, [1], (4, 4))
    finally:
        gc.enable()
    assert len(live_counts) == 9 and max(live_counts) <= 2


def test_deep_level_histograms_serialize_compactly_and_losslessly(spark, monkeypatch):
    rng = np.random.default_rng(0)
    widths = [64] + [8] * 13
    bins = rng.integers(0, widths, (500, 14)).T.astype(np.uint8)
    block = (
        bins,
        rng.choice(np.int8([-1, 1]), 500),
        rng.normal(size=500),
        np.ones(500, bool),
    )
    splits = {node: (node % 14, 3) for node in range(15)}
    leaves = range(15, 31)
    expected = binned_trees.histograms([block] * 2, splits, leaves, widths)
    blocks_rdd = spark.sparkContext.parallelize([(0, block), (1, block)], 2)
    serialized_sizes = []
    original_collect = RDD.collect

    def spy_collect(rdd):
        results = original_collect(rdd)
        serialized_sizes.extend(len(pickle.dumps(result)) for result in results)
        return results

    def compute_histograms():
        return np.stack(
            [
                *block_boosting._compute_histograms(
                    blocks_rdd, splits, leaves, widths
                ).values()
            ],
            1,
        )

    monkeypatch.setattr(RDD, "collect", spy_collect)
    assert (compute_histograms() == expected).all()
    assert len(serialized_sizes) == 2 and max(serialized_sizes) < 2**16
    monkeypatch.setattr(block_boosting, "_SUMMED_AT_ONCE", 1)
    assert (compute_histograms() == expected).all()
