"""Gradient boosting for large tables, using cached blocks of about 20 bytes per example.

Follows MLlib's `GBTClassifier`: the first regression tree fits the labels and each later tree fits
the log loss gradient. Each tree level is one shuffle-free Spark job whose tasks sum histograms.
Only the smaller sibling's histogram is computed; the other is derived by subtraction from the parent.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.config import ModelSettings
from driftwatch.operators.binned_trees import (
    BinnedTree,
    Splits,
    update_block,
    histograms,
    freeze_worker_gc,
    to_bins,
    to_block,
)
from driftwatch.operators.forest import LEAF, Forest, Node, Tree
from driftwatch.schema import LABEL
from driftwatch.session import collect_bounded

BLOCK_ROWS = 2**16
MIN_ROWS_PER_TASK = 200_000

# As in MLlib, bin edges are computed from a sample of this size. All rows are then binned.
_MIN_EDGE_ROWS = 10_000
# Recompute the margins from scratch after this many trees to keep the RDD lineage short.
# Doing so reapplies all earlier trees to every row.
_TREES_PER_LINEAGE = 50
_SUMMED_AT_ONCE = 64
_CODEC = "zstd"
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


def train_boosted_trees(
    examples_df: DataFrame,
    row_count: int,
    feature_names: Sequence[str],
    settings: ModelSettings,
    seed: int,
) -> tuple[Forest, list[float]]:
    """Train on the given feature columns and return the forest and gain-based feature importances."""
    edges = _compute_bin_edges(
        examples_df.select(*feature_names), row_count, settings.max_bins, seed
    )
    num_bins = [1 + len(feature_edges) for feature_edges in edges]
    seed = seed % 2**64
    initial_blocks = _build_blocks(
        examples_df, row_count, feature_names, edges
    ).persist(_STORAGE_LEVEL)
    trees = []
    gains = np.zeros(len(feature_names))
    cached_rdds = []
    try:
        for tree_id in range(settings.n_estimators):
            base_blocks, start = (
                (cached_rdds[-1], -1)
                if tree_id % _TREES_PER_LINEAGE
                else (initial_blocks, 0)
            )
            blocks = _update_blocks(
                base_blocks, trees[start:], settings.row_share, (seed, tree_id, 0)
            )
            cached_rdds.append(blocks.persist(_STORAGE_LEVEL))
            rng = np.random.default_rng((seed, tree_id, 1))
            splits, leaf_means, tree_gains = _grow_tree(blocks, num_bins, settings, rng)
            # The first tree is fitted to the labels, the others to twice the residuals.
            scale, weight = (2, settings.learning_rate) if tree_id else (1, 1)
            trees.append(
                (
                    splits,
                    {
                        leaf: 2 * scale * weight * leaf_means[leaf]
                        for leaf in leaf_means
                    },
                )
            )
            gains += scale**2 * tree_gains
            if tree_id:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in (initial_blocks, *cached_rdds):
            blocks.unpersist()
    forest = {
        tree_id: _export_tree(tree, feature_names, edges)
        for tree_id, tree in enumerate(trees)
    }
    return forest, (gains / (gains.sum() or 1)).tolist()


def _compute_bin_edges(
    features: DataFrame, row_count: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    sample_size = max(max_bins**2, _MIN_EDGE_ROWS)
    sample_df = features.sample(min(sample_size / row_count, 1.0), seed)
    sample = np.array(
        collect_bounded(sample_df, 2 * sample_size, "sampled examples"), float
    )
    return [_compute_column_edges(column, max_bins) for column in sample.T]


def _compute_column_edges(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return all midpoints between distinct values, or those giving roughly equal-frequency bins."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    edges = []
    for edge, midrank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
        if midrank > (len(edges) + 1) * len(column) / max_bins:
            edges.append(edge)
    return np.array(edges)


def _build_blocks(
    examples_df: DataFrame,
    row_count: int,
    feature_names: Sequence[str],
    edges: Sequence[np.ndarray],
) -> RDD:
    """Build an RDD of (block id, block) pairs with at most one partition per core.

    The rows in each block do not depend on the cluster.
    """
    block_rows, label = BLOCK_ROWS, LABEL

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id, buffer = None, []
        for batch in batches:
            columns = [
                batch[name].to_numpy(zero_copy_only=False) for name in feature_names
            ]
            features = np.array(columns, float).T
            if np.isnan(features).any():
                raise ValueError("features must not be null or NaN")
            binned = to_bins(features, batch[label].to_numpy(), edges)
            block_ids, offsets = np.unique(
                batch["row"].to_numpy() // block_rows, return_index=True
            )
            for block_id, rows in zip(
                block_ids.tolist(), np.split(binned, offsets[1:])
            ):
                if buffer and block_id != current_id:
                    yield pa.record_batch(
                        {"number": [current_id], "rows": [b"".join(buffer)]}
                    )
                    buffer = []
                current_id = block_id
                buffer.append(rows.tobytes())
        if buffer:
            yield pa.record_batch({"number": [current_id], "rows": [b"".join(buffer)]})

    indexed_df = examples_df.select(
        *feature_names,
        F.expr(
            f"IF({LABEL} IN (0, 1), {LABEL}, raise_error('labels must be 0 or 1')) AS {LABEL}"
        ),
        F.monotonically_increasing_id().alias("row"),
    )
    packed_rdd = indexed_df.mapInArrow(pack_blocks, "number long, rows binary").rdd
    num_partitions = min(
        math.ceil(row_count / MIN_ROWS_PER_TASK), packed_rdd.context.defaultParallelism
    )
    return packed_rdd.coalesce(num_partitions).map(
        lambda row: (row.number, to_block(row.rows, edges))
    )


def _update_blocks(
    blocks: RDD, trees: list[BinnedTree], fraction: float, seed: Sequence[int]
) -> RDD:
    return blocks.map(
        lambda kv: (kv[0], update_block(kv[1], trees, fraction, (*seed, kv[0])))
    )


def _grow_tree(
    blocks: RDD,
    num_bins: Sequence[int],
    settings: ModelSettings,
    draws: np.random.Generator,
) -> tuple[Splits, dict[int, float], np.ndarray]:
    """Grow one tree and return its splits, mean residual per leaf and gain per feature."""
    num_features = len(num_bins)
    splits, gains = {}, np.zeros(num_features)
    level_hists = _compute_histograms(blocks, splits, [0], num_bins)
    totals = {0: level_hists[0][0].sum()}
    for depth in range(1, settings.max_depth + 1):
        siblings = []
        for node, hist in level_hists.items():
            candidates = draws.permutation(num_features)[
                : math.ceil(settings.feature_share * num_features)
            ]
            gain, best_index, split_bin = _find_best_split(
                hist[candidates], settings.min_leaf_rows
            )
            if gain > 0:
                feature = int(candidates[best_index])
                children = (2 * node + 1, 2 * node + 2)
                splits[node], left = (feature, split_bin), hist[
                    feature, : split_bin + 1
                ].sum()
                totals.update(zip(children, (left, totals.pop(node) - left)))
                gains[feature] += gain
                siblings.append(
                    (hist, *sorted(children, key=lambda child: totals[child].imag))
                )
        if not siblings or depth == settings.max_depth:
            break
        level_hists = _compute_histograms(
            blocks, splits, [small for _, small, _ in siblings], num_bins
        )
        level_hists |= {
            large: parent - level_hists[small] for parent, small, large in siblings
        }
    leaf_means = {
        leaf: float(total.real / max(total.imag, 1)) for leaf, total in totals.items()
    }
    return splits, leaf_means, gains


def _compute_histograms(
    blocks: RDD, splits: Splits, leaves: Sequence[int], num_bins: Sequence[int]
) -> dict[int, np.ndarray]:
    def aggregate_partition(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        freeze_worker_gc()
        yield histograms((block for _, block in partition), splits, leaves, num_bins)

    hists = _sum_histograms(blocks.mapPartitions(aggregate_partition)).reshape(
        len(num_bins), len(leaves), -1
    )
    return dict(zip(leaves, hists.swapaxes(0, 1)))


def _sum_histograms(parts: RDD) -> np.ndarray:
    """Sum the per-partition histograms into a flat array."""
    if parts.getNumPartitions() > _SUMMED_AT_ONCE:
        return parts.treeReduce(np.add).ravel()
    # Compress: most bytes are zero, and a result larger than the worker's buffer adds about 40 ms.
    compressed_rdd = parts.map(
        lambda hist: (pa.compress(hist.tobytes(), _CODEC, True), hist.nbytes)
    )
    return sum(
        np.frombuffer(pa.decompress(*part, _CODEC), complex)
        for part in compressed_rdd.collect()
    )


def _find_best_split(cells: np.ndarray, min_rows: int) -> tuple[float, int, int]:
    """Return the best split's squared error reduction, row index in `cells` and threshold bin."""
    left = cells.cumsum(axis=1)
    right = left[:, -1:] - left
    is_valid = np.minimum(left.imag, right.imag) >= max(min_rows, 1)
    numerator = (left.real * right.imag - right.real * left.imag) ** 2
    denominator = left.imag * right.imag * (left.imag + right.imag)
    gains = np.divide(numerator, denominator, out=np.zeros(cells.shape), where=is_valid)
    return float(gains.max()), *divmod(int(gains.argmax()), cells.shape[1])


def _export_tree(
    tree: BinnedTree, feature_names: Sequence[str], edges: Sequence[np.ndarray]
) -> Tree:
    splits, leaf_values = tree
    nodes = {leaf: Node(LEAF, leaf_value=value) for leaf, value in leaf_values.items()}
    for node, (feature, split_bin) in splits.items():
        nodes[node] = Node(
            feature_names[feature], math.nextafter(edges[feature][split_bin], math.inf)
        )
    return nodes
