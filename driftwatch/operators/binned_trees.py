"""Executor-side routines for fitting regression trees on blocks of binned examples.

Nodes are numbered as in `forest`. A row goes left if its bin is at most the split's threshold bin.
"""

import gc
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np

from driftwatch.session import register_module_by_value

# Residuals are quantized to multiples of this step, so their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-20
# A joint histogram of this size fits in the CPU cache.
_MAX_JOINT_CELLS = 2**14
# A task allocates far fewer objects than this, while importing a library allocates more.
_MAX_GC_TRACKED_OBJECTS = 10_000

# Bins per feature, labels as -1 or 1, margins, and the row sample mask for the next tree.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Maps each internal node to its feature and threshold bin (the last bin that goes left).
Splits = Mapping[int, tuple[int, int]]
# The splits, and the value of each leaf.
BinnedTree = tuple[Splits, Mapping[int, float]]

register_module_by_value(__name__)


def freeze_worker_gc() -> None:
    """Exclude a worker's imported libraries from garbage collection. Call before reading any block.

    A worker collects garbage after every task, and scanning all its imported objects takes longer
    than computing the histograms for one tree level.
    """
    if len(gc.get_objects()) > _MAX_GC_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def to_bins(
    features: np.ndarray, labels: np.ndarray, edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Return one row per example: the bin index of each feature, followed by the label."""
    columns = [*map(np.searchsorted, edges, features.T), labels]
    return np.column_stack(columns).astype(_bin_dtype(edges))


def to_block(packed: bytes, edges: Sequence[np.ndarray]) -> Block:
    """Deserialize rows from `to_bins` into an initial block with zero margins."""
    columns = (
        np.frombuffer(packed, _bin_dtype(edges)).reshape(-1, len(edges) + 1).T.copy()
    )
    labels = 2 * columns[-1].astype(np.int8) - 1
    return (
        columns[:-1],
        labels,
        np.zeros(len(labels), np.float32),
        np.ones(len(labels), bool),
    )


def update_block(
    block: Block, trees: Iterable[BinnedTree], fraction: float, seed: Sequence[int]
) -> Block:
    """Add the trees' predictions to the block's margins and sample a new `fraction` of its rows."""
    bins, labels, margins, _ = block
    for splits, leaf_values in trees:
        leaf_indices = _assign_leaf_labels(
            bins, splits, {leaf: i for i, leaf in enumerate(leaf_values)}
        )
        margins = margins + np.array(list(leaf_values.values()), np.float32).take(
            leaf_indices
        )
    return (
        bins,
        labels,
        margins,
        np.random.default_rng(seed).random(len(labels)) < fraction,
    )


def histograms(
    blocks: Iterable[Block],
    splits: Splits,
    leaves: Sequence[int],
    num_bins: Sequence[int],
) -> np.ndarray:
    """Return sampled rows' residual sums (real part) and counts (imaginary) by feature, leaf and bin.

    `num_bins` holds the number of bins per feature. Each feature bundle fills a joint histogram in
    one pass over the rows, which is then marginalized to get each feature's histogram.
    """
    bundles = bundle_features(num_bins, _MAX_JOINT_CELLS // len(leaves))
    joint_hists = [
        np.zeros((len(leaves), *(num_bins[i] for i in bundle)), complex)
        for bundle in bundles
    ]
    index_dtype = np.min_scalar_type(max(joint_hist.size for joint_hist in joint_hists))
    for bins, labels, margins, sample_mask in blocks:
        leaf_indices = _assign_leaf_labels(
            bins, splits, {leaf: i for i, leaf in enumerate(leaves)}
        )
        rows = np.flatnonzero(sample_mask & (leaf_indices >= 0))
        residuals = labels.take(rows) - np.tanh(margins.take(rows) / 2)
        increments = np.full(len(rows), 1j)
        increments.real = np.rint(residuals / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        for bundle, joint_hist in zip(bundles, joint_hists):
            flat_indices = leaf_indices.astype(index_dtype)
            for feature in bundle:
                flat_indices *= num_bins[feature]
                flat_indices += bins[feature]
            np.add.at(
                joint_hist.ravel(), flat_indices.take(rows).astype(np.intp), increments
            )
    marginals = np.zeros((len(num_bins), len(leaves), max(num_bins)), complex)
    for bundle, joint_hist in zip(bundles, joint_hists):
        for axis, feature in enumerate(bundle, start=1):
            marginals[feature, :, : num_bins[feature]] = np.einsum(
                joint_hist, range(joint_hist.ndim), [0, axis]
            )
    return marginals


def bundle_features(num_bins: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily pack features into bundles of at most `max_cells` bin combinations, or one feature."""
    bundles, sizes = [], [max(n, 2) for n in num_bins]
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        for bundle in bundles:
            if math.prod(sizes[i] for i in (*bundle, feature)) <= max_cells:
                bundle.insert(0, feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _assign_leaf_labels(
    bins: np.ndarray, splits: Splits, leaf_labels: Mapping[int, int]
) -> np.ndarray:
    """Return the label of each row's leaf, or -1 if it has none. Evaluates the tree bottom-up."""
    label_type = np.min_scalar_type(-len(leaf_labels) - 1).type
    row_labels = _below(
        0, bins, splits, lambda leaf: label_type(leaf_labels.get(leaf, -1))
    )
    return row_labels if splits else np.full(bins.shape[1], row_labels)


def _below(
    node: int, bins: np.ndarray, splits: Splits, get_leaf_label: Callable
) -> np.ndarray:
    # Nesting this in `_assign_leaf_labels` would create a reference cycle that keeps blocks alive.
    if node not in splits:
        return get_leaf_label(node)
    feature, split_bin = splits[node]
    left = _below(2 * node + 1, bins, splits, get_leaf_label)
    right = _below(2 * node + 2, bins, splits, get_leaf_label)
    return right + (bins[feature] <= split_bin).view(np.int8) * (left - right)


def _bin_dtype(edges: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))
