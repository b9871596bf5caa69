"""Boosted tree models and executor-side margin computation on Arrow batches.

In each tree, node 0 is the root and node n has children 2n+1 and 2n+2. A row goes left if its
numeric value is below the node's threshold or its categorical value is in the node's categories.
Its margin is the sum of the leaf values it reaches.
"""

import logging
from collections import deque
from collections.abc import Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from driftwatch.schema import FEATURES, CATEGORICAL_FEATURES
from driftwatch.session import register_module_by_value

LEAF = "leaf"

# Trees repeat the same splits, so each batch caches its split masks, up to this size.
_REMEMBERED_BYTES = 2**24

register_module_by_value(__name__)


class Node(NamedTuple):
    """A split on a feature, or a leaf."""

    feature: str
    threshold: float = 0.0
    categories: tuple[str, ...] = ()
    leaf_value: float = 0.0


Tree = Mapping[int, Node]
Forest = Mapping[int, Tree]


def get_split_nodes(forest: Forest) -> list[Node]:
    """Return all non-leaf nodes in the forest."""
    return [
        node
        for tree in forest.values()
        for node in tree.values()
        if node.feature != LEAF
    ]


class Scorer:
    """Applies named forests to Arrow batches of the `features` that they split on."""

    def __init__(self, forests: Mapping[str, Forest]) -> None:
        splits = [
            node for forest in forests.values() for node in get_split_nodes(forest)
        ]
        self.forests = forests
        self.features = sorted({node.feature for node in splits}) or [FEATURES[0]]
        self.vocabulary = sorted(
            {value for node in splits for value in node.categories} - {None}
        )

    def running_margins(
        self, columns: Sequence[pa.Array]
    ) -> Iterator[tuple[str, int, np.ndarray]]:
        """Yield (forest name, tree ID, cumulative margins) after each tree, in order."""
        batch = _Batch(dict(zip(self.features, columns)), self.vocabulary)
        for name, forest in self.forests.items():
            yield from (
                (name, *stage) for stage in zip(forest, batch.running_margins(forest))
            )

    def margins(
        self, columns: Sequence[pa.Array], may_fail: Collection[str]
    ) -> pa.Array:
        """Return each forest's final margins. Forests in `may_fail` produce nulls on error."""
        batch = _Batch(dict(zip(self.features, columns)), self.vocabulary)
        results = {}
        for name, forest in self.forests.items():
            try:
                (results[name],) = deque(batch.running_margins(forest), maxlen=1)
            except (ArithmeticError, LookupError, TypeError, ValueError):
                if name not in may_fail:
                    raise
                logging.getLogger(__name__).exception("Going on without %s", name)
                results[name] = pa.nulls(batch.size, pa.float64())
        return pa.StructArray.from_arrays(list(results.values()), list(results))


class _Batch:
    """An Arrow batch prepared for vectorized splits. Out-of-vocabulary values get code 0."""

    def __init__(
        self, columns: Mapping[str, pa.Array], vocabulary: Sequence[str]
    ) -> None:
        self.codes = {value: code for code, value in enumerate(vocabulary, start=1)}
        self.size = len(next(iter(columns.values())))
        self.sides: dict[Node, np.ndarray] = {}
        self.columns = {}
        for name, column in columns.items():
            if name in CATEGORICAL_FEATURES:
                indices = pc.index_in(
                    column, pa.array(vocabulary, column.type)
                ).fill_null(-1)
                self.columns[name] = indices.to_numpy().astype(np.intp) + 1
            else:
                self.columns[name] = column.to_numpy(zero_copy_only=False).astype(
                    np.float64
                )

    def running_margins(self, forest: Forest) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each tree."""
        margins = np.zeros(self.size)
        for tree in forest.values():
            margins = margins + self._leaf_values(tree)
            yield margins

    def _leaf_values(self, tree: Tree) -> np.ndarray:
        """Return each row's leaf value by evaluating the tree bottom-up."""
        index_type = np.min_scalar_type(-len(tree)).type
        values, leaf_indices = [], {}
        for node_id, node in sorted(tree.items(), reverse=True):
            if node.feature == LEAF:
                leaf_indices[node_id] = index_type(len(values))
                values.append(node.leaf_value)
            else:
                left = leaf_indices.pop(2 * node_id + 1)
                right = leaf_indices.pop(2 * node_id + 2)
                leaf_indices[node_id] = right + self._side(node) * (left - right)
        return np.take(values, leaf_indices[0])

    def _side(self, node: Node) -> np.ndarray:
        """Return the split mask: 1 for rows that go left, 0 otherwise."""
        mask = self.sides.get(node)
        if mask is None:
            mask = self._goes_left(node).view(np.int8)
            if len(self.sides) * self.size < _REMEMBERED_BYTES:
                self.sides[node] = mask
        return mask

    def _goes_left(self, node: Node) -> np.ndarray:
        column = self.columns[node.feature]
        if node.feature not in CATEGORICAL_FEATURES:
            return column < node.threshold
        category_mask = np.zeros(len(self.codes) + 1, dtype=bool)
        category_mask[
            [self.codes[value] for value in node.categories if value is not None]
        ] = True
        return category_mask.take(column)
