"""Serialization and scoring of boosted tree models.

A model is stored as a list of nodes. Categorical splits either list their categories inline or, if
those lists are too large to serialize with every task, compare dictionary-encoded category codes.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from driftwatch.functions.labels import margin_to_probability
from driftwatch.operators.encoding import with_codes
from driftwatch.operators.forest import LEAF, Forest, Node, Scorer, get_split_nodes
from driftwatch.schema import FEATURES, CATEGORICAL_FEATURES
from driftwatch.session import collect_bounded

# Column names used by splits on dictionary-encoded categorical features.
CODE_COLUMNS = {name: f"{name}_code" for name in CATEGORICAL_FEATURES}

MAX_INLINE_BYTES = 64 * 2**20

_ENTRY_BYTES = 32


@dataclass(frozen=True)
class Model:
    """Boosted trees keyed by tree number, each a mapping from node number to node."""

    trees: Forest
    dictionary: DataFrame | None = field(default=None, compare=False)

    @classmethod
    def from_nodes(cls, nodes: Iterable[Mapping[str, Any]]) -> Self:
        """Build a model from one version's node table rows. Raise ValueError for invalid trees."""
        trees: dict[int, dict[int, Node]] = defaultdict(dict)
        for row in nodes:
            trees[row["tree_no"]][row["node_no"]] = Node(
                row["feature"],
                row["threshold"],
                tuple(row["categories"]),
                row["leaf_value"],
            )
        if not trees:
            raise ValueError("the model has no trees")
        known_features = {*FEATURES, *CODE_COLUMNS.values()}
        for tree_no, tree in trees.items():
            splits = {
                node_no: node for node_no, node in tree.items() if node.feature != LEAF
            }
            required_nodes = {
                0,
                *(2 * node_no + offset for node_no in splits for offset in (1, 2)),
            }
            if required_nodes - tree.keys() or any(
                n.feature not in known_features for n in splits.values()
            ):
                raise ValueError(
                    f"tree {tree_no} lacks a node or splits on an unknown feature"
                )
        return cls(dict(sorted(trees.items())))

    def nodes(self) -> list[dict[str, Any]]:
        """Serialize the model to node table rows, without IDs or version."""
        return [
            {"tree_no": tree_no, "node_no": node_no, **node._asdict()}
            for tree_no, tree in self.trees.items()
            for node_no, node in sorted(tree.items())
        ]

    def first(self, num_trees: int) -> Self:
        """Return a copy of the model truncated to its first `num_trees` trees."""
        return replace(self, trees=dict(list(self.trees.items())[:num_trees]))

    def splits(self) -> list[Node]:
        """Return all non-leaf nodes."""
        return get_split_nodes(self.trees)

    def coded_features(self) -> list[str]:
        """Return the categorical features that require dictionary encoding."""
        split_features = {node.feature for node in self.splits()}
        return [
            name
            for name, code_col in CODE_COLUMNS.items()
            if code_col in split_features
        ]


def inline_dictionary(model: Model) -> Model:
    """Inline the dictionary into the splits if it fits `MAX_INLINE_BYTES`. Scores are unchanged."""
    feature_by_col = {code_col: name for name, code_col in CODE_COLUMNS.items()}
    size_expr = F.sum(_ENTRY_BYTES + F.zeroifnull(F.octet_length("category")))
    bytes_by_feature = dict(
        model.dictionary.groupBy("feature").agg(size_expr).take(len(CODE_COLUMNS))
    )
    split_features = (
        feature_by_col[node.feature]
        for node in model.splits()
        if node.feature in feature_by_col
    )
    if sum(bytes_by_feature[feature] for feature in split_features) > MAX_INLINE_BYTES:
        return model
    required_entries = model.dictionary.filter(
        F.col("feature").isin(model.coded_features())
    )
    codes: dict[str, dict[str | None, int]] = defaultdict(dict)
    for entry in collect_bounded(
        required_entries, MAX_INLINE_BYTES // _ENTRY_BYTES, "categories"
    ):
        codes[CODE_COLUMNS[entry.feature]][entry.category] = entry.code

    @cache
    def inline_split(split: Node) -> tuple[Node, bool]:
        """Return the inlined split and whether to swap its children.

        Unlisted categories go right, so a swap is needed when unseen categories must go left.
        """
        is_left = {
            category: code < split.threshold
            for category, code in codes[split.feature].items()
        }
        categories = sorted(
            category for category in is_left if is_left[category] != is_left[None]
        )
        return (
            Node(feature_by_col[split.feature], categories=tuple(categories)),
            is_left[None],
        )

    def rebuild_tree(
        tree: Mapping[int, Node], old_no: int = 0, new_no: int = 0
    ) -> dict[int, Node]:
        if tree[old_no].feature == LEAF:
            return {new_no: tree[old_no]}
        node, swap = (
            inline_split(tree[old_no])
            if tree[old_no].feature in feature_by_col
            else (tree[old_no], False)
        )
        left = rebuild_tree(tree, 2 * old_no + 1 + swap, 2 * new_no + 1)
        return (
            {new_no: node}
            | left
            | rebuild_tree(tree, 2 * old_no + 2 - swap, 2 * new_no + 2)
        )

    return Model({tree_no: rebuild_tree(tree) for tree_no, tree in model.trees.items()})


def prepare_scoring(
    df: DataFrame, models: Mapping[str, Model]
) -> tuple[DataFrame, Scorer]:
    """Return `df` with the category codes the models need, and a scorer for those models."""
    forests = {}
    for index, (name, model) in enumerate(models.items()):
        code_cols = {
            feature: f"_code_{index}_{feature}" for feature in model.coded_features()
        }
        if code_cols:
            df = with_codes(df, model.dictionary, code_cols, F.struct(*df.columns))
        forests[name] = _rename_features(
            model.trees,
            {CODE_COLUMNS[feature]: col for feature, col in code_cols.items()},
        )
    return df, Scorer(forests)


def score(
    df: DataFrame, models: Mapping[str, Model], may_fail: Collection[str] = ()
) -> DataFrame:
    """Add a probability column per model, named by its key, in one pass. Features must be non-null.

    If scoring fails for a model in `may_fail`, its probability is null.
    """
    encoded, scorer = prepare_scoring(df, models)

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in models]))
    def tree_margins(*columns: pa.Array) -> pa.Array:
        return scorer.margins(columns, may_fail)

    with_margins = encoded.select(
        *df.columns, tree_margins(*scorer.features).alias("_margins")
    )
    probabilities = {
        name: margin_to_probability(F.col("_margins")[name]) for name in models
    }
    return with_margins.withColumns(probabilities).drop("_margins")


def _rename_features(forest: Forest, renames: Mapping[str, str]) -> Forest:
    def rename_feature(node: Node) -> Node:
        return (
            node._replace(feature=renames[node.feature])
            if node.feature in renames
            else node
        )

    return {
        tree_no: {n: rename_feature(tree[n]) for n in tree}
        for tree_no, tree in forest.items()
    }
