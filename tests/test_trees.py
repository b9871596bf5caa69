"""Tests that batch scoring produces the same margins as row-by-row tree traversal."""

import math
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Row

from driftwatch.operators import forest, trees
from driftwatch.operators.forest import LEAF, Node
from driftwatch.operators.trees import Model
from driftwatch.schema import FEATURE_TABLE_SCHEMA
from driftwatch.session import create_dataframe
from tests.support import make_person_rows

CATEGORY_VALUES = (
    "",
    " ",
    "White",
    "white",
    " White",
    "Other",
    "?",
    "Unknown",
    "\u00e9",
    "e\u0301",
)
THRESHOLDS = (30.0, math.nextafter(30, 31), -1e-7, 1e20, math.inf, -math.inf)


def make_random_tree(rng, node_id=0, depth=4):
    if depth == 0 or rng.random() < 0.15:
        return {node_id: Node(LEAF, leaf_value=rng.uniform(-1, 1))}
    categorical_split = Node(
        "race",
        categories=tuple(rng.sample((*CATEGORY_VALUES, None), rng.randint(0, 11))),
    )
    split = rng.choice(
        (categorical_split, Node("age", threshold=rng.choice(THRESHOLDS)))
    )
    left, right = (
        make_random_tree(rng, 2 * node_id + offset, depth - 1) for offset in (1, 2)
    )
    return {node_id: split} | left | right


def traverse_tree(tree, row, node_id=0):
    node = tree[node_id]
    if node.feature == LEAF:
        return node.leaf_value
    goes_left = (
        row.age < node.threshold
        if node.feature == "age"
        else row.race in node.categories
    )
    return traverse_tree(tree, row, 2 * node_id + (1 if goes_left else 2))


def test_batch_scores_match_tree_traversal(spark):
    rng = Random(5)
    tree_counts = {"many": 30, "few": 2}
    models = {
        name: Model({i: make_random_tree(rng) for i in range(n)})
        for name, n in tree_counts.items()
    }
    rows = make_person_rows(
        33,
        age=lambda i: 29 + i % 3,
        race=lambda i: (*CATEGORY_VALUES, "unlisted")[i % 11],
    )
    for row in trees.score(
        create_dataframe(spark, rows, FEATURE_TABLE_SCHEMA), models
    ).collect():
        for name, model in models.items():
            margin = sum(traverse_tree(tree, row) for tree in model.trees.values())
            assert row[name] == pytest.approx(1 / (1 + math.exp(-margin)), rel=1e-12)


@pytest.mark.parametrize("room, comparisons", [(1_000, 3), (4, 1 + 2 * 10)])
def test_split_results_are_cached_up_to_size_limit(monkeypatch, room, comparisons):
    splits = (Node("age", 30.0), Node("age", 31.0), Node("race", categories=("White",)))
    stumps = {
        i: {0: splits[i % 3], 1: Node(LEAF, leaf_value=i), 2: Node(LEAF, leaf_value=-1)}
        for i in range(30)
    }
    rows = [Row(age=29 + i, race=CATEGORY_VALUES[i]) for i in range(4)]
    evaluated_nodes = []
    original_goes_left = forest._Batch._goes_left

    def spy_goes_left(batch, node):
        evaluated_nodes.append(node)
        return original_goes_left(batch, node)

    monkeypatch.setattr(forest._Batch, "_goes_left", spy_goes_left)
    monkeypatch.setattr(forest, "_REMEMBERED_BYTES", room)
    margins = forest.Scorer({"stumps": stumps}).margins(
        list(map(pa.array, zip(*rows))), ()
    )
    expected = [
        sum(traverse_tree(tree, row) for tree in stumps.values()) for row in rows
    ]
    assert margins.field("stumps").to_pylist() == expected
    assert len(evaluated_nodes) == comparisons
