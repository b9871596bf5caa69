"""Distributed connected components, without loading the whole graph into one process."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.tasks import Batches
from driftwatch.operators.lookup import Lookup
from driftwatch.session import checkpoint

EDGE_SCHEMA = "node long, root long"

EDGES_PER_BATCH = 2**20


def contracted(links: Batches, at_once: int = EDGES_PER_BATCH) -> Batches:
    """Contract chunks of about `at_once` edges into stars rooted at each component's smallest node."""
    buffer = []
    for batch in links:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _contract_to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.concat_batches(buffer))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`root`), omitting the roots' own rows.

    Input edges must satisfy `root < node`. Each iteration contracts edges within each partition,
    takes every node's smallest neighbour as its parent, and redirects edges to the parents. Path
    lengths halve each time (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components", 2019). Edges are never grouped by root, which avoids skew on huge components.
    """
    while True:
        links = checkpoint(links.distinct().mapInArrow(contracted, EDGE_SCHEMA))
        by_node = links.groupBy(F.col("node").alias("child"))
        parents = Lookup.of(by_node.agg(F.min("root").alias("up")))
        with_parents_df = _with_parent(
            _with_parent(links, parents, "node"), parents, "root"
        )
        is_parent_edge = F.col("node_parent") == F.col("root")
        if not with_parents_df.filter(
            ~is_parent_edge | (F.col("root_parent") != F.col("root"))
        ).count():
            return links
        endpoints = (
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("node_parent")),
            "root_parent",
        )
        redirected_df = with_parents_df.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
        links = redirected_df.filter("node != root")


def _with_parent(links: DataFrame, parents: Lookup, endpoint_col: str) -> DataFrame:
    keyed_df = links.withColumn("child", F.col(endpoint_col))
    joined_df = parents.join(keyed_df, ["child"], "left", F.xxhash64("node", "root"))
    return joined_df.select(
        *links.columns, F.coalesce("up", endpoint_col).alias(f"{endpoint_col}_parent")
    )


def _contract_to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes, edges = np.unique(
        [column.to_numpy() for column in links.columns], return_inverse=True
    )
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    has_parent = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[parent[has_parent]]}
    )
