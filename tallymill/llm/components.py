"""Distributed connected components for graphs of any size and topology.

In each iteration, every task merges its local components. Edges that point to a node with a smaller
neighbour are then redirected to that neighbour, so long paths shrink geometrically. The edges of a
component's root stay distributed across all tasks, so one component may span most of the graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import rebatch_by_group
from tallymill.operators.joins import join_salted
from tallymill.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``edges`` has two non-null bigint columns. Direction, duplicates and self-loops are ignored.
    """
    edges = edges.toDF("node", "root")
    while True:
        # Merging before the shuffle leaves each node one edge per task, which avoids hot keys.
        edges_by_node = (
            edges.mapInArrow(_merge, EDGE_SCHEMA)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        edges = materialize(edges_by_node.mapInArrow(_merge_sorted, EDGE_SCHEMA))
        unconverged_nodes = materialize(_find_unconverged_nodes(edges))
        if unconverged_nodes.isEmpty():
            return edges
        joined_df = join_salted(
            edges, unconverged_nodes, "root", "left", rows_per_key="n_below"
        )
        edges = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple roots, or have a root and are another node's root."""
    endpoints = F.array(
        F.struct(F.col("node").alias("root"), F.col("root").alias("above")),
        F.struct("root", F.lit(None).cast("bigint").alias("above")),
    )
    return (
        edges.select(F.inline(endpoints))
        .groupBy("root")
        .agg(
            F.min("above").alias("above"),
            F.count("above").alias("n_above"),
            F.count_if(F.isnull("above")).alias("n_below"),
        )
        .filter("n_above > 1 OR n_above = 1 AND n_below > 0")
    )


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _merge(rebatch_by_group(batches, ["node"]))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_edges += len(batch)
        if n_buffered_edges >= _EDGES_PER_BATCH:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer, n_buffered_edges = [], 0
    if n_buffered_edges:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.stack([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
    is_non_root = roots != nodes
    return pa.record_batch({"node": nodes[is_non_root], "root": roots[is_non_root]})


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the component root of each node in an in-memory graph with zero-based node IDs."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots
