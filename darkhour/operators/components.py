"""Connected components by iterative graph contraction.

Each iteration assigns pseudo-random priorities and merges every node into the node with the lowest
priority value reachable within one slice of the sorted edges. As in randomised contraction
(Boegeholz, Brand and Todor, ICDE 2020), an iteration leaves at most three quarters of the nodes in
expectation, so even long chains converge quickly. Because the edges are sorted and sliced, edges
between nearby IDs, such as neighbours in time, are contracted in the first iteration, and a
high-degree node is spread over many slices.
"""

import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from darkhour.sources.scratch import checkpoint_and_coalesce

# Arrow batches a task holds in memory at once: one million edges at Spark's default batch size.
BATCHES_PER_SLICE = 100

# Pickle the task function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the graph given by undirected edges (a, b).

    A component's ID is an arbitrary one of its nodes. Nodes with only self-loops are omitted.
    """
    edges, n_edges = _distinct_links(edges)
    if not n_edges:
        return edges.toDF("node", "component")
    contractions = []
    while n_edges:
        representatives, _ = checkpoint_and_coalesce(
            _choose_representatives(edges, seed=len(contractions)), n_edges
        )
        contractions.append(representatives)
        edges, n_edges = _distinct_links(
            edges.join(representatives.toDF("a", "new_a"), "a")
            .join(representatives.toDF("b", "new_b"), "b")
            .selectExpr("new_a AS a", "new_b AS b"),
            at_most=n_edges,
        )

    # Propagate labels in reverse order so each join is only as large as the graph was at that iteration.
    components = contractions.pop().toDF("node", "component")
    for representatives in reversed(contractions):
        components = representatives.join(
            components.toDF("leader", "component"), "leader", "left"
        ).selectExpr("node", "coalesce(component, leader) AS component")
    return components


def _distinct_links(
    edges: DataFrame, at_most: int | None = None
) -> tuple[DataFrame, int]:
    distinct_edges = (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    distinct_edges, metrics = checkpoint_and_coalesce(distinct_edges, at_most)
    return distinct_edges, metrics["n_rows"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.repartitionByRange("a", "b")
        .sortWithinPartitions("a", "b")
        .selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS priority_a",
            f"xxhash64({seed}, b) AS priority_b",
        )
        .mapInArrow(
            _find_local_representatives,
            f"node {node_type}, priority BIGINT, leader {node_type}",
        )
        .groupBy("node")
        .agg(min_by("leader", "priority").alias("leader"))
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while buffered := list(itertools.islice(batches, BATCHES_PER_SLICE)):
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in buffered]
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priorities[node_indices] = np.concatenate(
            [
                batch[side].to_numpy()
                for side in ("priority_a", "priority_b")
                for batch in buffered
            ]
        )
        by_priority = np.argsort(priorities)
        ranks = np.argsort(by_priority)
        roots = by_priority[
            _min_connected_node(*np.split(ranks[node_indices], 2), len(ranks))[ranks]
        ]
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "priority": priorities[roots],
                "leader": endpoints.dictionary.take(roots),
            }
        )


def _min_connected_node(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given nodes 0..n-1 and edges a[i]-b[i]."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        unmerged = roots[a] != roots[b]
        a, b = roots[a][unmerged], roots[b][unmerged]
    return roots
