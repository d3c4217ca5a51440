"""Connected components of a graph with integer node IDs.

Each task first merges the edges in its own partition, which resolves most components in one pass.
Partial components that share a node are then linked, and that much smaller graph is solved with the
alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). These steps never increase the edge count, and each is a partial aggregate and a
join, so no task has to hold a whole component or adjacency list in memory.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framewell.operators.skew import join_aggregate
from framewell.sources.scratch import materialize

_BATCHES_IN_MEMORY = 256


def compute_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return one edge from each non-root node to the minimum node of its component.

    Input and output are arrays with two rows, one for each endpoint.
    """
    nodes, (src, dst) = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        src, dst = parents[src], parents[dst]
    return np.array([nodes, nodes[parents]])[:, nodes != nodes[parents]]


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_IN_MEMORY):
        node, parent = compute_star_edges(
            np.array(pa.Table.from_batches(chunk).columns)
        )
        yield pa.record_batch({"node": node, "parent": parent})


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    src, dst, *partition_cols = edges.columns
    partitioned = edges.hint("rebalance", *partition_cols).select(src, dst)
    return materialize(
        partitioned.mapInArrow(_merge_locally, "node bigint, parent bigint")
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return join_aggregate(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        join_aggregate(edges, _get_min_parents(edges), ["node"])
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "member")
    )
    return (
        endpoints.groupBy("member")
        .agg(F.min("side").alias("side"), F.count("*").alias("edges"))
        .filter((F.col("side") == 0) & (F.col("edges") > 1))
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node of its component.

    The first two columns of `edges` are node IDs. The rest are partition keys for the local merge,
    so they should colocate edges from the same part of the graph. Roots get no row of their own.
    """
    local_components = _merge_within_partitions(edges)
    if _has_converged(local_components):
        return local_components.withColumnRenamed("parent", "root")

    members = local_components.union(
        local_components.select("parent", "parent").distinct()
    )
    min_parents = materialize(_get_min_parents(members))
    overlaps = members.join(min_parents, "node").filter(
        F.col("parent") != F.col("least")
    )
    root_edges = _merge_within_partitions(
        overlaps.select("parent", "least", F.col("least").alias("vicinity"))
    )
    while not _has_converged(root_edges):
        root_edges = materialize(_large_star(_small_star(root_edges)))
    return (
        min_parents.join(root_edges.toDF("least", "root"), "least", "left")
        .select("node", F.coalesce("root", "least").alias("root"))
        .filter(F.col("node") != F.col("root"))
    )
