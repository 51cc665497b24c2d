"""Connected components by iterative graph contraction.

Each task merges the nodes connected by its local edges. Conflicting root assignments form a smaller
graph, which is contracted in the same way until it fits in one chunk. Representatives are chosen in
pseudo-random order, so the graph is expected to shrink by a constant factor per iteration, even for
a long chain (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup, explode_alternatives
from staylens.session import register_pickle_by_value
from staylens.sources.scratch import materialise

register_pickle_by_value(__name__)

# Number of edges a task holds in memory at a time.
EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = EDGES_IN_MEMORY
) -> DataFrame:
    """Map each `node` of the undirected bigint edges `(node, other)` to its `component`.

    The component id is the id of an arbitrary member node. Performance is better when nodes that
    are close in the graph have similar ids.
    """
    contractions = []
    while (edges := materialise(edges)).count() > edges_in_memory:
        local_roots = _merge_within_partitions(
            _symmetrize_edges(edges), seed=len(contractions), limit=edges_in_memory
        )
        contractions.append(
            local_roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        edges = (
            join_lookup(local_roots, contractions[-1], ["node"])
            .where(F.col("root") != F.col("component"))
            .select(F.col("root").alias("node"), F.col("component").alias("other"))
            .distinct()
        )
    components = _merge_within_partitions(edges.coalesce(1), 0, edges_in_memory).toDF(
        "node", "component"
    )
    for contraction in reversed(contractions):
        parent_components = components.toDF("component", "_coarser")
        components = join_lookup(
            contraction, parent_components, ["component"], "left"
        ).select("node", F.coalesce("_coarser", "component").alias("component"))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, sorted so that each node's edges are contiguous."""
    node, other = F.col("node"), F.col("other")
    symmetric_edges = edges.select(
        explode_alternatives(
            {"node": node, "other": other}, {"node": other, "other": node}
        )
    )
    return symmetric_edges.repartitionByRange("node", "other").sortWithinPartitions(
        "node", "other"
    )


def _merge_within_partitions(edges: DataFrame, seed: int, limit: int) -> DataFrame:
    """Return `(node, root)` rows. A node gets one row for each chunk that contains its edges."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += batch.num_rows
            if num_rows >= limit:
                yield _find_local_roots(pa.Table.from_batches(chunk))
                chunk, num_rows = [], 0
        if chunk:
            yield _find_local_roots(pa.Table.from_batches(chunk))

    priorities = (F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("node", "other"))
    return materialise(
        edges.select("node", "other", *priorities).mapInArrow(
            merge_partition, "node bigint, root bigint"
        )
    )


def _find_local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the node with the smallest priority in its local component."""
    node, other, node_priority, other_priority = (
        column.to_numpy() for column in edges.columns
    )
    nodes, first_seen, endpoints = np.unique(
        np.r_[node, other], return_index=True, return_inverse=True
    )
    priority_order = np.argsort(
        np.r_[node_priority, other_priority][first_seen], kind="stable"
    )
    nodes = nodes[priority_order]
    endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
