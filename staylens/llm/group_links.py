"""Find connected components within groups without materialising all pairs of members.

Each group is hash-partitioned into *blocks* small enough for one task. A task flood-fills a block:
it compares each visited node with the unvisited nodes and emits one link per node. One member of
the group, the *pivot*, is replicated to every block. All nodes reached from the pivot are
connected, so a large group of near-duplicates is resolved in one pass. A second pass compares the
remaining (*loose*) nodes with all other blocks, one block pair (*tile*) per task, so that no link
is missed.

All groups choose their pivot using the same pseudo-random order. Overlapping groups therefore emit
mostly the same links, and the expected cost of the second pass is proportional to the number of
unconnected pairs. When there are too many of those, the caller can supply a better grouping.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup, keep_matching
from staylens.sources.scratch import materialise

# Builds a comparator from a task's node rows. The comparator tests one row index against an array
# of row indices and returns a boolean mask.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

# Above this many blocks of loose nodes, regrouping is cheaper than comparing blocks pairwise.
MOST_LOOSE_BLOCKS = 8

_TILE = ["group", "low", "high"]


def spanning_links(
    members: DataFrame,
    node_data: DataFrame,
    make_comparator: ComparatorFactory,
    block_load: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links `(node, other)` spanning each group's connected components under the comparator.

    `members` has `group`, `node` and the node's total `load`, and is read twice. `block_load` is
    the target load per block. `node_data` has one row per `node`, with the columns that
    `make_comparator` needs. `regroup` receives the nodes of groups with too many loose blocks and
    returns new memberships, in which any nodes that should be linked must share a group.
    """
    node = F.col("node")
    groups = members.groupBy("group").agg(
        F.min_by("node", F.hash("node")).alias("pivot"),
        F.ceil(F.sum("load") / block_load).alias("blocks"),
    )
    assigned_block = F.array(_assign_block("blocks"))
    blocks = F.when(node == F.col("pivot"), _index_range(F.col("blocks"))).otherwise(
        assigned_block
    )
    partitioned = join_lookup(members, groups, ["group"]).withColumn(
        "block", F.explode(blocks)
    )
    diagonal_tiles = partitioned.withColumns(
        {"low": F.col("block"), "high": F.col("block")}
    )
    components = _label_tile_components(diagonal_tiles, node_data, make_comparator)
    components = materialise(components.where("root != node OR blocks > 1"))
    split_members = components.where(
        "blocks > 1 AND (node != pivot OR block = 0)"
    ).selectExpr("group", "node", "load", "root != pivot AS loose")
    residual_links = _find_residual_links(
        split_members, node_data, make_comparator, block_load, regroup
    )
    links = reduce(DataFrame.union, residual_links, components.select("node", "root"))
    return links.where("root != node").distinct().toDF("node", "other")


def _find_residual_links(
    split: DataFrame,
    node_data: DataFrame,
    make_comparator: ComparatorFactory,
    block_load: int,
    regroup: Callable[[DataFrame], DataFrame] | None,
) -> Iterator[DataFrame]:
    """Yield links for the nodes in multi-block groups that were not reached from the pivot."""
    sizes = split.groupBy("group").agg(
        F.expr(f"ceil(sum(IF(loose, load, 0)) / {block_load}) AS loose_blocks"),
        F.expr(f"ceil(sum(IF(loose, 0, load)) / {block_load}) AS settled_blocks"),
    )
    sizes = sizes.where("loose_blocks > 0")
    needs_regroup = (F.col("loose_blocks") > MOST_LOOSE_BLOCKS) & F.lit(
        regroup is not None
    )
    any_paired, any_regrouped = sizes.agg(
        F.bool_or(~needs_regroup), F.bool_or(needs_regroup)
    ).first()
    if any_paired:
        tiles = _pair_blocks(join_lookup(split, sizes.where(~needs_regroup), ["group"]))
        yield _label_tile_components(tiles, node_data, make_comparator).select(
            "node", "root"
        )
    if any_regrouped:
        nodes = (
            keep_matching(split, sizes.where(needs_regroup), ["group"])
            .select("node")
            .distinct()
        )
        yield spanning_links(regroup(nodes), node_data, make_comparator, block_load)


def _pair_blocks(members: DataFrame) -> DataFrame:
    """Build tiles pairing each loose block with every block in its group, including itself."""
    is_loose = F.col("loose")
    loose_blocks = F.col("loose_blocks")
    settled_block = loose_blocks + _assign_block("settled_blocks")
    assigned_block = F.when(is_loose, _assign_block(loose_blocks)).otherwise(
        settled_block
    )
    num_tiles = loose_blocks + F.when(is_loose, F.col("settled_blocks")).otherwise(0)
    return (
        members.withColumns(
            {"block": assigned_block, "other": F.explode(_index_range(num_tiles))}
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE, "block", "node")
    )


def _assign_block(num_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _index_range(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)


def _label_tile_components(
    tiles: DataFrame, node_data: DataFrame, make_comparator: ComparatorFactory
) -> DataFrame:
    """Add the `root` of each node's connected component in its tile. A pivot is always a root."""
    columns = tiles.columns

    def label_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _rebatch_by_tile(batches):
            roots = _flood_fill(tile["block"].to_numpy(), make_comparator(tile))
            yield tile.select(columns).append_column("root", tile["node"].take(roots))

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(pa.concat_batches, batched(label_tiles(batches), 64))

    pivot_first = [F.col("node") != F.col("pivot")] if "pivot" in columns else []
    return (
        join_lookup(tiles, node_data, ["node"])
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE, *pivot_first, "node")
        .mapInArrow(label_partition, tiles.withColumn("root", F.col("node")).schema)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into one batch per tile."""

    def iter_tile_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
                yield keys[start].tolist(), batch.slice(start, end - start)

    for _, slices in groupby(iter_tile_slices(), itemgetter(0)):
        yield pa.concat_batches([rows for _, rows in slices])


def _flood_fill(
    blocks: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the first row index in each row's connected component.

    If the rows span two blocks, only cross-block pairs are compared.
    """
    roots = np.arange(len(blocks))
    cross_block = blocks.min() != blocks.max()
    unvisited = roots.copy()
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            row = stack.pop()
            candidates = (
                unvisited[blocks[unvisited] != blocks[row]]
                if cross_block
                else unvisited
            )
            neighbours = candidates[is_linked(row, candidates)]
            if len(neighbours):
                roots[neighbours] = root
                stack += neighbours.tolist()
                unvisited = unvisited[roots[unvisited] != root]
    return roots
