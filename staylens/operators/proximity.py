"""Single-linkage clustering of points without an all-pairs comparison.

Points are assigned to grid cells small enough that all points in a cell are linked, which reduces
the problem to finding links between nearby cells. Bounding boxes resolve almost all cell pairs.
Individual points are checked only for ambiguous pairs that could change the clusters.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_coordinates
from staylens.functions.numbers import bucket_index
from staylens.operators.components import connected_components
from staylens.operators.joins import (
    drop_matching,
    join_lookup,
    explode_alternatives,
    union_by_name,
)
from staylens.schema import LOCATION_COLUMNS
from staylens.sources.scratch import materialise

# Cells are wider than half the maximum distance, so linked points are at most two cells apart.
_CELL_RADIUS = 2
_CELLS_PER_BLOCK_SIDE = 8.0
_EDGE = ["node", "other"]


def proximity_clusters(
    points: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Label each finite point with `cluster_id` (the cluster's minimum `id`) and `cluster_size`.

    Two points are linked if they have the same `keys` and differ by at most `max_distance` in both
    coordinates. A cluster is a connected component of the resulting graph.
    """
    # A power-of-two width avoids floating-point error when assigning points to cells.
    cell_width = 2.0 ** math.floor(math.log2(max_distance))
    cell_keys = [*keys, "cell_y", "cell_x"]
    binned_points = points.where(has_coordinates()).withColumns(
        {
            "cell_y": F.rint(F.col("latitude") / cell_width),
            "cell_x": F.rint(F.col("longitude") / cell_width),
        }
    )
    bounds = [
        F.expr(f"{bound}({name}) AS {bound}_{name}")
        for name in LOCATION_COLUMNS
        for bound in ("min", "max")
    ]
    cells = materialise(
        binned_points.groupBy(*cell_keys).agg(
            F.min("id").alias("node"), F.count("*").alias("size"), *bounds
        )
    )
    cell_components = join_lookup(
        cells, _connect_cells(cells, binned_points, keys, max_distance), ["node"]
    )
    clusters = cell_components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.sum("size").alias("cluster_size")
    )
    cell_clusters = join_lookup(
        cell_components.select("node", "component"), clusters, ["component"]
    )
    labelled_cells = join_lookup(cells, cell_clusters, ["node"], "left").select(
        *cell_keys,
        F.coalesce("cluster_id", "node").alias("cluster_id"),
        F.coalesce("cluster_size", "size").alias("cluster_size"),
    )
    return join_lookup(binned_points, labelled_cells, cell_keys).drop(
        "cell_y", "cell_x"
    )


def _connect_cells(
    cells: DataFrame, binned_points: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Return the connected `component` of each cell that is linked to another cell."""

    def is_within_distance(farthest: bool, coordinate: str) -> Column:
        left_bound, right_bound = ("max", "min") if farthest else ("min", "max")
        gaps = f"other_{left_bound}_{coordinate} - {right_bound}_{coordinate}, {left_bound}_{coordinate} - other_{right_bound}_{coordinate}"
        return F.expr(f"greatest({gaps})") <= max_distance

    # If all points of two cells are in range on one axis, the closest pair on the other is linked.
    candidate_pairs = materialise(
        _find_nearby_cell_pairs(cells, keys)
        .where(
            is_within_distance(False, "latitude")
            & is_within_distance(False, "longitude")
        )
        .withColumn(
            "certain",
            is_within_distance(True, "latitude")
            | is_within_distance(True, "longitude"),
        )
    )
    edges = candidate_pairs.where("certain").select(*_EDGE)
    components = connected_components(edges)
    ambiguous = candidate_pairs.where("NOT certain")
    for endpoint in _EDGE:
        ambiguous = join_lookup(
            ambiguous,
            components.toDF(endpoint, f"{endpoint}_component"),
            [endpoint],
            "left",
        )
    ambiguous = ambiguous.where(
        "nvl(node_component, node) != nvl(other_component, other)"
    )
    if ambiguous.isEmpty():
        return components
    new_edges = _find_linked_cells(
        _mirror_pair_points(ambiguous, binned_points, keys), max_distance
    )
    return connected_components(union_by_name(edges, new_edges))


def _find_nearby_cell_pairs(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of nearby non-empty cells once, with `other` later in row-major order."""

    def block_index(axis: str, offset: int = 0) -> Column:
        return bucket_index(f"cell_{axis} + {offset}", _CELLS_PER_BLOCK_SIDE)

    left = cells.withColumn(
        "block_y",
        F.explode(F.sequence(block_index("y"), block_index("y", _CELL_RADIUS))),
    )
    left = left.withColumn(
        "block_x",
        F.explode(
            F.sequence(block_index("x", -_CELL_RADIUS), block_index("x", _CELL_RADIUS))
        ),
    )
    value_columns = [name for name in cells.columns if name not in (*keys, "node")]
    right = cells.withColumns(
        {f"block_{axis}": block_index(axis) for axis in "yx"}
    ).withColumnsRenamed(
        {"node": "other", **{name: f"other_{name}" for name in value_columns}}
    )
    return join_lookup(left, right, [*keys, "block_y", "block_x"]).where(
        f"other_cell_y - cell_y BETWEEN 0 AND {_CELL_RADIUS} AND abs(other_cell_x - cell_x) <= {_CELL_RADIUS} "
        "AND (other_cell_y > cell_y OR other_cell_x > cell_x)"
    )


def _mirror_pair_points(
    pairs: DataFrame, binned_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each cell pair's points, mirrored so the `far` cell is never lower on either axis."""
    pair_cells = pairs.select(
        *keys,
        *_EDGE,
        F.when(F.col("other_cell_x") < F.col("cell_x"), -1.0)
        .otherwise(1.0)
        .alias("mirror"),
        explode_alternatives(
            {"far": F.lit(False), "cell_y": F.col("cell_y"), "cell_x": F.col("cell_x")},
            {
                "far": F.lit(True),
                "cell_y": F.col("other_cell_y"),
                "cell_x": F.col("other_cell_x"),
            },
        ),
    )
    cell_keys = [*keys, "cell_y", "cell_x"]
    return join_lookup(
        binned_points.select(*cell_keys, *LOCATION_COLUMNS),
        materialise(pair_cells),
        cell_keys,
    ).select(
        *_EDGE,
        F.lit("").alias("part"),
        "far",
        F.col("latitude").alias("y"),
        (F.col("longitude") * F.col("mirror")).alias("x"),
    )


def _find_linked_cells(pair_points: DataFrame, max_distance: float) -> DataFrame:
    """Return the cell pairs that have a far point within `max_distance` of a near point.

    When the extreme points are inconclusive, the far points are split at a pivot on the y axis.
    On that axis, near points in range of the pivot are in range of all far points below it, and the
    rest are out of range of all far points above it. This leaves three subproblems (low, middle and
    high), of which the middle one is resolved in the next iteration.
    """
    is_far, edge_batches = F.col("far"), []
    while True:
        results = materialise(_decide_by_extremes(pair_points, max_distance))
        edge_batches.append(results.where("linked").select(*_EDGE))
        unresolved = results.where("NOT linked")
        if unresolved.isEmpty():
            return union_by_name(*edge_batches)
        is_low = F.when(is_far, F.col("y") <= F.col("pivot")).otherwise(
            F.expr("pivot - y") > max_distance
        )
        subproblems = F.array(
            F.when(is_low, "l").otherwise("h"), F.when(is_low == is_far, "m")
        )
        pair_points = materialise(
            join_lookup(
                pair_points,
                drop_matching(unresolved, edge_batches[-1], _EDGE),
                [*_EDGE, "part"],
            )
            .withColumn("question", F.explode(F.array_compact(subproblems)))
            .withColumn("part", F.concat("part", "question"))
            .select(pair_points.columns)
            .distinct()
        )


def _decide_by_extremes(pair_points: DataFrame, max_distance: float) -> DataFrame:
    """Return subproblems that may contain a link, with a `linked` flag and the next `pivot`."""
    is_far = F.col("far")
    by_y = F.struct("y", "x")
    by_x = F.struct("x", "y")
    extremes = pair_points.groupBy(*_EDGE, "part").agg(
        F.max(F.when(~is_far, by_y)).alias("near_y"),
        F.max(F.when(~is_far, by_x)).alias("near_x"),
        F.min(F.when(is_far, by_y)).alias("far_y"),
        F.min(F.when(is_far, by_x)).alias("far_x"),
        F.max(F.when(is_far, F.col("y"))).alias("top"),
    )

    def is_within_distance(near_point: str, far_point: str, axis: str) -> Column:
        return (
            F.col(f"{far_point}.{axis}") - F.col(f"{near_point}.{axis}") <= max_distance
        )

    is_linked = reduce(
        or_,
        (
            is_within_distance(near_point, far_point, "y")
            & is_within_distance(near_point, far_point, "x")
            for near_point in ("near_y", "near_x")
            for far_point in ("far_y", "far_x")
        ),
    )
    min_y, max_y = F.col("far_y.y"), F.col("top")
    midpoint = min_y + (max_y - min_y) / 2
    return extremes.where(
        is_within_distance("near_y", "far_y", "y")
        & is_within_distance("near_x", "far_x", "x")
    ).select(
        *_EDGE,
        "part",
        is_linked.alias("linked"),
        F.when(midpoint < max_y, midpoint).otherwise(min_y).alias("pivot"),
    )
