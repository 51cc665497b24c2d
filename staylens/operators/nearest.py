"""Exact k-nearest-neighbour search within each of a large number of square query boxes.

The search uses branch and bound. If a region lies entirely inside the box and has at least k
points, the distance to its farthest corner bounds the search, which prunes most other regions.
Spark applies this rule to the parts of oversized tiles, and each task applies it to a k-d tree
over its own parts.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from staylens.functions.numbers import strip_index
from staylens.operators import tiling
from staylens.operators.joins import join_lookup
from staylens.operators.ordering import top_k
from staylens.schema import LOCATION_COLUMNS
from staylens.session import register_pickle_by_value
from staylens.sources.scratch import materialise

register_pickle_by_value(__name__)

_PARTS_PER_SIDE = 4
_LEAF_POINTS = 8


class _KdTreeLevel(NamedTuple):
    """The nodes at one depth of the k-d trees. The children of the last level are single points."""

    least: np.ndarray
    greatest: np.ndarray
    size: np.ndarray
    children: np.ndarray


def nearest_in_box(
    points: DataFrame,
    centres: DataFrame,
    k: int,
    half_width: float,
    tile_rows: int = tiling.TILE_ROWS,
) -> DataFrame:
    """Return the `k` nearest points in each distinct centre's box, breaking ties by smallest `id`.

    The result contains the centre's latitude and longitude, `rank`, `distance` in degrees, and the
    point's other columns.
    """
    if half_width <= 0 or not 0 < k <= tile_rows:
        raise ValueError("half_width must be positive and k between 1 and tile_rows")
    payload = F.struct(
        *(name for name in points.columns if name not in LOCATION_COLUMNS)
    )
    tiled_df = tiling.tile_points(
        points.select(*LOCATION_COLUMNS, "id", payload.alias("point")), half_width
    )
    tiled, levels = tiling.TiledPoints.of(tiled_df, tiling.TILE).relieved(
        tile_rows,
        merge=partial(top_k, keys=list(tiling.AXES), order=["id"], k=k),
        cut=partial(_split_skewed_tiles, tile_rows=tile_rows),
    )
    boxes = tiling.tile_boxes(
        materialise(centres.select(*LOCATION_COLUMNS).distinct()), half_width
    )
    for level in levels:
        boxes = materialise(_route_to_candidate_parts(boxes, level, k))
    numeric_fields = (
        StructField(name, DoubleType()) for name in (*LOCATION_COLUMNS, "squared")
    )
    schema = StructType([*numeric_fields, tiled.rows.schema["point"]])
    candidates = tiling.apply_by_tile(
        tiled, boxes, partial(_search_nearest, k), schema, tile_rows
    )
    return top_k(candidates, LOCATION_COLUMNS, ["squared", "point.id"], k).select(
        *LOCATION_COLUMNS, "rank", "point.*", F.sqrt("squared").alias("distance")
    )


def _split_skewed_tiles(points: tiling.TiledPoints, tile_rows: int) -> DataFrame:
    """Split each oversized tile's extent into a grid of parts, recording each part's `parent`."""
    oversized_tiles = points.extents().where(F.col("point_count") > tile_rows)
    is_split = F.isnotnull("point_count")
    strips = [
        strip_index(
            F.col(axis),
            F.col(f"{axis}_least"),
            F.col(f"{axis}_greatest"),
            _PARTS_PER_SIDE,
        )
        for axis in tiling.AXES
    ]
    part = F.concat_ws("/", "part", F.when(is_split, F.concat_ws(",", *strips)))
    return (
        join_lookup(points.rows, oversized_tiles, tiling.TILE, "left")
        .withColumns({"parent": F.when(is_split, F.col("part")), "part": part})
        .select(*tiling.TILE, "parent", *tiling.AXES, "id", "point")
    )


def _route_to_candidate_parts(
    boxes: DataFrame, points: tiling.TiledPoints, k: int
) -> DataFrame:
    """Route boxes in newly split tiles to the parts that may contain their nearest neighbours."""
    parts = (
        points.extents(F.any_value("parent").alias("parent"))
        .where(F.isnotnull("parent"))
        .withColumnsRenamed({"part": "child", "parent": "part"})
    )
    min_sq_dist = max_sq_dist = F.lit(0.0)
    provides_bound = F.col("point_count") >= k
    for axis, centre_col in tiling.AXES.items():
        part_min = F.col(f"{axis}_least")
        part_max = F.col(f"{axis}_greatest")
        min_delta = F.greatest(
            part_min - F.col(centre_col), F.col(centre_col) - part_max, F.lit(0.0)
        )
        max_delta = F.greatest(
            F.col(centre_col) - part_min, part_max - F.col(centre_col)
        )
        min_sq_dist = min_sq_dist + min_delta * min_delta
        max_sq_dist = max_sq_dist + max_delta * max_delta
        provides_bound &= (part_min >= F.col(f"{axis}_min")) & (
            part_max <= F.col(f"{axis}_max")
        )
    is_unsplit = F.isnull("child")
    return (
        join_lookup(boxes, parts, tiling.TILE, "left")
        .where(is_unsplit | tiling.overlaps_extent())
        .withColumn(
            "bound",
            F.min(F.when(provides_bound, max_sq_dist)).over(
                Window.partitionBy(*LOCATION_COLUMNS)
            ),
        )
        .where(is_unsplit | F.isnull("bound") | (min_sq_dist <= F.col("bound")))
        .withColumn("part", F.coalesce("child", "part"))
        .select(boxes.columns)
    )


def _search_nearest(k: int, points: pa.Table, boxes: pa.Table) -> pa.Table:
    """For each box in a batch of tiles, find the k nearest points within the same tile."""

    def stack_columns(table: pa.Table, *names: str) -> np.ndarray:
        return np.stack([table[name].to_numpy() for name in names])

    points = _prune_colocated_points(points, k)
    coords = stack_columns(points, "y", "x")
    centres = stack_columns(boxes, *LOCATION_COLUMNS)
    box_min = stack_columns(boxes, "y_min", "x_min")
    box_max = stack_columns(boxes, "y_max", "x_max")
    tiles, point_roots = np.unique(points["tile_no"].to_numpy(), return_inverse=True)
    active_boxes = np.flatnonzero(np.isin(boxes["tile_no"].to_numpy(), tiles))
    box_roots = np.searchsorted(tiles, boxes["tile_no"].to_numpy()[active_boxes])
    levels, order = _build_kd_trees(coords, point_roots, max(_LEAF_POINTS, 2 * k))
    ids = points["id"].to_numpy()
    bounds = np.full(boxes.num_rows, np.inf)

    # A greedy first pass through the nearest nodes sets bounds that prune the full traversal.
    for nearest_only in (True, False):
        box_idx, leaf_pos = _traverse_kd_trees(
            levels,
            (centres, box_min, box_max),
            active_boxes,
            box_roots,
            k,
            bounds,
            nearest_only,
        )
        point_idx = order[leaf_pos]
        candidate_coords = coords.take(point_idx, 1)
        sq_dist = np.square(candidate_coords - centres.take(box_idx, 1)).sum(axis=0)
        in_box = (
            (candidate_coords >= box_min.take(box_idx, 1))
            & (candidate_coords <= box_max.take(box_idx, 1))
        ).all(axis=0)
        valid_idx = np.flatnonzero(in_box & (sq_dist <= bounds[box_idx]))
        valid_idx = valid_idx[
            np.lexsort(
                (ids[point_idx[valid_idx]], sq_dist[valid_idx], box_idx[valid_idx])
            )
        ]
        rank = (
            1
            + np.arange(len(valid_idx))
            - np.searchsorted(box_idx[valid_idx], box_idx[valid_idx])
        )
        bounds[box_idx[valid_idx[rank == k]]] = sq_dist[valid_idx[rank == k]]

    nearest_idx = valid_idx[rank <= k]
    neighbours = {
        "squared": sq_dist[nearest_idx],
        "point": points["point"].take(point_idx[nearest_idx]),
    }
    return pa.table(
        dict(zip(LOCATION_COLUMNS, centres.take(box_idx[nearest_idx], 1))) | neighbours
    )


def _prune_colocated_points(points: pa.Table, k: int) -> pa.Table:
    """Keep the k smallest ids per location, since no others can be among the k nearest."""
    ids, x, y = (points[name].to_numpy() for name in ("id", "x", "y"))
    order = np.lexsort((ids, x, y))
    current, lagged = order[k:], order[:-k]
    is_redundant = (y[current] == y[lagged]) & (x[current] == x[lagged])
    return points.take(np.r_[order[:k], current[~is_redundant]])


def _build_kd_trees(
    coords: np.ndarray, point_roots: np.ndarray, leaf_size: int
) -> tuple[list[_KdTreeLevel], np.ndarray]:
    """Build one k-d tree per root, level by level. Return the levels and the points' leaf order."""
    order = np.argsort(point_roots, kind="stable")
    sizes = np.bincount(point_roots)
    levels = []
    while True:
        starts = np.cumsum(sizes) - sizes
        sorted_coords = coords.take(order, 1)
        corners = np.minimum.reduceat(
            sorted_coords, starts, axis=1
        ), np.maximum.reduceat(sorted_coords, starts, axis=1)
        should_split = sizes > leaf_size
        if not should_split.any():
            return [*levels, _KdTreeLevel(*corners, sizes, sizes)], order
        levels.append(_KdTreeLevel(*corners, sizes, 1 + should_split))
        order = order[_argsort_by_wider_axis(sorted_coords, sizes, *corners)]
        child_sizes = np.stack(
            [sizes - should_split * (sizes // 2), should_split * (sizes // 2)], axis=1
        )
        sizes = child_sizes[child_sizes > 0]


def _traverse_kd_trees(
    levels: list[_KdTreeLevel],
    boxes: tuple[np.ndarray, np.ndarray, np.ndarray],
    box_idx: np.ndarray,
    node_idx: np.ndarray,
    k: int,
    bounds: np.ndarray,
    nearest_only: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse from each box's root node to its candidate points, pruning nodes beyond its bound.

    `bounds` holds squared distances and is tightened in place during the traversal.
    """
    for level in levels:
        node_min = level.least.take(node_idx, 1)
        node_max = level.greatest.take(node_idx, 1)
        centres, box_min, box_max = (values.take(box_idx, 1) for values in boxes)
        min_sq_dist = np.square(
            np.maximum(np.maximum(node_min - centres, centres - node_max), 0)
        ).sum(axis=0)
        max_sq_dist = np.square(np.maximum(centres - node_min, node_max - centres)).sum(
            axis=0
        )
        provides_bound = ((node_min >= box_min) & (node_max <= box_max)).all(axis=0) & (
            level.size[node_idx] >= k
        )
        np.minimum.at(bounds, box_idx[provides_bound], max_sq_dist[provides_bound])
        thresholds = bounds.copy()
        if nearest_only:
            np.minimum.at(thresholds, box_idx, min_sq_dist)
        should_visit = ((node_min <= box_max) & (node_max >= box_min)).all(axis=0) & (
            min_sq_dist <= thresholds[box_idx]
        )
        first_child = np.cumsum(level.children) - level.children
        box_idx, node_idx = _expand_ranges(
            box_idx[should_visit],
            first_child[node_idx[should_visit]],
            level.children[node_idx[should_visit]],
        )
    return box_idx, node_idx


def _argsort_by_wider_axis(
    coords: np.ndarray, sizes: np.ndarray, node_min: np.ndarray, node_max: np.ndarray
) -> np.ndarray:
    """Argsort each node's points along its wider axis. Rounding errors affect only performance."""
    node_idx = np.repeat(np.arange(len(sizes)), sizes)
    extents = node_max - node_min
    offsets = np.choose(
        extents.argmax(axis=0)[node_idx], coords - node_min.take(node_idx, 1)
    )
    widths = np.maximum(extents.max(axis=0), np.finfo(float).tiny)
    return np.argsort(2 * node_idx + offsets / widths[node_idx])


def _expand_ranges(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each `ids[i]` with the `counts[i]` consecutive integers starting at `starts[i]`."""
    offsets = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.repeat(ids, counts), offsets + np.arange(counts.sum())
