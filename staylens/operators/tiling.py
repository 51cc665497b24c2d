"""Spatial partitioning that co-locates points with the bounding boxes that may contain them.

The plane is divided into square tiles a few boxes wide. Each point belongs to one tile, and each
box is replicated to the few tiles it overlaps. Searches built on this module split tiles with too
many points into `part`s, and `apply_by_tile` spreads tiles with too many boxes over several tasks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staylens.functions.listings import has_coordinates
from staylens.functions.numbers import bucket_index
from staylens.operators.joins import (
    drop_matching,
    join_lookup,
    keep_matching,
    build_pushdown_filter,
    union_by_name,
)
from staylens.sources.scratch import materialise

TILE = ["tile_y", "tile_x", "part"]
AXES = {"y": "latitude", "x": "longitude"}
EDGES = ["y_min", "y_max", "x_min", "x_max"]

# Maximum number of points per tile that a task holds in memory.
TILE_ROWS = 250_000

_BOXES_PER_TILE_SIDE = 4
_ROWS_PER_CALL = 50_000


@dataclass(frozen=True)
class TiledPoints:
    """Points with `y`, `x` and the `tile` key columns, plus their count and largest tile size."""

    rows: DataFrame
    tile: list[str]
    count: int
    fullest_tile: int
    is_sorted: bool = False

    @classmethod
    def of(cls, df: DataFrame, tile_keys: Sequence[str]) -> Self:
        """Create an instance, computing the total point count and the largest tile size."""
        count, max_tile_size = (
            df.groupBy(*tile_keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        return cls(df, list(tile_keys), count or 0, max_tile_size or 0)

    def relieved(
        self,
        tile_rows: int,
        merge: Callable[[DataFrame], DataFrame],
        cut: Callable[[Self], DataFrame],
    ) -> tuple[Self, list[Self]]:
        """Rebalance tiles to at most `tile_rows` points, rematerialising only oversized tiles.

        `merge` first reduces points with identical coordinates, which splitting cannot separate.
        `cut` then splits the remaining oversized tiles repeatedly until they fit. Returns all the
        points and the result of each round of splitting.
        """
        if self.fullest_tile <= tile_rows:
            return self, []
        tile_counts = self.rows.groupBy(*self.tile).count()
        oversized_tiles = materialise(tile_counts.where(F.col("count") > tile_rows))
        merged = merge(keep_matching(self.rows, oversized_tiles, self.tile))
        levels = [self.of(materialise(merged), self.tile)]
        while levels[-1].fullest_tile > tile_rows:
            levels.append(self.of(materialise(cut(levels[-1])), self.tile))
        unchanged = drop_matching(self.rows, oversized_tiles, self.tile)
        rebalanced = union_by_name(unchanged, levels[-1].rows.select(unchanged.columns))
        return replace(self, rows=rebalanced, fullest_tile=tile_rows), levels[1:]

    def extents(self, *extra_aggregates: Column) -> DataFrame:
        """Return each tile's `point_count`, bounding box and any extra aggregates."""
        return self.rows.groupBy(*self.tile).agg(
            F.count("*").alias("point_count"),
            *(F.min(axis).alias(f"{axis}_least") for axis in AXES),
            *(F.max(axis).alias(f"{axis}_greatest") for axis in AXES),
            *extra_aggregates,
        )


def tile_points(locations: DataFrame, half_width: float) -> DataFrame:
    """Assign each finite location to a tile and rename its coordinates to `y` and `x`."""
    tile_width = 2 * half_width * _BOXES_PER_TILE_SIDE
    tile_columns = {
        f"tile_{axis}": bucket_index(name, tile_width) for axis, name in AXES.items()
    }
    return (
        locations.where(has_coordinates())
        .withColumns({**tile_columns, "part": F.lit("")})
        .withColumnsRenamed({name: axis for axis, name in AXES.items()})
    )


def tile_boxes(centres: DataFrame, half_width: float) -> DataFrame:
    """Add box bounds (`EDGES`) to each finite centre and return one row per overlapping tile."""
    tile_width = 2 * half_width * _BOXES_PER_TILE_SIDE
    bounds = [
        f"{name} {sign} {half_width}D AS {axis}_{bound}"
        for axis, name in AXES.items()
        for sign, bound in (("-", "min"), ("+", "max"))
    ]
    boxes = centres.where(has_coordinates()).selectExpr("*", "'' AS part", *bounds)
    for axis in AXES:
        tiles = F.sequence(
            bucket_index(f"{axis}_min", tile_width),
            bucket_index(f"{axis}_max", tile_width),
        )
        boxes = boxes.withColumn(f"tile_{axis}", F.explode(tiles))
    return boxes


def overlaps_extent() -> Column:
    """Return a predicate for whether a row's box overlaps its joined tile extent."""
    return F.expr(
        "y_least <= y_max AND y_greatest >= y_min AND x_least <= x_max AND x_greatest >= x_min"
    )


def apply_by_tile(
    points: TiledPoints,
    boxes: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    tile_rows: int,
) -> DataFrame:
    """Apply `func(points, boxes)` to hash buckets of whole tiles, identified by `tile_no`.

    Each box row goes to exactly one call. Points in tiles with no boxes are not shuffled. Tiles
    with too many boxes are salted, and their points are replicated once per salt value.
    """
    queried_tiles = materialise(
        boxes.groupBy(*points.tile)
        .agg(F.count("*").alias("_boxes"))
        .withColumn("_number", F.monotonically_increasing_id())
    )
    total_rows = points.count + (queried_tiles.agg(F.sum("_boxes")).first()[0] or 0)
    parallelism = boxes.sparkSession.sparkContext.defaultParallelism
    boxes_per_salt = math.ceil(tile_rows / 2)
    # No tile has more salt values than there are buckets, so each maps to a different bucket.
    num_buckets = max(
        math.ceil(total_rows / min(_ROWS_PER_CALL, boxes_per_salt)), 4 * parallelism
    )
    num_salts = F.ceil(F.col("_boxes") / boxes_per_salt)

    def group_by_bucket(df: DataFrame, salt: Column) -> GroupedData:
        return (
            join_lookup(
                df, queried_tiles.withColumnRenamed("_number", "tile_no"), points.tile
            )
            .withColumn("_share", salt)
            .withColumn(
                "bundle", F.pmod(F.hash("tile_no") + F.col("_share"), num_buckets)
            )
            .drop(*points.tile, "_boxes", "_share")
            .groupBy("bundle")
        )

    candidates = points.rows
    if points.is_sorted:
        candidates = candidates.where(
            build_pushdown_filter(queried_tiles, "tile_y")
            & build_pushdown_filter(queried_tiles, "tile_x")
        )
    return (
        group_by_bucket(candidates, F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .cogroup(group_by_bucket(boxes, F.pmod(F.xxhash64(*boxes.columns), num_salts)))
        .applyInArrow(func, schema)
    )
