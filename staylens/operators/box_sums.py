"""Exact range sums over points for large numbers of square query boxes.

Joining boxes to the points they contain is quadratic in a city's density. This module avoids that
join: a task evaluates each box in a tile from prefix sums, in logarithmic time.

An oversized tile is split into strips, like one level of a range tree. Each box is routed to the
strips containing its edges (at most two). The strips in between are covered by one coarse copy of
the tile, in which the split coordinate is replaced by the strip index and colocated points are
aggregated.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from staylens.functions.listings import has_coordinates
from staylens.functions.numbers import strip_index
from staylens.operators import tiling
from staylens.operators.joins import join_lookup, union_by_name
from staylens.schema import LOCATION_COLUMNS
from staylens.session import register_pickle_by_value
from staylens.sources.scratch import materialise

register_pickle_by_value(__name__)

_COARSE = "coarse"

# Target strips this many times smaller than task capacity, since points are unevenly distributed.
_STRIP_MARGIN = 4


class BoxSums:
    """A spatial index of weighted points, built once and reused across range-sum queries.

    `points` must contain `keys`, latitude, longitude and non-null bigint `weights`. Each box
    aggregates only the points with matching `keys`.
    """

    def __init__(
        self,
        points: DataFrame,
        weights: Sequence[str],
        half_width: float,
        keys: Sequence[str] = (),
        tile_rows: int = tiling.TILE_ROWS,
    ):
        if half_width <= 0 or tile_rows < 16:
            raise ValueError("half_width must be positive and tile_rows at least 16")
        self._weights = list(weights)
        self._half_width = half_width
        self._keys = list(keys)
        self._tile = [*keys, *tiling.TILE]
        self._tile_rows = tile_rows
        self._cuts: list[DataFrame] = []
        tiled = tiling.tile_points(
            points.select(*keys, *LOCATION_COLUMNS, *weights), half_width
        )
        unsplit = tiling.TiledPoints.of(tiled, self._tile)
        self._points, _ = unsplit.relieved(
            tile_rows, self._merge_points, self._cut_points
        )

    def store(self) -> None:
        """Materialise points aggregated by location and sorted by tile, so small queries scan less."""
        merged = self._merge_points(self._points.rows).orderBy(*tiling.TILE)
        self._points = replace(self._points, rows=materialise(merged), is_sorted=True)

    def around(self, centres: DataFrame) -> DataFrame:
        """Add the weight sums for the box around each centre, including its boundary.

        `centres` must contain the keys and coordinates and have no duplicate rows. Additional
        columns are preserved.
        """
        sums = self._sum(tiling.tile_boxes(centres, self._half_width), centres.columns)
        return union_by_name(sums, centres.where(~has_coordinates())).fillna(
            0, self._weights
        )

    def _sum(self, boxes: DataFrame, centre_cols: Sequence[str]) -> DataFrame:
        boxes = boxes.select(
            *self._tile, *tiling.EDGES, F.struct(*centre_cols).alias("centre")
        )
        for splits in self._cuts:
            boxes = _split_boxes(boxes, splits, self._tile)
        sum_fields = (StructField(weight, LongType()) for weight in self._weights)
        schema = StructType([boxes.schema["centre"], *sum_fields])
        compute_sums = partial(_sum_boxes, tuple(self._weights))
        return (
            tiling.apply_by_tile(
                self._points, boxes, compute_sums, schema, self._tile_rows
            )
            .select("centre.*", *self._weights)
            .groupBy(*centre_cols)
            .agg(*self._summed())
        )

    def _merge_points(self, points: DataFrame) -> DataFrame:
        return points.groupBy(*self._tile, *tiling.AXES).agg(*self._summed())

    def _choose_cuts(self, tiled: tiling.TiledPoints) -> DataFrame:
        """Plan a split of each oversized tile along its higher-cardinality axis."""
        # An oversized tile has more distinct values than this on one axis, so splits make progress.
        max_strips = math.isqrt(self._tile_rows) // 2
        num_strips = F.ceil(F.col("point_count") * _STRIP_MARGIN / self._tile_rows)
        along_y = F.approx_count_distinct("y") >= F.approx_count_distinct("x")
        extents = tiled.extents(along_y.alias("along_y"))
        return extents.where(F.col("point_count") > self._tile_rows).select(
            *self._tile,
            "along_y",
            _split_axis_value("_least").alias("least"),
            _split_axis_value("_greatest").alias("greatest"),
            F.least(num_strips, F.lit(max_strips)).alias("strips"),
        )

    def _cut_points(self, tiled: tiling.TiledPoints) -> DataFrame:
        """Split oversized tiles and record the splits so boxes can be routed the same way."""
        self._cuts.append(materialise(self._choose_cuts(tiled)))
        points = join_lookup(tiled.rows, self._cuts[-1], self._tile, "left")
        is_split = F.isnotnull("along_y")
        strip = _strip("")
        strip_points = points.withColumn(
            "part", F.concat_ws("/", "part", F.when(is_split, strip))
        )
        coarse_cols = {
            "part": F.concat_ws("/", "part", F.lit(_COARSE)),
            **_replace_on_split_axis("", strip, is_split),
        }
        coarse_points = self._merge_points(
            points.where(is_split).withColumns(coarse_cols)
        )
        return union_by_name(strip_points.select(coarse_points.columns), coarse_points)

    def _summed(self) -> list[Column]:
        return [F.sum(weight).alias(weight) for weight in self._weights]


def _split_boxes(
    boxes: DataFrame, splits: DataFrame, tile_keys: Sequence[str]
) -> DataFrame:
    """Route boxes in split tiles to their boundary strips, and to the coarse copy for the rest."""
    first, last = F.col("first"), F.col("last")
    target_parts = F.array(
        F.when(first.between(0, F.col("strips") - 1), first.cast("string")),
        F.when((first < last) & (last < F.col("strips")), last.cast("string")),
        F.when(last - first > 1, _COARSE),
    )
    is_split = F.isnotnull("strips")
    is_coarse = F.col("piece") == _COARSE
    return (
        join_lookup(boxes, splits, tile_keys, "left")
        .withColumns({"first": _strip("_min"), "last": _strip("_max")})
        .withColumn("piece", F.explode_outer(F.when(is_split, target_parts)))
        .where(~is_split | F.isnotnull("piece"))
        .withColumn("part", F.concat_ws("/", "part", "piece"))
        .withColumns(
            _replace_on_split_axis("_min", first + 1, is_coarse)
            | _replace_on_split_axis("_max", last - 1, is_coarse)
        )
        .select(boxes.columns)
    )


def _strip(suffix: str) -> Column:
    return strip_index(
        _split_axis_value(suffix), F.col("least"), F.col("greatest"), F.col("strips")
    )


def _split_axis_value(suffix: str) -> Column:
    return F.when(F.col("along_y"), F.col(f"y{suffix}")).otherwise(F.col(f"x{suffix}"))


def _replace_on_split_axis(
    suffix: str, value: Column, condition: Column
) -> dict[str, Column]:
    """Return both axis columns, with the split axis set to `value` where `condition` holds."""
    split_axis_flags = {f"y{suffix}": F.col("along_y"), f"x{suffix}": ~F.col("along_y")}
    return {
        name: F.when(condition & is_split_axis, value).otherwise(F.col(name))
        for name, is_split_axis in split_axis_flags.items()
    }


def _sum_boxes(weights: Sequence[str], points: pa.Table, boxes: pa.Table) -> pa.Table:
    """Compute the weight sums for each box in a batch of tiles."""
    x_order, x_start, x_stop = _sorted_ranges(points, boxes, "x")
    y_order, y_start, y_stop = _sorted_ranges(points, boxes, "y")
    y_rank = np.argsort(y_order)[x_order]
    values = np.stack([points[name].to_numpy() for name in weights], axis=1)[x_order]
    ranges = np.tile(x_start, 2), np.tile(x_stop, 2), np.r_[y_stop, y_start]
    sums_below_top, sums_below_bottom = np.split(_sum_below(y_rank, values, *ranges), 2)
    sums = (sums_below_top - sums_below_bottom).T
    return pa.table({"centre": boxes["centre"], **dict(zip(weights, sums))})


def _sorted_ranges(
    points: pa.Table, boxes: pa.Table, axis: str
) -> tuple[np.ndarray, ...]:
    """Return the points' sort order by tile and coordinate, and each box's range in that order."""

    def sort_key(table: pa.Table, name: str) -> np.ndarray:
        # NumPy orders complex numbers by their real part, then by their imaginary part.
        return table["tile_no"].to_numpy() + 1j * table[name].to_numpy()

    keys = sort_key(points, axis)
    order = np.argsort(keys)
    start = np.searchsorted(keys[order], sort_key(boxes, f"{axis}_min"), "left")
    stop = np.searchsorted(keys[order], sort_key(boxes, f"{axis}_max"), "right")
    return order, start, stop


def _sum_below(
    rank: np.ndarray,
    values: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    limit: np.ndarray,
) -> np.ndarray:
    """Sum `values[start:stop]` where `rank < limit`, vectorised over many ranges.

    Traverses a wavelet matrix (Claude and Navarro, 2012), one bit of the rank at a time.
    """
    sums = np.zeros((len(limit), values.shape[1]), np.int64)
    for bit in reversed(range(len(rank).bit_length())):
        is_zero_bit = rank & (1 << bit) == 0
        zeros_before = np.r_[0, np.cumsum(is_zero_bit)]
        num_zeros = zeros_before[-1]
        partition_order = np.r_[
            np.flatnonzero(is_zero_bit), np.flatnonzero(~is_zero_bit)
        ]
        rank = rank[partition_order]
        values = values.take(partition_order, axis=0)
        prefix_sums = np.pad(np.cumsum(values[:num_zeros], axis=0), ((1, 0), (0, 0)))
        zero_start = zeros_before[start]
        zero_stop = zeros_before[stop]
        # Where the limit has this bit set, add the range's 0-bit entries and follow the 1-bit ones.
        limit_bit = limit >> bit & 1
        sums += prefix_sums.take(zero_stop * limit_bit, 0)
        sums -= prefix_sums.take(zero_start * limit_bit, 0)
        start = np.where(limit_bit, num_zeros + start - zero_start, zero_start)
        stop = np.where(limit_bit, num_zeros + stop - zero_stop, zero_stop)
    return sums
