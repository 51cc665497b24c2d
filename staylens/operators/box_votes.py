"""Find the most frequent key among the points in each of a large number of query boxes.

Counting every nearby key would pair each box with every key in its tile. Instead, points are
pre-aggregated by key into small grid cells. The cells that a box overlaps form its *frame*, and a
key's count in the frame is an upper bound on its count in the box. Keys are evaluated in descending
order of that bound, in growing batches, until no remaining key can outrank the current best.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_coordinates
from staylens.functions.numbers import bucket_index
from staylens.operators.box_sums import BoxSums
from staylens.operators.joins import join_lookup, union_by_name
from staylens.operators.ordering import top_k
from staylens.schema import LOCATION_COLUMNS
from staylens.sources.scratch import materialise

# Each iteration multiplies the maximum key rank evaluated per frame by this factor.
_CELL_GROWTH_FACTOR = 8
_CELL_KEYS = [f"cell_{axis}" for axis in LOCATION_COLUMNS]


def most_frequent_in_box(
    points: DataFrame, centres: DataFrame, keys: Sequence[str], half_width: float
) -> DataFrame:
    """Return the most frequent `keys`, with `votes` and `box_count`, for each distinct centre.

    Centres with empty boxes are omitted. Ties go to the smallest keys, which must not be null.
    """
    weighted_points = points.where(has_coordinates()).withColumn(
        "votes", F.lit(1).cast("bigint")
    )
    distinct_centres = materialise(centres.select(*LOCATION_COLUMNS).distinct())
    totals = (
        BoxSums(weighted_points, ["votes"], half_width)
        .around(distinct_centres)
        .where("votes > 0")
    )
    unresolved = materialise(
        totals.select(
            *LOCATION_COLUMNS,
            F.col("votes").alias("box_count"),
            _box_cell_range(half_width),
        )
    )
    upper_bounds = _count_by_cell_range(weighted_points, unresolved, keys, half_width)
    sums_by_key = BoxSums(weighted_points, ["votes"], half_width, keys)

    def sort_key(count_col: str) -> Column:
        return F.struct((-F.col(count_col)).alias("deficit"), *keys)

    results, prev_max_rank = [], 0
    while True:
        max_rank = max(prev_max_rank, 1) * _CELL_GROWTH_FACTOR
        ranked = materialise(
            top_k(upper_bounds, ["frame"], [sort_key("bound")], max_rank + 1)
        )
        key_batch = ranked.where(F.col("rank").between(prev_max_rank + 1, max_rank))
        candidates = join_lookup(unresolved, key_batch, ["frame"]).select(
            *unresolved.columns, *keys
        )
        previous = (
            [join_lookup(unresolved, results[-1], unresolved.columns)]
            if results
            else []
        )
        candidate_counts = sums_by_key.around(candidates).withColumn(
            "best", sort_key("votes")
        )
        grouped = union_by_name(candidate_counts, *previous).groupBy(
            *unresolved.columns
        )
        results.append(
            materialise(
                grouped.agg(F.min("best").alias("best"), F.sum("votes").alias("votes"))
            )
        )
        next_candidates = join_lookup(
            results[-1], ranked.where(F.col("rank") > max_rank), ["frame"]
        )
        has_enough_remaining = F.col("box_count") - F.col("votes") >= -F.col(
            "best.deficit"
        )
        improvable = next_candidates.where(
            has_enough_remaining & (sort_key("bound") < F.col("best"))
        )
        unresolved = materialise(improvable.select(unresolved.columns))
        prev_max_rank = max_rank
        if unresolved.isEmpty():
            break
    most_frequent = (
        union_by_name(*results)
        .groupBy(*LOCATION_COLUMNS, "box_count")
        .agg(F.min("best").alias("best"))
    )
    return most_frequent.selectExpr(
        *LOCATION_COLUMNS,
        *(f"best.{key}" for key in keys),
        "-best.deficit AS votes",
        "box_count",
    )


def _box_cell_range(half_width: float) -> Column:
    """Build the `frame` column: the cell indices that a centre's box spans on each axis."""
    cell_ranges = (
        F.sequence(
            *(bucket_index(f"{axis} {sign} {half_width}D", half_width) for sign in "-+")
        )
        for axis in LOCATION_COLUMNS
    )
    return F.struct(
        *(cells.alias(axis) for cells, axis in zip(cell_ranges, LOCATION_COLUMNS))
    ).alias("frame")


def _count_by_cell_range(
    points: DataFrame, boxes: DataFrame, keys: Sequence[str], cell_width: float
) -> DataFrame:
    """Count points per frame and key. Each cell belongs to only a few distinct frames."""
    cell_cols = {
        name: bucket_index(axis, cell_width)
        for name, axis in zip(_CELL_KEYS, LOCATION_COLUMNS)
    }
    cell_counts = points.withColumns(cell_cols).groupBy(*_CELL_KEYS, *keys).count()
    frames = boxes.select("frame").distinct()
    for name, axis in zip(_CELL_KEYS, LOCATION_COLUMNS):
        frames = frames.withColumn(name, F.explode(f"frame.{axis}"))
    grouped = join_lookup(cell_counts, frames, _CELL_KEYS).groupBy("frame", *keys)
    return materialise(grouped.agg(F.sum("count").alias("bound")))
