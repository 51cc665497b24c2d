"""Predict a listing's group and neighbourhood from its coordinates.

This is a condensed nearest-neighbour classifier. On a fine and a coarse grid, each cell stores one
prototype per area, at the centroid of that area's listings in the cell. A location is assigned the
area of the nearest prototype on the finest grid that has one nearby. Locations are snapped to a
fixed number of points per cell, so the search cost grows only with the number of prototypes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_coordinates
from staylens.functions.numbers import bucket_index
from staylens.learning.features import with_split
from staylens.operators.joins import drop_matching, join_lookup, union_by_name
from staylens.operators.ordering import with_row_number
from staylens.schema import AREA_COLUMNS, LOCATION_COLUMNS
from staylens.sources.scratch import materialise

PROTOTYPE_TABLE = "area_prototype"

# Cell widths in degrees, finest first. The search covers at least half a cell in every direction.
CELL_WIDTHS = [2.0**-8, 2.0**-5]

# Locations are snapped to this precision, about 100 metres, so that nearby ones share a lookup.
_FINE_CELL_WIDTH = 2.0**-10
_FINE_CELL_KEYS = ["spot_latitude", "spot_longitude"]
_CELL_KEYS = ["width", "cell_latitude", "cell_longitude"]


def split_by_area(listings: DataFrame) -> DataFrame:
    """Split listings with coordinates into 'train', 'test' and 'unlabelled'.

    A listing is unlabelled if its group or neighbourhood is null.
    """
    has_area = F.isnotnull("neighbourhood_group") & F.isnotnull("neighbourhood")
    return with_split(listings.where(has_coordinates()), has_area, "unlabelled")


def fit_prototypes(train_df: DataFrame) -> DataFrame:
    """Compute per-cell area prototypes from labelled listings with coordinates."""
    cell_cols = {
        f"cell_{name}": bucket_index(name, "width") for name in LOCATION_COLUMNS
    }
    candidates = (
        train_df.withColumn("width", F.explode(F.lit(CELL_WIDTHS)))
        .withColumns(cell_cols)
        .groupBy(*_CELL_KEYS, *AREA_COLUMNS)
        .agg(
            F.count("*").alias("support"),
            *(F.avg(name).alias(f"mean_{name}") for name in LOCATION_COLUMNS),
        )
    )
    return with_row_number(
        materialise(candidates), _CELL_KEYS, [F.desc("support"), *AREA_COLUMNS], "rank"
    )


def predict(listings: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Add `predicted_group` and `predicted_neighbourhood`, both null if no prototype is nearby."""
    rounded = (
        F.rint(F.col(name) / _FINE_CELL_WIDTH) * _FINE_CELL_WIDTH
        for name in LOCATION_COLUMNS
    )
    listings = listings.withColumns(dict(zip(_FINE_CELL_KEYS, rounded)))
    # Numeric ids instead of string labels let Spark use a hash aggregate instead of a sort aggregate.
    keyed_prototypes = prototypes.withColumn("area", F.xxhash64(*AREA_COLUMNS))
    unmatched_df = materialise(listings.select(*_FINE_CELL_KEYS).distinct())
    matched_dfs = []
    for width in CELL_WIDTHS:
        matched_dfs.append(
            materialise(_find_nearest_areas(unmatched_df, keyed_prototypes, width))
        )
        unmatched_df = drop_matching(unmatched_df, matched_dfs[-1], _FINE_CELL_KEYS)
    area_labels = keyed_prototypes.select("area", *AREA_COLUMNS).distinct()
    area_labels = area_labels.toDF("area", "predicted_group", "predicted_neighbourhood")
    with_area = join_lookup(
        listings, union_by_name(*matched_dfs), _FINE_CELL_KEYS, "left"
    )
    return join_lookup(with_area, area_labels, ["area"], "left").drop(
        *_FINE_CELL_KEYS, "area"
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test accuracy, requiring an exact match on both group and neighbourhood."""
    is_correct = "predicted_group <=> neighbourhood_group AND predicted_neighbourhood <=> neighbourhood"
    return predictions.where("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.expr(is_correct).cast("double")).alias("model_accuracy"),
    )


def _find_nearest_areas(
    points: DataFrame, prototypes: DataFrame, width: float
) -> DataFrame:
    """Return the nearest `area` for each point that has a prototype in its four closest cells."""
    for name in LOCATION_COLUMNS:
        first_cell = bucket_index(f"spot_{name} - {width / 2}D", width)
        points = points.withColumn(
            f"cell_{name}", F.explode(F.array(first_cell, first_cell + 1))
        )
    squared_distance = " + ".join(
        f"pow(spot_{name} - mean_{name}, 2)" for name in LOCATION_COLUMNS
    )
    # Weight by rank to penalise a cell's minority areas, which limits the effect of label noise.
    weighted_distance = F.expr(
        f"({squared_distance} + pow({_FINE_CELL_WIDTH}D, 2)) * rank"
    )
    return (
        join_lookup(prototypes.where(F.col("width") == width), points, _CELL_KEYS[1:])
        .groupBy(*_FINE_CELL_KEYS)
        .agg(F.min_by("area", weighted_distance).alias("area"))
    )
