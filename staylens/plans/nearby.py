"""Spatial lookups.

A point's bounding box is its latitude and longitude plus or minus `half_width` degrees, inclusive.
Bounds are doubles, boxes do not wrap at the antimeridian, and missing coordinates never match.
These functions do not filter by label; the standard lookups pass in fully labelled listings.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    PRICE_TOTALS,
    average_price,
    has_coordinates,
    price_contributions,
)
from staylens.operators.box_sums import BoxSums
from staylens.operators.box_votes import most_frequent_in_box
from staylens.operators.joins import join_lookup
from staylens.operators.nearest import nearest_in_box
from staylens.schema import AREA_COLUMNS, LOCATION_COLUMNS
from staylens.sources.scratch import materialise

BOX_HALF_WIDTH = 0.01


def filter_to_bounding_box(
    listings: DataFrame,
    latitude: float,
    longitude: float,
    half_width: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Filter listings to a point's bounding box. The bounds are pushed down to the scan."""
    return listings.where(
        has_coordinates()
        & F.col("latitude").between(latitude - half_width, latitude + half_width)
        & F.col("longitude").between(longitude - half_width, longitude + half_width)
    )


def lookup_average_price_near(
    listings: DataFrame,
    latitude: float,
    longitude: float,
    half_width: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Return one row with the `average_price` and `listing_count` in a point's bounding box."""
    return filter_to_bounding_box(listings, latitude, longitude, half_width).agg(
        F.avg("price").alias("average_price"), F.count("*").alias("listing_count")
    )


def build_price_index(
    listings: DataFrame, half_width: float = BOX_HALF_WIDTH, keys: Sequence[str] = ()
) -> BoxSums:
    """Build a spatial index of price totals for `answer_probes`."""
    return BoxSums(
        listings.withColumns(price_contributions()), PRICE_TOTALS, half_width, keys
    )


def answer_probes(probes: DataFrame, index: BoxSums) -> DataFrame:
    """Return the `average_price` and `listing_count` in each distinct probe's bounding box."""
    probe_totals = index.around(materialise(_deduplicate_probes(probes)))
    return probe_totals.select(
        "probe_id", *LOCATION_COLUMNS, average_price(), "listing_count"
    )


def compare_nearby_prices(
    listings: DataFrame, half_width: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Compare each listing's price with the mean for others of its room type in its bounding box."""
    index = build_price_index(listings, half_width, ["room_type"])
    totals_excluding_self = {
        name: F.col(name) - F.when(has_coordinates(), contribution).otherwise(0)
        for name, contribution in price_contributions().items()
    }
    return (
        index.around(listings.select("id", "price", "room_type", *LOCATION_COLUMNS))
        .withColumns(totals_excluding_self)
        .select(
            "id",
            "price",
            F.col("listing_count").alias("nearby_count"),
            average_price().alias("nearby_average_price"),
        )
        .withColumn("price_ratio", F.try_divide("price", "nearby_average_price"))
    )


def find_nearest_listings(
    probes: DataFrame,
    listings: DataFrame,
    k: int = 3,
    half_width: float = BOX_HALF_WIDTH,
) -> DataFrame:
    """Find the `k` nearest listings in each distinct probe's bounding box; distance is in degrees."""
    nearest = nearest_in_box(
        listings.select("id", "price", *LOCATION_COLUMNS), probes, k, half_width
    )
    return join_lookup(_deduplicate_probes(probes), nearest, LOCATION_COLUMNS).select(
        "probe_id", "rank", "id", "price", "distance"
    )


def infer_neighbourhood(
    probes: DataFrame, listings: DataFrame, half_width: float = BOX_HALF_WIDTH
) -> DataFrame:
    """Return the most frequent area in each probe's bounding box, with that area's mean price.

    Ties are broken by group, then by neighbourhood name, both ascending.
    """
    top_areas = most_frequent_in_box(listings, probes, AREA_COLUMNS, half_width)
    prices = listings.groupBy(*AREA_COLUMNS).agg(F.avg("price").alias("average_price"))
    results = join_lookup(
        _deduplicate_probes(probes),
        join_lookup(top_areas, prices, AREA_COLUMNS),
        LOCATION_COLUMNS,
        "left",
    )
    return results.fillna(0, ["votes", "box_count"]).drop(*LOCATION_COLUMNS)


def _deduplicate_probes(probes: DataFrame) -> DataFrame:
    return probes.select("probe_id", *LOCATION_COLUMNS).distinct()
