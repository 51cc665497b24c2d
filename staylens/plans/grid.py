"""The geographic price grid and the maps derived from it.

A cell's price is the mean of its per-location mean prices, so a building with a hundred listings
has the same weight as a house with one. These functions do not filter by label; the standard maps
are built from the labelled listings.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_coordinates, has_price
from staylens.functions.numbers import bin_index, clamp, rescale
from staylens.operators.components import connected_components
from staylens.operators.joins import (
    join_lookup,
    explode_alternatives,
    union_by_name,
    with_summary_columns,
)
from staylens.operators.ordering import number_rows
from staylens.operators.quantiles import exact_quantiles
from staylens.schema import LOCATION_COLUMNS
from staylens.sources.scratch import materialise

GRID_TABLE = "price_grid"
CELL_COLUMNS = ["lat_idx", "lon_idx"]

# The quantiles of the cell prices at which the heat map's colours saturate.
COLOUR_LIMIT_QUANTILES = {"low": 0.025, "high": 0.975}


@dataclass(frozen=True)
class CellSize:
    """The height and width of a cell, in degrees."""

    latitude: float = 0.007
    longitude: float = 0.007

    def __post_init__(self):
        if not (self.latitude > 0 and self.longitude > 0):
            raise ValueError("a cell's sides must be positive")

    def indexes(self) -> list[Column]:
        """Return `lat_idx` and `lon_idx` of the cell containing a row's coordinates."""
        return [
            bin_index("latitude", self.latitude).alias("lat_idx"),
            bin_index("longitude", self.longitude).alias("lon_idx"),
        ]

    def corner(self) -> list[Column]:
        """Return `lat_bin` and `lon_bin`, the south-west corner of a row's cell."""
        return [
            (F.col("lat_idx") * self.latitude).alias("lat_bin"),
            (F.col("lon_idx") * self.longitude).alias("lon_bin"),
        ]


DEFAULT_CELL_SIZE = CellSize()


def aggregate_prices_by_location(listings: DataFrame) -> DataFrame:
    """Compute the mean `price` and `listing_count` of priced listings at each exact location."""
    return (
        listings.where(has_coordinates() & has_price())
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.avg("price").alias("price"), F.count("*").alias("listing_count"))
    )


def price_grid(
    listings: DataFrame, cell_size: CellSize = DEFAULT_CELL_SIZE
) -> DataFrame:
    """Return the indexes, corner and `price` of every occupied cell."""
    cells = (
        aggregate_prices_by_location(listings)
        .groupBy(*cell_size.indexes())
        .agg(F.avg("price").alias("price"))
    )
    return cells.select(*CELL_COLUMNS, *cell_size.corner(), "price")


def compute_colour_limits(cells: DataFrame) -> DataFrame:
    """Return one row with the `low` and `high` cell price quantiles, or no rows for empty input."""
    return exact_quantiles(cells, [], "price", COLOUR_LIMIT_QUANTILES).select(
        *COLOUR_LIMIT_QUANTILES
    )


def intensity() -> Column:
    """Clamp `price` between `low` and `high` and rescale it to [0, 1]."""
    low, high = F.col("low"), F.col("high")
    return rescale(clamp(F.col("price"), low, high), low, high)


def with_intensity(cells: DataFrame) -> DataFrame:
    """Add the colour limits and each cell's `intensity`, which is robust to outliers."""
    cells = materialise(cells)
    return with_summary_columns(cells, compute_colour_limits(cells)).withColumn(
        "intensity", intensity()
    )


def build_price_pyramid(
    listings: DataFrame, num_levels: int = 8, cell_size: CellSize = DEFAULT_CELL_SIZE
) -> DataFrame:
    """Build the grid at several zoom levels, doubling the cell width at each level.

    At every level a cell's price is a mean over locations, not over smaller cells.
    """
    base_cells = (
        aggregate_prices_by_location(listings)
        .groupBy(*cell_size.indexes())
        .agg(
            F.sum("price").alias("price_sum"),
            F.count("*").alias("location_count"),
            F.sum("listing_count").alias("listing_count"),
        )
    )
    return (
        base_cells.withColumn("level", F.explode(F.lit(list(range(num_levels)))))
        .groupBy(
            "level",
            *(
                F.expr(f"shiftright({index}, level)").alias(index)
                for index in CELL_COLUMNS
            ),
        )
        .agg(
            (F.sum("price_sum") / F.sum("location_count")).alias("price"),
            F.sum("location_count").alias("location_count"),
            F.sum("listing_count").alias("listing_count"),
        )
    )


def fill_empty_cells(
    cells: DataFrame, num_rounds: int = 5, min_neighbours: int = 4
) -> DataFrame:
    """Iteratively fill empty cells with at least `min_neighbours` of their eight neighbours filled.

    Each gets its neighbours' mean price and the round number as its `fill_round`. A cell propagates
    its price only once, right after it is filled, so empty cells keep a running sum and count.
    """
    self_offset = "struct(0 AS up, 0 AS across)"
    all_offsets = ", ".join(
        f"struct({dy} AS up, {dx} AS across)" for dy in (-1, 0, 1) for dx in (-1, 0, 1)
    )
    state = cells.selectExpr(
        *CELL_COLUMNS, "price", "0 AS fill_round", "0D AS told_sum", "0L AS told_count"
    )
    for fill_round in range(1, num_rounds + 1):
        offsets_expr = f"inline(IF(fill_round = {fill_round - 1}, array({all_offsets}), array({self_offset})))"
        can_fill = F.col("told_count") >= min_neighbours
        state = (
            state.selectExpr("*", offsets_expr)
            .withColumn("is_own", F.expr("up = 0 AND across = 0"))
            .groupBy(
                F.expr("lat_idx + up AS lat_idx"), F.expr("lon_idx + across AS lon_idx")
            )
            .agg(
                F.expr("max(IF(is_own, price, NULL)) AS price"),
                F.expr("max(IF(is_own, fill_round, NULL)) AS fill_round"),
                F.expr("sum(IF(is_own, told_sum, price)) AS told_sum"),
                F.expr("sum(IF(is_own, told_count, 1)) AS told_count"),
            )
            .withColumns(
                {
                    "price": F.coalesce(
                        "price", F.when(can_fill, F.expr("told_sum / told_count"))
                    ),
                    "fill_round": F.coalesce(
                        "fill_round", F.when(can_fill, fill_round)
                    ),
                }
            )
        )
    return state.where(F.isnotnull("fill_round")).select(
        *CELL_COLUMNS, "price", "fill_round"
    )


def find_hotspot_regions(cells: DataFrame, min_price: float = 200.0) -> DataFrame:
    """Assign each cell priced at or above `min_price` to a region of edge-adjacent such cells.

    A region is identified by its smallest (`lat_idx`, `lon_idx`). Prices are compared at six
    decimals, so that floating-point summation order cannot affect which cells meet the threshold.
    """
    hotspot_cells = cells.where(F.round("price", 6) >= min_price).select(
        *CELL_COLUMNS, "price"
    )
    nodes = number_rows(hotspot_cells, CELL_COLUMNS, "node")
    lat_idx, lon_idx = map(F.col, CELL_COLUMNS)
    north_and_east = nodes.select(
        F.col("node").alias("other"),
        explode_alternatives(
            {"lat_idx": lat_idx + 1, "lon_idx": lon_idx},
            {"lat_idx": lat_idx, "lon_idx": lon_idx + 1},
        ),
    )
    components = connected_components(nodes.join(north_and_east, CELL_COLUMNS))
    members = nodes.join(components, "node", "left").select(
        *hotspot_cells.columns, F.coalesce("component", "node").alias("region")
    )
    regions = members.groupBy("region").agg(
        F.min("lat_idx").alias("region_lat_idx"),
        F.min(F.struct(*CELL_COLUMNS))["lon_idx"].alias("region_lon_idx"),
        F.count("*").alias("region_cells"),
        F.avg("price").alias("region_price"),
    )
    return join_lookup(members, regions, ["region"]).drop("region")


def build_demand_grid(
    listings: DataFrame, probes: DataFrame, cell_size: CellSize = DEFAULT_CELL_SIZE
) -> DataFrame:
    """Count listings and distinct location lookups per cell, to show where supply is short."""
    supply = listings.select(*LOCATION_COLUMNS, F.lit(True).alias("is_listing"))
    demand = (
        probes.select("probe_id", *LOCATION_COLUMNS)
        .distinct()
        .withColumn("is_listing", F.lit(False))
    )
    return (
        union_by_name(supply, demand)
        .where(has_coordinates())
        .groupBy(*cell_size.indexes())
        .agg(
            F.count_if("is_listing").alias("listing_count"),
            F.count_if(~F.col("is_listing")).alias("request_count"),
        )
        .withColumn(
            "requests_per_listing", F.try_divide("request_count", "listing_count")
        )
    )
