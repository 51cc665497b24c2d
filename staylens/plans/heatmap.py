"""The price heat map of all cities, as a zoomable folder of PNG tiles.

Only non-empty tiles are written. North is up, empty cells are transparent, and all zoom levels
share the colour limits of the finest one, so that a colour means the same price everywhere.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import union_by_name, with_summary_columns
from staylens.plans import grid
from staylens.sources.blobs import open_file, write_files
from staylens.sources.png import TRANSPARENT, decode_png, encode_png
from staylens.sources.scratch import materialise
from staylens.sources.warehouse import Draft, Release, Warehouse

TILE_INDEX_TABLE = "heatmap_tile"
IMAGE_DIR = "heatmap"

CELLS_PER_SIDE = 64
PIXELS_PER_CELL = 4

# Evenly spaced stops of the viridis colour map, from the lowest to the highest price.
COLOUR_STOPS = "440154 472d7b 3b528b 2c728e 21918c 28ae80 5ec962 addc30 fde725"
_NUM_SHADES = 255


def publish_heatmap(
    listings: DataFrame,
    destination: Warehouse,
    num_levels: int = 8,
    cell_size: grid.CellSize = grid.DEFAULT_CELL_SIZE,
) -> Release:
    """Render listings as `<level>/<tile_x>/<tile_y>.png` files and publish a tile index.

    The index holds each tile's `path`, bounds in degrees, cell statistics and colour limits.
    """
    pyramid = materialise(grid.build_price_pyramid(listings, num_levels, cell_size))
    draft = destination.amend()
    _write_tiles(
        draft,
        render_tiles(
            pyramid, grid.compute_colour_limits(pyramid.where("level = 0")), cell_size
        ),
    )
    return draft.publish()


def write_heatmap(draft: Draft, cells: DataFrame, listings: DataFrame) -> None:
    """Write the heat map of a stored grid to a draft, building coarser levels from `listings`."""
    coarser_levels = grid.build_price_pyramid(listings).where("level > 0")
    pyramid = union_by_name(
        cells.select(F.lit(0).alias("level"), *grid.CELL_COLUMNS, "price"),
        coarser_levels,
    )
    _write_tiles(
        draft,
        render_tiles(pyramid, cells.select(*grid.COLOUR_LIMIT_QUANTILES).limit(1)),
    )


def read_rendered_cells(release: Release) -> DataFrame:
    """Decode a release's level-0 tiles into one row per visible cell, with a sample pixel.

    `image` is the file's path relative to the warehouse root.
    """
    side = CELLS_PER_SIDE
    root = release.warehouse.path

    def decode_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in (tile for batch in batches for tile in batch.itertuples()):
            with open_file(f"{root}/{tile.image}") as file:
                pixels, palette = decode_png(file.read())
            shades = pixels[::PIXELS_PER_CELL, ::PIXELS_PER_CELL]
            row_idx, col_idx = np.nonzero(shades != TRANSPARENT)
            position_columns = {
                "lat_idx": (tile.tile_y + 1) * side - 1 - row_idx,
                "lon_idx": tile.tile_x * side + col_idx,
                "image": tile.image,
                "pixel_x": col_idx * PIXELS_PER_CELL,
                "pixel_y": row_idx * PIXELS_PER_CELL,
            }
            rgb_columns = zip(
                ("red", "green", "blue"), palette[shades[row_idx, col_idx]].T
            )
            yield pd.DataFrame(position_columns | dict(rgb_columns))

    image_path = F.concat(F.lit(f"{release.attachments[IMAGE_DIR]}/"), "file").alias(
        "image"
    )
    tiles = (
        release.read(TILE_INDEX_TABLE)
        .where("level = 0")
        .select("tile_x", "tile_y", image_path)
    )
    return tiles.repartition(
        tiles.sparkSession.sparkContext.defaultParallelism
    ).mapInPandas(
        decode_tiles,
        "lat_idx bigint, lon_idx bigint, image string, "
        "pixel_x int, pixel_y int, red int, green int, blue int",
    )


def render_tiles(
    pyramid: DataFrame,
    colour_limits: DataFrame,
    cell_size: grid.CellSize = grid.DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Render a price pyramid as one row per tile, with the PNG bytes in `content`."""
    side = CELLS_PER_SIDE
    flat_index = (side - 1 - F.pmod("lat_idx", side)) * side + F.pmod("lon_idx", side)
    shade = 1 + F.rint(grid.intensity() * (_NUM_SHADES - 1)).cast("int")
    tiles = (
        with_summary_columns(pyramid, colour_limits)
        .groupBy(
            "level",
            F.floor(F.col("lon_idx") / side).alias("tile_x"),
            F.floor(F.col("lat_idx") / side).alias("tile_y"),
            *colour_limits.columns,
        )
        .agg(
            F.count("*").alias("cell_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.collect_list(
                F.struct(flat_index.alias("place"), shade.alias("shade"))
            ).alias("cells"),
        )
    )
    height, width = (
        F.pow(2.0, "level") * side * step
        for step in (cell_size.latitude, cell_size.longitude)
    )
    return tiles.select(
        "level",
        "tile_x",
        "tile_y",
        F.format_string("%d/%d/%d.png", "level", "tile_x", "tile_y").alias("file"),
        (F.col("tile_y") * height).alias("south"),
        (F.col("tile_x") * width).alias("west"),
        ((F.col("tile_y") + 1) * height).alias("north"),
        ((F.col("tile_x") + 1) * width).alias("east"),
        "cell_count",
        "min_price",
        "max_price",
        *colour_limits.columns,
        _render_png(F.col("cells.place"), F.col("cells.shade")).alias("content"),
    )


def build_palette() -> np.ndarray:
    """Return the RGB colour of each palette index. Index 0 is reserved for transparency."""
    stops = np.frombuffer(bytes.fromhex(COLOUR_STOPS), np.uint8).reshape(-1, 3)
    positions = np.linspace(0, len(stops) - 1, _NUM_SHADES)
    shades = np.stack(
        [np.interp(positions, range(len(stops)), channel) for channel in stops.T],
        axis=1,
    )
    return np.vstack([np.zeros(3), np.rint(shades)]).astype(np.uint8)


def _write_tiles(draft: Draft, tiles: DataFrame) -> None:
    tiles = materialise(tiles)
    folder = draft.attach(IMAGE_DIR)
    write_files(tiles, folder)
    path = F.concat(F.lit(f"{folder}/"), "file")
    # Images have no completion marker, so a resumed run rewrites both the images and their index.
    draft.rewrite(TILE_INDEX_TABLE, tiles.drop("content").withColumn("path", path))


def _render_png(flat_indexes: Column, shades: Column) -> Column:
    palette = build_palette()

    def encode_tile(tile_indexes: np.ndarray, tile_shades: np.ndarray) -> bytes:
        cells = np.full((CELLS_PER_SIDE, CELLS_PER_SIDE), TRANSPARENT, np.uint8)
        cells.flat[tile_indexes] = tile_shades
        return encode_png(
            cells.repeat(PIXELS_PER_CELL, 0).repeat(PIXELS_PER_CELL, 1), palette
        )

    @F.pandas_udf("binary")
    def encode_tiles_udf(
        batch_indexes: pd.Series, batch_shades: pd.Series
    ) -> pd.Series:
        return pd.Series(map(encode_tile, batch_indexes, batch_shades), dtype=object)

    return encode_tiles_udf(flat_indexes, shades)
