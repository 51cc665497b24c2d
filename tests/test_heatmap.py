import struct
import zlib

import numpy as np

from staylens.plans import heatmap
from staylens.queries import maps
from staylens.sources.blobs import open_file
from tests.compare import run_sql


def decode_png(content: bytes) -> tuple[np.ndarray, dict[bytes, bytes]]:
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, rest = {}, content[8:]
    while rest:
        end = 8 + int.from_bytes(rest[:4])
        assert zlib.crc32(rest[4:end]) == int.from_bytes(rest[end : end + 4])
        chunks[rest[4:8]], rest = rest[8:end], rest[end + 4 :]
    width, height = struct.unpack(">II", chunks[b"IHDR"][:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, width + 1
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:], chunks


def test_tiles_render_every_cell_with_correct_position_and_colour(
    spark, odd_data, warehouse
):
    tile_size = heatmap.CELLS_PER_SIDE
    scale = heatmap.PIXELS_PER_CELL
    rendered_cells = {}
    for tile in maps.price_heatmap_tiles(spark, odd_data, warehouse.path).collect():
        with open_file(tile.path) as file:
            pixels, chunks = decode_png(file.read())
        assert (
            pixels.shape == (tile_size * scale, tile_size * scale)
            and chunks[b"tRNS"] == b"\0"
        )
        assert (chunks[b"PLTE"][3:6].hex(), chunks[b"PLTE"][-3:].hex()) == (
            "440154",
            "fde725",
        )
        flipped_grid = pixels[::-scale, ::scale]
        assert np.count_nonzero(flipped_grid) == tile.cell_count
        for y, x in np.argwhere(flipped_grid):
            cell = tile.level, tile.tile_y * tile_size + y, tile.tile_x * tile_size + x
            rendered_cells[cell] = (flipped_grid[y, x] - 1) / 254

    cells = run_sql(maps.PRICE_GRID_PYRAMID_SQL, odd_data).to_pandas()
    price_bounds = cells.price[cells.level == 0].quantile([0.025, 0.975])
    assert len(rendered_cells) == len(cells)
    for cell in cells.itertuples():
        intensity = rendered_cells[cell.level, cell.lat_idx, cell.lon_idx]
        assert (
            abs(intensity - np.interp(cell.price, price_bounds, [0, 1])) <= 0.5001 / 254
        )
