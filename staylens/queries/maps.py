"""The price grid and the maps derived from it."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import grid, heatmap, matrix
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import read_labelled_listings, get_or_create_warehouse
from staylens.sources.tables import read_table

PRICE_GRID_SQL = f"""
SELECT lat_idx, lon_idx, lat_idx * 7e-3 AS lat_bin, lon_idx * 7e-3 AS lon_bin, price
FROM {sql.cells()}
"""


def price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per 0.007-degree cell, weighting each distinct location equally."""
    return grid.price_grid(read_labelled_listings(spark, data_dir))


PRICE_GRID_INTENSITY_SQL = f"""
SELECT *, if(low = high, 0, least(greatest((price - low) / (high - low), 0), 1)) AS intensity
FROM (
    SELECT *, quantile_cont(price, 0.025) OVER () AS low,
        quantile_cont(price, 0.975) OVER () AS high
    FROM ({PRICE_GRID_SQL})
)
"""


def price_grid_intensity(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the grid with a heatmap intensity from 0 to 1 for each cell."""
    cells = grid.with_intensity(price_grid(spark, data_dir))
    return get_or_create_warehouse(spark, destination).publish_table(
        grid.GRID_TABLE, cells
    )


PRICE_GRID_MATRIX_SQL = f"""
SELECT dense_rank() OVER (ORDER BY lat_idx) AS row_no,
    dense_rank() OVER (ORDER BY lon_idx) AS column_no, lat_idx, lon_idx, price,
    count(DISTINCT lat_idx) OVER () AS matrix_rows,
    count(DISTINCT lon_idx) OVER () AS matrix_columns
FROM {sql.cells()}
"""


def price_grid_matrix(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the grid as a latitude-by-longitude matrix and return its non-empty entries."""
    release = matrix.publish_matrix(
        price_grid(spark, data_dir), get_or_create_warehouse(spark, destination)
    )
    return matrix.read_matrix_entries(release)


PRICE_GRID_PYRAMID_SQL = f"""
SELECT level::INT AS level, floor(lat_idx / 2 ** level)::BIGINT AS lat_idx,
    floor(lon_idx / 2 ** level)::BIGINT AS lon_idx, avg(price) AS price,
    count(*) AS location_count, sum(listing_count)::BIGINT AS listing_count
FROM (SELECT *, unnest(range(8)) AS level FROM {sql.locations()}) GROUP BY 1, 2, 3
"""


def price_grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price grid at eight zoom levels."""
    return grid.build_price_pyramid(read_labelled_listings(spark, data_dir))


def price_heatmap_tiles(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the heatmap as PNG tiles at eight zoom levels and return the tile index."""
    listings = read_labelled_listings(spark, data_dir)
    release = heatmap.publish_heatmap(
        listings, get_or_create_warehouse(spark, destination)
    )
    return release.read(heatmap.TILE_INDEX_TABLE)


_FILL_PASS_CTES = ", ".join(f"""filled_{iteration} AS MATERIALIZED (
        SELECT * FROM filled_{iteration - 1}
        UNION ALL
        SELECT lat_idx, lon_idx, avg(price), {iteration}
        FROM (
            SELECT lat_idx + up AS lat_idx, lon_idx + unnest([-1, 0, 1]) AS lon_idx, price
            FROM (SELECT *, unnest([-1, 0, 1]) AS up FROM filled_{iteration - 1})
        ) ANTI JOIN filled_{iteration - 1} USING (lat_idx, lon_idx)
        GROUP BY lat_idx, lon_idx HAVING count(*) >= 4
    )""" for iteration in range(1, 6))

PRICE_GRID_GAP_FILL_SQL = f"""
WITH filled_0 AS (SELECT lat_idx, lon_idx, price, 0 AS fill_round FROM {sql.cells()}),
{_FILL_PASS_CTES}
SELECT * FROM filled_5
"""


def price_grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate prices for empty grid cells from neighbouring cells, in five passes."""
    return grid.fill_empty_cells(price_grid(spark, data_dir))


PRICE_HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE expensive AS (
    SELECT lat_idx, lon_idx, price, [lat_idx, lon_idx] AS cell
    FROM {sql.cells()} WHERE round(price, 6) >= 200
), touching AS (
    SELECT a.cell, b.cell AS other FROM expensive a JOIN expensive b
    ON abs(a.lat_idx - b.lat_idx) + abs(a.lon_idx - b.lon_idx) = 1
), reached(cell, origin) AS (
    SELECT cell, cell FROM expensive
    UNION
    SELECT other, origin FROM reached JOIN touching USING (cell) WHERE origin < other
)
SELECT lat_idx, lon_idx, price, region[1] AS region_lat_idx, region[2] AS region_lon_idx,
    count(*) OVER (PARTITION BY region) AS region_cells,
    avg(price) OVER (PARTITION BY region) AS region_price
FROM expensive JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
"""


def price_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells priced at 200 or more into regions (connected components)."""
    return grid.find_hotspot_regions(price_grid(spark, data_dir))


LOOKUP_DEMAND_GRID_SQL = f"""
SELECT {sql.CELL_INDEXES}, count(id) AS listing_count, count(probe_id) AS request_count,
    count(probe_id) / nullif(count(id), 0) AS requests_per_listing
FROM (FROM {sql.LABELLED} UNION ALL BY NAME FROM {sql.POINT_REQUESTS})
WHERE {sql.IS_LOCATED} GROUP BY 1, 2
"""


def lookup_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare point request counts with listing counts for each grid cell."""
    point_requests = read_table(spark, data_dir, "point_requests")
    return grid.build_demand_grid(
        read_labelled_listings(spark, data_dir), point_requests
    )
