"""The price grid as a sparse matrix of non-empty latitude bands by non-empty longitude bands.

Cities cover only a small fraction of the matrix, so each band stores only its populated entries.
Storage therefore scales with the number of populated cells, not with the matrix dimensions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup
from staylens.operators.ordering import number_rows
from staylens.plans.grid import CELL_COLUMNS
from staylens.session import run_concurrently
from staylens.sources.scratch import materialise
from staylens.sources.warehouse import Release, Warehouse

BAND_TABLE = "price_matrix"
AXIS_TABLE = "price_matrix_axis"

# Enough for 360 degrees at the default cell size. Wider bands are split across multiple records.
COLUMNS_PER_RECORD = 65_536


def publish_matrix(
    cells: DataFrame,
    destination: Warehouse,
    columns_per_record: int = COLUMNS_PER_RECORD,
) -> Release:
    """Publish the latitude band records and the longitude axis, both numbered ascending from 1."""
    cells = materialise(cells.select(*CELL_COLUMNS, "price"))
    latitude_axis, longitude_axis = run_concurrently(
        destination.spark,
        partial(number_rows, cells.select("lat_idx").distinct(), ["lat_idx"], "row_no"),
        partial(
            number_rows, cells.select("lon_idx").distinct(), ["lon_idx"], "column_no"
        ),
    )
    bands = (
        join_lookup(cells, longitude_axis, ["lon_idx"])
        .groupBy(
            "lat_idx",
            F.expr(f"(column_no - 1) DIV {columns_per_record}").alias("record_no"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("column_no", "price"))).alias(
                "entries"
            )
        )
    )
    draft = destination.amend()
    draft.write_all(
        {BAND_TABLE: latitude_axis.join(bands, "lat_idx"), AXIS_TABLE: longitude_axis}
    )
    return draft.publish()


def read_matrix_entries(release: Release) -> DataFrame:
    """Read the populated entries with their row, column, grid cell and the matrix dimensions."""
    bands = release.read(BAND_TABLE)
    axis = release.read(AXIS_TABLE)
    entries = bands.select("row_no", "lat_idx", F.inline("entries"))
    return join_lookup(entries, axis, ["column_no"]).select(
        "row_no",
        "column_no",
        *CELL_COLUMNS,
        "price",
        bands.agg(F.max("row_no")).scalar().alias("matrix_rows"),
        axis.agg(F.max("column_no")).scalar().alias("matrix_columns"),
    )
