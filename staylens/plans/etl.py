"""Batch ETL job that builds the raw table, model, reports and price grid from source deliveries.

Each run publishes its tables atomically, replacing those of the previous run. When restarted with
the same `run_id`, an interrupted run reuses its completed tables, while a run that violated a key
constraint starts from scratch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import union_by_name
from staylens.plans import grid, heatmap, ingest, layout
from staylens.plans.ingest import RAW_TABLE, REJECTED_TABLE
from staylens.plans.model import (
    MODEL_TABLES,
    IntegrityError,
    Model,
    require_keys,
    write_model,
)
from staylens.plans.reports import REPORTS
from staylens.schema import LISTING_COLUMNS
from staylens.session import run_concurrently
from staylens.sources.blocks import zip_folder_blocks
from staylens.sources.exports import split_records
from staylens.sources.scratch import scratch_scope
from staylens.sources.tables import single_row
from staylens.sources.warehouse import Draft, Release, Warehouse

REPORT_TABLES = [report.name for report in REPORTS]
RESULT_TABLES = [RAW_TABLE, *MODEL_TABLES, *REPORT_TABLES, grid.GRID_TABLE]


@scratch_scope()
def run(
    source: str,
    destination: Warehouse,
    run_id: str | None = None,
    with_heatmap: bool = False,
) -> Release:
    """Build and publish all tables from a folder of zipped exports, recording rejected archives."""
    draft = destination.resume(run_id)
    if not all([draft.recover(RAW_TABLE), draft.recover(REJECTED_TABLE)]):
        records = split_records(zip_folder_blocks(destination.spark, source))
        validated = ingest.validate_deliveries(records, check_hosts=True)
        deduplicated = ingest.deduplicate_listings(validated.listings)
        draft.write_all({RAW_TABLE: deduplicated, REJECTED_TABLE: validated.rejected})
    return _build_and_publish(draft, draft.read(RAW_TABLE), with_heatmap)


@scratch_scope()
def reload(
    listings: DataFrame, destination: Warehouse, run_id: str | None = None
) -> Release:
    """Build and publish all tables from listings that are already typed."""
    draft = destination.resume(run_id)
    return _build_and_publish(
        draft, draft.write(RAW_TABLE, listings.select(*LISTING_COLUMNS))
    )


@scratch_scope()
def remodel(
    listings: DataFrame, destination: Warehouse, run_id: str | None = None
) -> Release:
    """Build and publish only the model and reports from an externally stored raw table."""
    draft = destination.resume(run_id)
    return _report_and_publish(draft, write_model(draft, listings, clustered=True))


def summarise_tables(release: Release, table_names: list[str]) -> DataFrame:
    """Return the write attempt, row count and price total for each named table."""

    def read_prices(name: str) -> DataFrame:
        df = release.read(name)
        price_expr = next(
            (column for column in ("price", "average_price") if column in df.columns),
            "NULL",
        )
        return df.selectExpr(
            f"{table_names.index(name)} AS number", f"double({price_expr}) AS price"
        )

    # Add one placeholder row per table so that empty tables still appear in the summary.
    attempts = F.lit([release.tables[name].attempt for name in table_names])
    placeholders = single_row(release.warehouse.spark).select(
        F.posexplode(attempts).alias("number", "attempt")
    )
    totals = (
        union_by_name(placeholders, *map(read_prices, table_names))
        .groupBy("number")
        .agg(
            F.max("attempt").alias("attempt"),
            (F.count("*") - 1).alias("row_count"),
            F.sum("price").alias("price_total"),
        )
    )
    return totals.select(
        F.lit(table_names)[F.col("number")].alias("table_name"), *totals.columns[1:]
    )


def _build_and_publish(
    draft: Draft, listings: DataFrame, with_heatmap: bool = False
) -> Release:
    model = write_model(draft, listings, clustered=True)

    def write_maps() -> None:
        if not draft.recover(grid.GRID_TABLE):
            draft.write(
                grid.GRID_TABLE, grid.with_intensity(grid.price_grid(model.facts))
            )
        if with_heatmap:
            heatmap.write_heatmap(draft, draft.read(grid.GRID_TABLE), model.facts)

    write_facts_by_location = partial(
        draft.write, layout.FACTS_BY_LOCATION_TABLE, layout.by_location(model.facts)
    )
    return _report_and_publish(draft, model, write_maps, write_facts_by_location)


def _report_and_publish(
    draft: Draft, model: Model, *extra_tasks: Callable[[], object]
) -> Release:
    """Run key validation, report writes and any extra tasks concurrently, then publish."""
    report_tasks = (
        partial(draft.write, report.name, report.build(model)) for report in REPORTS
    )
    try:
        run_concurrently(
            draft.warehouse.spark,
            partial(require_keys, draft),
            *extra_tasks,
            *report_tasks,
        )
    except IntegrityError:
        draft.discard()
        raise
    return draft.publish()
