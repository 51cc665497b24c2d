"""Streaming jobs that apply incoming archives and updates to stored listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylens.plans.incremental import LiveListings
from staylens.plans.ingest import extract_archive_records, validate_deliveries
from staylens.plans.model import read_published_listings
from staylens.schema import LISTING_COLUMNS, LISTING_TYPES
from staylens.sources.tables import empty_table
from staylens.sources.warehouse import Draft, Warehouse
from staylens.streaming.sink import create_publishing_writer

# Separate from the batch loaders' tables, which do not record each row's source archive.
ARCHIVED_TABLE = "archived_listing"
REJECTED_ARCHIVE_TABLE = "rejected_archive"


def follow_updates(
    updates: DataFrame, live: LiveListings, start: DataFrame | None = None
) -> DataStreamWriter:
    """Apply a stream of updates to stored listings and their views.

    The first run seeds the table from `start`, falling back to the destination's published
    listings and then to an empty table.
    """
    release = live.warehouse.current()
    if live.table not in release.tables:
        start = read_published_listings(release) if start is None else start
        live.create(
            empty_table(updates.sparkSession, LISTING_TYPES) if start is None else start
        )
    return create_publishing_writer(live.table, updates, live.warehouse, live.apply)


def follow_archives(archives: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each zipped export in a stream atomically, and record the rejected archives.

    For each id, keep the record with the highest accepted `archive_id` regardless of arrival order.
    """
    raw_types = {"archive_id": "bigint", **LISTING_TYPES}
    warehouse.create_if_absent(ARCHIVED_TABLE, empty_table(warehouse.spark, raw_types))

    def load_batch(draft: Draft, batch_df: DataFrame) -> None:
        validated = validate_deliveries(extract_archive_records(batch_df))
        archive_id = F.col("source").cast("bigint").alias("archive_id")
        listings = validated.listings.select(archive_id, *LISTING_COLUMNS)
        draft.upsert_if_newer(ARCHIVED_TABLE, listings, ["id"], version=["archive_id"])
        draft.upsert(REJECTED_ARCHIVE_TABLE, validated.rejected, ["source"])

    return create_publishing_writer(ARCHIVED_TABLE, archives, warehouse, load_batch)
