"""Streaming jobs, backfilled from the stored event logs.

Each job replays its logs in several micro-batches and returns the final published table. A stopped
job resumes from the checkpoint at its destination.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staylens.plans import etl, views
from staylens.plans.incremental import LiveListings, MaterializedView
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import all_listings, get_or_create_warehouse
from staylens.queries.lookups import (
    AVG_PRICE_LOOKUP_BATCH_SQL,
    AVG_PRICE_NEAR_POINTS_BATCH_SQL,
)
from staylens.schema import LISTING_ATTRIBUTES, LISTING_TYPES
from staylens.sources.tables import empty_table
from staylens.sources.warehouse import Release, Warehouse
from staylens.streaming import requests
from staylens.streaming.inbox import replay
from staylens.streaming.listings import ARCHIVED_TABLE, follow_archives, follow_updates


def etl_follow_changes(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run the batch ETL, apply the change feed to its tables, and return their totals."""
    store = LiveListings(
        get_or_create_warehouse(spark, destination), views.STANDARD_VIEWS
    )
    if store.table not in store.warehouse.current().tables:
        etl.reload(all_listings(spark, data_dir), store.warehouse)
    return etl.summarise_tables(
        _consume_change_feed(store, data_dir), etl.RESULT_TABLES
    ).drop("attempt")


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally ingest zipped exports into the raw table."""
    warehouse = get_or_create_warehouse(spark, destination)
    return _replay_stream(
        follow_archives, warehouse, data_dir, "listing_archives"
    ).read(ARCHIVED_TABLE)


STREAM_LISTING_UPSERT_SQL = f"""
SELECT update_id, make_timestamp(epoch_us(changed_at)) AS changed_at, removed, id,
    {", ".join(f"if(removed, NULL, {name}) AS {name}" for name in LISTING_ATTRIBUTES)}
FROM {sql.LATEST_UPDATES}
"""


def stream_listing_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Upsert each listing's latest version from the change feed, with tombstones for deletes."""
    store = LiveListings(
        get_or_create_warehouse(spark, destination), name="changed_listing"
    )
    return _consume_change_feed(
        store, data_dir, empty_table(spark, LISTING_TYPES)
    ).read(store.table)


STREAM_AVG_PRICE_SQL = f"""
SELECT neighbourhood, room_type, count(*) AS listing_count, avg(price) AS average_price
FROM {sql.UPDATED_LABELLED} GROUP BY ALL
"""


def stream_avg_price(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally maintain the average price per neighbourhood and room type."""
    view = views.AveragePriceView("live_avg_price", ["neighbourhood", "room_type"])
    return _maintain_view("priced_listing", view, spark, data_dir, destination)


STREAM_TOP_POPULAR_SQL = f"""
SELECT neighbourhood_group, rank, id, popularity_score, scaled_popularity_score
FROM {sql.scored(sql.UPDATED_LABELLED)} WHERE rank <= 3
"""


def stream_top_popular(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally maintain the three most popular listings per neighbourhood group."""
    return _maintain_view(
        "scored_listing", views.TopPopularView(), spark, data_dir, destination
    )


STREAM_PRICE_GRID_SQL = f"SELECT * FROM {sql.cells(sql.UPDATED_LABELLED)}"


def stream_price_grid(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally maintain the price grid as listings change."""
    return _maintain_view(
        "mapped_listing", views.PriceGridView(), spark, data_dir, destination
    )


STREAM_PRICE_LOOKUPS_SQL = f"""
SELECT request_id, listing_count, average_price, average_price IS NOT NULL AS found
FROM ({AVG_PRICE_LOOKUP_BATCH_SQL})
"""


def stream_price_lookups(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Process a stream of price lookups by label, answering each request exactly once."""
    job = partial(requests.answer_by_label, listings=all_listings(spark, data_dir))
    release = _replay_stream(
        job, get_or_create_warehouse(spark, destination), data_dir, "price_requests"
    )
    return release.read(requests.LABEL_ANSWER_TABLE)


STREAM_POINT_LOOKUPS_SQL = f"""
SELECT probe_id, listing_count, average_price, average_price IS NOT NULL AS found
FROM ({AVG_PRICE_NEAR_POINTS_BATCH_SQL})
"""


def stream_point_lookups(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Process a stream of price lookups by location, answering each request exactly once."""
    job = partial(requests.answer_by_location, listings=all_listings(spark, data_dir))
    release = _replay_stream(
        job, get_or_create_warehouse(spark, destination), data_dir, "point_requests"
    )
    return release.read(requests.POINT_ANSWER_TABLE)


STREAM_LOOKUP_WINDOWS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS window_start, shape,
    count(*) AS request_count
FROM (
    SELECT requested_at,
        CASE WHEN neighbourhood <> '' AND room_type <> '' THEN 'both'
            WHEN neighbourhood <> '' THEN 'neighbourhood'
            WHEN room_type <> '' THEN 'room_type'
            ELSE 'neither' END AS shape
    FROM {sql.PRICE_REQUESTS}
    UNION ALL
    SELECT requested_at, 'point' FROM {sql.POINT_REQUESTS}
) WHERE requested_at IS NOT NULL GROUP BY ALL
"""


def stream_lookup_windows(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Count label and location lookups in hourly windows, including all late-arriving events."""
    warehouse = get_or_create_warehouse(spark, destination)
    request_tables = ("price_requests", "point_requests")
    release = _replay_stream(
        requests.count_traffic, warehouse, data_dir, *request_tables
    )
    return release.read(requests.TRAFFIC_TABLE)


def _maintain_view(
    store_name: str,
    view: MaterializedView,
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
) -> DataFrame:
    store = LiveListings(
        get_or_create_warehouse(spark, destination), [view], columns=[], name=store_name
    )
    return view.read(
        _consume_change_feed(store, data_dir, all_listings(spark, data_dir))
    )


def _consume_change_feed(
    live: LiveListings, data_dir: str, start: DataFrame | None = None
) -> Release:
    job = partial(follow_updates, live=live, start=start)
    replay(
        live.warehouse.spark, data_dir, ["listing_updates"], job, live.warehouse.path
    )
    return live.warehouse.current()


def _replay_stream(
    job: Callable[..., DataStreamWriter],
    warehouse: Warehouse,
    data_dir: str,
    *tables: str,
) -> Release:
    replay(
        warehouse.spark,
        data_dir,
        tables,
        partial(job, warehouse=warehouse),
        warehouse.path,
    )
    return warehouse.current()
