"""Batch merges of the change feed and historical queries over it."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import history
from staylens.plans.incremental import LiveListings
from staylens.plans.views import AveragePriceView, NormalisedModelView
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import all_listings, get_or_create_warehouse
from staylens.schema import LISTING_ATTRIBUTES
from staylens.sources.tables import read_table

LISTINGS_UPSERT_SQL = f"SELECT * FROM {sql.UPDATED}"


def listings_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the raw table, merge the change feed into it, and return the merged listings."""
    store = LiveListings(
        get_or_create_warehouse(spark, destination), name="merged_listing"
    )
    store.create(all_listings(spark, data_dir))
    return store.listings(store.merge(_read_updates(spark, data_dir)))


AVG_PRICE_INCREMENTAL_REFRESH_SQL = f"""
SELECT neighbourhood,
    count(*) FILTER (is_old) AS old_count, avg(price) FILTER (is_old) AS old_average_price,
    count(*) FILTER (NOT is_old) AS new_count, avg(price) FILTER (NOT is_old) AS new_average_price
FROM (
    SELECT neighbourhood, price, true AS is_old FROM {sql.LABELLED}
    UNION ALL
    SELECT neighbourhood, price, false FROM {sql.UPDATED_LABELLED}
) GROUP BY neighbourhood
"""


def avg_price_incremental_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish neighbourhood average prices, apply the change feed, and return old and new values."""
    view = AveragePriceView("refreshed_avg_price", ["neighbourhood"])
    store = LiveListings(
        get_or_create_warehouse(spark, destination), [view], [], "averaged_listing"
    )
    old_averages = view.read(store.create(all_listings(spark, data_dir)))
    new_averages = view.read(store.merge(_read_updates(spark, data_dir)))
    return (
        old_averages.toDF("neighbourhood", "old_count", "old_average_price")
        .join(
            new_averages.toDF("neighbourhood", "new_count", "new_average_price"),
            "neighbourhood",
            "full",
        )
        .fillna(0, ["old_count", "new_count"])
    )


MODEL_INCREMENTAL_REFRESH_SQL = f"""
SELECT l.* REPLACE (h.host_name AS host_name)
FROM {sql.UPDATED_LABELLED} l
LEFT JOIN (SELECT host_id, min(host_name) AS host_name FROM {sql.UPDATED} GROUP BY ALL) h
ON l.host_id = h.host_id
"""


def model_incremental_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the model, merge the change feed with stable keys, and return denormalised listings."""
    view = NormalisedModelView()
    store = LiveListings(
        get_or_create_warehouse(spark, destination), [view], name="modelled_listing"
    )
    store.create(all_listings(spark, data_dir))
    return view.read(store.merge(_read_updates(spark, data_dir)))


_DIFFERING_COLUMNS = ", ".join(
    f"if(u.{column} IS DISTINCT FROM l.{column}, '{column}', NULL)"
    for column in LISTING_ATTRIBUTES
)

RELOAD_DIFF_SQL = f"""
SELECT coalesce(l.id, u.id) AS id,
    CASE WHEN l.id IS NULL THEN 'added' WHEN u.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    if(change_type = 'changed', concat_ws(',', {_DIFFERING_COLUMNS}), NULL) AS changed_columns,
    l.price AS old_price, u.price AS new_price
FROM listings l FULL JOIN {sql.UPDATED} u ON l.id = u.id
WHERE changed_columns IS DISTINCT FROM ''
"""


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which listings the change feed adds, removes or changes."""
    return history.get_pending_changes(
        all_listings(spark, data_dir), _read_updates(spark, data_dir)
    )


LISTING_PRICE_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, lag(removed, 1, true) OVER timeline OR price IS DISTINCT FROM lag(price) OVER timeline
        AS begins
    FROM {sql.VERSIONS} WINDOW timeline AS (PARTITION BY id ORDER BY since NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS version
    FROM marked WHERE NOT removed
)
SELECT id, version, price,
    make_timestamp(first(since ORDER BY since NULLS FIRST)) AS valid_from,
    make_timestamp(last(until ORDER BY since NULLS FIRST)) AS valid_to
FROM numbered GROUP BY ALL
"""


def listing_price_history(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish each listing's price history with validity intervals (SCD Type 2)."""
    price_history = history.price_history(
        all_listings(spark, data_dir), _read_updates(spark, data_dir)
    )
    return get_or_create_warehouse(spark, destination).publish_table(
        "price_history", price_history
    )


MONTHLY_PRICE_TREND_SQL = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS month_start,
        epoch_us(month_start + INTERVAL 1 MONTH) AS month_end
    FROM listing_updates
), levels AS (
    SELECT month_start, neighbourhood_group, count(*) AS listing_count, avg(price) AS average_price
    FROM months JOIN {sql.VERSIONS}
    ON (since IS NULL OR since < month_end) AND (until IS NULL OR until >= month_end)
    WHERE NOT removed AND {sql.IS_LABELLED} GROUP BY ALL
)
SELECT this.*, this.average_price / nullif(earlier.average_price, 0) AS price_ratio
FROM levels this LEFT JOIN levels earlier ON earlier.neighbourhood_group = this.neighbourhood_group
    AND earlier.month_start = this.month_start - INTERVAL 1 MONTH
"""


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's month-end listing count, average price and month-over-month price ratio."""
    return history.compute_monthly_trend(
        all_listings(spark, data_dir), _read_updates(spark, data_dir)
    )


AVG_PRICE_AS_OF_REQUEST_SQL = f"""
SELECT request_id, make_timestamp(asked) AS requested_at, count(id) AS listing_count,
    avg(price) AS average_price
FROM (SELECT *, epoch_us(requested_at) AS asked FROM {sql.PRICE_REQUESTS}) r
LEFT JOIN (SELECT * FROM {sql.VERSIONS} WHERE NOT removed AND {sql.IS_LABELLED}) l
ON (since IS NULL OR since <= asked) AND (until IS NULL OR until > asked) AND {sql.MATCHES_REQUEST}
WHERE asked IS NOT NULL GROUP BY request_id, asked
"""


def avg_price_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price for each logged label lookup as of its request timestamp."""
    requests = read_table(spark, data_dir, "price_requests")
    return history.lookup_prices_as_of(
        all_listings(spark, data_dir), _read_updates(spark, data_dir), requests
    )


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_updates")
