"""Streaming jobs that answer and count lookup requests.

There are no watermarks: late requests always count, and duplicates must be detected at any age.
Requests are deduplicated against the stored results, so the streaming queries are stateless.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staylens.functions.listings import has_required_labels
from staylens.operators.joins import drop_matching
from staylens.plans import lookups, nearby
from staylens.plans.incremental import merge_with_stored_totals
from staylens.sources.scratch import materialise
from staylens.sources.tables import empty_table
from staylens.sources.warehouse import Draft, Warehouse
from staylens.streaming.sink import create_publishing_writer

LABEL_ANSWER_TABLE = "label_answer"
POINT_ANSWER_TABLE = "point_answer"
TRAFFIC_TABLE = "hourly_traffic"
COUNTED_TABLE = "counted_request"

_ANSWER_TYPES = {
    "listing_count": "bigint",
    "average_price": "double",
    "found": "boolean",
}
_TRAFFIC_TYPES = {
    "window_start": "timestamp",
    "shape": "string",
    "request_count": "bigint",
}


def answer_by_label(
    requests: DataFrame, listings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append one answer per distinct request. Listings are aggregated once at startup."""
    answer_fn = partial(
        lookups.answer_requests,
        answers=materialise(lookups.build_price_lookup(listings)),
    )
    return _deduplicating_answer_writer(
        requests, "request_id", answer_fn, warehouse, LABEL_ANSWER_TABLE
    )


def answer_by_location(
    probes: DataFrame, listings: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append one answer per distinct probe.

    Listings are indexed by map tile once at startup. Each batch reads the tiles near its probes.
    """
    index = nearby.build_price_index(listings.where(has_required_labels()))
    index.store()
    answer_fn = partial(nearby.answer_probes, index=index)
    return _deduplicating_answer_writer(
        probes, "probe_id", answer_fn, warehouse, POINT_ANSWER_TABLE
    )


def count_traffic(
    requests: DataFrame, probes: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count distinct requests per UTC hour and shape, updating the counts as late data arrives."""
    label_requests = requests.select(
        "request_id", lookups.request_shape().alias("shape"), "requested_at"
    )
    location_requests = probes.select("probe_id", F.lit("point"), "requested_at")
    dedup_key_types = {"request_id": "bigint", "shape": "string"}
    group_keys = ["window_start", "shape"]
    if TRAFFIC_TABLE not in warehouse.current().tables:
        schemas = {TRAFFIC_TABLE: _TRAFFIC_TYPES, COUNTED_TABLE: dedup_key_types}
        warehouse.publish_tables(
            {name: empty_table(warehouse.spark, schemas[name]) for name in schemas}
        )

    def update_counts(draft: Draft, batch_df: DataFrame) -> None:
        new_df = draft.append(
            COUNTED_TABLE,
            _filter_new_rows(draft, COUNTED_TABLE, batch_df, list(dedup_key_types)),
        )
        new_df = new_df.withColumn(
            "window_start", F.window("requested_at", "1 hour")["start"]
        )
        count_expr = F.count("*").alias("request_count")
        draft.upsert(
            TRAFFIC_TABLE,
            merge_with_stored_totals(
                draft, TRAFFIC_TABLE, group_keys, new_df, [count_expr]
            ),
            group_keys,
        )

    timestamped_requests = label_requests.union(location_requests).dropna(
        subset="requested_at"
    )
    return create_publishing_writer(
        TRAFFIC_TABLE, timestamped_requests, warehouse, update_counts
    )


def _deduplicating_answer_writer(
    requests: DataFrame,
    key: str,
    answer_fn: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
) -> DataStreamWriter:
    column_types = {key: "bigint", **_ANSWER_TYPES}
    warehouse.create_if_absent(table, empty_table(warehouse.spark, column_types))

    def append_answers(draft: Draft, batch_df: DataFrame) -> None:
        answers = answer_fn(_filter_new_rows(draft, table, batch_df, [key]))
        draft.append(
            table,
            answers.withColumn("found", F.isnotnull("average_price")).select(
                *column_types
            ),
        )

    return create_publishing_writer(table, requests, warehouse, append_answers)


def _filter_new_rows(
    draft: Draft, table: str, batch_df: DataFrame, key: list[str]
) -> DataFrame:
    """Return the distinct rows whose key is not yet in the table.

    Ids increase over time, so the scan can skip older data.
    """
    return drop_matching(
        batch_df.distinct(), draft.read_keys(table, batch_df, key), key
    )
