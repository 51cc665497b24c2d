"""Listing history, derived from an initial snapshot and the change feed.

An update replaces or deletes a listing's whole row. Updates are applied in order of `changed_at`
and then `update_id`, regardless of arrival order, and duplicate updates count once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.calendar import utc_month
from staylens.functions.listings import (
    PRICE_TOTALS,
    average_price,
    has_required_labels,
    price_totals,
)
from staylens.operators.joins import (
    drop_matching,
    explode_alternatives,
    bloom_prefilter,
    union_by_name,
    with_summary_columns,
)
from staylens.operators.ordering import get_latest_records
from staylens.operators.windows import SortedGroups
from staylens.plans.lookups import LOOKUP_ARGUMENTS, LOOKUP_KEY, with_lookup_key
from staylens.schema import LISTING_ATTRIBUTES, LISTING_COLUMNS
from staylens.sources.scratch import materialise

VERSION_COLUMNS = ["changed_at", "update_id"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id."""
    return get_latest_records(updates, ["id"], VERSION_COLUMNS)


def listings_to_updates(listings: DataFrame) -> DataFrame:
    """Convert listings to the update schema, with a null version that sorts before any real one."""
    return listings.selectExpr(
        "CAST(NULL AS bigint) AS update_id",
        "CAST(NULL AS timestamp) AS changed_at",
        "false AS removed",
        "*",
    )


def apply_updates(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the listings with all updates applied."""
    upserts = get_latest_updates(updates).where("NOT removed").select(*LISTING_COLUMNS)
    return union_by_name(
        drop_matching(listings, updates.select("id").distinct(), ["id"]), upserts
    )


def get_pending_changes(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the listings that the updates would add, remove or change, with the changed columns."""
    old = bloom_prefilter(listings, updates, ["id"]).select(
        "id", F.struct(*LISTING_COLUMNS).alias("old")
    )
    changed_columns = [
        F.when(~F.equal_null(name, f"old.{name}"), name) for name in LISTING_ATTRIBUTES
    ]
    exists_before = F.isnotnull("old")
    exists_after = ~F.col("removed")
    change_type = (
        F.when(exists_after & ~exists_before, "added")
        .when(exists_before & ~exists_after, "removed")
        .when(F.col("changed_columns") != "", "changed")
    )
    return (
        get_latest_updates(updates)
        .join(old, "id", "left")
        .withColumn(
            "changed_columns",
            F.when(exists_before & exists_after, F.concat_ws(",", *changed_columns)),
        )
        .select(
            "id",
            change_type.alias("change_type"),
            "changed_columns",
            F.col("old.price").alias("old_price"),
            F.when(exists_after, F.col("price")).alias("new_price"),
        )
        .dropna(subset="change_type")
    )


def price_history(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each listing's SCD Type 2 price history, with versions numbered in time order.

    `valid_from` is null for the initial snapshot; `valid_to` is exclusive, and null while current.
    """
    price_state = F.when(~F.col("removed"), F.struct("price"))
    return (
        _build_state_history(listings, updates, price_state)
        .with_running_totals({"version": F.isnotnull("state").cast("bigint")})
        .with_next("valid_to", F.col("changed_at"))
        .rows()
        .dropna(subset="state")
        .select(
            "id",
            "version",
            "state.price",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )


def lookup_prices_as_of(
    listings: DataFrame, updates: DataFrame, requests: DataFrame
) -> DataFrame:
    """Run a point-in-time price lookup by label for each distinct, timestamped request.

    Each change becomes a delta to the totals of the four lookup keys it affects. Requests are
    interleaved with the deltas for their key in time order and answered from the running totals.
    """
    changes = _build_state_history(
        listings, updates, _reportable_state(*LOOKUP_ARGUMENTS, "price")
    ).rows()
    deltas = materialise(_steps(changes, ["changed_at", *LOOKUP_ARGUMENTS]))
    for key_col, argument in zip(LOOKUP_KEY, LOOKUP_ARGUMENTS):
        deltas = deltas.withColumn(key_col, F.explode(F.array(argument, F.lit(None))))
    keyed_requests = materialise(
        with_lookup_key(requests.dropna(subset="requested_at").distinct())
    )
    # A delta has no request id, so it sorts before requests with the same timestamp. The `pair` hash
    # spreads deltas that share a timestamp, such as those of the initial snapshot, across tasks.
    label_hash = F.hash(*LOOKUP_ARGUMENTS).alias("pair")
    events = union_by_name(
        deltas.select(
            *LOOKUP_KEY, F.col("changed_at").alias("at"), label_hash, *PRICE_TOTALS
        ),
        keyed_requests.select(
            *LOOKUP_KEY, F.col("requested_at").alias("at"), "request_id"
        ),
    )
    return (
        SortedGroups.of(events, LOOKUP_KEY, ["at", "request_id", "pair"])
        .with_running_totals({name: F.col(name) for name in PRICE_TOTALS})
        .rows()
        .dropna(subset="request_id")
        .select(
            "request_id",
            F.col("at").alias("requested_at"),
            "listing_count",
            average_price(),
        )
    )


def compute_monthly_trend(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each group's listing count and mean price at the end of every UTC month with updates.

    `price_ratio` compares the price with the preceding calendar month's. Each window partition
    holds at most one row per month, however often a listing changes.
    """
    group = "neighbourhood_group"
    month = "month_start"
    month_end_updates = get_latest_records(
        updates.withColumn(month, utc_month("changed_at")),
        ["id", month],
        VERSION_COLUMNS,
    )
    changes = (
        union_by_name(listings_to_updates(listings), month_end_updates)
        .select("id", month, _reportable_state(group, "price").alias("state"))
        .withColumn(
            "previous", F.lag("state").over(Window.partitionBy("id").orderBy(month))
        )
    )
    group_window = Window.partitionBy(group).orderBy(month)
    running_totals = _steps(changes, [group, month]).select(
        group,
        F.col(month).alias("since"),
        F.lead(month).over(group_window).alias("until"),
        *(F.sum(name).over(group_window).alias(name) for name in PRICE_TOTALS),
    )
    calendar = updates.agg(F.collect_set(utc_month("changed_at")).alias("months"))
    months_in_range = "filter(months, m -> (since IS NULL OR m >= since) AND (until IS NULL OR m < until))"
    is_consecutive = F.lag(month).over(group_window) == F.add_months(month, -1)
    ratio = F.try_divide("average_price", F.lag("average_price").over(group_window))
    return (
        with_summary_columns(running_totals.where("listing_count > 0"), calendar)
        .select(
            F.explode(F.expr(months_in_range)).alias(month),
            group,
            "listing_count",
            average_price(),
        )
        .withColumn("price_ratio", F.when(is_consecutive, ratio))
    )


def _reportable_state(*columns: str) -> Column:
    """Return a struct of `columns`, or null if the version is removed or lacks required labels."""
    return F.when(~F.col("removed") & has_required_labels(), F.struct(*columns))


def _build_state_history(
    listings: DataFrame, updates: DataFrame, state: Column
) -> SortedGroups:
    """Return each id's `state` transitions with the `previous` state. A null state means absent."""
    effective_updates = get_latest_records(updates, ["id", "changed_at"], ["update_id"])
    versions = union_by_name(listings_to_updates(listings), effective_updates).select(
        "id", "changed_at", state.alias("state")
    )
    return (
        SortedGroups.of(versions, ["id"], ["changed_at"])
        .with_previous("previous", F.col("state"))
        .where(~F.equal_null("state", "previous"))
    )


def _steps(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate changes into price total deltas per key: add `state` and subtract `previous`."""
    signed_states = explode_alternatives(
        {"sign": F.lit(1), "counted": F.col("state")},
        {"sign": F.lit(-1), "counted": F.col("previous")},
    )
    return (
        changes.select("*", signed_states)
        .dropna(subset="counted")
        .select("*", "counted.*")
        .groupBy(*keys)
        .agg(*price_totals("sign"))
    )
