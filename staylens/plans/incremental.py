"""Incremental maintenance of stored listings and materialized views from the change feed.

Each listing is stored with its latest version, and a removed listing is kept as a tombstone. An
update is applied only if it is newer than the stored row, so merges are idempotent and tolerate
duplicate and late-arriving updates. Views see only the applied updates as changes. Listings are
sorted by id, so that a small batch of updates scans little data to find the rows it replaces.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup
from staylens.operators.ordering import get_latest_records
from staylens.plans.history import VERSION_COLUMNS, listings_to_updates
from staylens.schema import LISTING_ATTRIBUTES
from staylens.session import run_concurrently
from staylens.sources.warehouse import Draft, Release, Warehouse


@dataclass(frozen=True)
class ChangeBatch:
    """The input to a view refresh for one batch of updates.

    `changes` has the inserted (`sign` 1) and deleted (`sign` -1) listings; a modification is both.
    `offered` has every listing in the updates, even if a newer version supersedes it.
    `all_listings` returns the full state after the changes; views should use it only as a fallback.
    """

    changes: DataFrame
    offered: DataFrame
    all_listings: Callable[[], DataFrame]


class MaterializedView(Protocol):
    """A stored result that can be refreshed incrementally from changed listings."""

    columns: Sequence[str]

    def create(self, draft: Draft, listings: DataFrame) -> None:
        """Write the view for the initial snapshot."""

    def refresh(self, draft: Draft, batch: ChangeBatch) -> None:
        """Apply a batch of changes to the view."""

    def read(self, release: Release) -> DataFrame:
        """Read the view as of a release."""


class LiveListings:
    """The listings in a warehouse, and the views that are kept in sync with them.

    With `columns`, only those attributes are stored, along with any that the views need. Jobs that
    share a warehouse each need a unique `name`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        views: Sequence[MaterializedView] = (),
        columns: Sequence[str] = LISTING_ATTRIBUTES,
        name: str = "listing",
    ):
        self.warehouse = warehouse
        self.table = f"{name}_version"
        self._views = list(views)
        view_columns = {name for view in views for name in view.columns}
        self._viewed = [name for name in LISTING_ATTRIBUTES if name in view_columns]
        self._columns = [
            name
            for name in LISTING_ATTRIBUTES
            if name in view_columns or name in columns
        ]

    def create(self, listings: DataFrame) -> Release:
        """Publish an initial snapshot, replacing any existing one with the same name."""
        draft = self.warehouse.amend()
        versions = listings_to_updates(listings.select("id", *self._columns)).orderBy(
            "id"
        )
        run_concurrently(
            self.warehouse.spark,
            partial(draft.write, self.table, versions),
            *(partial(view.create, draft, listings) for view in self._views),
        )
        return draft.publish()

    def listings(self, release: Release) -> DataFrame:
        """Read the listings in a release, excluding tombstones."""
        return (
            release.read(self.table)
            .where("NOT removed")
            .drop(*VERSION_COLUMNS, "removed")
        )

    def merge(self, updates: DataFrame) -> Release:
        """Apply updates and publish the listings and all views atomically."""
        draft = self.warehouse.amend()
        self.apply(draft, updates)
        return draft.publish()

    def apply(self, draft: Draft, updates: DataFrame) -> None:
        """Apply updates to a draft that the caller will publish."""
        value_exprs = [f"IF(removed, NULL, {name}) AS {name}" for name in self._columns]
        versions = updates.selectExpr(
            "update_id", "changed_at", "removed", "id", *value_exprs
        )
        if not self._views:
            draft.upsert_if_newer(self.table, versions, ["id"], VERSION_COLUMNS)
            return
        changes = self._exchange(draft, versions)
        batch = ChangeBatch(
            changes, versions.where("NOT removed"), partial(self.listings, draft)
        )
        refreshes = (partial(view.refresh, draft, batch) for view in self._views)
        run_concurrently(self.warehouse.spark, *refreshes)

    def _exchange(self, draft: Draft, versions: DataFrame) -> DataFrame:
        """Upsert the newer versions, and return the new and replaced rows as signed changes."""
        change_columns = ["removed", "id", *self._viewed]
        stored = draft.read_keys(self.table, versions, ["id"]).select(
            "id",
            F.struct(*VERSION_COLUMNS).alias("old_version"),
            F.struct(*change_columns).alias("old"),
        )
        is_newer = F.isnull("old") | (F.struct(*VERSION_COLUMNS) > F.col("old_version"))
        newer = (
            get_latest_records(versions, ["id"], VERSION_COLUMNS)
            .join(stored, "id", "left")
            .where(is_newer)
        )
        upserted = draft.upsert(self.table, newer.drop("old_version"), ["id"])
        return upserted.select(explode_signed_changes(change_columns, "old.")).where(
            "NOT removed"
        )


def merge_with_stored_totals(
    draft: Draft,
    table: str,
    keys: Sequence[str],
    changes: DataFrame,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Return the updated totals for each changed key, with the previous totals as `old_<name>`."""
    deltas = changes.groupBy(*keys).agg(*agg_exprs)
    total_columns = deltas.columns[len(keys) :]
    stored = draft.read_keys(table, changes, keys)
    old_totals = stored.selectExpr(
        *keys, *(f"{name} AS old_{name}" for name in total_columns)
    )
    new_totals = {
        name: F.expr(f"{name} + zeroifnull(old_{name})") for name in total_columns
    }
    return join_lookup(deltas, old_totals, keys, "left").withColumns(new_totals)


def explode_signed_changes(columns: Sequence[str], old_prefix: str) -> Column:
    """Explode a row into its new values with `sign` 1 and its old values with `sign` -1."""
    new_fields = ", ".join(columns)
    old_fields = ", ".join(f"{old_prefix}{name} AS {name}" for name in columns)
    return F.expr(
        f"inline(array(struct(1 AS sign, {new_fields}), struct(-1 AS sign, {old_fields})))"
    )
