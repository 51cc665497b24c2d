"""Materialised views that `LiveListings` maintains from the change feed.

Each view refreshes incrementally from the changed listings and its own stored state.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    PRICE_TOTALS,
    average_price,
    has_required_labels,
    has_coordinates,
    has_price,
    popularity_score,
    price_totals,
)
from staylens.operators.joins import explode_alternatives
from staylens.plans import grid, model, rankings, reports
from staylens.plans.dimensions import Dimensions, host_dimension, hosts_with_name_counts
from staylens.plans.incremental import (
    ChangeBatch,
    merge_with_stored_totals,
    explode_signed_changes,
)
from staylens.plans.ingest import RAW_TABLE
from staylens.plans.shortlists import TopKCandidates, entry
from staylens.schema import (
    FACT_COLUMNS,
    LABEL_COLUMNS,
    LISTING_ATTRIBUTES,
    LISTING_COLUMNS,
    LOCATION_COLUMNS,
)
from staylens.session import run_concurrently
from staylens.sources.warehouse import Draft, Release

# A power of two, so that scaling a mean by it is exact.
_FIXED_POINT_SCALE = "pow(2, 52)"

_GROUP_COLUMN = "neighbourhood_group"
_HOST_COLUMNS = ["host_id", "host_name"]
_SCORE_COLUMNS = ["popularity_score", "scaled_popularity_score"]


@dataclass(frozen=True)
class AveragePriceView:
    """Count and average price of labelled listings, grouped by `keys` and stored in `table`.

    If `report` is set, a second table with that name stores only the keys and average prices.
    """

    table: str
    keys: Sequence[str]
    report: str | None = None
    columns = (*LABEL_COLUMNS, "price")

    def create(self, draft: Draft, listings: DataFrame) -> None:
        """Write the totals and averages for the initial snapshot."""
        totals = (
            listings.where(has_required_labels())
            .groupBy(*self.keys)
            .agg(*price_totals())
        )
        averages = draft.write(self.table, totals.select("*", average_price()))
        if self.report:
            draft.write(self.report, averages.select(*self.keys, "average_price"))

    def refresh(self, draft: Draft, batch: ChangeBatch) -> None:
        """Upsert the aggregates for affected keys, deleting keys with no remaining listings."""
        changes = batch.changes.where(has_required_labels())
        totals = merge_with_stored_totals(
            draft, self.table, self.keys, changes, price_totals("sign")
        )
        averages = totals.select("*", average_price())
        for table in filter(None, [self.table, self.report]):
            averages = draft.upsert(
                table, averages, self.keys, delete=F.col("listing_count") == 0
            )

    def read(self, release: Release) -> DataFrame:
        """Return `listing_count` and `average_price` for each key."""
        return release.read(self.table).select(
            *self.keys, "listing_count", "average_price"
        )


@dataclass(frozen=True)
class PriceGridView:
    """The price grid, stored as exact totals per location and a sum of location means per cell.

    The sum is a fixed-point integer, so subtracting a mean leaves no rounding error. If `report`
    is set, the cells are also published with their intensities. Intensities depend on all cells,
    so the report table is fully rebuilt from the stored cells.
    """

    size: grid.CellSize = grid.DEFAULT_CELL_SIZE
    report: bool = False
    columns = (*LABEL_COLUMNS, *LOCATION_COLUMNS, "price")

    @property
    def location_table(self) -> str:
        """Name of the table of per-location totals."""
        return "grid_location" if self.report else "live_location"

    @property
    def cell_table(self) -> str:
        """Name of the table of per-cell totals."""
        return "grid_cell" if self.report else "live_cell"

    def create(self, draft: Draft, listings: DataFrame) -> None:
        """Write the location and cell totals for the initial snapshot."""
        totals = self._mapped(listings).groupBy(*LOCATION_COLUMNS).agg(*price_totals())
        locations = draft.write(self.location_table, totals.orderBy(*LOCATION_COLUMNS))
        cells = locations.groupBy(*self.size.indexes()).agg(*self._cell_totals())
        draft.write(
            self.cell_table,
            self._priced(cells).sortWithinPartitions(*grid.CELL_COLUMNS),
        )
        self._write_report(draft)

    def refresh(self, draft: Draft, batch: ChangeBatch) -> None:
        """Upsert the affected locations and replace their previous means in the cell totals."""
        table = self.location_table
        valid_changes = self._mapped(batch.changes)
        totals = merge_with_stored_totals(
            draft, table, LOCATION_COLUMNS, valid_changes, price_totals("sign")
        )
        affected_locations = draft.upsert(
            table, totals, LOCATION_COLUMNS, delete=F.col("listing_count") == 0
        )
        signed_totals = affected_locations.select(
            *self.size.indexes(), explode_signed_changes(PRICE_TOTALS, "old_")
        )
        cells = merge_with_stored_totals(
            draft,
            self.cell_table,
            grid.CELL_COLUMNS,
            signed_totals.where("listing_count > 0"),
            self._cell_totals("sign"),
        )
        is_empty = F.col("location_count") == 0
        draft.upsert(
            self.cell_table, self._priced(cells), grid.CELL_COLUMNS, delete=is_empty
        )
        self._write_report(draft)

    def read(self, release: Release) -> DataFrame:
        """Return the non-empty cells with their `price` and `location_count`."""
        return release.read(self.cell_table).select(
            *grid.CELL_COLUMNS, "price", "location_count"
        )

    def _write_report(self, draft: Draft) -> None:
        if self.report:
            cells = self.read(draft).select(
                *grid.CELL_COLUMNS, *self.size.corner(), "price"
            )
            draft.write(grid.GRID_TABLE, grid.with_intensity(cells))

    @staticmethod
    def _mapped(listings: DataFrame) -> DataFrame:
        return listings.where(has_required_labels() & has_coordinates() & has_price())

    @staticmethod
    def _cell_totals(sign: str = "1") -> list[Column]:
        scaled_mean_sql = f"CAST({sign} * (price_total / price_count) * {_FIXED_POINT_SCALE} AS decimal(38, 0))"
        return [
            F.expr(f"sum({sign}) AS location_count"),
            F.expr(f"sum({scaled_mean_sql}) AS mean_units"),
        ]

    @staticmethod
    def _priced(cells: DataFrame) -> DataFrame:
        price = F.expr(f"try_divide(mean_units / {_FIXED_POINT_SCALE}, location_count)")
        return cells.withColumn("price", price)


@dataclass(frozen=True)
class TopPopularView:
    """The top `k` listings by popularity in each group, with scores min-max scaled across groups.

    In addition to the per-group candidate lists, two global lists track the minimum and maximum
    scores. Only groups whose top listings change are rewritten, unless the score range changes.
    """

    table: str = "popular_leader"
    details: Sequence[str] = ()
    k: int = reports.LISTINGS_PER_GROUP
    reserve: int = 30

    @property
    def columns(self) -> Sequence[str]:
        """The columns required for scoring, plus the `details` columns included in the output."""
        return (*LABEL_COLUMNS, "number_of_reviews", "reviews_per_month", *self.details)

    def create(self, draft: Draft, listings: DataFrame) -> None:
        """Write the candidate lists and the ranking for the initial snapshot."""
        candidate_lists = self._lists.create(draft, self._entries(listings))
        draft.write(
            self.table,
            self._scaled(self._lists.leaders(candidate_lists), candidate_lists),
        )

    def refresh(self, draft: Draft, batch: ChangeBatch) -> None:
        """Apply the changes to the candidate lists, then update the ranking."""
        entries = self._entries(batch.changes, "sign")
        affected_lists = self._lists.refresh(
            draft, entries, lambda: self._entries(batch.all_listings())
        )
        bound_unchanged_sql = (
            "get(entries, 0).popularity_score <=> get(old_entries, 0).popularity_score"
        )
        if affected_lists.where(
            f"scope != 'group' AND NOT {bound_unchanged_sql}"
        ).isEmpty():
            ranking_updates = self._scaled(
                self._lists.changed_leaders(affected_lists), affected_lists
            )
            draft.upsert(
                self.table,
                ranking_updates,
                [_GROUP_COLUMN, "id"],
                delete=F.isnull("rank"),
            )
        else:
            candidate_lists = draft.read(self._lists.table)
            draft.write(
                self.table,
                self._scaled(self._lists.leaders(candidate_lists), candidate_lists),
            )

    def read(self, release: Release) -> DataFrame:
        """Return the top listings with their group, rank and scores."""
        return release.read(self.table).select(
            _GROUP_COLUMN, "rank", "id", *self.details, *_SCORE_COLUMNS
        )

    @property
    def _lists(self) -> TopKCandidates:
        return TopKCandidates(
            f"{self.table}_shortlist", ["scope", _GROUP_COLUMN], self.k, self.reserve
        )

    def _entries(self, listings: DataFrame, *extra_columns: str) -> DataFrame:
        def build_candidate(
            scope: str, group: Column, sort_key: Column
        ) -> dict[str, Column]:
            detail_columns = (*self.details, "popularity_score")
            return {
                "scope": F.lit(scope),
                _GROUP_COLUMN: group,
                "entry": entry(sort_key, *detail_columns),
            }

        score = F.col("popularity_score")
        exploded_candidates = explode_alternatives(
            build_candidate("group", F.col(_GROUP_COLUMN), -score),
            build_candidate("greatest", F.lit(""), -score),
            build_candidate("least", F.lit(""), score),
        )
        scored_listings = listings.where(has_required_labels()).withColumn(
            "popularity_score", popularity_score()
        )
        return scored_listings.where(score.isNotNull()).select(
            exploded_candidates, *extra_columns
        )

    def _scaled(self, top_listings: DataFrame, candidate_lists: DataFrame) -> DataFrame:
        score_range = rankings.compute_score_range(
            self._lists.leaders(candidate_lists.where("scope != 'group'"))
        )
        scaled_listings = rankings.with_scaled_score(
            top_listings.where("scope = 'group'"), score_range
        )
        return scaled_listings.select(
            _GROUP_COLUMN, "id", *self.details, *_SCORE_COLUMNS, "rank"
        )


@dataclass(frozen=True)
class TopPricedView:
    """The `k` most expensive listings per neighbourhood group and room type."""

    table: str = reports.TOP_LISTINGS.name
    k: int = reports.LISTINGS_PER_GROUP
    reserve: int = 30
    columns = (*LABEL_COLUMNS, "name", "price")

    def create(self, draft: Draft, listings: DataFrame) -> None:
        """Write the candidate lists and the report for the initial snapshot."""
        candidate_lists = self._lists.create(draft, self._entries(listings))
        draft.write(self.table, self._lists.leaders(candidate_lists).drop("rank"))

    def refresh(self, draft: Draft, batch: ChangeBatch) -> None:
        """Apply the changes to the candidate lists, then update the report."""
        entries = self._entries(batch.changes, "sign")
        affected_lists = self._lists.refresh(
            draft, entries, lambda: self._entries(batch.all_listings())
        )
        ranking_updates = self._lists.changed_leaders(affected_lists)
        draft.upsert(
            self.table,
            ranking_updates,
            [*rankings.PRICE_PEER_KEYS, "id"],
            delete=F.isnull("rank"),
        )

    def read(self, release: Release) -> DataFrame:
        """Return the top listings with their group, room type, name and price."""
        return release.read(self.table)

    @property
    def _lists(self) -> TopKCandidates:
        return TopKCandidates(
            f"{self.table}_shortlist", rankings.PRICE_PEER_KEYS, self.k, self.reserve
        )

    @staticmethod
    def _entries(listings: DataFrame, *extra_columns: str) -> DataFrame:
        candidate = entry(-F.col("price").cast("double"), "name", "price")
        priced_listings = listings.where(has_required_labels() & has_price())
        return priced_listings.select(
            *rankings.PRICE_PEER_KEYS, candidate, *extra_columns
        )


@dataclass(frozen=True)
class NormalisedModelView:
    """The raw table and the five model tables. Surrogate keys are stable across refreshes."""

    columns = tuple(LISTING_ATTRIBUTES)
    name_table = "host_name_total"

    def create(self, draft: Draft, listings: DataFrame) -> None:
        """Write listing counts per host ID and name, and any missing or stale raw and model tables."""
        listings = listings.select(*LISTING_COLUMNS)
        published_listings = model.read_published_listings(draft)
        is_published = RAW_TABLE in draft.tables and listings.sameSemantics(
            published_listings
        )
        if not is_published:
            draft.write(RAW_TABLE, listings)
        if model.FACT_TABLE not in draft.tables:
            model.write_model(draft, listings)
        elif not is_published:
            model.add_dimension_members(draft, listings)
            facts = Dimensions.read(draft).with_keys(listings).select(*FACT_COLUMNS)
            draft.write_all(
                {model.FACT_TABLE: facts, model.HOST_TABLE: host_dimension(listings)}
            )
        by_host_name = listings.dropna(subset="host_id").groupBy(*_HOST_COLUMNS)
        draft.write(
            self.name_table,
            by_host_name.agg(F.count("*").alias("listing_count")).orderBy(
                *_HOST_COLUMNS
            ),
        )

    def refresh(self, draft: Draft, batch: ChangeBatch) -> None:
        """Add new dimension members and upsert or delete the affected listings, facts and hosts."""
        changes = batch.changes
        new_versions = changes.where("sign = 1")
        changed_ids = changes.select("id").distinct()

        def refresh_facts() -> None:
            model.add_dimension_members(draft, batch.offered)
            facts = Dimensions.read(draft).with_keys(new_versions).select(*FACT_COLUMNS)
            should_delete = F.isnull("room_type_id")
            draft.upsert(
                model.FACT_TABLE,
                changed_ids.join(facts, "id", "left"),
                ["id"],
                should_delete,
            )

        raw_updates = changed_ids.join(new_versions, "id", "left")
        run_concurrently(
            changes.sparkSession,
            refresh_facts,
            partial(
                draft.upsert, RAW_TABLE, raw_updates, ["id"], delete=F.isnull("sign")
            ),
            partial(self._refresh_hosts, draft, changes.dropna(subset="host_id")),
        )

    def read(self, release: Release) -> DataFrame:
        """Return the facts as denormalised listings, with labels and host names."""
        return model.Model.read(release).listings()

    def _refresh_hosts(self, draft: Draft, changes: DataFrame) -> None:
        table = self.name_table
        count_delta = F.sum("sign").alias("listing_count")
        totals = merge_with_stored_totals(
            draft, table, _HOST_COLUMNS, changes, [count_delta]
        )
        upserted_totals = draft.upsert(
            table, totals, _HOST_COLUMNS, delete=F.col("listing_count") == 0
        )
        affected_host_ids = upserted_totals.select("host_id").distinct()
        remaining_hosts = hosts_with_name_counts(
            draft.read_keys(table, upserted_totals, ["host_id"])
        )
        host_updates = affected_host_ids.join(remaining_hosts, "host_id", "left")
        draft.upsert(
            model.HOST_TABLE, host_updates, ["host_id"], delete=F.isnull("name_count")
        )


# Together, these views keep every table written by the batch job up to date.
STANDARD_VIEWS = (
    NormalisedModelView(),
    AveragePriceView("neighbourhood_total", ["neighbourhood"], reports.AVG_PRICE.name),
    AveragePriceView("group_total", [_GROUP_COLUMN], reports.AVG_PRICE_GROUP.name),
    TopPricedView(),
    TopPopularView(
        reports.POP_LISTINGS.name,
        ["name", "price", "number_of_reviews", "reviews_per_month"],
    ),
    PriceGridView(report=True),
)
