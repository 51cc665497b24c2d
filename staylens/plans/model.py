"""The snowflake schema: a fact table, a host dimension and three label dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_required_labels
from staylens.operators.joins import (
    join_lookup,
    keep_matching,
    build_pushdown_filter,
    explode_alternatives,
    union_by_name,
)
from staylens.plans.dimensions import (
    DIMENSION_TABLES,
    Dimensions,
    host_dimension,
    label_keys,
)
from staylens.plans.ingest import RAW_TABLE
from staylens.schema import AREA_COLUMNS, FACT_COLUMNS, LISTING_COLUMNS
from staylens.session import run_concurrently
from staylens.sources.warehouse import Draft, Release, Warehouse

HOST_TABLE = "dim_host"
FACT_TABLE = "fact_listing"
MODEL_TABLES = [HOST_TABLE, *DIMENSION_TABLES, FACT_TABLE]
HOST_VIOLATION_TABLE = "host_violation"

# Including the id in the sort key lets a skewed label be split across multiple files.
FACT_SORT_COLUMNS = ["room_type_id", "neighbourhood_id", "id"]

PRIMARY_KEYS = {
    HOST_TABLE: "host_id",
    "dim_neighbourhood_group": "neighbourhood_group_id",
    "dim_neighbourhood": "neighbourhood_id",
    "dim_room_type": "room_type_id",
    FACT_TABLE: "id",
}

# (child, parent) table pairs. Each foreign key column has the same name as the parent's primary key.
FOREIGN_KEYS = [
    ("dim_neighbourhood", "dim_neighbourhood_group"),
    (FACT_TABLE, HOST_TABLE),
    (FACT_TABLE, "dim_neighbourhood"),
    (FACT_TABLE, "dim_room_type"),
]

_MAX_REPORTED_VIOLATIONS = 10


class IntegrityError(Exception):
    """Raised when a key constraint violation prevents tables from being published."""


class HostKeyError(IntegrityError):
    """Raised by a strict publish when `host_id` is null or maps to multiple host names."""

    def __init__(self, null_host_rows: int, conflicting_hosts: int):
        super().__init__(
            f"{null_host_rows} listings have no host; {conflicting_hosts} hosts have several names"
        )
        self.null_host_rows = null_host_rows
        self.conflicting_hosts = conflicting_hosts


@dataclass(frozen=True)
class Model:
    """The fact table and its four dimension tables."""

    facts: DataFrame
    hosts: DataFrame
    dimensions: Dimensions

    @classmethod
    def of(cls, listings: DataFrame) -> "Model":
        """Normalise listings. Rows missing a label contribute to the dimensions but not the facts."""
        groups, areas, room_types = label_keys(listings)
        with_area_keys = join_lookup(
            listings.where(has_required_labels()), areas, AREA_COLUMNS
        )
        facts = join_lookup(with_area_keys, room_types, ["room_type"]).select(
            *FACT_COLUMNS
        )
        return cls(
            facts,
            host_dimension(listings),
            Dimensions.from_keys(groups, areas, room_types),
        )

    @classmethod
    def read(cls, release: Release) -> "Model":
        """Read the model from a release."""
        return cls(
            release.read(FACT_TABLE), release.read(HOST_TABLE), Dimensions.read(release)
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the model's tables, keyed by name."""
        return {
            HOST_TABLE: self.hosts,
            **self.dimensions.tables(),
            FACT_TABLE: self.facts,
        }

    def with_area(self, df: DataFrame) -> DataFrame:
        """Add the group and neighbourhood names by looking up `neighbourhood_id`."""
        with_neighbourhood = join_lookup(
            df, self.dimensions.neighbourhoods, ["neighbourhood_id"]
        )
        return join_lookup(
            with_neighbourhood, self.dimensions.groups, ["neighbourhood_group_id"]
        )

    def with_labels(self, df: DataFrame) -> DataFrame:
        """Add the three label columns by looking up `neighbourhood_id` and `room_type_id`."""
        return join_lookup(
            self.with_area(df), self.dimensions.room_types, ["room_type_id"]
        )

    def listings(self) -> DataFrame:
        """Denormalise the facts into flat listings with labels and host names."""
        denormalised = join_lookup(
            self.with_labels(self.facts), self.hosts, ["host_id"], "left"
        )
        return denormalised.select(*LISTING_COLUMNS)

    def facts_labelled(
        self, neighbourhood: str | None = None, room_type: str | None = None
    ) -> DataFrame:
        """Filter the facts by exact label match. None or '' disables that filter."""
        facts = self.facts
        for name, dimension, label in (
            ("neighbourhood", self.dimensions.neighbourhoods, neighbourhood),
            ("room_type", self.dimensions.room_types, room_type),
        ):
            if label:
                key = f"{name}_id"
                matching_members = dimension.where(F.col(name) == F.lit(label))
                # The range filter is redundant with the join, but enables data skipping in the scan.
                facts = keep_matching(
                    facts.where(build_pushdown_filter(matching_members, key)),
                    matching_members,
                    [key],
                )
        return facts


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `constraint` and `value` of each key violation in the given model tables.

    All keys are checked with one scan per table and one shuffle, by counting how often each primary
    or foreign key value occurs as a primary key.
    """

    def build_key_fields(table: str, is_primary_key: int) -> dict[str, Column]:
        table_index = F.lit(MODEL_TABLES.index(table))
        value = F.col(PRIMARY_KEYS[table])
        return {"table": table_index, "value": value, "defined": F.lit(is_primary_key)}

    def extract_keys(name: str) -> DataFrame:
        parents = [
            parent
            for child, parent in FOREIGN_KEYS
            if child == name and parent in tables
        ]
        references = (build_key_fields(parent, 0) for parent in parents)
        return tables[name].select(
            explode_alternatives(build_key_fields(name, 1), *references)
        )

    constraint_type = F.when(F.col("definitions") == 0, "foreign key to").otherwise(
        "primary key of"
    )
    constraint = F.concat_ws(" ", constraint_type, F.lit(MODEL_TABLES)[F.col("table")])
    return (
        union_by_name(*map(extract_keys, tables))
        .groupBy("table", "value")
        .agg(F.sum("defined").alias("definitions"))
        .where("definitions != IF(value IS NULL, 0, 1)")
        .select(constraint.alias("constraint"), "value")
    )


def require_keys(release: Release) -> None:
    """Raise `IntegrityError` if the stored model tables violate a primary or foreign key."""
    stored = {
        name: release.read(name) for name in MODEL_TABLES if name in release.tables
    }
    violations = find_key_violations(stored).take(_MAX_REPORTED_VIOLATIONS)
    if violations:
        raise IntegrityError(
            "; ".join(f"{value} breaks the {name}" for name, value in violations)
        )


def find_host_violations(listings: DataFrame) -> DataFrame:
    """Return hosts with conflicting names, plus a null `host_id` row for listings without a host."""
    return (
        listings.groupBy("host_id", "host_name")
        .count()
        .groupBy("host_id")
        .agg(F.count("*").alias("name_count"), F.sum("count").alias("listing_count"))
        .where("host_id IS NULL OR name_count > 1")
    )


def write_model(draft: Draft, listings: DataFrame, clustered: bool = False) -> Model:
    """Build the model from listings, write it to a draft and return the stored model.

    Each fact file is sorted by label key so that lookups can skip pages. With `clustered`, the
    facts are also range-partitioned, which costs a shuffle but lets lookups skip whole files.
    """
    if not all([draft.recover(name) for name in MODEL_TABLES]):
        model = Model.of(listings)
        facts = (
            model.facts.repartitionByRange(*FACT_SORT_COLUMNS)
            if clustered
            else model.facts
        )
        draft.write_all(
            model.tables()
            | {FACT_TABLE: facts.sortWithinPartitions(*FACT_SORT_COLUMNS)}
        )
    sync_raw_table(draft, listings)
    return Model.read(draft)


def sync_raw_table(draft: Draft, listings: DataFrame) -> None:
    """Overwrite any raw table left by an earlier job with the listings of the draft's new model."""
    if RAW_TABLE in draft.tables and RAW_TABLE not in draft.changed_names():
        draft.write(RAW_TABLE, listings.select(*LISTING_COLUMNS))


def read_published_listings(release: Release) -> DataFrame | None:
    """Read listings from the raw table, falling back to the model. Return None if neither exists."""
    if RAW_TABLE in release.tables:
        return release.read(RAW_TABLE).select(*LISTING_COLUMNS)
    return Model.read(release).listings() if FACT_TABLE in release.tables else None


def publish_model(
    listings: DataFrame, warehouse: Warehouse, strict: bool = False
) -> Release:
    """Replace the model in a warehouse after validating its key constraints.

    Listings without a host and hosts with conflicting names are reported in a violations table.
    With `strict`, they raise `HostKeyError` instead: the violations are published to
    `get_rejection_warehouse(...)` and the model is unchanged.
    """
    draft = warehouse.amend()
    write_violations = partial(
        draft.write, HOST_VIOLATION_TABLE, find_host_violations(listings)
    )
    if strict:
        _raise_on_host_violations(write_violations(), warehouse)
        write_model(draft, listings)
    else:
        run_concurrently(
            warehouse.spark, write_violations, partial(write_model, draft, listings)
        )
    require_keys(draft)
    return draft.publish()


def get_rejection_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse that stores the violations from the last rejected publish."""
    return Warehouse(warehouse.spark, f"{warehouse.path}/refusals")


def publish_host_dimension(hosts: DataFrame, warehouse: Warehouse) -> Release:
    """Create or replace the host dimension, which must cover every host in the published facts."""
    draft = warehouse.amend()
    draft.write(HOST_TABLE, hosts)
    require_keys(draft)
    return draft.publish()


def publish_label_dimensions(listings: DataFrame, warehouse: Warehouse) -> Release:
    """Publish the label dimensions. If facts reference the existing keys, only append new labels."""
    draft = warehouse.amend()
    if FACT_TABLE in draft.tables:
        return extend_dimensions(listings, warehouse)
    draft.write_all(Dimensions.of(listings).tables())
    require_keys(draft)
    return draft.publish()


def add_dimension_members(draft: Draft, listings: DataFrame) -> None:
    """Append new labels from the listings to a draft's dimensions, preserving existing keys."""
    additions = Dimensions.read(draft).additions(listings).tables()
    append_tasks = (
        partial(draft.append, name, members) for name, members in additions.items()
    )
    run_concurrently(listings.sparkSession, *append_tasks)


def extend_dimensions(listings: DataFrame, warehouse: Warehouse) -> Release:
    """Append new labels to the dimensions, validate the key constraints and publish."""
    draft = warehouse.amend()
    add_dimension_members(draft, listings)
    require_keys(draft)
    return draft.publish()


def _raise_on_host_violations(violations: DataFrame, warehouse: Warehouse) -> None:
    null_host_count = F.zeroifnull(
        F.sum(F.when(F.isnull("host_id"), F.col("listing_count")))
    )
    null_host_rows, conflicting_hosts = violations.agg(
        null_host_count, F.count("host_id")
    ).first()
    if null_host_rows or conflicting_hosts:
        get_rejection_warehouse(warehouse).publish_tables(
            {HOST_VIOLATION_TABLE: violations}
        )
        raise HostKeyError(null_host_rows, conflicting_hosts)
