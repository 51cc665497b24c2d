"""Dimension tables with consecutive surrogate keys that are independent of input order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_required_labels, has_coordinates
from staylens.operators.joins import drop_matching, join_lookup, union_by_name
from staylens.operators.ordering import number_rows
from staylens.schema import AREA_COLUMNS, LABEL_COLUMNS, LOCATION_COLUMNS
from staylens.sources.scratch import materialise
from staylens.sources.warehouse import Release

DIMENSION_TABLES = ["dim_neighbourhood_group", "dim_neighbourhood", "dim_room_type"]


@dataclass(frozen=True)
class Dimensions:
    """The neighbourhood group, neighbourhood and room type dimensions.

    A null label is a regular member. Neighbourhoods are identified by name within a non-null group,
    so the same name in two groups yields two members. Surrogate keys are assigned in code point
    order of the labels, with nulls last.
    """

    groups: DataFrame
    neighbourhoods: DataFrame
    room_types: DataFrame

    @classmethod
    def of(cls, listings: DataFrame) -> "Dimensions":
        """Build the dimensions from listings."""
        return cls.from_keys(*label_keys(listings))

    @classmethod
    def from_keys(
        cls, groups: DataFrame, areas: DataFrame, room_types: DataFrame
    ) -> "Dimensions":
        """Build the dimensions from the output of `label_keys`."""
        return cls(groups, _with_group_key(areas, groups), room_types)

    @classmethod
    def read(cls, release: Release) -> "Dimensions":
        """Read the dimension tables from a release."""
        return cls(*map(release.read, DIMENSION_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the dimensions keyed by table name."""
        return dict(
            zip(DIMENSION_TABLES, [self.groups, self.neighbourhoods, self.room_types])
        )

    def members(self) -> DataFrame:
        """Union all members into rows of `dimension`, `member_id`, `label` and `parent_id`."""

        def select_members(
            df: DataFrame, name: str, *extra_columns: Column
        ) -> DataFrame:
            key = F.col(f"{name}_id").alias("member_id")
            label = F.col(name).alias("label")
            return df.select(F.lit(name).alias("dimension"), key, label, *extra_columns)

        parent_id = F.col("neighbourhood_group_id").alias("parent_id")
        return union_by_name(
            select_members(self.groups, "neighbourhood_group"),
            select_members(self.neighbourhoods, "neighbourhood", parent_id),
            select_members(self.room_types, "room_type"),
        )

    def with_keys(self, listings: DataFrame) -> DataFrame:
        """Join the surrogate keys onto the listings that have the required labels."""
        with_group = join_lookup(
            listings.where(has_required_labels()), self.groups, ["neighbourhood_group"]
        )
        join_keys = ["neighbourhood", "neighbourhood_group_id"]
        with_neighbourhood = join_lookup(with_group, self.neighbourhoods, join_keys)
        return join_lookup(with_neighbourhood, self.room_types, ["room_type"])

    def additions(self, listings: DataFrame) -> "Dimensions":
        """Return the new members in `listings`, with keys continuing from the current maximum."""
        labels = materialise(listings.select(*LABEL_COLUMNS).distinct())
        new_groups = _assign_new_member_keys(
            self.groups, labels, "neighbourhood_group_id"
        )
        areas = _with_group_key(
            labels.dropna(subset="neighbourhood_group"),
            union_by_name(self.groups, new_groups),
        )
        return Dimensions(
            new_groups,
            _assign_new_member_keys(self.neighbourhoods, areas, "neighbourhood_id"),
            _assign_new_member_keys(self.room_types, labels, "room_type_id"),
        )


def label_keys(listings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assign surrogate keys to groups, (group, neighbourhood) pairs and room types.

    All three share one scan and one sort. They are read directly from a materialised table, so
    Spark knows their size and can broadcast them when small to avoid shuffling the listings.
    """
    order = ["dimension", F.asc_nulls_last("label"), "parent"]
    members = number_rows(_distinct_members(listings), order, "number")
    first_numbers = dict(members.groupBy("dimension").agg(F.min("number")).collect())

    def select_keys(name: str, *extra_columns: str) -> DataFrame:
        key_expr = f"number - {first_numbers.get(name, 1) - 1} AS {name}_id"
        return members.where(f"dimension = '{name}'").selectExpr(
            key_expr, f"label AS {name}", *extra_columns
        )

    areas = select_keys("neighbourhood", "parent AS neighbourhood_group")
    return select_keys("neighbourhood_group"), areas, select_keys("room_type")


def host_dimension(listings: DataFrame) -> DataFrame:
    """Return one row per host, using its lexicographically smallest non-null name."""
    hosts = listings.where(F.isnotnull("host_id")).groupBy("host_id")
    return hosts.agg(F.min("host_name").alias("host_name"))


def hosts_with_name_counts(listings: DataFrame) -> DataFrame:
    """Return the host dimension with each host's distinct name count, including null."""
    names = (
        listings.where(F.isnotnull("host_id")).select("host_id", "host_name").distinct()
    )
    return names.groupBy("host_id").agg(
        F.min("host_name").alias("host_name"), F.count("*").alias("name_count")
    )


def location_dimension(listings: DataFrame) -> DataFrame:
    """Return listing count and mean price per exact location, keyed consecutively south to north."""
    locations = (
        listings.where(has_required_labels() & has_coordinates())
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("listing_count"), F.avg("price").alias("average_price"))
    )
    return number_rows(locations, LOCATION_COLUMNS, "location_id").select(
        "location_id", *locations.columns
    )


def _distinct_members(listings: DataFrame) -> DataFrame:
    """Return each distinct member's `dimension`, `label` and, for neighbourhoods, `parent` label."""
    dimension = F.expr(
        "CASE WHEN grouping(room_type) = 0 THEN 'room_type' "
        "WHEN grouping(neighbourhood) = 0 THEN 'neighbourhood' ELSE 'neighbourhood_group' END"
    )
    return (
        listings.groupingSets(
            [["neighbourhood_group"], AREA_COLUMNS, ["room_type"]], *LABEL_COLUMNS
        )
        .agg(dimension.alias("dimension"))
        .where("dimension != 'neighbourhood' OR neighbourhood_group IS NOT NULL")
        .selectExpr(
            "dimension",
            "IF(dimension = 'neighbourhood', neighbourhood, nvl(room_type, neighbourhood_group)) "
            "AS label",
            "IF(dimension = 'neighbourhood', neighbourhood_group, NULL) AS parent",
        )
    )


def _with_group_key(df: DataFrame, groups: DataFrame) -> DataFrame:
    return join_lookup(df, groups, ["neighbourhood_group"]).drop("neighbourhood_group")


def _assign_new_member_keys(
    existing: DataFrame, candidates: DataFrame, surrogate_key: str
) -> DataFrame:
    natural_key = [name for name in existing.columns if name != surrogate_key]
    new_members = drop_matching(
        candidates.select(*natural_key).distinct(), existing, natural_key
    )
    numbered = number_rows(
        new_members, [F.asc_nulls_last(name) for name in natural_key], surrogate_key
    )
    max_key = existing.agg(F.zeroifnull(F.max(surrogate_key))).scalar()
    return numbered.select(
        (F.col(surrogate_key) + max_key).alias(surrogate_key), *natural_key
    )
