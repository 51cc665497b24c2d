"""Data quality reports for the raw table and its pending updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_required_labels, has_coordinates, has_price
from staylens.functions.numbers import finite_or_null
from staylens.functions.text import spelling_key, title_key
from staylens.operators.constraints import dependency_violations, foreign_key_violations
from staylens.operators.joins import (
    join_lookup,
    keep_matching,
    explode_alternatives,
    union_by_name,
)
from staylens.operators.proximity import proximity_clusters
from staylens.schema import (
    AREA_COLUMNS,
    LABEL_COLUMNS,
    LISTING_COLUMNS,
    LISTING_TYPES,
    LOCATION_COLUMNS,
)
from staylens.sources.scratch import materialise
from staylens.sources.tables import single_row

# Foreign keys from updates to listings. The last column of each key is the one reported.
PARENT_KEYS = {
    "host": ["host_id"],
    "neighbourhood_group": ["neighbourhood_group"],
    "neighbourhood": AREA_COLUMNS,
    "room_type": ["room_type"],
}

# Maps each dependent column to its determinant.
FUNCTIONAL_DEPENDENCIES = {
    "host_name": "host_id",
    "neighbourhood_group": "neighbourhood",
}

# Maximum distance, in degrees, at which two listings are matched as duplicates.
MAX_DUPLICATE_DISTANCE = 0.0005


def find_foreign_key_violations(updates: DataFrame, listings: DataFrame) -> DataFrame:
    """Return updates that reference a host or label not in the listings, one row per violated key."""
    upserts = updates.where("NOT removed")
    orphans = (
        foreign_key_violations(upserts, listings, key).select(
            "update_id",
            F.lit(name).alias("foreign_key"),
            "id",
            F.col(key[-1]).cast("string").alias("missing_value"),
        )
        for name, key in PARENT_KEYS.items()
    )
    return union_by_name(*orphans).distinct()


def find_dependency_violations(listings: DataFrame) -> DataFrame:
    """Return hosts with multiple names and neighbourhood names that appear in multiple groups."""
    return union_by_name(
        *(
            dependency_violations(listings, determinant, dependent).select(
                F.lit(dependent).alias("rule"),
                F.col(determinant).cast("string").alias("determinant"),
                "value_count",
                F.col("row_count").alias("listing_count"),
            )
            for dependent, determinant in FUNCTIONAL_DEPENDENCIES.items()
        )
    )


def reconcile_dropped_listings(listings: DataFrame) -> DataFrame:
    """Count listings by the first check, if any, that drops them from the facts or the price grid."""
    outcome = (
        F.when(F.isnull("neighbourhood_group"), "no_group")
        .when(F.isnull("neighbourhood"), "no_neighbourhood")
        .when(F.isnull("room_type"), "no_room_type")
        .when(~has_price(), "no_price")
        .when(~has_coordinates(), "no_coordinates")
        .otherwise("complete")
    )
    outcomes = listings.groupBy(
        outcome.alias("outcome"), has_required_labels().alias("in_fact")
    ).agg(F.count("*").alias("listing_count"), F.sum("price").alias("price_total"))
    share = F.col("listing_count") / listings.agg(F.count("*")).scalar()
    return outcomes.select(
        "outcome", "in_fact", "listing_count", share.alias("share"), "price_total"
    )


def profile_columns(listings: DataFrame) -> DataFrame:
    """Compute the null count, distinct count, mode frequency and range of every listing column.

    Ranges use days since the Unix epoch for dates and length for strings. Non-finite doubles
    count as null. All columns are counted in one scan and one shuffle.
    """
    typed_columns = (
        _typed_value_columns(name, data_type)
        for name, data_type in LISTING_TYPES.items()
    )
    values = listings.select(explode_alternatives(*typed_columns))
    # Add a zero count per column so that every column is profiled even when the table is empty.
    zero_counts = single_row(listings.sparkSession).select(
        F.explode(F.lit(LISTING_COLUMNS)).alias("column_name"), F.lit(0).alias("count")
    )
    numeric_value = F.coalesce(
        "real", F.col("whole").cast("double"), F.length("text").cast("double")
    )
    frequency = F.when(numeric_value.isNotNull(), F.col("count"))
    return (
        union_by_name(values.groupBy(values.columns).count(), zero_counts)
        .groupBy("column_name")
        .agg(
            (F.sum("count") - F.zeroifnull(F.sum(frequency))).alias("null_count"),
            F.count(numeric_value).alias("distinct_count"),
            F.zeroifnull(F.max(frequency)).alias("top_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def find_label_variants(listings: DataFrame) -> DataFrame:
    """Return labels that are spelling variants of each other, with their most frequent spelling."""
    variant_keys = ["column_name", "spelling_key"]
    spellings = (
        listings.unpivot([], LABEL_COLUMNS, "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("listing_count"))
        .withColumn("spelling_key", spelling_key("label"))
    )
    variant_groups = spellings.groupBy(*variant_keys).agg(
        F.min(F.struct(-F.col("listing_count"), "label"))["label"].alias("usual_label"),
        F.count("*").alias("variant_count"),
    )
    return join_lookup(
        spellings, variant_groups.where("variant_count > 1"), variant_keys
    ).select("column_name", "label", "usual_label", "listing_count", "variant_count")


def with_canonical_labels(listings: DataFrame) -> DataFrame:
    """Replace each label with its most frequent spelling so that variants share one key."""
    variants = materialise(find_label_variants(listings).where("label != usual_label"))
    canonicalised = listings
    for name in LABEL_COLUMNS:
        label_mapping = variants.where(F.col("column_name") == name).select(
            "label", "usual_label"
        )
        canonicalised = (
            join_lookup(
                canonicalised,
                label_mapping.withColumnRenamed("label", name),
                [name],
                "left",
            )
            .withColumn(name, F.coalesce("usual_label", name))
            .drop("usual_label")
        )
    return canonicalised


def find_duplicate_clusters(
    listings: DataFrame, max_distance: float = MAX_DUPLICATE_DISTANCE
) -> DataFrame:
    """Cluster duplicate listings: same host, same normalised title and nearby coordinates."""
    normalised = listings.dropna(subset=["host_id", "name"]).select(
        "id", "host_id", title_key("name").alias("title"), *LOCATION_COLUMNS
    )
    # Most (host, title) pairs are unique. Filter them out by hash count before shuffling any titles.
    hashed = normalised.withColumn("hash", F.xxhash64("host_id", "title"))
    duplicate_hashes = materialise(hashed.groupBy("hash").count().where("count > 1"))
    candidates = materialise(
        keep_matching(hashed, duplicate_hashes, ["hash"]).drop("hash")
    )
    clusters = proximity_clusters(
        candidates.where("title != ''"), ["host_id", "title"], max_distance
    )
    return clusters.where("cluster_size > 1").select(
        "id", "host_id", "cluster_id", "cluster_size"
    )


def _typed_value_columns(name: str, data_type: str) -> dict[str, Column]:
    """Return a column's name and three typed fields, of which one holds its value losslessly."""
    field_types = {"text": "string", "whole": "bigint", "real": "double"}
    fields = {
        field: F.lit(None).cast(field_type) for field, field_type in field_types.items()
    }
    if data_type == "string":
        fields["text"] = F.col(name)
    elif data_type == "double":
        fields["real"] = finite_or_null(name)
    else:
        fields["whole"] = (
            F.unix_date(name) if data_type == "date" else F.col(name)
        ).cast("bigint")
    return {"column_name": F.lit(name), **fields}
