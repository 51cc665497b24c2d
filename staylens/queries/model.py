"""Queries that build, extend and cluster the normalised model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans import dimensions, layout, model
from staylens.plans.dimensions import Dimensions
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import (
    all_listings,
    publish_or_read_model,
    get_or_create_warehouse,
)
from staylens.schema import FACT_COLUMNS
from staylens.sources.tables import read_table

NORMALISE_MODEL_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM listings
JOIN {sql.AREAS} USING (neighbourhood_group, neighbourhood)
JOIN {sql.ROOM_TYPES} USING (room_type)
"""


def normalise_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the five model tables after validating their keys, and return the fact table."""
    release = model.publish_model(
        all_listings(spark, data_dir), get_or_create_warehouse(spark, destination)
    )
    return release.read(model.FACT_TABLE)


DIM_HOST_SQL = """
SELECT host_id, min(host_name) AS host_name, count(DISTINCT [host_name]) AS name_count
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id
"""


def dim_host(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the host dimension: one row per host, with its count of distinct names."""
    hosts = dimensions.hosts_with_name_counts(all_listings(spark, data_dir))
    release = model.publish_host_dimension(
        hosts, get_or_create_warehouse(spark, destination)
    )
    return release.read(model.HOST_TABLE)


LABEL_DIMENSIONS_SQL = f"""
SELECT 'neighbourhood' AS dimension, neighbourhood_id AS member_id, neighbourhood AS label,
    neighbourhood_group_id AS parent_id
FROM {sql.AREAS}
UNION ALL
SELECT 'neighbourhood_group', *, NULL FROM {sql.GROUPS}
UNION ALL
SELECT 'room_type', *, NULL FROM {sql.ROOM_TYPES}
"""


def label_dimensions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the group, neighbourhood and room-type dimensions, and return their members."""
    release = model.publish_label_dimensions(
        all_listings(spark, data_dir), get_or_create_warehouse(spark, destination)
    )
    return Dimensions.read(release).members()


DIMENSION_KEYS_EXTEND_SQL = """
WITH seen AS (
    SELECT neighbourhood_group, neighbourhood, room_type, false AS in_update FROM listings
    UNION ALL
    SELECT neighbourhood_group, neighbourhood, room_type, true
    FROM listing_updates WHERE NOT removed
), parents AS (
    SELECT neighbourhood_group,
        row_number() OVER (ORDER BY bool_and(in_update), neighbourhood_group NULLS LAST)
            AS parent_id
    FROM seen GROUP BY neighbourhood_group
), members AS (
    SELECT 'neighbourhood' AS dimension, neighbourhood AS label, parent_id,
        bool_and(in_update) AS is_new
    FROM seen JOIN parents USING (neighbourhood_group) GROUP BY ALL
    UNION ALL
    SELECT 'neighbourhood_group', neighbourhood_group, NULL, bool_and(in_update)
    FROM seen GROUP BY ALL
    UNION ALL
    SELECT 'room_type', room_type, NULL, bool_and(in_update) FROM seen GROUP BY ALL
)
SELECT dimension,
    row_number() OVER (PARTITION BY dimension ORDER BY is_new, label NULLS LAST, parent_id)
        AS member_id,
    label, parent_id, is_new
FROM members
"""


def dimension_keys_extend(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the label dimensions, add new labels from the change feed, and return all members."""
    warehouse = get_or_create_warehouse(spark, destination)
    initial_release = model.publish_label_dimensions(
        all_listings(spark, data_dir), warehouse
    )
    initial_members = Dimensions.read(initial_release).members()
    updates = read_table(spark, data_dir, "listing_updates").where("NOT removed")
    extended_members = Dimensions.read(
        model.extend_dimensions(updates, warehouse)
    ).members()
    join_keys = ["dimension", "member_id"]
    existing_keys = initial_members.select(*join_keys, F.lit(False).alias("is_new"))
    return extended_members.join(existing_keys, join_keys, "left").fillna(
        True, "is_new"
    )


DENORMALISED_LISTINGS_SQL = f"""
SELECT l.* REPLACE (h.host_name AS host_name)
FROM {sql.LABELLED} l LEFT JOIN ({DIM_HOST_SQL}) h ON l.host_id = h.host_id
"""


def denormalised_listings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Join the fact table to its four dimensions, using the model at `destination` if given."""
    if destination is None:
        return model.Model.of(all_listings(spark, data_dir)).listings()
    return publish_or_read_model(
        data_dir, get_or_create_warehouse(spark, destination)
    ).listings()


LOCATION_SURROGATE_KEYS_SQL = f"""
SELECT row_number() OVER (ORDER BY latitude, longitude) AS location_id, latitude, longitude,
    count(*) AS listing_count, avg(price) AS average_price
FROM {sql.LABELLED} WHERE {sql.IS_LOCATED} GROUP BY latitude, longitude
"""


def location_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct location with a dense, deterministic surrogate key and mean price."""
    return dimensions.location_dimension(all_listings(spark, data_dir))


CLUSTERED_LAYOUT_SQL = f"""
SELECT room_type, neighbourhood_group, neighbourhood, count(*) AS listing_count,
    count(DISTINCT host_id) AS host_count, min(id) AS min_id, max(id) AS max_id,
    sum(price)::BIGINT AS price_total
FROM {sql.LABELLED} GROUP BY ALL
"""


def clustered_layout(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the facts clustered for label and host lookups, and summarise the stored data."""
    listings = all_listings(spark, data_dir)
    release = layout.publish_clustered(
        listings, get_or_create_warehouse(spark, destination)
    )
    return layout.summarise_clusters(model.Model.read(release))
