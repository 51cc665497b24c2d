"""Integrity checks and data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import quality, staging
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import all_listings
from staylens.schema import LABEL_COLUMNS, LISTING_TYPES
from staylens.sources.tables import read_table

CHECK_PRIMARY_KEY_SQL = f"""
SELECT if(number IS NULL, 'null_id', 'repeated_id') AS violation, number AS id,
    count(*) AS record_count, count(DISTINCT batch_id) AS batch_count,
    min(record_id) AS first_record_id
FROM (SELECT *, {sql.try_cast("id", "bigint")} AS number FROM listing_staging) s
WHERE number IS NOT NULL OR {sql.is_missing("s.id")}
GROUP BY number HAVING number IS NULL OR count(*) > 1
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate ids in the staging table."""
    return staging.find_id_violations(read_table(spark, data_dir, "listing_staging"))


CHECK_FOREIGN_KEY_SQL = """
WITH live AS (SELECT DISTINCT * FROM listing_updates WHERE NOT removed)
SELECT update_id, 'host' AS foreign_key, id, host_id::VARCHAR AS missing_value
FROM live ANTI JOIN listings USING (host_id) WHERE host_id IS NOT NULL
UNION ALL
SELECT update_id, 'neighbourhood_group', id, neighbourhood_group
FROM live ANTI JOIN listings USING (neighbourhood_group) WHERE neighbourhood_group IS NOT NULL
UNION ALL
SELECT update_id, 'neighbourhood', id, neighbourhood
FROM live ANTI JOIN listings USING (neighbourhood_group, neighbourhood)
WHERE neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL
UNION ALL
SELECT update_id, 'room_type', id, room_type
FROM live ANTI JOIN listings USING (room_type) WHERE room_type IS NOT NULL
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that reference a host or label that is not yet in the model."""
    updates = read_table(spark, data_dir, "listing_updates")
    return quality.find_foreign_key_violations(updates, all_listings(spark, data_dir))


CHECK_FUNCTIONAL_DEPENDENCY_SQL = """
SELECT 'host_name' AS rule, host_id::VARCHAR AS determinant,
    count(DISTINCT [host_name]) AS value_count, count(*) AS listing_count
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id HAVING value_count > 1
UNION ALL
SELECT 'neighbourhood_group', neighbourhood, count(DISTINCT [neighbourhood_group]) AS value_count,
    count(*)
FROM listings WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood HAVING value_count > 1
"""


def check_functional_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with multiple names and neighbourhood names used in multiple groups."""
    return quality.find_dependency_violations(all_listings(spark, data_dir))


CAST_ERROR_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT record_id, '{name}' AS column_name, batch_id, {name} AS raw_value,
        '{dtype}' AS expected_type
    FROM listing_staging WHERE NOT {sql.is_missing(name)} AND {sql.try_cast(name, dtype)} IS NULL"""
    for name, dtype in LISTING_TYPES.items()
    if dtype != "string"
)


def cast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged values that cannot be cast to their column's type."""
    return staging.find_cast_errors(read_table(spark, data_dir, "listing_staging"))


STAGING_TYPE_INFERENCE_SQL = f"""
SELECT batch_id, column_name, count(*) AS record_count,
    count(*) FILTER ({sql.is_missing("text")}) AS missing_count,
    CASE record_count - missing_count
        WHEN 0 THEN 'empty'
        WHEN count({sql.try_cast("text", "bigint")}) THEN 'bigint'
        WHEN count({sql.try_cast("text", "double")}) THEN 'double'
        WHEN count({sql.try_cast("text", "date")}) THEN 'date'
        ELSE 'string' END AS inferred_type
FROM listing_staging UNPIVOT INCLUDE NULLS (text FOR column_name IN ({sql.COLUMNS}))
GROUP BY batch_id, column_name
"""


def staging_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per staged batch to detect schema drift before a load fails."""
    return staging.infer_types(read_table(spark, data_dir, "listing_staging"))


MODEL_LOSS_RECONCILIATION_SQL = f"""
SELECT CASE WHEN neighbourhood_group IS NULL THEN 'no_group'
        WHEN neighbourhood IS NULL THEN 'no_neighbourhood'
        WHEN room_type IS NULL THEN 'no_room_type'
        WHEN price IS NULL THEN 'no_price'
        WHEN {sql.IS_LOCATED} THEN 'complete'
        ELSE 'no_coordinates' END AS outcome,
    {sql.IS_LABELLED} AS in_fact, count(*) AS listing_count,
    count(*) / sum(count(*)) OVER () AS share, sum(price)::BIGINT AS price_total
FROM listings GROUP BY 1, 2
"""


def model_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the listings dropped from the fact table or the price grid, by reason."""
    return quality.reconcile_dropped_listings(all_listings(spark, data_dir))


_RANGE_EXPRESSIONS = {"string": "length(value)", "date": "value - DATE '1970-01-01'"}

LISTING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT
            AS null_count,
        count(value) AS distinct_count, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        min({_RANGE_EXPRESSIONS.get(dtype, "value")})::DOUBLE AS min_value,
        max({_RANGE_EXPRESSIONS.get(dtype, "value")})::DOUBLE AS max_value
    FROM (
        SELECT {f"if(isfinite({name}), {name}, NULL)" if dtype == "double" else name} AS value,
            count(*) AS n
        FROM listings GROUP BY 1
    )"""
    for name, dtype in LISTING_TYPES.items()
)


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw table for nulls, distinct values, skew and range."""
    return quality.profile_columns(all_listings(spark, data_dir))


LABEL_VARIANTS_SQL = """
SELECT column_name, label,
    first(label) OVER (family ORDER BY listing_count DESC, label) AS usual_label,
    listing_count, count(*) OVER family AS variant_count
FROM (
    SELECT column_name, label, count(*) AS listing_count
    FROM listings UNPIVOT (label FOR column_name IN (neighbourhood_group, neighbourhood, room_type))
    GROUP BY ALL
)
WINDOW family AS (
    PARTITION BY column_name, regexp_replace(trim(lower(nfc_normalize(label)), ' '), ' +', ' ', 'g')
)
QUALIFY variant_count > 1
"""


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that duplicate a dimension member, with their canonical label."""
    return quality.find_label_variants(all_listings(spark, data_dir))


_CANONICAL_LABELS = ", ".join(f"""coalesce(
        (SELECT usual_label FROM variants WHERE column_name = '{name}' AND label = {name}), {name}
    ) AS {name}""" for name in LABEL_COLUMNS)

LABEL_REPAIR_SQL = f"""
WITH variants AS ({LABEL_VARIANTS_SQL}) SELECT * REPLACE ({_CANONICAL_LABELS}) FROM listings
"""


def label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table with every label in its canonical spelling, ready to be normalised."""
    return quality.with_canonical_labels(all_listings(spark, data_dir))


DUPLICATE_LISTING_CLUSTERS_SQL = f"""
WITH RECURSIVE postings AS (
    SELECT id, host_id, latitude, longitude,
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS title
    FROM listings WHERE {sql.IS_LOCATED} AND title <> ''
), links AS (
    SELECT a.id, b.id AS other FROM postings a JOIN postings b USING (host_id, title)
    WHERE abs(a.latitude - b.latitude) <= 5e-4 AND abs(a.longitude - b.longitude) <= 5e-4
), reached(id, origin) AS (
    SELECT id, id FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, host_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM postings JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
QUALIFY cluster_size > 1
"""


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate listings, where a host has posted the same property more than once."""
    return quality.find_duplicate_clusters(all_listings(spark, data_dir))
