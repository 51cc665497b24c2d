"""Single and batch average-price lookups by label and by location."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import lookups, nearby
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import (
    all_listings,
    read_labelled_listings,
    publish_or_read_model,
    get_or_create_warehouse,
)
from staylens.sources.tables import read_table

# Default arguments for single lookups.
NEIGHBOURHOOD = "Downtown"
ROOM_TYPE = "Entire home/apt"
LATITUDE, LONGITUDE = 40.7128, -74.006

AVG_PRICE_LOOKUP_SQL = f"""
SELECT shape, avg(price) AS average_price
FROM (VALUES
    ('both', '{NEIGHBOURHOOD}', '{ROOM_TYPE}'), ('neighbourhood', '{NEIGHBOURHOOD}', NULL),
    ('room_type', NULL, '{ROOM_TYPE}'), ('neither', NULL, NULL)
) r(shape, neighbourhood, room_type)
LEFT JOIN {sql.LABELLED} l ON {sql.MATCHES_REQUEST}
GROUP BY shape HAVING count(id) > 0 OR shape = 'neither'
"""


def avg_price_lookup(
    spark: SparkSession,
    data_dir: str,
    neighbourhood: str = NEIGHBOURHOOD,
    room_type: str = ROOM_TYPE,
    destination: str | None = None,
) -> DataFrame:
    """Query the model for the average price filtered by neighbourhood, room type, both and neither."""
    model = publish_or_read_model(data_dir, get_or_create_warehouse(spark, destination))
    filter_combinations = {
        "both": (neighbourhood, room_type),
        "neighbourhood": (neighbourhood, None),
        "room_type": (None, room_type),
        "neither": (None, None),
    }
    return lookups.lookup_average_prices(model, filter_combinations)


AVG_PRICE_LOOKUP_BATCH_SQL = f"""
WITH answers AS (
    SELECT r.neighbourhood, r.room_type, avg(price) AS average_price, count(id) AS listing_count
    FROM (SELECT DISTINCT neighbourhood, room_type FROM price_requests) r
    LEFT JOIN {sql.LABELLED} l ON {sql.MATCHES_REQUEST} GROUP BY ALL
)
SELECT request_id, a.* FROM {sql.PRICE_REQUESTS} r JOIN answers a
ON r.neighbourhood IS NOT DISTINCT FROM a.neighbourhood
    AND r.room_type IS NOT DISTINCT FROM a.room_type
"""


def avg_price_lookup_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price for each logged label lookup, scanning the listings once."""
    price_lookup = lookups.build_price_lookup(all_listings(spark, data_dir))
    return lookups.answer_requests(
        read_table(spark, data_dir, "price_requests"), price_lookup
    )


LOOKUP_ANSWERS_PUBLISH_SQL = f"""
SELECT neighbourhood AS asked_neighbourhood, room_type AS asked_room_type,
    avg(price) AS average_price, count(*) AS listing_count
FROM {sql.LABELLED} GROUP BY CUBE (neighbourhood, room_type) HAVING count(*) > 0
"""


def lookup_answers_publish(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish precomputed results for all label lookups, for a web service to read by key."""
    price_lookup = lookups.build_price_lookup(all_listings(spark, data_dir)).orderBy(
        *lookups.LOOKUP_KEY
    )
    return get_or_create_warehouse(spark, destination).publish_table(
        "lookup_answer", price_lookup
    )


UNANSWERED_LOOKUPS_SQL = f"""
SELECT coalesce(r.neighbourhood, '') AS neighbourhood, coalesce(r.room_type, '') AS room_type,
    CASE WHEN r.neighbourhood <> ''
            AND r.neighbourhood NOT IN (SELECT neighbourhood FROM {sql.LABELLED})
            THEN 'unknown_neighbourhood'
        WHEN r.room_type <> '' AND r.room_type NOT IN (SELECT room_type FROM {sql.LABELLED})
            THEN 'unknown_room_type'
        WHEN listing_count = 0 THEN 'no_listings'
        ELSE 'no_prices' END AS reason,
    count(*) AS request_count
FROM ({AVG_PRICE_LOOKUP_BATCH_SQL}) r WHERE average_price IS NULL GROUP BY 1, 2, 3
"""


def unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label lookups that return no price, with the reason and request count."""
    price_lookup = lookups.build_price_lookup(all_listings(spark, data_dir))
    return lookups.find_unanswered_requests(
        read_table(spark, data_dir, "price_requests"), price_lookup
    )


def lookup_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching neighbourhood for each unknown name in the lookup log."""
    requests = read_table(spark, data_dir, "price_requests")
    return lookups.suggest_names(requests, all_listings(spark, data_dir))


AVG_PRICE_NEAR_POINT_SQL = f"""
SELECT avg(price) AS average_price, count(*) AS listing_count
FROM (SELECT {LATITUDE}e0 AS latitude, {LONGITUDE}e0 AS longitude) r
JOIN {sql.LABELLED} l ON {sql.IN_REQUEST_BOUNDING_BOX}
"""


def avg_price_near_point(
    spark: SparkSession,
    data_dir: str,
    latitude: float = LATITUDE,
    longitude: float = LONGITUDE,
) -> DataFrame:
    """Return the average price within 0.01 degrees of a point in both latitude and longitude."""
    return nearby.lookup_average_price_near(
        read_labelled_listings(spark, data_dir), latitude, longitude
    )


AVG_PRICE_NEAR_POINTS_BATCH_SQL = f"""
SELECT probe_id, r.latitude, r.longitude, avg(price) AS average_price, count(id) AS listing_count
FROM {sql.POINT_REQUESTS} r LEFT JOIN {sql.LABELLED} l ON {sql.IN_REQUEST_BOUNDING_BOX} GROUP BY ALL
"""


def avg_price_near_points_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact average price near each requested point."""
    price_index = nearby.build_price_index(read_labelled_listings(spark, data_dir))
    return nearby.answer_probes(
        read_table(spark, data_dir, "point_requests"), price_index
    )


PRICE_VS_NEARBY_SQL = f"""
SELECT r.id, r.price, count(l.id) AS nearby_count, avg(l.price) AS nearby_average_price,
    r.price / nullif(avg(l.price), 0) AS price_ratio
FROM {sql.LABELLED} r LEFT JOIN {sql.LABELLED} l
ON l.room_type = r.room_type AND l.id <> r.id AND {sql.IN_REQUEST_BOUNDING_BOX}
GROUP BY r.id, r.price
"""


def price_vs_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's price with the average for nearby listings of the same room type."""
    return nearby.compare_nearby_prices(read_labelled_listings(spark, data_dir))


NEAREST_LISTINGS_TO_POINTS_SQL = f"""
SELECT probe_id, row_number() OVER (PARTITION BY probe_id ORDER BY dy * dy + dx * dx, id) AS rank,
    id, price, sqrt(dy * dy + dx * dx) AS distance
FROM (
    SELECT probe_id, id, price, l.latitude - r.latitude AS dy, l.longitude - r.longitude AS dx
    FROM {sql.POINT_REQUESTS} r JOIN {sql.LABELLED} l ON {sql.IN_REQUEST_BOUNDING_BOX}
)
QUALIFY rank <= 3
"""


def nearest_listings_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest listings within each requested point's bounding box."""
    point_requests = read_table(spark, data_dir, "point_requests")
    return nearby.find_nearest_listings(
        point_requests, read_labelled_listings(spark, data_dir)
    )


POINT_NEIGHBOURHOOD_PRICE_SQL = f"""
WITH votes AS (
    SELECT probe_id, neighbourhood_group, neighbourhood, count(id) AS votes
    FROM {sql.POINT_REQUESTS} r LEFT JOIN {sql.LABELLED} l ON {sql.IN_REQUEST_BOUNDING_BOX} GROUP BY ALL
), prices AS (
    SELECT neighbourhood_group, neighbourhood, avg(price) AS average_price
    FROM {sql.LABELLED} GROUP BY ALL
)
SELECT votes.*, (sum(votes) OVER (PARTITION BY probe_id))::BIGINT AS box_count, average_price
FROM votes LEFT JOIN prices USING (neighbourhood_group, neighbourhood)
QUALIFY row_number() OVER (
    PARTITION BY probe_id ORDER BY votes DESC, neighbourhood_group, neighbourhood
) = 1
"""


def point_neighbourhood_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each requested point the most common neighbourhood among nearby listings."""
    point_requests = read_table(spark, data_dir, "point_requests")
    return nearby.infer_neighbourhood(
        point_requests, read_labelled_listings(spark, data_dir)
    )
