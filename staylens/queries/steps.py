"""The individual transformation steps used by the model, the reports and the grid.

Each query returns one intermediate result over the full input. Use them to trace an incorrect
published value back to the step that introduced the error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import listings as measures
from staylens.functions.casts import cast_or_null
from staylens.operators.joins import join_lookup, with_summary_columns
from staylens.operators.ordering import number_rows, with_row_number, top_k
from staylens.plans import grid, lookups, nearby, rankings
from staylens.plans.dimensions import Dimensions
from staylens.plans.model import Model
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import (
    all_listings,
    read_labelled_listings,
    publish_or_read_model,
    get_or_create_warehouse,
)
from staylens.queries.lookups import LATITUDE, LONGITUDE, NEIGHBOURHOOD, ROOM_TYPE
from staylens.queries.model import NORMALISE_MODEL_SQL
from staylens.schema import (
    LABEL_COLUMNS,
    LISTING_COLUMNS,
    LISTING_TYPES,
    LOCATION_COLUMNS,
)
from staylens.sources.scratch import materialise
from staylens.sources.tables import read_table

# Casting staged data

NULL_TOKENS_SQL = f"""
SELECT record_id, {", ".join(f"{sql.try_cast(name, 'string')} AS {name}" for name in LISTING_COLUMNS)}
FROM listing_staging
"""


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null tokens in the staged records with null."""
    cleaned_columns = (
        cast_or_null(name, "string").alias(name) for name in LISTING_COLUMNS
    )
    return read_table(spark, data_dir, "listing_staging").select(
        "record_id", *cleaned_columns
    )


TYPED_CAST_SQL = f"SELECT record_id, {sql.TYPED_COLUMNS} FROM listing_staging"


def typed_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged records to the listing schema; invalid values become null."""
    typed_columns = (
        cast_or_null(name, dtype).alias(name) for name, dtype in LISTING_TYPES.items()
    )
    return read_table(spark, data_dir, "listing_staging").select(
        "record_id", *typed_columns
    )


# Building the model

DISTINCT_ROWS_SQL = (
    "SELECT DISTINCT neighbourhood_group, neighbourhood, room_type FROM listings"
)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct label combinations, including those with nulls."""
    return all_listings(spark, data_dir).select(*LABEL_COLUMNS).distinct()


SURROGATE_KEYS_SQL = f"""
SELECT *, row_number() OVER (
    ORDER BY neighbourhood_group NULLS LAST, neighbourhood NULLS LAST, room_type NULLS LAST
) AS combination_id
FROM ({DISTINCT_ROWS_SQL})
"""


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic surrogate key to each label combination."""
    sort_keys = [F.asc_nulls_last(label) for label in LABEL_COLUMNS]
    return number_rows(distinct_rows(spark, data_dir), sort_keys, "combination_id")


DIM_NEIGHBOURHOOD_GROUP_SQL = f"SELECT * FROM {sql.GROUPS}"


def dim_neighbourhood_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood group dimension with its surrogate keys."""
    return Dimensions.of(all_listings(spark, data_dir)).groups


DIM_NEIGHBOURHOOD_SQL = f"""
SELECT neighbourhood_id, neighbourhood, neighbourhood_group_id FROM {sql.AREAS}
"""


def dim_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood dimension with its surrogate keys and group foreign keys."""
    return Dimensions.of(all_listings(spark, data_dir)).neighbourhoods


DIM_ROOM_TYPE_SQL = f"SELECT * FROM {sql.ROOM_TYPES}"


def dim_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room type dimension with its surrogate keys."""
    return Dimensions.of(all_listings(spark, data_dir)).room_types


JOIN_NATURAL_KEY_SQL = f"""
SELECT id, neighbourhood_group, neighbourhood_group_id
FROM listings JOIN {sql.GROUPS} USING (neighbourhood_group)
"""


def join_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each listing's group id by natural key, dropping listings with a null group."""
    listing_groups = (
        all_listings(spark, data_dir).select("id", "neighbourhood_group").dropna()
    )
    return join_lookup(
        listing_groups,
        dim_neighbourhood_group(spark, data_dir),
        ["neighbourhood_group"],
    )


FACT_LISTING_SQL = NORMALISE_MODEL_SQL


def fact_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table without publishing it."""
    return _build_model(spark, data_dir).facts


JOIN_KEY_SUBSTITUTION_SQL = (
    f"SELECT id, neighbourhood_id, room_type_id FROM ({FACT_LISTING_SQL})"
)


def join_key_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two surrogate keys that replace each listing's three labels."""
    return fact_listing(spark, data_dir).select(
        "id", "neighbourhood_id", "room_type_id"
    )


# Reading the model

JOIN_FACT_DIMENSION_SQL = f"SELECT id, neighbourhood, price FROM {sql.LABELLED}"


def join_fact_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's price and neighbourhood name."""
    model = _build_model(spark, data_dir)
    joined = join_lookup(
        model.facts, model.dimensions.neighbourhoods, ["neighbourhood_id"]
    )
    return joined.select("id", "neighbourhood", "price")


JOIN_SNOWFLAKE_SQL = f"SELECT id, neighbourhood_group, price FROM {sql.LABELLED}"


def join_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact row's price and group, joining through the neighbourhood dimension."""
    model = _build_model(spark, data_dir)
    return model.with_area(model.facts).select("id", "neighbourhood_group", "price")


JOIN_DENORMALISE_SQL = f"""
SELECT id, neighbourhood_group, neighbourhood, room_type FROM {sql.LABELLED}
"""


def join_denormalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fact row's foreign keys to its three labels."""
    model = _build_model(spark, data_dir)
    return model.with_labels(model.facts).select("id", *LABEL_COLUMNS)


CTE_CHAIN_SQL = f"SELECT id, neighbourhood_group, popularity_score FROM {sql.scored()}"


def cte_chain(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Query the published model with SQL for each fact row's group and popularity score."""
    warehouse = get_or_create_warehouse(spark, destination)
    publish_or_read_model(data_dir, warehouse)
    return warehouse.current().sql(
        """
        WITH areas AS (
            SELECT * FROM {dim_neighbourhood}
            JOIN {dim_neighbourhood_group} USING (neighbourhood_group_id)
        ), rated AS (
            SELECT *, IF(abs(reviews_per_month) < double('Infinity'), reviews_per_month, 0) AS rate
            FROM {fact_listing} JOIN areas USING (neighbourhood_id)
        )
        SELECT id, neighbourhood_group, number_of_reviews + :weight * rate AS popularity_score
        FROM rated
        """,
        weight=measures.REVIEW_RATE_WEIGHT,
    )


# Price lookups

FILTER_OPTIONAL_EQUALS_SQL = f"""
SELECT id, price FROM {sql.LABELLED}
WHERE neighbourhood = '{NEIGHBOURHOOD}' AND room_type = '{ROOM_TYPE}'
"""


def filter_optional_equals(
    spark: SparkSession,
    data_dir: str,
    neighbourhood: str | None = NEIGHBOURHOOD,
    room_type: str | None = ROOM_TYPE,
) -> DataFrame:
    """Filter listings by neighbourhood and room type. None or '' disables that filter."""
    return (
        _build_model(spark, data_dir)
        .facts_labelled(neighbourhood, room_type)
        .select("id", "price")
    )


FILTER_SCALAR_SUBQUERY_SQL = f"""
SELECT id, room_type_id, price FROM ({FACT_LISTING_SQL})
WHERE room_type_id = (SELECT room_type_id FROM {sql.ROOM_TYPES} WHERE room_type = '{ROOM_TYPE}')
"""


def filter_scalar_subquery(
    spark: SparkSession, data_dir: str, room_type: str = ROOM_TYPE
) -> DataFrame:
    """Filter the fact table to one room type, looking up its key with a scalar subquery."""
    facts = _build_model(spark, data_dir).facts_labelled(room_type=room_type)
    return facts.select("id", "room_type_id", "price")


FILTER_BOUNDING_BOX_SQL = f"""
SELECT id, l.latitude, l.longitude, price
FROM (SELECT {LATITUDE}e0 AS latitude, {LONGITUDE}e0 AS longitude) r
JOIN {sql.LABELLED} l ON {sql.IN_REQUEST_BOUNDING_BOX}
"""


def filter_bounding_box(
    spark: SparkSession,
    data_dir: str,
    latitude: float = LATITUDE,
    longitude: float = LONGITUDE,
) -> DataFrame:
    """Return the labelled listings inside the bounding box around a point."""
    nearby_listings = nearby.filter_to_bounding_box(
        read_labelled_listings(spark, data_dir), latitude, longitude
    )
    return nearby_listings.select("id", *LOCATION_COLUMNS, "price")


AVG_PRICE_BY_ROOM_TYPE_SQL = f"""
SELECT avg(price) AS average_price FROM {sql.LABELLED}
WHERE room_type = '{ROOM_TYPE}' GROUP BY room_type
"""


def avg_price_by_room_type(
    spark: SparkSession, data_dir: str, room_type: str = ROOM_TYPE
) -> DataFrame:
    """Return the mean price of one room type, or no rows if the room type is unknown."""
    return lookups.lookup_average_price(
        _build_model(spark, data_dir), room_type=room_type
    )


AVG_GLOBAL_SQL = f"SELECT avg(price) AS average_price FROM {sql.LABELLED}"


def avg_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price across all labelled listings."""
    return _average_price_by(spark, data_dir)


AVG_BY_KEY_SQL = (
    f"SELECT room_type, avg(price) AS average_price FROM {sql.LABELLED} GROUP BY ALL"
)


def avg_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per room type."""
    return _average_price_by(spark, data_dir, "room_type")


AVG_BY_KEYS_SQL = f"""
SELECT neighbourhood, room_type, avg(price) AS average_price FROM {sql.LABELLED} GROUP BY ALL
"""


def avg_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price per neighbourhood name and room type."""
    return _average_price_by(spark, data_dir, *lookups.LOOKUP_ARGUMENTS)


# Ranking

SORT_BY_AGGREGATE_SQL = f"""
{AVG_BY_KEYS_SQL} ORDER BY average_price NULLS LAST, neighbourhood, room_type
"""


def sort_by_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort neighbourhood and room type pairs by ascending mean price, with nulls last."""
    sort_keys = [F.asc_nulls_last("average_price"), *lookups.LOOKUP_ARGUMENTS]
    return avg_by_keys(spark, data_dir).orderBy(*sort_keys)


FIRST_ROW_SQL = f"{SORT_BY_AGGREGATE_SQL} LIMIT 1"


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbourhood and room type pair with the lowest mean price, if any."""
    return sort_by_aggregate(spark, data_dir).limit(1)


PROJECT_COLUMNS_SQL = (
    f"SELECT neighbourhood_group, room_type, id, name, price FROM {sql.PRICED}"
)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the price ranking columns for every labelled listing that has a price."""
    priced_listings = read_labelled_listings(spark, data_dir).where(
        measures.has_price()
    )
    return priced_listings.select(
        "neighbourhood_group", "room_type", "id", "name", "price"
    )


SORT_MULTI_KEY_SQL = f"""
{PROJECT_COLUMNS_SQL} ORDER BY neighbourhood_group, room_type, price DESC, id
"""


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort priced listings by neighbourhood group, room type and descending price."""
    sort_keys = ["neighbourhood_group", "room_type", F.desc("price"), "id"]
    return project_columns(spark, data_dir).orderBy(*sort_keys)


TOP_K_PER_GROUP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY room_type ORDER BY price DESC, id) AS rank
FROM ({PROJECT_COLUMNS_SQL}) QUALIFY rank <= 3
"""


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the `k` most expensive listings per room type, across all neighbourhoods."""
    return top_k(
        project_columns(spark, data_dir), ["room_type"], [F.desc("price"), "id"], k
    )


RANK_WITHIN_GROUP_SQL = f"""
SELECT room_type, id, price,
    row_number() OVER (PARTITION BY room_type ORDER BY price DESC, id) AS rank
FROM {sql.PRICED}
"""


def rank_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listings by descending price within each room type."""
    priced_listings = project_columns(spark, data_dir).select(
        "room_type", "id", "price"
    )
    return with_row_number(
        priced_listings, ["room_type"], [F.desc("price"), "id"], "rank"
    )


FILTER_RANK_THRESHOLD_SQL = f"""
SELECT id, neighbourhood_group, popularity_score, rank FROM {sql.scored()} WHERE rank <= 3
"""


def filter_rank_threshold(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top `k` listings by popularity in each neighbourhood group."""
    return rankings.get_top_k_by_popularity(
        popularity_score(spark, data_dir), "neighbourhood_group", k
    )


NULL_DEFAULT_SQL = """
SELECT id, reviews_per_month, if(isfinite(reviews_per_month), reviews_per_month, 0) AS review_rate
FROM listings
"""


def null_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's monthly review rate, both raw and as used in the popularity score."""
    rate = measures.review_rate().alias("review_rate")
    return all_listings(spark, data_dir).select("id", "reviews_per_month", rate)


DERIVE_COLUMNS_SQL = (
    f"SELECT {sql.COLUMNS}, popularity_score FROM {sql.scored('listings')}"
)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a popularity score column to the raw table, including unlabelled listings."""
    return all_listings(spark, data_dir).withColumn(
        "popularity_score", measures.popularity_score()
    )


POPULARITY_SCORE_SQL = (
    f"SELECT id, neighbourhood_group, popularity_score FROM {sql.scored()}"
)


def popularity_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled listing's unscaled popularity score."""
    return rankings.score_listings(all_listings(spark, data_dir))


MIN_MAX_GLOBAL_SQL = f"""
SELECT min(popularity_score) AS least_score, max(popularity_score) AS greatest_score
FROM {sql.scored()}
"""


def min_max_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum popularity scores, which scale to 1 and 10."""
    return rankings.compute_score_range(popularity_score(spark, data_dir))


MIN_MAX_SCALE_SQL = f"""
SELECT id, neighbourhood_group, popularity_score, scaled_popularity_score FROM {sql.scored()}
"""


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each labelled listing's popularity score to the range 1 to 10."""
    scored_listings = popularity_score(spark, data_dir)
    return rankings.with_scaled_score(
        scored_listings, rankings.compute_score_range(scored_listings)
    )


# Price grid and heat map

FILTER_NOT_NULL_SQL = f"""
SELECT id, latitude, longitude, price FROM {sql.PRICED} WHERE {sql.IS_LOCATED}
"""


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price grid's input: labelled listings with coordinates and a price."""
    valid_listings = read_labelled_listings(spark, data_dir).where(
        measures.has_coordinates() & measures.has_price()
    )
    return valid_listings.select("id", *LOCATION_COLUMNS, "price")


FLOOR_BIN_SQL = f"""
SELECT id, {sql.CELL_INDEXES}, lat_idx * 7e-3 AS lat_bin, lon_idx * 7e-3 AS lon_bin
FROM ({FILTER_NOT_NULL_SQL})
"""


def floor_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each listing from `filter_not_null` into its grid cell."""
    binned_listings = filter_not_null(spark, data_dir).select(
        "id", *grid.DEFAULT_CELL_SIZE.indexes()
    )
    return binned_listings.select("*", *grid.DEFAULT_CELL_SIZE.corner())


MEAN_OF_MEANS_SQL = f"""
SELECT lat_idx, lon_idx, avg(price) AS by_location, weighted_avg(price, listing_count) AS by_listing
FROM {sql.locations()} GROUP BY ALL
"""


def mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's mean price over locations (used by the grid) and over listings."""
    return (
        grid.aggregate_prices_by_location(read_labelled_listings(spark, data_dir))
        .groupBy(*grid.DEFAULT_CELL_SIZE.indexes())
        .agg(
            F.avg("price").alias("by_location"),
            F.expr("sum(price * listing_count) / sum(listing_count)").alias(
                "by_listing"
            ),
        )
    )


EXACT_QUANTILES_SQL = f"""
SELECT quantile_cont(price, 0.025) AS low, quantile_cont(price, 0.975) AS high
FROM {sql.cells()} HAVING count(*) > 0
"""


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper cell price quantiles that bound the heat map's colour scale."""
    return grid.compute_colour_limits(
        materialise(grid.price_grid(read_labelled_listings(spark, data_dir)))
    )


CLAMP_NORMALISE_SQL = f"""
WITH limits AS ({EXACT_QUANTILES_SQL})
SELECT id, price,
    if(low = high, 0, least(greatest((price - low) / (high - low), 0), 1)) AS intensity
FROM (
    SELECT *, (SELECT low FROM limits) AS low, (SELECT high FROM limits) AS high
    FROM ({FILTER_NOT_NULL_SQL})
)
"""


def clamp_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and clamp listing prices to the heat map's colour scale, for drawing map pins."""
    listings_with_limits = with_summary_columns(
        filter_not_null(spark, data_dir), exact_quantiles(spark, data_dir)
    )
    return listings_with_limits.select(
        "id", "price", grid.intensity().alias("intensity")
    )


PANEL_COLUMNS = [f"east_{offset}" for offset in range(8)]

PIVOT_MEAN_SQL = f"""
PIVOT (
    SELECT lat_idx, floor(lon_idx / 8)::BIGINT * 8 AS first_lon_idx,
        'east_' || (lon_idx - first_lon_idx) AS place, price
    FROM {sql.cells()}
) ON place IN {tuple(PANEL_COLUMNS)} USING avg(price)
"""


def pivot_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the grid into panels of eight cells from west to east; empty cells are null."""
    offset = F.pmod("lon_idx", len(PANEL_COLUMNS))
    return (
        grid.aggregate_prices_by_location(read_labelled_listings(spark, data_dir))
        .select(*grid.DEFAULT_CELL_SIZE.indexes(), "price")
        .withColumn("place", F.concat(F.lit("east_"), offset))
        .groupBy("lat_idx", (F.col("lon_idx") - offset).alias("first_lon_idx"))
        .pivot("place", PANEL_COLUMNS)
        .avg("price")
    )


UNPIVOT_CELLS_SQL = f"SELECT lat_idx, lon_idx, price FROM {sql.cells()}"


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide grid to one row per cell, dropping empty cells."""
    offset = F.substring_index("place", "_", -1).cast("int")
    return (
        pivot_mean(spark, data_dir)
        .unpivot(["lat_idx", "first_lon_idx"], PANEL_COLUMNS, "place", "price")
        .dropna()
        .select("lat_idx", (F.col("first_lon_idx") + offset).alias("lon_idx"), "price")
    )


def _build_model(spark: SparkSession, data_dir: str) -> Model:
    return Model.of(all_listings(spark, data_dir))


def _average_price_by(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    grouped_listings = read_labelled_listings(spark, data_dir).groupBy(*keys)
    return grouped_listings.agg(F.avg("price").alias("average_price"))
