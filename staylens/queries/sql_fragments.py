"""SQL fragments shared by the `*_SQL` statements, in DuckDB's dialect."""

from staylens.functions.casts import NULL_TOKENS
from staylens.schema import LISTING_COLUMNS, LISTING_TYPES

COLUMNS = ", ".join(LISTING_COLUMNS)

IS_LABELLED = "neighbourhood_group IS NOT NULL AND neighbourhood IS NOT NULL AND room_type IS NOT NULL"
IS_LOCATED = "isfinite(latitude) AND isfinite(longitude)"

LABELLED = f"(SELECT * FROM listings WHERE {IS_LABELLED})"
PRICED = f"(SELECT * FROM listings WHERE {IS_LABELLED} AND price IS NOT NULL)"
PRICE_REQUESTS = "(SELECT DISTINCT * FROM price_requests)"
POINT_REQUESTS = "(SELECT DISTINCT * FROM point_requests)"

LATEST_UPDATES = """(
    SELECT * FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
)"""
UPDATED = f"""(
    SELECT {COLUMNS} FROM listings ANTI JOIN listing_updates USING (id)
    UNION ALL
    SELECT {COLUMNS} FROM {LATEST_UPDATES} WHERE NOT removed
)"""
UPDATED_LABELLED = f"(SELECT * FROM {UPDATED} WHERE {IS_LABELLED})"

# Every version of every listing, valid from `since` to `until` (epoch microseconds).
VERSIONS = f"""(
    SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS until
    FROM (
        SELECT NULL::BIGINT AS since, false AS removed, {COLUMNS} FROM listings
        UNION ALL
        SELECT epoch_us(changed_at), removed, {COLUMNS} FROM listing_updates
        QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY update_id DESC) = 1
    )
)"""

# Join conditions between a listing `l` and a request `r`.
MATCHES_REQUEST = """
    coalesce(nullif(r.neighbourhood, ''), l.neighbourhood) = l.neighbourhood
    AND coalesce(nullif(r.room_type, ''), l.room_type) = l.room_type"""
IN_REQUEST_BOUNDING_BOX = """
    l.latitude BETWEEN r.latitude - 1e-2 AND r.latitude + 1e-2
    AND l.longitude BETWEEN r.longitude - 1e-2 AND r.longitude + 1e-2
    AND isfinite(l.latitude) AND isfinite(l.longitude)"""


def label_dimension(label: str) -> str:
    """Build the dimension subquery for a label column that has no parent dimension."""
    return f"""(
        SELECT row_number() OVER (ORDER BY {label} NULLS LAST) AS {label}_id, {label}
        FROM (SELECT DISTINCT {label} FROM listings)
    )"""


GROUPS = label_dimension("neighbourhood_group")
ROOM_TYPES = label_dimension("room_type")
AREAS = f"""(
    SELECT row_number() OVER (ORDER BY neighbourhood NULLS LAST, neighbourhood_group_id)
        AS neighbourhood_id, *
    FROM (SELECT DISTINCT neighbourhood, neighbourhood_group FROM listings)
    JOIN {GROUPS} USING (neighbourhood_group)
)"""


def cell_index(coordinate: str) -> str:
    """Build an expression for a coordinate's grid cell index at the default cell size."""
    remainder = f"({coordinate} % 7e-3)"
    return f"(round(({coordinate} - {remainder}) / 7e-3)::BIGINT - ({remainder} < 0)::BIGINT)"


CELL_INDEXES = (
    f"{cell_index('latitude')} AS lat_idx, {cell_index('longitude')} AS lon_idx"
)


def locations(source: str = LABELLED) -> str:
    """Build a subquery for each distinct location's cell, mean price and priced listing count."""
    return f"""(
        SELECT {CELL_INDEXES}, avg(price) AS price, count(*) AS listing_count
        FROM {source} WHERE {IS_LOCATED} AND price IS NOT NULL
        GROUP BY latitude, longitude
    )"""


def cells(source: str = LABELLED) -> str:
    """Build a subquery for each grid cell's mean location price and location count."""
    return f"""(
        SELECT lat_idx, lon_idx, avg(price) AS price, count(*) AS location_count
        FROM {locations(source)} GROUP BY ALL
    )"""


def scored(source: str = LABELLED) -> str:
    """Build a subquery that adds raw and scaled popularity scores and the rank within the group."""
    return f"""(
        SELECT *,
            CASE WHEN top <> bottom THEN 1 + 9 * (popularity_score - bottom) / (top - bottom)
                 WHEN popularity_score IS NOT NULL THEN 1 END AS scaled_popularity_score,
            CASE WHEN popularity_score IS NOT NULL THEN row_number() OVER (
                PARTITION BY neighbourhood_group ORDER BY popularity_score DESC NULLS LAST, id
            ) END AS rank
        FROM (
            SELECT *, min(popularity_score) OVER () AS bottom, max(popularity_score) OVER () AS top
            FROM (
                SELECT *, number_of_reviews
                    + 10 * if(isfinite(reviews_per_month), reviews_per_month, 0) AS popularity_score
                FROM {source}
            )
        )
    )"""


def is_missing(column: str) -> str:
    """Build a predicate that is true when a raw string column is null or a null token."""
    return f"({column} IS NULL OR {column} IN {tuple(NULL_TOKENS)})"


def try_cast(column: str, dtype: str) -> str:
    """Build a cast of a raw string column to `dtype`; missing or invalid values become null."""
    if dtype == "string":
        return f"if({is_missing(column)}, NULL, {column})"
    patterns = {
        "double": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "date": r"\d{4}-\d\d-\d\d",
    }
    value = f"try_cast(trim({column}, ' ') AS {dtype})"
    in_range = {"double": f"isfinite({value})", "date": f"year({value}) > 0"}.get(
        dtype, "true"
    )
    pattern = patterns.get(dtype, r"[+-]?\d+")
    return f"if(regexp_full_match({column}, ' *{pattern} *') AND {in_range}, {value}, NULL)"


TYPED_COLUMNS = ", ".join(
    f"{try_cast(name, dtype)} AS {name}" for name, dtype in LISTING_TYPES.items()
)
