"""Column names and types of the input tables and of the normalised model."""

from collections.abc import Mapping

# Listing columns, in the order they appear in exports.
LISTING_TYPES = {
    "id": "bigint",
    "name": "string",
    "host_id": "bigint",
    "host_name": "string",
    "neighbourhood_group": "string",
    "neighbourhood": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "price": "int",
    "minimum_nights": "int",
    "number_of_reviews": "int",
    "last_review": "date",
    "reviews_per_month": "double",
    "calculated_host_listings_count": "int",
    "availability_365": "int",
}
LISTING_COLUMNS = list(LISTING_TYPES)
LISTING_ATTRIBUTES = LISTING_COLUMNS[1:]

AREA_COLUMNS = ["neighbourhood_group", "neighbourhood"]
LABEL_COLUMNS = [*AREA_COLUMNS, "room_type"]
LOCATION_COLUMNS = ["latitude", "longitude"]

# Standard room types, keyed by pivot column name.
ROOM_TYPES = {
    "entire_home": "Entire home/apt",
    "private_room": "Private room",
    "shared_room": "Shared room",
    "hotel_room": "Hotel room",
}

FACT_COLUMNS = [
    "id",
    "name",
    "host_id",
    "neighbourhood_id",
    "latitude",
    "longitude",
    "room_type_id",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
]

INPUT_TABLES = {
    "listings": LISTING_TYPES,
    "listing_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp",
        "removed": "boolean",
        **LISTING_TYPES,
    },
    "listing_archives": {
        "archive_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "zip_bytes": "binary",
    },
    "listing_csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    },
    "listing_staging": {
        "record_id": "bigint",
        "batch_id": "bigint",
        **dict.fromkeys(LISTING_COLUMNS, "string"),
    },
    "price_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "neighbourhood": "string",
        "room_type": "string",
    },
    "point_requests": {
        "probe_id": "bigint",
        "requested_at": "timestamp",
        "latitude": "double",
        "longitude": "double",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
