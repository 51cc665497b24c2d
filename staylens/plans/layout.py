"""Clustered layouts of the fact table that enable data skipping for lookups.

Parquet keeps min/max statistics for every row group and page, so sorted data serves as an index.
One sort order cannot serve unrelated keys, so the facts are clustered by label, with copies
clustered by host and by location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import has_coordinates
from staylens.functions.numbers import bucket_index
from staylens.plans.model import FACT_TABLE, Model, write_model
from staylens.schema import LOCATION_COLUMNS
from staylens.sources.warehouse import Release, Warehouse

FACTS_BY_HOST_TABLE = "fact_listing_by_host"
FACTS_BY_LOCATION_TABLE = "fact_listing_by_location"

# Locations are sorted west to east within latitude bands that are a few bounding boxes high.
_BAND_DEGREES = 0.0625


def publish_clustered(listings: DataFrame, destination: Warehouse) -> Release:
    """Publish the listings model, clustered for lookups by label and by host."""
    draft = destination.amend()
    facts = write_model(draft, listings, clustered=True).facts
    draft.write(FACTS_BY_HOST_TABLE, facts.orderBy("host_id", "id"))
    return draft.publish()


def read_host_facts(release: Release, host_id: int) -> DataFrame:
    """Read one host's facts from a release created by `publish_clustered`."""
    return release.read(FACTS_BY_HOST_TABLE).where(F.col("host_id") == host_id)


def by_location(facts: DataFrame) -> DataFrame:
    """Select the rows and columns needed for location lookups, sorted for spatial locality."""
    geolocated = facts.where(has_coordinates()).select("id", *LOCATION_COLUMNS, "price")
    return geolocated.orderBy(
        bucket_index("latitude", _BAND_DEGREES), "longitude", "id"
    )


def read_facts_by_location(release: Release) -> DataFrame:
    """Read the location-sorted facts, falling back to the main fact table if they are absent."""
    has_sorted_copy = FACTS_BY_LOCATION_TABLE in release.tables
    return release.read(FACTS_BY_LOCATION_TABLE if has_sorted_copy else FACT_TABLE)


def summarise_clusters(model: Model) -> DataFrame:
    """Compute summary statistics for each combination of room type and neighbourhood."""
    metrics = {
        "listing_count": F.count("*"),
        "host_count": F.count_distinct("host_id"),
        "min_id": F.min("id"),
        "max_id": F.max("id"),
        "price_total": F.sum("price"),
    }
    clusters = model.facts.groupBy("room_type_id", "neighbourhood_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return model.with_labels(clusters).select(
        "room_type", "neighbourhood_group", "neighbourhood", *metrics
    )
