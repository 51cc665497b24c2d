"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import estimates
from staylens.queries.inputs import all_listings, get_or_create_warehouse
from staylens.sources.tables import read_table


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each group's median price and tail quantiles in one pass."""
    return estimates.price_quantiles(all_listings(spark, data_dir))


def approx_distinct_hosts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish a host sketch per group and estimate distinct host counts from the sketches."""
    sketches = estimates.host_sketches(all_listings(spark, data_dir))
    stored_sketches = get_or_create_warehouse(spark, destination).publish_table(
        "host_sketch", sketches
    )
    return estimates.host_estimates(stored_sketches)


def approx_frequent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which neighbourhoods account for at least 1% of lookup requests."""
    return estimates.frequent_neighbourhoods(
        read_table(spark, data_dir, "price_requests")
    )


def approx_price_near_points(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish a fine-grained grid of price totals and answer point lookups using only that grid."""
    summary = estimates.price_summary(all_listings(spark, data_dir))
    stored_summary = get_or_create_warehouse(spark, destination).publish_table(
        "price_summary", summary
    )
    return estimates.answer_probes(
        read_table(spark, data_dir, "point_requests"), stored_summary
    )


def approx_avg_price_sampled(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish a reproducible 10% sample stratified by group and room type; return its average prices."""
    sample = estimates.stratified_sample(all_listings(spark, data_dir))
    stored_sample = get_or_create_warehouse(spark, destination).publish_table(
        "listing_sample", sample
    )
    return estimates.sample_average_prices(stored_sample)
