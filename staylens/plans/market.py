"""Supply and price analyses. All except the host metrics use only fully labelled listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    average_price,
    has_required_labels,
    has_price,
    merged_price_totals,
    price_totals,
)
from staylens.functions.numbers import clamp
from staylens.operators.joins import join_lookup
from staylens.operators.quantiles import exact_quantiles
from staylens.plans.grid import COLOUR_LIMIT_QUANTILES
from staylens.schema import AREA_COLUMNS, LABEL_COLUMNS, ROOM_TYPES
from staylens.sources.scratch import materialise

PRICE_QUANTILES = {"p025": 0.025, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p975": 0.975}


def rollup(listings: DataFrame) -> DataFrame:
    """Aggregate supply and prices at market, group and area level, by room type and overall.

    Rolled-up label columns are null in subtotal rows.
    """
    per_host = (
        listings.where(has_required_labels())
        .groupBy(*LABEL_COLUMNS, "host_id")
        .agg(
            *price_totals(),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    grouping_sets = [
        [*AREA_COLUMNS[:depth], *room_keys]
        for depth in range(3)
        for room_keys in ([], ["room_type"])
    ]
    return (
        per_host.groupingSets(grouping_sets, *LABEL_COLUMNS)
        .agg(
            *merged_price_totals(),
            F.count_distinct("host_id").alias("host_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
        .select(
            *LABEL_COLUMNS,
            "listing_count",
            "host_count",
            average_price(),
            "min_price",
            "max_price",
        )
    )


def pivot_by_room_type(listings: DataFrame) -> DataFrame:
    """Pivot each area's mean price into a column per standard room type and one for all others."""
    room_type = F.col("room_type")
    conditions = {name: room_type == label for name, label in ROOM_TYPES.items()}
    conditions["other_rooms"] = ~room_type.isin(*ROOM_TYPES.values())
    means = [
        F.avg(F.when(condition, F.col("price"))).alias(name)
        for name, condition in conditions.items()
    ]
    return listings.where(has_required_labels()).groupBy(*AREA_COLUMNS).agg(*means)


def compute_price_quantiles(listings: DataFrame) -> DataFrame:
    """Compute exact price quantiles per room type, plus an overall row with a null room type."""
    room_type_with_total = F.explode(F.array("room_type", F.lit(None))).alias(
        "room_type"
    )
    prices = listings.where(has_required_labels()).select(room_type_with_total, "price")
    return exact_quantiles(
        prices, ["room_type"], "price", PRICE_QUANTILES, "listing_count"
    )


def compute_clamped_average_prices(listings: DataFrame) -> DataFrame:
    """Average each area's prices, both raw and clamped to its group's colour-limit quantiles."""
    group_keys = ["neighbourhood_group"]
    priced = listings.where(has_required_labels() & has_price())
    limits = exact_quantiles(priced, group_keys, "price", COLOUR_LIMIT_QUANTILES)
    price = F.col("price")
    clamped = clamp(price, F.col("low"), F.col("high"))
    return (
        join_lookup(priced.groupBy(*AREA_COLUMNS, "price").count(), limits, group_keys)
        .groupBy(*AREA_COLUMNS)
        .agg(
            F.sum("count").alias("listing_count"),
            *(F.max(limit).alias(limit) for limit in COLOUR_LIMIT_QUANTILES),
            _weighted_mean(price).alias("average_price"),
            _weighted_mean(clamped).alias("clamped_average_price"),
        )
    )


def find_price_outliers(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return listings priced more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.

    Quartiles are computed per neighbourhood group, neighbourhood and room type.
    """
    priced = listings.where(has_required_labels() & has_price()).select(
        "id", *LABEL_COLUMNS, "price"
    )
    quartiles = exact_quantiles(
        priced, LABEL_COLUMNS, "price", {"q1": 0.25, "q3": 0.75}, "peer_count"
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    bounds = quartiles.select(
        *LABEL_COLUMNS,
        "peer_count",
        (F.col("q1") - margin).alias("low_fence"),
        (F.col("q3") + margin).alias("high_fence"),
    )
    side = F.expr(
        "CASE WHEN price < low_fence THEN 'low' WHEN price > high_fence THEN 'high' END"
    )
    return (
        join_lookup(priced, bounds, LABEL_COLUMNS)
        .withColumn("side", side)
        .dropna(subset="side")
    )


def summarise_host_portfolios(listings: DataFrame) -> DataFrame:
    """Aggregate listing metrics per host and check the listing count reported by the source."""
    is_entire_home = F.col("room_type") == ROOM_TYPES["entire_home"]
    return (
        listings.where(F.isnotnull("host_id"))
        .groupBy("host_id")
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("price").alias("average_price"),
            F.count_distinct("neighbourhood_group").alias("group_count"),
            F.count_if(is_entire_home).alias("entire_home_count"),
            F.sum(F.zeroifnull("number_of_reviews")).alias("review_total"),
            F.max("last_review").alias("last_review"),
            F.max("calculated_host_listings_count").alias("claimed_count"),
        )
        .withColumn("claim_matches", F.equal_null("claimed_count", "listing_count"))
    )


def compute_mix_adjusted_prices(listings: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each area's geometric mean price, both raw and adjusted to the market's room mix.

    For positive prices, log price is modelled as an area effect plus a room type effect, fitted by
    alternating updates. Iterations run on one pre-aggregated row per area and room type.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    area_room_stats = materialise(
        listings.where(has_required_labels() & (F.col("price") > 0))
        .groupBy(*LABEL_COLUMNS)
        .agg(F.count("*").alias("count"), F.avg(F.log("price")).alias("log_price"))
    ).repartition(*AREA_COLUMNS)
    area_window = f"OVER (PARTITION BY {', '.join(AREA_COLUMNS)})"
    area_effect = F.expr(
        f"sum(count * (log_price - room_effect)) {area_window} / sum(count) {area_window}"
    )
    room_effect = _weighted_mean(F.expr("log_price - area_effect")).alias("room_effect")

    fitted = area_room_stats.withColumn("room_effect", F.lit(0.0))
    for _ in range(iterations - 1):
        room_effects = (
            fitted.withColumn("area_effect", area_effect)
            .groupBy("room_type")
            .agg(room_effect)
        )
        fitted = join_lookup(area_room_stats, room_effects, ["room_type"])
    # Room effects start with a listing-weighted mean of 0, which every iteration preserves. The area
    # effect is therefore the area's log price at the market's room mix.
    return fitted.groupBy(*AREA_COLUMNS).agg(
        F.sum("count").alias("listing_count"),
        F.exp(_weighted_mean(F.col("log_price"))).alias("typical_price"),
        F.exp(_weighted_mean(F.expr("log_price - room_effect"))).alias(
            "adjusted_price"
        ),
    )


def _weighted_mean(value: Column) -> Column:
    """Return the mean of `value`, weighted by each row's listing `count`."""
    return F.sum(value * F.col("count")) / F.sum("count")
