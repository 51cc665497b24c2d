"""Listing rankings by popularity and by price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.listings import has_required_labels, has_price, popularity_score
from staylens.functions.numbers import rescale
from staylens.operators.joins import join_lookup, union_by_name, with_summary_columns
from staylens.operators.ordering import number_rows, top_k
from staylens.operators.skew import split_skewed_groups
from staylens.sources.scratch import materialise

# The range that popularity scores are scaled to.
SCORE_SCALE = (1.0, 10.0)

# Grouping keys for price rankings.
PRICE_PEER_KEYS = ["neighbourhood_group", "room_type"]


def get_top_k_by_popularity(scored: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top `k` rows per key by popularity with their `rank`, breaking ties by lowest id."""
    non_null_scores = scored.where(F.isnotnull("popularity_score"))
    return top_k(non_null_scores, [key], [F.desc("popularity_score"), "id"], k)


def compute_score_range(scored: DataFrame) -> DataFrame:
    """Return one row with the minimum (`least_score`) and maximum (`greatest_score`) popularity."""
    return scored.agg(
        F.min("popularity_score").alias("least_score"),
        F.max("popularity_score").alias("greatest_score"),
    )


def with_scaled_score(scored: DataFrame, overall_range: DataFrame) -> DataFrame:
    """Add `scaled_popularity_score`, using global min-max scaling so that groups are comparable."""
    scaled = rescale(
        F.col("popularity_score"),
        F.col("least_score"),
        F.col("greatest_score"),
        *SCORE_SCALE,
    )
    return with_summary_columns(scored, overall_range).select(
        *scored.columns, scaled.alias("scaled_popularity_score")
    )


def score_listings(listings: DataFrame) -> DataFrame:
    """Return the id, group and `popularity_score` of every fully labelled listing."""
    score = popularity_score().alias("popularity_score")
    return listings.where(has_required_labels()).select(
        "id", "neighbourhood_group", score
    )


def rank_by_popularity(listings: DataFrame) -> DataFrame:
    """Compute each listing's `rank` within its group and its global `position`, ordered by group.

    Listings with a null score sort last in their group and have a null rank.
    """
    order = ["neighbourhood_group", F.desc("popularity_score"), "id"]
    numbered = number_rows(score_listings(listings), order, "position")
    group_stats = materialise(
        numbered.groupBy("neighbourhood_group").agg(
            F.min("position").alias("start"),
            F.array(F.min("popularity_score"), F.max("popularity_score")).alias(
                "extremes"
            ),
        )
    )
    score_bounds = group_stats.select(F.explode("extremes").alias("popularity_score"))
    rank = F.when(
        F.isnotnull("popularity_score"), F.col("position") - F.col("start") + 1
    )
    scaled = with_scaled_score(numbered, compute_score_range(score_bounds))
    return join_lookup(scaled, group_stats, ["neighbourhood_group"]).select(
        "id",
        "neighbourhood_group",
        "popularity_score",
        "scaled_popularity_score",
        rank.alias("rank"),
        "position",
    )


def rank_by_price(listings: DataFrame) -> DataFrame:
    """Rank priced listings by descending price within each neighbourhood group and room type.

    `cheaper_share` is the fraction of that peer group with a strictly lower price.
    """
    priced = listings.where(has_required_labels() & has_price()).select(
        "id", *PRICE_PEER_KEYS, "price"
    )
    non_skewed, skewed = split_skewed_groups(priced, PRICE_PEER_KEYS)
    ranked = _rank_prices_with_window(non_skewed)
    if skewed is not None:
        ranked = union_by_name(ranked, _rank_prices_with_global_sort(skewed))
    share = F.expr("(peer_count - last_tied_rank) / peer_count").alias("cheaper_share")
    return ranked.select(*priced.columns, "rank", "peer_count", share)


def _rank_prices_with_window(priced: DataFrame) -> DataFrame:
    peer_window = Window.partitionBy(*PRICE_PEER_KEYS)
    return priced.withColumns(
        {
            "rank": F.row_number()
            .over(peer_window.orderBy(F.desc("price"), "id"))
            .cast("bigint"),
            "last_tied_rank": F.count("*").over(peer_window.orderBy(F.desc("price"))),
            "peer_count": F.count("*").over(peer_window),
        }
    )


def _rank_prices_with_global_sort(priced: DataFrame) -> DataFrame:
    """Derive the rank columns from one global sort, for groups too large for a window partition."""
    numbered = number_rows(
        priced, [*PRICE_PEER_KEYS, F.desc("price"), "id"], "position"
    )
    tie_keys = [*PRICE_PEER_KEYS, "price"]
    tie_bounds = materialise(
        numbered.groupBy(*tie_keys).agg(
            F.min("position").alias("first"), F.max("position").alias("last")
        )
    )
    group_bounds = tie_bounds.groupBy(*PRICE_PEER_KEYS).agg(
        (F.min("first") - 1).alias("offset"), F.max("last").alias("group_last")
    )
    return join_lookup(
        numbered, join_lookup(tie_bounds, group_bounds, PRICE_PEER_KEYS), tie_keys
    ).selectExpr(
        *priced.columns,
        "position - offset AS rank",
        "last - offset AS last_tied_rank",
        "group_last - offset AS peer_count",
    )
