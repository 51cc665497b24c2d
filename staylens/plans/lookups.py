"""Mean-price lookups by neighbourhood and room type.

A null or empty argument is treated as omitted and applies no filter. Any other value is a literal
that must equal the label exactly; a neighbourhood name matches in every group that contains it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    average_price,
    has_required_labels,
    merged_price_totals,
    price_totals,
)
from staylens.functions.text import spelling_key
from staylens.operators.edits import fuzzy_match_texts
from staylens.operators.joins import drop_matching, join_lookup
from staylens.operators.ordering import top_k
from staylens.plans.model import Model
from staylens.sources.scratch import materialise

LOOKUP_ARGUMENTS = ["neighbourhood", "room_type"]

# The arguments as a join key, where null represents an omitted argument.
LOOKUP_KEY = ["asked_neighbourhood", "asked_room_type"]


def lookup_average_price(
    model: Model, neighbourhood: str | None = None, room_type: str | None = None
) -> DataFrame:
    """Return one row with the `average_price`, or no rows if the given arguments match nothing."""
    return lookup_average_prices(model, {"only": (neighbourhood, room_type)}).drop(
        "shape"
    )


def lookup_average_prices(
    model: Model, lookups: Mapping[str, tuple[str | None, str | None]]
) -> DataFrame:
    """Run a small batch of (neighbourhood, room type) lookups in one scan of the facts.

    Each lookup's name is returned as `shape`. Filters shared by all lookups are pushed down.
    """
    shared_filters = (
        values[0] if len(set(values)) == 1 else None
        for values in zip(*lookups.values())
    )
    totals = _aggregate_by_label(model, model.facts_labelled(*shared_filters))

    def build_result(shape: str, *arguments: str | None) -> Column:
        matches = F.lit(True)
        for name, label in zip(LOOKUP_ARGUMENTS, arguments):
            matches &= F.col(name) == F.lit(label) if label else F.lit(True)
        total, count = (
            F.sum(F.when(matches, F.col(name)))
            for name in ("price_total", "price_count")
        )
        return F.struct(
            F.lit(shape).alias("shape"),
            F.try_divide(total, count).alias("average_price"),
            (F.count_if(matches) >= int(any(arguments))).alias("has_row"),
        )

    results = F.array(
        *(build_result(shape, *arguments) for shape, arguments in lookups.items())
    )
    return (
        totals.agg(results.alias("all"))
        .select(F.inline("all"))
        .where("has_row")
        .drop("has_row")
    )


def with_lookup_key(requests: DataFrame) -> DataFrame:
    """Add the `LOOKUP_KEY` columns from the two arguments, converting empty strings to null."""
    return requests.withColumns(
        {
            key_col: F.nullif(argument, F.lit(""))
            for key_col, argument in zip(LOOKUP_KEY, LOOKUP_ARGUMENTS)
        }
    )


def request_shape() -> Column:
    """Classify a request by its arguments: 'both', 'neighbourhood', 'room_type' or 'neither'."""
    has_neighbourhood, has_room_type = (
        F.col(argument) != "" for argument in LOOKUP_ARGUMENTS
    )
    return (
        F.when(has_neighbourhood & has_room_type, "both")
        .when(has_neighbourhood, "neighbourhood")
        .when(has_room_type, "room_type")
        .otherwise("neither")
    )


def build_price_lookup(listings: DataFrame) -> DataFrame:
    """Compute `average_price` and `listing_count` for every lookup key that matches a listing."""
    return _build_lookup_cube(
        listings.where(has_required_labels())
        .groupBy(*LOOKUP_ARGUMENTS)
        .agg(*price_totals())
    )


def build_price_lookup_from_model(model: Model) -> DataFrame:
    """Build the same table as `build_price_lookup` from a model."""
    return _build_lookup_cube(_aggregate_by_label(model, model.facts))


def answer_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Join distinct requests to `build_price_lookup` output. Misses get count 0 and a null price."""
    keyed_requests = with_lookup_key(
        requests.select("request_id", *LOOKUP_ARGUMENTS).distinct()
    )
    return (
        join_lookup(keyed_requests, answers, LOOKUP_KEY, "left")
        .fillna(0, "listing_count")
        .drop(*LOOKUP_KEY)
    )


def find_unanswered_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the requested lookup keys that have no price, with the `reason` and request count."""
    request_counts = (
        with_lookup_key(requests)
        .groupBy(*LOOKUP_KEY)
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    unanswered = join_lookup(request_counts, answers, LOOKUP_KEY, "left").where(
        F.isnull("average_price")
    )
    reasons = []
    for key_col, argument in zip(LOOKUP_KEY, LOOKUP_ARGUMENTS):
        known_labels = (
            answers.select(key_col)
            .distinct()
            .withColumn(f"known_{argument}", F.lit(True))
        )
        unanswered = join_lookup(unanswered, known_labels, [key_col], "left")
        is_unknown = F.isnotnull(key_col) & F.isnull(f"known_{argument}")
        reasons.append(F.when(is_unknown, f"unknown_{argument}"))
    reasons.append(
        F.when(F.isnull("listing_count"), "no_listings").otherwise("no_prices")
    )
    return unanswered.select(
        *(
            F.coalesce(key_col, F.lit("")).alias(name)
            for key_col, name in zip(LOOKUP_KEY, LOOKUP_ARGUMENTS)
        ),
        F.coalesce(*reasons).alias("reason"),
        "request_count",
    )


def suggest_names(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Suggest the closest known name within two edits, if any, for each unknown neighbourhood.

    Names are compared by their spelling key. Ties in edit distance are broken by the highest
    listing count, then by name in ascending order.
    """
    has_name = F.col("neighbourhood") != ""
    normalised_name = spelling_key("neighbourhood").alias("text")
    listing_counts = (
        listings.where(has_required_labels() & has_name)
        .groupBy("neighbourhood")
        .count()
    )
    known = materialise(listing_counts.select("*", normalised_name))
    requested = requests.where(has_name).groupBy("neighbourhood")
    requested = requested.agg(F.count_distinct("request_id").alias("request_count"))
    unknown = materialise(
        drop_matching(requested, known, ["neighbourhood"]).select("*", normalised_name)
    )
    tie_breakers = [F.desc("count"), "suggestion"]
    spellings = top_k(
        known.toDF("suggestion", "count", "known"), ["known"], tie_breakers, 1
    )
    candidates = fuzzy_match_texts(
        unknown.select("text").distinct(), known.select("text").distinct()
    )
    best_matches = top_k(
        join_lookup(candidates, spellings, ["known"]),
        ["asked"],
        ["distance", *tie_breakers],
        1,
    )
    suggestions = join_lookup(
        unknown, best_matches.withColumnRenamed("asked", "text"), ["text"], "left"
    )
    return suggestions.select(
        "neighbourhood", "request_count", "suggestion", "distance"
    )


def _aggregate_by_label(model: Model, facts: DataFrame) -> DataFrame:
    totals = facts.groupBy("neighbourhood_id", "room_type_id").agg(*price_totals())
    with_neighbourhoods = join_lookup(
        totals, model.dimensions.neighbourhoods, ["neighbourhood_id"]
    )
    return join_lookup(
        with_neighbourhoods, model.dimensions.room_types, ["room_type_id"]
    )


def _build_lookup_cube(totals: DataFrame) -> DataFrame:
    return (
        totals.withColumnsRenamed(dict(zip(LOOKUP_ARGUMENTS, LOOKUP_KEY)))
        .cube(*LOOKUP_KEY)
        .agg(*merged_price_totals())
        .select(*LOOKUP_KEY, average_price(), "listing_count")
    )
