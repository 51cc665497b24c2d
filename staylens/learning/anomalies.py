"""Frequency-based anomaly scoring for listings.

Each listing yields several observations, each a value in a context: price band given room type and
group, grid cell given area, and so on. The model is the frequency of each observation across all
listings. An observation's surprise measures, in bits, how much rarer it is than the most frequent
value in its context. This follows the histogram-based outlier score (Goldstein and Dengel, 2012),
but is conditioned on the context.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.numbers import bucket_index
from staylens.functions.text import title_words
from staylens.learning.features import log_bucket
from staylens.operators.joins import join_lookup
from staylens.schema import AREA_COLUMNS, LOCATION_COLUMNS
from staylens.sources.scratch import materialise

BASELINE_TABLE = "listing_norm"
FACETS = ["price", "location", "title", "reviews"]

# Observation specs: (facet, context columns, value columns).
_OBSERVATIONS = [
    ("price", ["room_type"], ["price_band"]),
    ("price", ["neighbourhood_group", "room_type"], ["price_band"]),
    ("location", ["neighbourhood_group"], ["map_square"]),
    ("location", AREA_COLUMNS, ["map_square"]),
    ("title", [], ["title_length"]),
    ("reviews", [], ["review_count"]),
    ("reviews", ["review_count"], ["review_rate", "was_reviewed"]),
]
_WORD_OBSERVATION = ("title", ["word"], ["room_type"])

_GRID_CELL_DEGREES = 0.1


def fit_baseline(listings: DataFrame) -> DataFrame:
    """Compute the `count` and `surprise` of each observation in the listings, keyed by its hash."""
    counts = materialise(
        _extract_observations(listings).groupBy("context", "observation").count()
    )
    max_counts = counts.groupBy("context").agg(F.max("count").alias("usual_count"))
    surprise = F.log2(F.col("usual_count") / F.col("count"))
    return join_lookup(counts, max_counts, ["context"]).withColumn("surprise", surprise)


def score(listings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Score the listings that `baseline` was fitted on.

    A facet's surprise is the maximum over its observations, `anomaly_score` is the sum over all
    facets, and `main_reason` is the facet with the largest contribution.
    """
    surprises = {facet: F.col(f"{facet}_surprise") for facet in FACETS}
    max_surprise_exprs = [
        F.max(F.when(F.col("facet") == index, F.col("surprise"))).alias(
            f"{facet}_surprise"
        )
        for index, facet in enumerate(FACETS)
    ]
    observations = join_lookup(
        _extract_observations(listings), baseline.drop("context"), ["observation"]
    )
    facet_scores = observations.groupBy("id").agg(*max_surprise_exprs)
    top_score = F.greatest(*surprises.values())
    reason = F.coalesce(
        *(F.when(value == top_score, facet) for facet, value in surprises.items())
    )
    return facet_scores.select(
        "id",
        sum(surprises.values()).alias("anomaly_score"),
        reason.alias("main_reason"),
        *surprises.values(),
    )


def _extract_observations(listings: DataFrame) -> DataFrame:
    binned_features = {
        "price_band": log_bucket("price"),
        "map_square": F.xxhash64(
            *(bucket_index(name, _GRID_CELL_DEGREES) for name in LOCATION_COLUMNS)
        ),
        "title_length": log_bucket("length(name)"),
        "review_count": log_bucket("number_of_reviews", 0.5),
        "review_rate": log_bucket("reviews_per_month", 0.5),
        "was_reviewed": F.isnotnull("last_review"),
    }
    # A null sentinel marks the listing-level row, so one pass yields word and listing observations.
    words = F.explode(F.array_append(title_words("name"), F.lit(None).cast("string")))
    listing_observations = F.array(
        *(_build_observation(*spec) for spec in _OBSERVATIONS)
    )
    observations = F.nvl2(
        "word", F.array(_build_observation(*_WORD_OBSERVATION)), listing_observations
    )
    exploded = listings.withColumns(binned_features).withColumn("word", words)
    return exploded.select("id", F.inline(observations))


def _build_observation(
    facet: str, context_cols: list[str], value_cols: list[str]
) -> Column:
    context_hash = F.xxhash64(
        F.lit(f"{value_cols} given {context_cols}"), *context_cols
    )
    return F.struct(
        F.lit(FACETS.index(facet)).alias("facet"),
        context_hash.alias("context"),
        F.xxhash64(context_hash, *value_cols).alias("observation"),
    )
