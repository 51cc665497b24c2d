"""Fuzzy join on texts within an edit distance of two, without comparing all pairs.

Each text is split into a few segments. Two edits change at most two segments, so the text gets one
blocking key for each pair of omitted segments (the pigeonhole principle, as in Li et al.,
"Pass-Join", 2011). The query side generates the same keys for every possible length change of those
two segments. The number of keys is independent of text length, and each key covers most of the text.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDIT_DISTANCE = 2

_SEGMENTS = 8
_LENGTH_DELTAS = [
    list(deltas)
    for deltas in product(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDIT_DISTANCE
]


def fuzzy_match_texts(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return query (`asked`) and reference (`known`) texts with an edit `distance` of at most two.

    Distance is measured in code points. Both inputs must have distinct, non-null `text` values.
    """
    candidates = (
        _with_blocking_keys(query_df, _LENGTH_DELTAS)
        .toDF("asked", "key")
        .join(_with_blocking_keys(reference_df, [[0, 0]]), "key")
    )
    return (
        candidates.withColumn(
            "distance", F.levenshtein("asked", "text", MAX_EDIT_DISTANCE)
        )
        .where("distance >= 0")
        .select("asked", F.col("text").alias("known"), "distance")
        .distinct()
    )


def _with_blocking_keys(texts: DataFrame, length_deltas: list[list[int]]) -> DataFrame:
    """Return one row per `text` and blocking key, for the given changes in segment length."""
    text = F.col("text")

    def build_key(omitted: Column, deltas: Column) -> Column:
        length = F.length(text) - deltas[0] - deltas[1]
        first, second = (
            [
                F.floor(length.cast("bigint") * (omitted[i] + end) / _SEGMENTS)
                for end in (0, 1)
            ]
            for i in (0, 1)
        )
        prefix = F.substring(text, 1, first[0])
        middle = F.substring(text, first[1] + deltas[0] + 1, second[0] - first[1])
        suffix = F.right(text, length - second[1])
        return F.xxhash64(length, omitted, prefix, middle, suffix)

    segment_pairs = F.lit([list(pair) for pair in combinations(range(_SEGMENTS), 2)])
    keys = F.transform(
        segment_pairs,
        lambda pair: F.transform(
            F.lit(length_deltas), lambda deltas: build_key(pair, deltas)
        ),
    )
    return texts.select(text, F.explode(F.array_distinct(F.flatten(keys))).alias("key"))
