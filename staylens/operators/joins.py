"""Join helpers that tolerate skewed keys.

Spark broadcasts a side when its size is under `spark.sql.autoBroadcastJoinThreshold` and shuffles
it otherwise; only `bloom_prefilter` forces a broadcast, of bounded size. The left side may contain
hot keys. The right side must have a bounded number of rows per key.

Spark only knows the size of an aggregate after it has started shuffling the other side. If that
side is wide, `materialise` the aggregate first.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

# Maximum size of the `bloom_prefilter` filter, in 64-bit words (8 MiB).
_BLOOM_FILTER_WORDS = 1 << 20

# Limits on the values collected and range predicates generated by `build_pushdown_filter`.
_MAX_COLLECTED_VALUES = 10_000
_MAX_RANGES = 32


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` using null-safe equality.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come
    directly from a shuffle. A lookup that was just aggregated by the join key would skip that
    shuffle, leaving the hot key in a single task. The null-safe comparison partitions differently
    from the aggregation, which restores the shuffle and enables the skew join optimisation.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_summary_columns(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row using a scalar subquery."""
    summary_struct = summary_df.select(F.struct(*summary_df.columns)).scalar()
    return df.withColumn("_overall", summary_struct).select(*df.columns, "_overall.*")


def keep_matching(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in `keys_df` (semi join). With few keys, this acts as a scan filter."""
    return join_lookup(df, keys_df.select(*keys), keys, "left_semi")


def drop_matching(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is in `keys_df` (anti join)."""
    return join_lookup(df, keys_df.select(*keys), keys, "left_anti")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Uses a blocked Bloom filter with both bits of a key in one word. The false positive rate is
    about 1 in 1,000 for one million keys and 1 in 12 for ten million. The key columns must have
    the same types on both sides.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod({hash_sql} >> 12, {_BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(
        f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >> 6) & 63))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def build_pushdown_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate that matches every value of `column` in `keys_df`.

    Integral and double columns get a few ranges, split at the largest gaps between values. With
    very many values, only the minimum and maximum are used, since finer ranges would skip little.
    """
    value = F.col(column)
    if not isinstance(keys_df.schema[column].dataType, IntegralType | DoubleType):
        return F.lit(True)
    distinct_df = keys_df.select(column).where(value.isNotNull()).distinct()
    values = (
        distinct_df.orderBy(column)
        .limit(_MAX_COLLECTED_VALUES)
        .toArrow()[column]
        .to_numpy()
    )
    if len(values) == _MAX_COLLECTED_VALUES:
        return value.isNull() | value.between(
            values[0].item(), keys_df.agg(F.max(value)).first()[0]
        )
    split_indices = (
        np.sort(np.argsort(np.diff(values.astype(float)))[1 - _MAX_RANGES :]) + 1
    )
    predicate = value.isNull()
    for range_values in filter(len, np.split(values, split_indices)):
        predicate |= value.between(range_values[0].item(), range_values[-1].item())
    return predicate


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    combined_df = dfs[0]
    for df in dfs[1:]:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def explode_alternatives(*alternatives: dict[str, Column]) -> Column:
    """Build a generator column that expands each row to one row per alternative in a single scan."""
    return F.inline(
        F.array(
            *(
                F.struct(*(value.alias(name) for name, value in alternative.items()))
                for alternative in alternatives
            )
        )
    )
