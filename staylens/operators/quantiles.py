"""Exact quantiles for groups of any size.

Spark's `percentile` collects each group's distinct values in one task, and `percentile_approx` does
not interpolate. This module derives quantiles from the cumulative counts of the sorted values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.windows import SortedGroups
from staylens.sources.scratch import materialise


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    count_name: str = "value_count",
) -> DataFrame:
    """Return the keys, value count and named quantiles of each group with non-null values.

    Quantile q of n sorted values lies at position q * (n - 1), interpolated linearly. Nulls are
    ignored. If `keys` is empty, the whole table is treated as one group.
    """
    group_keys = list(keys) or ["_everything"]
    value_counts = materialise(
        df.where(F.isnotnull(value_column))
        .withColumn("_everything", F.lit(0))
        .groupBy(*group_keys, value_column)
        .agg(F.count("*").alias("_repeats"))
    )
    cumulative_counts = (
        SortedGroups.of(value_counts, group_keys, [value_column])
        .with_total(count_name, F.col("_repeats"))
        .with_running_totals({"_end": F.col("_repeats")})
        .rows()
    )

    def quantile_position(quantile: float) -> Column:
        return (F.col(count_name) - 1) * float(quantile)

    def value_at(index: Column) -> Column:
        contains_index = (F.col("_end") - F.col("_repeats") <= index) & (
            index < F.col("_end")
        )
        return F.max(F.when(contains_index, F.col(value_column))).cast("double")

    def interpolate(quantile: float) -> Column:
        position = quantile_position(quantile)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    quantile_columns = [
        interpolate(quantile).alias(name) for name, quantile in quantiles.items()
    ]
    return (
        cumulative_counts.groupBy(*group_keys, count_name)
        .agg(*quantile_columns)
        .drop("_everything")
    )
