"""Relational constraint checks that return violations, since Parquet enforces no constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import drop_matching


def primary_key_violations(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return null or duplicate key values, with their `row_count` and any extra aggregates."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"), *extra_aggs)
        .where(F.isnull(key) | (F.col("row_count") > 1))
    )


def foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows with no matching parent, ignoring rows with a null in any key column."""
    return drop_matching(
        child_df.dropna(subset=list(keys)), parent_df.select(*keys).distinct(), keys
    )


def dependency_violations(df: DataFrame, determinant: str, dependent: str) -> DataFrame:
    """Return non-null determinants that map to multiple dependent values, counting null as a value.

    The result includes `value_count` and `row_count` for each determinant.
    """
    return (
        df.where(F.isnotnull(determinant))
        .groupBy(determinant, dependent)
        .count()
        .groupBy(determinant)
        .agg(F.count("*").alias("value_count"), F.sum("count").alias("row_count"))
        .where(F.col("value_count") > 1)
    )
