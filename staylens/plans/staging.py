"""Pre-load validation of staged string data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.casts import is_invalid, cast_or_null
from staylens.operators.constraints import primary_key_violations
from staylens.schema import LISTING_COLUMNS, LISTING_TYPES

# Candidate types for inference, narrowest first. The fallback is string.
INFERRED_TYPES = ["bigint", "double", "date"]


def find_id_violations(staging: DataFrame) -> DataFrame:
    """Return duplicate ids across all batches, compared as numbers, plus one row for missing ids."""
    ids = staging.where(~is_invalid("id", "bigint")).withColumn(
        "id", cast_or_null("id", "bigint")
    )
    violations = primary_key_violations(
        ids,
        "id",
        F.count_distinct("batch_id").alias("batch_count"),
        F.min("record_id").alias("first_record_id"),
    )
    violation = (
        F.when(F.isnull("id"), "null_id").otherwise("repeated_id").alias("violation")
    )
    return violations.withColumnRenamed("row_count", "record_count").select(
        violation, "*"
    )


def find_cast_errors(staging: DataFrame) -> DataFrame:
    """Return every staged value that is present but cannot be cast to its column's type."""
    errors = [
        F.when(
            is_invalid(name, data_type),
            F.struct(
                F.lit(name).alias("column_name"),
                "batch_id",
                F.col(name).alias("raw_value"),
                F.lit(data_type).alias("expected_type"),
            ),
        )
        for name, data_type in LISTING_TYPES.items()
        if data_type != "string"
    ]
    return staging.select("record_id", F.inline(F.array(*errors))).dropna(
        subset="column_name"
    )


def infer_types(staging: DataFrame, batch_column: str = "batch_id") -> DataFrame:
    """Count missing values and infer the narrowest type for the rest, per batch and column."""
    is_present = F.isnotnull("value")

    def can_cast_all(data_type: str) -> Column:
        return F.count(cast_or_null("value", data_type)) == F.count("value")

    inferred = F.when(F.count("value") == 0, "empty")
    for data_type in INFERRED_TYPES:
        inferred = inferred.when(can_cast_all(data_type), data_type)
    return (
        staging.unpivot(batch_column, LISTING_COLUMNS, "column_name", "value")
        .withColumn("value", cast_or_null("value", "string"))
        .groupBy(batch_column, "column_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~is_present).alias("missing_count"),
            inferred.otherwise("string").alias("inferred_type"),
        )
    )
