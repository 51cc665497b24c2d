"""Document labels and the train/holdout split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return whether a document is in the 25% evaluation holdout. Null ids are never held out."""
    return F.crc32(F.col("doc_id").cast("string")).bitwiseAND(3).eqNullSafe(2)


def deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one row per `doc_id` with a boolean `label`, true if any of its labels is 1.

    Rows with a null `doc_id` or a null in `label_col` are ignored.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).isNotNull()
    )
    label = F.max(F.col(label_col).cast("int") == 1).alias("label")
    return valid_labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        label
    )
