"""Train/test split and feature encoding shared by the models."""

from collections.abc import Mapping

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import title_words

# Labelled listings whose id is divisible by this value are held out for testing.
HOLDOUT_MODULUS = 5


def with_split(
    listings: DataFrame, has_label: Column, unlabelled_split: str
) -> DataFrame:
    """Add `split`: 'train' or 'test' by id for labelled rows, and `unlabelled_split` otherwise."""
    labelled_split = F.when(F.col("id") % HOLDOUT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return listings.withColumn(
        "split", F.when(has_label, labelled_split).otherwise(unlabelled_split)
    )


def log_bucket(value: str, buckets_per_doubling: float = 1.0) -> Column:
    """Return the log-scale bucket of a SQL expression as a string.

    Zero, negative and null values each get their own bucket.
    """
    return F.expr(
        f"CASE WHEN {value} > 0 THEN string(floor(log2({value}) * {buckets_per_doubling}D)) "
        f"WHEN {value} = 0 THEN 'zero' WHEN {value} < 0 THEN 'negative' ELSE 'none' END"
    )


def with_token_features(
    listings: DataFrame, categoricals: Mapping[str, Column], num_features: int
) -> DataFrame:
    """Add `features`: title words and categorical features hashed into a fixed-size vector.

    Feature hashing needs no vocabulary, so model size does not grow with the data and unseen words
    or labels do not cause errors.
    """
    category_tokens = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in categoricals.items())
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        listings.withColumn("tokens", F.concat(title_words("name"), category_tokens))
    )
