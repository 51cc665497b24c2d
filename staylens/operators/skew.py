"""Skew detection, so that only groups too large for one task incur the cost of being split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import drop_matching, keep_matching

# Session config key and default for the row count at which a group is considered skewed.
SKEW_THRESHOLD_SETTING = "spark.staylens.crowdedGroupRows"
SKEW_THRESHOLD_ROWS = 100_000

# Expected number of sampled rows for a group exactly at the skew threshold.
_SAMPLED_ROWS = 50


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-skewed and skewed groups. The latter is None if no group is skewed.

    Group sizes are estimated from a sample, which affects only how a group is processed, never its
    result. At most one key per shuffle partition is selected, since any remaining group is smaller
    than an average partition. This bounds the amount of data collected and broadcast.
    """
    spark = df.sparkSession
    threshold = int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(SKEW_THRESHOLD_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    largest_groups = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .where(F.col("count") >= fraction * threshold)
        .orderBy(F.desc("count"))
        .limit(int(spark.conf.get("spark.sql.shuffle.partitions")))
        .toArrow()
    )
    if largest_groups.num_rows == 0:
        return df, None
    skewed_keys = F.broadcast(spark.createDataFrame(largest_groups))
    return drop_matching(df, skewed_keys, keys), keep_matching(df, skewed_keys, keys)
