"""Ranking and row numbering that avoid sorting a large group in a single task.

To number a table, it is range-partitioned into evenly sized partitions (slices), ignoring group
boundaries. Rows are numbered within each partition, then offset by the preceding partitions' sizes.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.joins import join_lookup, union_by_name
from staylens.operators.skew import split_skewed_groups
from staylens.sources.scratch import materialise

_SLICE = "_slice"
_POSITION = "_place"


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank` column.

    Spark limits each group to `k` rows per task before the shuffle, so skewed groups are safe.
    This applies up to `spark.sql.optimizer.windowGroupLimitThreshold`; for larger `k`, skewed
    groups are ranked across range partitions.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_row_number(rows, keys, order, "rank").where(F.col("rank") <= k)
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions count as oldest."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version_columns))
    ranked = rows.withColumn(_POSITION, F.row_number().over(latest_first))
    return ranked.where(F.col(_POSITION) == 1).drop(_POSITION)


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add consecutive global row numbers starting at 1. `order` must have no ties."""
    partitioned = materialise(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {_SLICE: F.spark_partition_id(), _POSITION: F.monotonically_increasing_id()}
        )
    )
    return partitioned.withColumn(
        name, F.col(_POSITION) + _slice_offset(partitioned)
    ).drop(_SLICE, _POSITION)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    size_name: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group size if `size_name` is given."""

    def select_output(df: DataFrame, number: Column, group_size: Column) -> DataFrame:
        size_columns = [group_size.alias(size_name)] if size_name else []
        return df.select(
            *rows.columns, number.cast("bigint").alias(name), *size_columns
        )

    non_skewed, skewed = split_skewed_groups(rows, keys)
    group_window = Window.partitionBy(*keys)
    row_number = F.row_number().over(group_window.orderBy(*order))
    result = select_output(non_skewed, row_number, F.count("*").over(group_window))
    if skewed is None:
        return result
    numbered = number_rows(skewed, [*keys, *order], name)
    group_stats = numbered.groupBy(*keys).agg(
        F.min(name).alias("_first"), F.count("*").alias("_size")
    )
    # Safe to broadcast: there is at most one skewed group per shuffle partition.
    with_stats = join_lookup(numbered, F.broadcast(group_stats), keys)
    return union_by_name(
        result,
        select_output(with_stats, F.col(name) - F.col("_first") + 1, F.col("_size")),
    )


def _slice_offset(partitioned: DataFrame) -> Column:
    """Return the offset from a row's position to its row number. Collects one row per partition."""
    # Partition 0 is written even when empty, so a single file must be partition 0.
    if len(partitioned.inputFiles()) == 1:
        return F.lit(1)
    partition_stats = sorted(
        partitioned.groupBy(_SLICE).agg(F.min(_POSITION), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][_SLICE] + 1)
    next_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    return F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(_SLICE)]
