"""Readers for the input tables, stored in a single folder as `<name>.parquet`."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from staylens.schema import INPUT_TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def empty_table(spark: SparkSession, column_types: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column names and types."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]
    return single_row(spark).selectExpr(*null_exprs).limit(0)


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).drop("id")
