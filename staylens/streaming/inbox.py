"""Stream Parquet deliveries from inbox directories and replay stored tables through them."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from staylens.schema import INPUT_TABLES, to_ddl
from staylens.sources.folders import Folder
from staylens.sources.tables import read_table, table_path
from staylens.streaming.sink import run_available_now


def read_inbox(
    spark: SparkSession, path: str, table: str, **options: str | int
) -> DataFrame:
    """Stream `path/<delivery>/*.parquet` with the schema of the named input table.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
    """
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table])).options(**options)
    return reader.option("recursiveFileLookup", True).parquet(str(path))


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., DataStreamWriter],
    destination: str,
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from stored input tables, passing it one stream per table.

    Rows arrive in their stored order, in roughly `num_batches` micro-batches. A rerun with the
    same `destination` reads only new files.
    """
    run_available_now(
        job(
            *(
                _stream_log(spark, data_dir, table, destination, num_batches)
                for table in tables
            )
        )
    )


def _stream_log(
    spark: SparkSession, data_dir: str, table: str, destination: str, num_batches: int
) -> DataFrame:
    """Stream a stored table, splitting its files if there are too few for one per micro-batch."""
    log_path = table_path(data_dir, table)
    inbox_root = Folder(spark, f"{destination}/inbox")
    num_files = _count_files(read_table(spark, data_dir, table))
    if not inbox_root.holds(f"{table}.json"):
        inbox_root.write_json(f"{table}.json", {"split": num_files < num_batches})
    # Use a glob pattern so that the file source also accepts a single file.
    source_path = f"{log_path[:-1]}[{log_path[-1]}]"
    # Reuse the first run's split decision, since the checkpoint tracks files by path.
    if inbox_root.read_json(f"{table}.json")["split"]:
        inbox = Folder(spark, f"{inbox_root.path}/{table}")
        _split_new_files_to_inbox(
            read_inbox(spark, source_path, table), inbox, num_batches
        )
        source_path = inbox.path
        num_files = _count_files(_scan_files(spark, inbox.path))
    return read_inbox(
        spark,
        source_path,
        table,
        maxFilesPerTrigger=max(math.ceil(num_files / num_batches), 1),
    )


def _split_new_files_to_inbox(
    stream_df: DataFrame, inbox: Folder, num_splits: int
) -> None:
    """Copy unprocessed input to the inbox as about `num_splits` files of consecutive rows."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not inbox.holds(str(batch_id)):
            staging_dir = f"_unfinished-{uuid.uuid4().hex}"
            writer = batch_df.write.option(
                "maxRecordsPerFile", math.ceil(batch_df.count() / num_splits)
            )
            writer.parquet(f"{inbox.path}/{staging_dir}")
            inbox.rename(staging_dir, str(batch_id))

    inbox.create()
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{inbox.path}/_checkpoint"
    )
    run_available_now(writer.foreachBatch(write_batch))


def _scan_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _count_files(df: DataFrame) -> int:
    """Count the input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())
