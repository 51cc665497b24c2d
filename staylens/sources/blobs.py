"""Direct file I/O on executors, for cases with no suitable Spark source or sink."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import register_pickle_by_value
from staylens.sources.folders import Folder

register_pickle_by_value(__name__)

# Hadoop URI schemes mapped to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_LISTING_BATCH_SIZE = 1000


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified Hadoop path for random-access reads."""
    filesystem, file_path = resolve_path(path)
    return filesystem.open_input_file(file_path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder recursively on executors, returning each file's `name`, `path` and `length`.

    Unlike Spark's built-in file listing, this includes empty and hidden files.
    """
    root_uri = Folder(spark, folder).path

    def expand_folders(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root_path = resolve_path(root_uri)
            for batch in batches:
                yield batch.filter(batch["length"].is_valid())
                for name in batch["name"].filter(batch["length"].is_null()).to_pylist():
                    entry_rows = (
                        {
                            "name": posixpath.relpath(entry.path, root_path),
                            "length": entry.size,
                        }
                        for entry in _entries(
                            filesystem, f"{root_path}/{name}".rstrip("/"), recursive
                        )
                        if entry.is_file or not recursive
                    )
                    for chunk in batched(entry_rows, _LISTING_BATCH_SIZE):
                        yield pa.RecordBatch.from_pylist(list(chunk), batch.schema)

        return entries_df.mapInArrow(expand_partition, "name string, length bigint")

    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "bigint(NULL) AS length"
    )
    top_level_df = expand_folders(root_df, recursive=False).repartition(
        spark.sparkContext.defaultParallelism
    )
    return expand_folders(top_level_df, recursive=True).withColumn(
        "path", F.concat(F.lit(f"{root_uri}/"), "name")
    )


def write_files(files_df: DataFrame, folder: str) -> int:
    """Write each row's binary `content` to `folder/<file>`, and return the number of files.

    Each file is written to a temporary path and renamed when complete, so failed or duplicate task
    attempts are safe. Null content produces an empty file.
    """
    target = Folder(files_df.sparkSession, folder)
    target.create()
    root_uri = target.path

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = resolve_path(root_uri)
        for batch in batches:
            for name, content in zip(batch["file"].to_pylist(), batch["content"]):
                parent = posixpath.dirname(f"{root_path}/{name}")
                temp_path = f"{parent}/_unfinished-{uuid.uuid4().hex}"
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer() or b"")
                filesystem.move(temp_path, f"{root_path}/{name}")
            yield pa.record_batch({"written": [batch.num_rows]})

    counts_df = files_df.select("file", "content").mapInArrow(
        write_partition, "written bigint"
    )
    return counts_df.agg(F.zeroifnull(F.sum("written"))).first()[0]


def _entries(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local paths use `os.scandir` because Arrow lists eagerly."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, recursive=recursive)
        )
        return
    with os.scandir(folder) as dir_entries:
        for entry in (
            filesystem.get_file_info(dir_entry.path) for dir_entry in dir_entries
        ):
            if entry.type != fs.FileType.NotFound:
                yield entry
            if recursive and entry.type == fs.FileType.Directory:
                yield from _entries(filesystem, entry.path, recursive)
