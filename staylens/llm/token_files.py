"""Compressed binary storage for token ids, with random access.

The token ids of all documents form one stream, ordered by `doc_id` and split into fixed-size
*blocks*. Each block is transposed into planes, one per byte or bit of an id, and each plane is
compressed as one zstandard frame. The high-order planes are nearly constant, so they compress to
almost nothing regardless of vocabulary size.

A store is a directory with two parts:

- `planes/*.bin` holds the concatenated frames. Each file starts on a document and block boundary.
- `index/` is a Parquet table with one row per file. `start` and `n_tokens` give the file's range in
  the stream, `frame_ends` the end byte offset of each frame, and `doc_ids` and `doc_tokens` its
  documents. The index is written last, so a store without one is incomplete.
"""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunks,
    to_list_array,
    to_byte_buffer,
)
from staylens.llm.columns import sanitized_text
from staylens.llm.tokenizing import CHUNK_BYTES, ID_BYTES, ID_TYPE, Encoder
from staylens.operators.windows import SortedGroups
from staylens.sources.blobs import resolve_path, open_file
from staylens.sources.folders import Folder
from staylens.sources.scratch import materialise

BLOCK_TOKENS = 1 << 16
FILE_TOKENS = 1 << 22

_FILE_COLUMNS = (
    "file string, n_tokens bigint, block_tokens int, plane_bits int, frame_ends array<bigint>, "
    "doc_ids array<bigint>, doc_tokens array<bigint>"
)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    plane_bits: int = 8,
    block_tokens: int = BLOCK_TOKENS,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize all documents into a new store of byte planes, or bit planes if `plane_bits` is 1.

    Null `doc_id` values sort first. Rows with duplicate ids are all written, ordered by text hash.
    A file rolls over after the document that brings it to `file_tokens`. Each task attempt writes
    its own files, and the index references only those from the attempt that Spark accepted.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    store = Folder(docs.sparkSession, folder)
    if store.holds("index"):
        raise FileExistsError(f"{store.path} already holds token files")
    Folder(docs.sparkSession, f"{store.path}/planes").create()
    root = store.path
    encoder = Encoder(tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_path(root)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        encoded = _encode_batches(batches, encoder)
        for file_number, batch in enumerate(
            _rebatch_by_file(encoded, file_tokens * ID_BYTES)
        ):
            data, offsets = to_byte_buffer(batch["ids"])
            file_name = f"planes/{partition_id:06}-{file_number:05}-{attempt_id}.bin"
            with filesystem.open_output_stream(f"{base_path}/{file_name}") as stream:
                frames = _compress(data.view(ID_TYPE), block_tokens, plane_bits)
                frame_ends = np.cumsum([stream.write(frame) for frame in frames])
            entry = {
                "task": partition_id,
                "number": file_number,
                "file": file_name,
                "n_tokens": len(data) // ID_BYTES,
                "block_tokens": np.int32(block_tokens),
                "plane_bits": np.int32(plane_bits),
                "frame_ends": frame_ends,
                "doc_ids": to_list_array(batch["doc_id"], [0, len(batch)])[0],
                "doc_tokens": np.diff(offsets) // ID_BYTES,
            }
            yield pa.record_batch({column: [value] for column, value in entry.items()})

    # Sort before tokenizing, because texts are smaller to shuffle than their token ids.
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_docs = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    sorted_docs = sorted_docs.withColumn("text", sanitized_text())
    files = materialise(
        sorted_docs.mapInArrow(
            write_partition, f"task bigint, number bigint, {_FILE_COLUMNS}"
        )
    )
    sorted_files = SortedGroups.of(
        files.withColumn("stream", F.lit(0)), ["stream"], ["task", "number"]
    )
    index = sorted_files.with_running_totals({"end": F.col("n_tokens")}).rows()
    index = index.withColumn("start", F.col("end") - F.col("n_tokens"))
    index.drop("stream", "task", "number", "end").write.parquet(f"{root}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's file index."""
    return spark.read.schema(f"{_FILE_COLUMNS}, start bigint").parquet(
        f"{folder}/index"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents as `doc_id`, `start` (stream offset), `n_tokens` and `ids`."""

    def read_file_documents(root: str, entry: dict) -> dict:
        offsets = sizes_to_offsets(entry["doc_tokens"])
        return {
            "doc_id": pa.array(entry["doc_ids"], pa.int64()),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(
                _read_ids(root, entry, 0, entry["n_tokens"]), offsets
            ),
        }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _read_indexed_files(
        read_index(spark, folder), folder, read_file_documents, schema
    )


def read_span(spark: SparkSession, folder: str, start: int, end: int) -> DataFrame:
    """Read the token range `[start, end)` as one row of `start` and `ids` per overlapping file.

    Only the blocks that overlap the range are fetched and decompressed.
    """

    def read_overlap(root: str, entry: dict) -> dict:
        low = max(start - entry["start"], 0)
        high = min(end - entry["start"], entry["n_tokens"])
        ids = _read_ids(root, entry, low, high)
        return {"start": [entry["start"] + low], "ids": [ids.tobytes()]}

    file_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(file_end, F.lit(end))
    entries = read_index(spark, folder).where(overlaps).drop("doc_ids", "doc_tokens")
    return _read_indexed_files(
        entries, folder, read_overlap, "start bigint, ids binary"
    )


def _read_indexed_files(
    entries: DataFrame,
    folder: str,
    read_file: Callable[[str, dict], dict],
    columns: str,
) -> DataFrame:
    """Repartition index entries across tasks, each of which reads its files one at a time."""
    spark = entries.sparkSession
    root = Folder(spark, folder).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_struct_array():
                yield pa.record_batch(read_file(root, entry.as_py()))

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(n_partitions).mapInArrow(read_partition, columns)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[pa.RecordBatch]:
    """Tokenize batches in the writer process, so token ids never pass through the JVM."""
    for batch in batches:
        offset = 0
        for texts in chunks(batch["text"].cast(pa.string()), CHUNK_BYTES, len(batch)):
            doc_ids = batch["doc_id"].slice(offset, len(texts))
            yield pa.record_batch({"doc_id": doc_ids, "ids": encoder.encode(texts)})
            offset += len(texts)
            pa.default_memory_pool().release_unused()


def _rebatch_by_file(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into one batch per output file."""
    buffered, remaining_bytes = [], file_bytes
    for batch in batches:
        while batch.num_rows:
            _, offsets = to_byte_buffer(batch["ids"])
            n_rows = min(int(np.searchsorted(offsets, remaining_bytes)), batch.num_rows)
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - offsets[n_rows]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], file_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _compress(ids: np.ndarray, block_tokens: int, plane_bits: int) -> Iterator[bytes]:
    """Yield each block's compressed frames, least significant plane first."""
    compressor = zstandard.ZstdCompressor(write_checksum=True)
    for start in range(0, len(ids), block_tokens):
        planes = (
            ids[start : start + block_tokens].view(np.uint8).reshape(-1, ID_BYTES).T
        )
        if plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        yield from (compressor.compress(plane.tobytes()) for plane in planes)


def _read_ids(root: str, entry: dict, start: int, end: int) -> np.ndarray:
    """Read the token ids in `[start, end)` from one file, with offsets relative to its first id."""
    block_size = entry["block_tokens"]
    frames_per_block = 8 * ID_BYTES // entry["plane_bits"]
    frame_offsets = [0, *entry["frame_ends"]]
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = []
    with open_file(f"{root}/{entry['file']}") as file:
        for block in range(start // block_size, -(-end // block_size)):
            offsets = frame_offsets[
                block * frames_per_block : (block + 1) * frames_per_block + 1
            ]
            data = file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                data[low - offsets[0] : high - offsets[0]]
                for low, high in pairwise(offsets)
            )
            planes = np.stack(
                [np.frombuffer(decompress(frame), np.uint8) for frame in frames]
            )
            if entry["plane_bits"] == 1:
                n_tokens = min(block_size, entry["n_tokens"] - block * block_size)
                bits = np.unpackbits(planes, axis=1, count=n_tokens)
                planes = np.packbits(bits, axis=0, bitorder="little")
            blocks.append(planes.T.ravel().view(ID_TYPE))
    return np.concatenate(blocks)[start % block_size :][: end - start]
