"""Split ZIP archives and CSV files of any size into record-aligned blocks.

All readers return `BLOCK_SCHEMA`: the block's `source`, its `block_no` within that source, and its
`text`. Block 0 contains the header. A null `text` marks an unreadable source, and a null `block_no`
marks a hidden file that was skipped. Python only decompresses and splits; the JVM parses blocks in
parallel, even when they all come from one file. Results do not depend on block boundaries.
"""

import codecs
import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import register_pickle_by_value
from staylens.sources.blobs import list_files, open_file

register_pickle_by_value(__name__)

BLOCK_SCHEMA = "source string, block_no bigint, text string"

# Approximate size of a text block.
BLOCK_BYTES = 4 << 20

# Maximum size of a single value in Arrow and the JVM.
LONGEST_VALUE_BYTES = 2**31 - 2**20

# Flush buffered blocks once their combined size reaches this threshold.
_BATCH_BYTES = 1 << 18

# Python strings use up to four bytes per character, so blocks stay encoded and are validated in
# chunks of this size.
_DECODED_BYTES = 1 << 16

# Matches text with no unterminated quoted field. As in the CSV parser, a quote only opens a quoted
# field when it is the field's first character.
_CLOSED = re.compile(rb'(?:[^"]++|(?<=[^,\n])"|"(?:[^"]++|"")*+")*+')

Block = tuple[int | None, bytes | None]


class ReadError(Exception):
    """Raised when an input file cannot be read but is not known to be corrupt. Fails the job."""


def unzip_blocks(archives_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split each archive's first member into blocks, given its `source` and binary `content`."""

    def read_archive(source: str, content: bytes | None) -> Iterator[Block]:
        return enumerate(
            _read_first_member(pa.BufferReader(content or b""), block_bytes)
        )

    return _read_blocks(
        archives_df.select(F.col("source").cast("string"), "content"), read_archive
    )


def zip_folder_blocks(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the first member of each archive in a folder tree. `source` is the relative path."""

    def read_archive(source: str, path: str | None) -> Iterator[Block]:
        if path is None:
            yield None, None
            return
        with open_file(path) as file:
            yield from enumerate(_read_first_member(file, block_bytes))

    # Without this shuffle, each task would hold two Python workers (listing and decompression),
    # and all archives in a subfolder would be processed by the task that listed them.
    num_partitions = spark.sparkContext.defaultParallelism
    files_df = (
        _list_input_files(spark, folder)
        .select("source", "path")
        .repartition(num_partitions, "source")
    )
    return _read_blocks(files_df, read_archive)


def csv_folder_blocks(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read each CSV file in a folder tree in parallel byte ranges. `source` is the relative path.

    Fields may contain newlines, so a range's initial quote state cannot be determined in isolation.
    A first pass computes the end state for both cases, and a window propagates it through the file.
    """

    @F.udf("struct<if_outside int, if_inside int, blank boolean>", useArrow=True)
    def scan_quote_state(
        path: str | None, start: int, length: int
    ) -> tuple[int, int, bool]:
        if start + block_bytes >= length:
            return 0, 0, False
        with io.BufferedReader(open_file(path)) as file:
            lines = _read_range_lines(file, start, block_bytes)
        return (
            int(_ends_inside_quotes(lines)),
            int(_ends_inside_quotes(b'"' + lines)),
            _is_blank(lines),
        )

    def read_range(
        source: str, path: str | None, start: int, quoted: bool, number: int
    ) -> list[Block]:
        if path is None:
            return [(None, None)]
        with io.BufferedReader(open_file(path)) as file:
            content = _read_range_records(file, start, block_bytes, quoted)
        try:
            return [(number, _validate_utf8(content))]
        except UnicodeDecodeError:
            return [(number, None)]

    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes)
    )
    # Range rows are tiny but expensive to process, so set the partition count explicitly.
    num_partitions = spark.sparkContext.defaultParallelism
    scanned_df = (
        _list_input_files(spark, folder)
        .withColumn("start", F.explode(start_offsets))
        .repartition(num_partitions, "source", "start")
        .withColumn(
            "ending", scan_quote_state.asNondeterministic()("path", "start", "length")
        )
        .select("source", "path", "start", "ending.*")
    )
    ranges_df = _with_quote_state(scanned_df).select(
        "source", "path", "start", "quoted", "number"
    )
    return _read_blocks(
        ranges_df.repartition(num_partitions, "source", "start"), read_range
    )


def _list_input_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files, with a null `path` for temporary or internal ones (`_` or `.` prefix)."""
    is_visible = ~F.col("source").rlike("(^|/)[_.]")
    return (
        list_files(spark, folder)
        .withColumnRenamed("name", "source")
        .withColumn("path", F.when(is_visible, F.col("path")))
        .withColumn("length", F.when(is_visible, F.col("length")).otherwise(0))
    )


def _with_quote_state(ranges_df: DataFrame) -> DataFrame:
    """Number the non-blank ranges and flag those that start inside a quoted field.

    Each range preserves the quote state, toggles it, or resets it to a fixed value. A range's
    initial state is therefore the state after the last reset, inverted once per subsequent toggle.
    """
    source_window = Window.partitionBy("source").orderBy("start")
    preceding_window = source_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_outside = F.col("if_outside")
    end_if_inside = F.col("if_inside")
    toggle_count = F.col("flips")
    last_reset = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside + toggle_count),
        ignorenulls=True,
    )
    return (
        ranges_df.where("NOT blank")
        .withColumn(
            "flips", F.count_if(end_if_outside > end_if_inside).over(preceding_window)
        )
        .withColumn(
            "quoted",
            (F.zeroifnull(last_reset.over(preceding_window)) + toggle_count) % 2 == 1,
        )
        .withColumn("number", F.count("*").over(preceding_window))
    )


def _read_blocks(rows: DataFrame, read_fn: Callable[..., Iterable[Block]]) -> DataFrame:
    """Apply `read_fn` to each row and return its blocks, buffering only a few per task."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            try:
                yield from ((row["source"], *block) for block in read_fn(**row))
            except ReadError as error:
                raise ReadError(f"cannot read {row['source']}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for block in iter_blocks(batches):
            buffer.append(block)
            size += len(block[0] or "") + len(block[2] or b"")
            if size >= _BATCH_BYTES:
                yield _to_record_batch(buffer)
                buffer, size = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    return rows.mapInArrow(read_partition, BLOCK_SCHEMA)


def _to_record_batch(blocks: Iterable[tuple]) -> pa.RecordBatch:
    sources, block_numbers, texts = zip(*blocks)
    return pa.record_batch(
        {
            "source": pa.array(sources, pa.string()),
            "block_no": pa.array(block_numbers, pa.int64()),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )


class _ArchiveReader(io.RawIOBase):
    """Seekable file wrapper that distinguishes storage errors from archive corruption."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("the archive points to before its start")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = self._size - self._position
        size = remaining if size < 0 else min(size, remaining)
        try:
            content = self._file.read_at(size, self._position) if size > 0 else b""
        except OSError as error:
            raise ReadError(error) from error
        self._position += len(content)
        return content


def _read_first_member(file: pa.NativeFile, block_bytes: int) -> Iterator[bytes | None]:
    """Yield blocks from an archive's first member. On corrupt input, yield None and stop."""
    stream = _ArchiveReader(file)
    try:
        with zipfile.ZipFile(stream) as archive, archive.open(
            archive.infolist()[0]
        ) as member:
            lines, is_blank = (
                _read_lines(member, block_bytes).removeprefix(codecs.BOM_UTF8),
                True,
            )
            while lines:
                if not _is_blank(lines):
                    is_blank = False
                    yield _validate_utf8(_completed(lines, member))
                lines = _read_lines(member, block_bytes)
            if is_blank:
                yield b""
    except (ReadError, MemoryError):
        raise
    except Exception:
        # Decompressors can raise almost any exception type on corrupt or encrypted input.
        yield None


def _read_range_lines(file: BinaryIO, start: int, length: int) -> bytes:
    """Read the line after each newline in a byte range, plus the first line if `start` is 0."""
    if start == 0:
        return _read_lines(file, length).removeprefix(codecs.BOM_UTF8)
    file.seek(start)
    skipped = file.readline(length)
    return _read_lines(file, length - len(skipped)) if skipped.endswith(b"\n") else b""


def _read_range_records(
    file: BinaryIO, start: int, length: int, in_quotes: bool
) -> bytes:
    """Read the complete records that start in the lines assigned to a byte range."""
    lines = io.BytesIO(_read_range_lines(file, start, length))
    while in_quotes and (line := lines.readline()):
        in_quotes = _ends_inside_quotes(b'"' + line)
    return _completed(lines.read(), file)


def _read_lines(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes, then continue to the end of the line."""
    return _identity(stream.read(size) + stream.readline(LONGEST_VALUE_BYTES))


def _completed(lines: bytes, stream: BinaryIO) -> bytes:
    """Extend `lines`, which must start at a record boundary, until its last record is complete."""
    if not _ends_inside_quotes(lines):
        return lines
    records, in_quotes = bytearray(lines), True
    while in_quotes and (line := _read_lines(stream, 0)):
        records += line
        in_quotes = _ends_inside_quotes(b'"' + line)
        _identity(records)
    return bytes(records)


def _validate_utf8(content: bytes) -> bytes:
    """Return `content` unchanged, or raise `UnicodeDecodeError` if it is not valid UTF-8."""
    decoder = codecs.getincrementaldecoder("utf-8")()
    for start in range(0, len(content), _DECODED_BYTES):
        decoder.decode(content[start : start + _DECODED_BYTES])
    decoder.decode(b"", final=True)
    return content


def _ends_inside_quotes(lines: bytes) -> bool:
    return not _CLOSED.fullmatch(lines)


def _is_blank(lines: bytes) -> bool:
    return bool(re.fullmatch(rb"(?:\r?\n)*+\r?", lines))


def _identity(content: bytes) -> bytes:
    if len(content) >= LONGEST_VALUE_BYTES:
        raise ReadError(f"a record has not ended after {LONGEST_VALUE_BYTES} bytes")
    return content
