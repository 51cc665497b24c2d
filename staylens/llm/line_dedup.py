"""Remove boilerplate lines that occur in many documents, such as menus and footers.

Text is split on line feeds. A line's *key* is the line with leading and trailing ASCII whitespace
stripped and A-Z lowercased; only a 128-bit hash of the key is shuffled. Keys are hash-partitioned
into shards. Within each shard, a minimal perfect hash maps every key to a slot in two arrays:
fingerprints and document counts. Documents probe these arrays, which avoids joining on lines and
reassembling the text afterwards.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from staylens.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    segment_sums,
    to_struct_array,
)
from staylens.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    document_key,
    map_text_chunks,
    select_keyed_texts,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from staylens.llm.perfect_hash import PerfectHash
from staylens.operators.joins import join_lookup
from staylens.sources.scratch import materialise

MIN_DOCUMENTS = 10
SHARD_KEYS = 1 << 18
BROADCAST_BYTES = 128 << 20

_RESULT = "struct<n_lines bigint, n_dropped bigint, kept_text string>"
_SHARD_COLUMNS = "shard bigint, level_words array<bigint>, words binary, fingerprints binary, counts binary"


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the line keys that occur in at least `min_documents` documents.

    `shards` has one row per non-empty shard, out of `n_shards`. `n_bytes` is their total size.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_documents: int


def index_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = 1,
    shard_keys: int = SHARD_KEYS,
) -> LineIndex:
    """Build a document frequency index of the line keys with at least `min_chars` code points.

    Keys in fewer than `min_documents` documents are not stored, and lookups for them fail the
    fingerprint check; pass 1 to index all keys. A key is counted once per row, so duplicate rows
    count separately. The index uses about 12.4 bytes per key.
    """
    key_counts = materialise(
        docs.select(F.inline(_distinct_key_hashes(min_chars)))
        .groupBy("locator", "fingerprint")
        .count()
        .where(F.col("count") >= min_documents)
    )
    n_shards = key_counts.count() // shard_keys + 1
    by_shard = key_counts.withColumn(
        "shard", F.pmod("locator", F.lit(n_shards))
    ).groupBy("shard")
    shards = materialise(by_shard.applyInArrow(_Shard.build, _SHARD_COLUMNS))
    shard_bytes = F.length("words") + F.length("fingerprints") + F.length("counts")
    n_bytes = shards.agg(F.zeroifnull(F.sum(shard_bytes))).first()[0]
    return LineIndex(shards, n_shards, n_bytes, min_documents)


def drop_frequent_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = MIN_DOCUMENTS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every occurrence of the lines found in at least `min_documents` documents.

    Adds `n_lines`, `n_dropped` and the filtered `kept_text`. An empty text counts as one empty
    line, and a text with all its lines removed becomes empty. An index of up to `broadcast_bytes`
    is broadcast. For a larger index, line hashes are shuffled to the shards, with the same result.
    """
    if min_documents < index.min_documents:
        raise ValueError(
            f"the index lacks the lines of under {index.min_documents} documents"
        )
    if index.n_bytes > broadcast_bytes:
        return _probe_with_shuffle(docs, index, min_documents)
    n_shards = index.n_shards
    broadcast_shards = docs.sparkSession.sparkContext.broadcast(
        index.shards.toArrow().to_pylist()
    )
    shard_cache: dict[int, _Shard] = {}

    def is_frequent(keys: np.ndarray) -> np.ndarray:
        if not shard_cache:
            shard_cache.update(
                (row["shard"], _Shard.from_row(row)) for row in broadcast_shards.value
            )
        counts = np.zeros(len(keys), np.int64)
        shard_ids = keys[:, 0] % n_shards
        for shard_id in shard_cache.keys() & set(shard_ids.tolist()):
            counts[shard_ids == shard_id] = shard_cache[shard_id].count(
                keys[shard_ids == shard_id]
            )
        return counts >= min_documents

    return with_struct_fields(
        docs, map_text_chunks(lambda texts: _drop_lines(texts, is_frequent), _RESULT)
    )


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe the index with a cogroup, salting probes and replicating shards to bound group size."""
    probes = materialise(
        select_keyed_texts(docs)
        .select(*DOCUMENT_KEY_COLUMNS, F.inline(_distinct_key_hashes()))
        .withColumn("shard", F.pmod("locator", F.lit(index.n_shards)))
        .withColumn("salt", F.hash(F.monotonically_increasing_id()))
    )
    slice_counts = materialise(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / SHARD_KEYS).alias("n"))
    )
    salted_probes = join_lookup(probes, slice_counts, ["shard"]).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "locator",
        "fingerprint",
        "shard",
        "pmod(salt, n) AS slice",
    )
    replicated_shards = join_lookup(index.shards, slice_counts, ["shard"]).selectExpr(
        *index.shards.columns, "explode(sequence(0, n - 1)) AS slice"
    )

    def filter_frequent(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        counts = np.zeros(probe_table.num_rows, np.int64)
        for row in shard_table.to_pylist():
            counts = _Shard.from_row(row).count(_key_matrix(probe_table))
        return probe_table.filter(counts >= min_documents).select(
            [*DOCUMENT_KEY_COLUMNS, "fingerprint"]
        )

    frequent_col = unique_column_name(docs, "frequent")
    matches = (
        salted_probes.groupBy("shard", "slice")
        .cogroup(replicated_shards.groupBy("shard", "slice"))
        .applyInArrow(
            filter_frequent, probes.select(*DOCUMENT_KEY_COLUMNS, "fingerprint").schema
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("fingerprint").alias(frequent_col))
    )

    def drop_matched_lines(texts: pa.Array, fingerprints: pa.Array) -> pa.Array:
        frequent_fingerprints = fingerprints.flatten().to_numpy()
        return _drop_lines(
            texts, lambda keys: np.isin(keys[:, 1], frequent_fingerprints)
        )

    result = F.arrow_udf(drop_matched_lines, _RESULT)(sanitized_text(), frequent_col)
    return with_struct_fields(attach(docs, document_key(), matches), result).drop(
        frequent_col
    )


@dataclass(frozen=True)
class _Shard:
    """A perfect hash and the arrays that it indexes. Keys are rows of (locator, fingerprint)."""

    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build(counted: pa.Table) -> pa.Table:
        keys = _key_matrix(counted)
        perfect_hash = PerfectHash.of(keys.view(np.uint64))
        slot_order = np.argsort(perfect_hash.slots(keys.view(np.uint64)))
        counts = np.minimum(counted["count"].to_numpy(), np.iinfo("<u4").max).astype(
            "<u4"
        )
        row = {
            "shard": counted["shard"][0].as_py(),
            "level_words": perfect_hash.level_words,
            "words": perfect_hash.words.tobytes(),
            "fingerprints": keys[slot_order, 1].astype("<i8").tobytes(),
            "counts": counts[slot_order].tobytes(),
        }
        return pa.Table.from_pylist([row])

    @classmethod
    def from_row(cls, row: dict) -> Self:
        perfect_hash = PerfectHash(
            np.frombuffer(row["words"], "<u8"), row["level_words"]
        )
        fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        return cls(perfect_hash, fingerprints, np.frombuffer(row["counts"], "<u4"))

    def count(self, keys: np.ndarray) -> np.ndarray:
        slots = self.perfect_hash.slots(keys.view(np.uint64))
        return self.counts[slots] * (
            (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        )


def _key_matrix(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["locator"].to_numpy(), rows["fingerprint"].to_numpy()])


def _split_lines(texts: pa.StringArray) -> Iterator[list[bytes]]:
    return (text.split(b"\n") for text in texts.cast(pa.binary()).to_pylist())


def _hash_keys(keys: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<i8").reshape(-1, 2)


def _normalize_line(line: bytes) -> bytes:
    """Strip and lowercase a line. `bytes` methods only affect ASCII, as line keys require."""
    return line.strip().lower()


def _distinct_key_hashes(min_chars: int = 0) -> Column:
    """Hash each text's distinct line keys that have at least `min_chars` code points."""

    def hash_distinct_keys(texts: pa.StringArray) -> pa.ListArray:
        keys_per_doc = [
            [
                key
                for key in dict.fromkeys(map(_normalize_line, lines))
                if len(key.decode()) >= min_chars
            ]
            for lines in _split_lines(texts)
        ]
        hashes = _hash_keys(key for keys in keys_per_doc for key in keys)
        fields = to_struct_array(locator=hashes[:, 0], fingerprint=hashes[:, 1])
        return to_list_array(fields, sizes_to_offsets(list(map(len, keys_per_doc))))

    return map_text_chunks(
        hash_distinct_keys, "array<struct<locator bigint, fingerprint bigint>>"
    )


def _drop_lines(
    texts: pa.StringArray, is_frequent: Callable[[np.ndarray], np.ndarray]
) -> pa.StructArray:
    lines_per_doc = list(_split_lines(texts))
    offsets = sizes_to_offsets(list(map(len, lines_per_doc)))
    drop_mask = is_frequent(
        _hash_keys(_normalize_line(line) for lines in lines_per_doc for line in lines)
    )
    keep_mask = (~drop_mask).tolist()
    filtered_texts = [
        b"\n".join(compress(lines, keep_mask[start:end]))
        for lines, (start, end) in zip(lines_per_doc, pairwise(offsets))
    ]
    return to_struct_array(
        n_lines=np.diff(offsets),
        n_dropped=segment_sums(drop_mask, offsets),
        kept_text=pa.array(filtered_texts, pa.binary()).view(pa.string()),
    )
