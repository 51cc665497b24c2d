"""Pack documents into fixed-length training sequences with little padding.

Implements shortest-pack-first histogram packing (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The plan is built from the length histogram alone, so its size depends
on the sequence capacity rather than the corpus size. Pieces are assigned to its slots by rank.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.columns import unique_column_name
from staylens.llm.tokenizing import ID_BYTES
from staylens.operators.ordering import number_rows
from staylens.sources.scratch import materialise

SEQUENCE_TOKENS = 1024

_SLOT_COLUMNS = (
    "size",
    "first_rank",
    "end_rank",
    "per_pack",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """Layout of `packs` sequences with `filled` tokens each, as `runs` of (length, piece count)."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, n_pieces: int, packs: int) -> Self:
        """Return a pattern for `packs` sequences with `n_pieces` pieces of `length` appended."""
        return PackingPattern(
            self.filled + length * n_pieces, (*self.runs, (length, n_pieces)), packs
        )


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each document's `ids` into pieces of `capacity` tokens, plus one for any remainder.

    Returns only `doc_id`, `start`, `length`, `doc_tokens` and the piece's `ids`. Documents that fit
    in one sequence are never split, and those with null or empty ids produce no rows.
    """
    n_tokens = F.col("doc_tokens")
    start = F.col("start")
    return (
        tokenized.select(
            "doc_id", "ids", F.expr(f"length(ids) DIV {ID_BYTES} AS doc_tokens")
        )
        .where(n_tokens > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)))
        )
        .select(
            "doc_id",
            "start",
            F.least(n_tokens - start, F.lit(capacity)).alias("length"),
            "doc_tokens",
            F.substring("ids", start * ID_BYTES + 1, capacity * ID_BYTES).alias("ids"),
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Every `length` must be between 1 and `capacity`. Pieces of equal length are assigned in `doc_id`
    and `start` order, nulls first. Duplicate rows each get their own position.
    """
    row_id_col = unique_column_name(pieces, "row")
    indexed_pieces = materialise(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = indexed_pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, capacity))
    )
    sort_cols = ["length", "doc_id", "start", row_id_col]
    # The slot table is safe to broadcast because the capacity bounds its size.
    with_slots = number_rows(indexed_pieces.select(*sort_cols), sort_cols, "rank").join(
        F.broadcast(slots),
        F.expr("length = size AND rank >= first_rank AND rank < end_rank"),
    )
    assignments = with_slots.selectExpr(
        row_id_col,
        "first_sequence + (rank - first_rank) DIV per_pack AS sequence_id",
        "first_offset + (rank - first_rank) % per_pack * size AS offset",
    )
    return indexed_pieces.join(assignments, row_id_col).drop(row_id_col)


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns by assigning pieces, longest first, to the shortest existing packs.

    Pieces that fit no existing pack go into new packs, as many per pack as the capacity allows.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, 1, n_assigned))
            if n_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - n_assigned)
                )
            remaining -= n_assigned
        while remaining:
            per_pack = min(remaining, capacity // length)
            packs, remaining = divmod(remaining, per_pack)
            heapq.heappush(
                patterns, PackingPattern(0, (), 0).extended(length, per_pack, packs)
            )
    return sorted(patterns, reverse=True)


def build_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with padded `ids` and its pieces' `doc_ids` and `lengths`."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sorted_pieces = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece)).alias("all")
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sorted_pieces.select(
        "sequence_id",
        F.rpad(ids, capacity * ID_BYTES, padding).alias("ids"),
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map each run of each pattern to a range of piece ranks. Ranks start at 1, shortest first."""
    runs_by_length = defaultdict(list)
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in pattern.runs:
            runs_by_length[length].append(
                (pattern.packs, per_pack, first_sequence, offset)
            )
            offset += length * per_pack
        first_sequence += pattern.packs
    slots, rank = [], 1
    for length, runs in sorted(runs_by_length.items()):
        for packs, per_pack, sequence, offset in runs:
            end = rank + packs * per_pack
            slots.append(
                dict(
                    zip(_SLOT_COLUMNS, (length, rank, end, per_pack, sequence, offset))
                )
            )
            rank = end
    return pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
