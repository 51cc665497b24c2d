"""Tests that sequence packing preserves every token, respects capacity and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staylens.llm import packing, queries
from staylens.llm.tokenizing import with_token_ids
from tests.compare import assert_same_rows
from tests.llm.corpora import documents, random_text

PIECE_COLUMNS = "doc_id bigint, start bigint, length bigint"


def test_plan_fills_shortest_pack_first():
    patterns = packing.plan_patterns({7: 1, 6: 2, 3: 1, 1: 3}, capacity=10)
    assert {(pattern.runs, pattern.packs) for pattern in patterns} == {
        (((6, 1), (3, 1)), 1),
        (((7, 1), (1, 1)), 1),
        (((6, 1), (1, 1), (1, 1)), 1),
    }


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_assigns_each_piece_once_for_any_histogram(histogram):
    patterns = packing.plan_patterns(histogram, capacity=32)
    assigned_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * n_pieces for length, n_pieces in pattern.runs)
            <= 32
        )
        for length, n_pieces in pattern.runs:
            assigned_counts[length] += n_pieces * pattern.packs
    assert assigned_counts == histogram and len(patterns) <= 3 * 32
    assert sum(pattern.packs for pattern in patterns if pattern.filled <= 16) <= 1


def test_pieces_are_contiguous_within_documents_and_sequences(
    spread, odd_corpus, odd_texts, encode
):
    pieces = queries.packed_pieces(spread, odd_corpus).collect()
    token_ids = {
        doc_id: np.array(encode(text), "<u4") for doc_id, text in odd_texts.items()
    }
    doc_lengths, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) == 1024
    )
    assert seq_lengths.total() > 0.98 * 1024 * len(seq_lengths)


def test_sequences_contain_piece_tokens_followed_by_padding(
    spark, tokenizer_path, encode
):
    texts = [random_text(seed, seed % 5) for seed in range(30)]
    pieces = packing.split_into_pieces(
        with_token_ids(documents(spark, texts), tokenizer_path), 32
    )
    tokens_by_doc = defaultdict(list)
    for row in packing.build_sequences(
        packing.pack_pieces(pieces, 32), 32, pad_id=70_000
    ).collect():
        *parts, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [70_000] * (32 - sum(row.lengths))
        for doc_id, part in zip(row.doc_ids, parts):
            tokens_by_doc[doc_id] += part.tolist()
    assert tokens_by_doc == dict(enumerate(map(encode, texts)))


def test_breaks_ties_by_doc_id_and_packs_duplicate_rows(spread):
    pieces = spread.createDataFrame(
        [(i, 0, 2) for i in (9, 3, 3, None, 1)], PIECE_COLUMNS
    )
    packed = packing.pack_pieces(pieces, capacity=5).select(
        "doc_id", "sequence_id", "offset"
    )
    assert_same_rows(packed, [(None, 0, 0), (1, 0, 2), (3, 1, 0), (3, 1, 2), (9, 2, 0)])


def test_rejects_pieces_with_invalid_lengths(spark):
    pieces = spark.createDataFrame(
        [(1, 0, length) for length in (None, 0, 5, 6)], PIECE_COLUMNS
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(pieces, capacity=5)
