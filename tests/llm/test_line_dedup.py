"""Tests for frequent-line removal and the minimal perfect hash used for line lookups."""

import numpy as np
import pytest

from staylens.llm import line_dedup, queries
from staylens.llm.perfect_hash import PerfectHash
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import documents, run_sql


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 65, 50_000])
def test_hash_is_perfect_minimal_and_compact(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(np.vstack([keys, keys[:5]]))
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 64 * len(perfect_hash.words) <= 3 * size + 512
    assert set(perfect_hash.slots(~keys)) <= set(range(-1, size))


def test_query_matches_reference_sql(spread, odd_corpus, odd_documents):
    expected = run_sql(queries.FREQUENT_LINE_REMOVAL_SQL, odd_documents)
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(
        queries.frequent_line_removal(spread, odd_corpus), to_tuples(expected)
    )


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_drops_lines_whose_key_reaches_document_frequency_threshold(
    spread, broadcast_bytes
):
    expected = [
        ("Menu\nfirst\n\nmenu\nÉ", 5, 2, "first\n\nÉ"),
        (" \tMENU\r\ntwice\ntwice\n\né", 5, 1, "twice\ntwice\n\né"),
        ("menu\x0b", 1, 1, ""),
        ("menu\xa0\ntwice\né\n", 4, 0, "menu\xa0\ntwice\né\n"),
        *[("copied row", 1, 1, "")] * 3,
        (None, 1, 0, ""),
    ]
    docs = documents(
        spread, [text for text, *_ in expected], [1, 1, None, None, 2, 2, 2, 3]
    )
    index = line_dedup.index_lines(docs, min_documents=1, shard_keys=2)
    cleaned = line_dedup.drop_frequent_lines(docs, index, 3, broadcast_bytes)
    assert index.n_shards > 1
    assert_same_rows(cleaned.drop("doc_id"), expected)


def test_sharded_lookup_matches_broadcast_lookup(spread, odd_corpus, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 100)
    docs = queries.read_table(spread, odd_corpus, "documents")
    index = line_dedup.index_lines(docs, min_documents=2, min_chars=5, shard_keys=20)
    broadcast_result = line_dedup.drop_frequent_lines(docs, index, 2)
    assert (
        "Exchange"
        not in broadcast_result._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        line_dedup.drop_frequent_lines(docs, index, 2, 0), to_tuples(broadcast_result)
    )
    with pytest.raises(ValueError):
        line_dedup.drop_frequent_lines(docs, index, min_documents=1)
