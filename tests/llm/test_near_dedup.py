"""Tests for near-duplicate clustering, validated against an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylens.llm import group_links, queries
from staylens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import documents, replace_words, random_text, run_sql, table

STRICT_SIMILARITY = SimilarityConfig.at_least(85)


def test_query_matches_reference_sql(spread, odd_corpus, odd_documents):
    expected = run_sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL, odd_documents)
    assert_same_rows(
        queries.near_duplicate_components(spread, odd_corpus), to_tuples(expected)
    )


@pytest.mark.parametrize(
    "loose_blocks", [1_000, 1], ids=["block with block", "by rare shingles"]
)
def test_components_match_reference_sql_for_multi_block_groups(
    spread, monkeypatch, loose_blocks
):
    monkeypatch.setattr(group_links, "MOST_LOOSE_BLOCKS", loose_blocks)
    rng = random.Random(0)
    base_text = random_text(1, 150)
    chain_words = random_text(2, 400).split()
    near_threshold = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(1, 4)), mark=f"{i}x"
        )
        for i in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    shared_passage = [
        f"{random_text(3, 80)} {random_text(100 + i, 5 + i % 20)}" for i in range(60)
    ]
    texts = [base_text] * 30 + near_threshold + chain + shared_passage
    rng.shuffle(texts)
    expected = run_sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL, table(texts))
    assert 50 < sum(expected["kept"].to_pylist()) < 120
    assert_same_rows(
        find_near_duplicates(documents(spread, texts), STRICT_SIMILARITY, 8),
        to_tuples(expected),
    )


def test_templated_pages_avoid_all_pairs_comparison(spread):
    n_comparisons = spread.sparkContext.accumulator(0)

    class CountingSimilarityConfig(SimilarityConfig):
        def compare_sets(self, nodes):
            is_linked = SimilarityConfig.compare_sets(self, nodes)
            return lambda row, candidates: n_comparisons.add(
                len(candidates)
            ) or is_linked(row, candidates)

    # Pairwise page similarity is 83%. The last two texts narrowly match the first two pages.
    pages = [f"{random_text(1, 104)} {random_text(100 + i, 10)}" for i in range(400)]
    pages[:2] = f"{pages[0]} {random_text(2, 5)}", f"{pages[1]} end"
    texts = [
        *pages,
        f"{pages[0]} {random_text(3, 20)}",
        replace_words(pages[1], *range(106, 115)),
    ]
    counting_config = CountingSimilarityConfig(**vars(STRICT_SIMILARITY))
    duplicates = find_near_duplicates(
        documents(spread, texts), counting_config, 8
    ).where("NOT kept")
    assert_same_rows(duplicates.select("doc_id", "component_id"), [(400, 0), (401, 1)])
    assert len(texts) < n_comparisons.value < 10 * len(texts)


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_allowed(spark):
    words = random_text(1, 104).split()
    other_words = random_text(2, 104).split()
    at_threshold = " ".join(words[:89])
    below_threshold = " ".join(other_words[:88])
    rows = [
        (" ".join(words), None, 100, 4, False),
        (at_threshold.upper(), 4, 85, 4, True),
        (at_threshold, 9, 85, 4, False),
        (" ".join(other_words), 7, 100, 7, True),
        (" ".join(other_words), 7, 100, 7, True),
        (below_threshold, 9, 84, 9, True),
        ("alone", None, 1, None, True),
        ("", 1, 0, 1, True),
        (None, 2, 0, 2, True),
    ]
    docs = documents(spark, [row[0] for row in rows], [row[1] for row in rows])
    assert_same_rows(
        find_near_duplicates(docs, STRICT_SIMILARITY), [row[1:] for row in rows]
    )
    expected_docs = {(doc_id, text) for text, doc_id, *_, is_kept in rows if is_kept}
    assert_same_rows(drop_near_duplicates(docs, STRICT_SIMILARITY), expected_docs)


@pytest.mark.parametrize("percent", [70, 80, 85, 100])
def test_signatures_within_hamming_radius_share_a_key(spark, percent):
    similarity = SimilarityConfig.at_least(percent)
    rng = np.random.default_rng(percent)
    symbols = np.zeros((200, similarity.chunks, 8), np.uint8)
    for signature in symbols[1:]:
        # Worst case: two mismatches in every chunk but one.
        for n_mismatches, chunk in zip(
            [1, *[2] * len(signature)], rng.permutation(len(signature))
        ):
            signature[
                chunk, rng.choice(similarity.chunk_symbols, n_mismatches, replace=False)
            ] = 255
        assert np.count_nonzero(signature) == similarity.radius
    nodes = pa.table(
        {"node": range(200), "signature": list(symbols.view("<i8")[..., 0])}
    )
    keys = similarity.with_keys(
        similarity.split(spark.createDataFrame(nodes))
    ).collect()
    reference_keys = {row.key for row in keys if row.node == 0}
    assert len({row.node for row in keys if row.key in reference_keys}) == 200


def test_fully_connected_group_needs_about_one_comparison_per_node(spread):
    n_comparisons = spread.sparkContext.accumulator(0)

    def link_all(row: int, candidates: np.ndarray) -> np.ndarray:
        n_comparisons.add(len(candidates))
        return np.ones(len(candidates), bool)

    nodes = spread.range(3_000).toDF("node")
    members = nodes.withColumns({"group": F.lit(1).cast("bigint"), "load": F.lit(1)})
    assert (
        group_links.spanning_links(members, nodes, lambda _: link_all, 50).count()
        == 2_999
    )
    assert n_comparisons.value == 2_999
