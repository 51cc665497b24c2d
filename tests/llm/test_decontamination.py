"""Tests for benchmark contamination detection and sliding-window SimHash fingerprints."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from staylens.llm import decontamination, queries, simhash
from tests.compare import assert_same_rows
from tests.llm.corpora import index_by_doc_id, documents, replace_words, random_text

WIDTHS = (3, 7, 11, 15, 23, 31, 47)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def weighted_similarity(left: str, right: str) -> float:
    left_bigrams, right_bigrams = (
        {f"{a} {b}" for a, b in zip(w, w[1:])} for w in (words(left), words(right))
    )
    return sum(map(len, left_bigrams & right_bigrams)) / sum(
        map(len, left_bigrams | right_bigrams)
    )


def brute_force_best_match(item: str, text: str) -> tuple[float, int, int]:
    """Return the similarity, length and start of the best-matching excerpt across all offsets."""
    item_words, doc_words = words(item), words(text)
    spans = [
        (max(start, 0), start + len(item_words))
        for start in range(1 - len(item_words), len(doc_words))
    ]
    similarity, length, negated_start = max(
        (
            weighted_similarity(item, " ".join(doc_words[start:end])),
            len(doc_words[start:end]),
            -start,
        )
        for start, end in spans
    )
    return similarity, length, -negated_start


def test_fingerprint_is_bitwise_majority_of_window(spark):
    rng = np.random.default_rng(0)
    rows = [rng.integers(-(2**63), 2**63, size) for size in (0, 2, 3, 47, 70)]
    expected = []
    for row_id, features in enumerate(rows):
        bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
        for width in WIDTHS:
            for start in range(0, len(features) - width + 1, 3):
                majority = np.packbits(
                    2 * bits[start : start + width].sum(axis=0) > width
                )
                expected.append((row_id, start, width, int(majority.view(np.int64)[0])))
    features_df = spark.createDataFrame(
        pa.table({"row": range(len(rows)), "features": rows})
    )
    windows = simhash.window_fingerprints(features_df, WIDTHS, stride=3)
    assert_same_rows(windows.drop("features"), expected)


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 9])
def test_error_masks_match_at_least_one_block_within_radius(radius):
    rng = random.Random(radius)
    error_masks = set(simhash.block_error_masks(radius))
    for _ in range(5_000):
        difference = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(
            difference >> shift & 0xFFFF in error_masks for shift in range(0, 64, 16)
        )


def test_finds_exact_copies_at_any_length_and_offset(spread):
    items = [random_text(length, length) for length in [*range(7, 60), 700]]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(5)]
    texts = [
        f"{random_text(9_000, offset)} ({items[item_id].upper().replace(' ', ',\n')})"
        + " more" * (item_id % 2)
        for item_id, offset in cases
    ]
    docs = documents(
        spread, [*texts, *(random_text(1_000 + i, 200) for i in range(50))]
    )
    leaks = decontamination.find_leaks(
        docs, benchmark(spread, items), index_rows=200_000
    )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "first_word", "similarity"),
        [
            (doc_id, item_id, offset, 1.0)
            for doc_id, (item_id, offset) in enumerate(cases)
        ],
    )


@pytest.mark.parametrize(
    "least, index_rows", [(0.5, 2_000_000), (0.3, 2_000_000), (0.8, 100)]
)
def test_edited_copy_detection_matches_brute_force(spark, least, index_rows):
    rng, cases = random.Random(0), []
    items = [
        random_text(length, length) for length in (*range(15, 22), 25, 30, 40, 50, 60)
    ]
    for item_id, n_edits, offset, edit_type in product(
        range(len(items)), range(1, 5), range(4), range(3)
    ):
        edited = items[item_id].split()
        for position in sorted(rng.sample(range(len(edited)), n_edits), reverse=True):
            edited[position : position + 1] = [
                ["changed"],
                [],
                ["added", edited[position]],
            ][edit_type]
        cases.append(
            (
                item_id,
                " ".join(
                    [
                        random_text(100, offset),
                        *edited,
                        random_text(101, rng.randrange(6)),
                    ]
                ),
            )
        )
    docs = documents(spark, [text for _, text in cases])
    leaks = decontamination.find_leaks(
        docs, benchmark(spark, items), min_similarity=least, index_rows=index_rows
    )
    actual = leaks.select(
        "doc_id", "item_id", "similarity", "n_words", "first_word"
    ).collect()
    best = [
        (i, item_id, *brute_force_best_match(items[item_id], text))
        for i, (item_id, text) in enumerate(cases)
    ]
    expected = [match for match in best if match[2] >= least]
    assert len(actual) == len(expected)
    assert sorted(map(tuple, actual)) == expected


def test_flag_leaks_handles_edits_single_lines_and_edge_case_items(spark):
    item = random_text(1, 40)
    question = random_text(2, 12)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E14)))
    items = [
        item,
        item,
        f"{question}\n{random_text(3, 30)}",
        cjk_text,
        None,
        "",
        "far too short",
    ]
    cases = {
        **{replace_words(item, position): [0, 1] for position in range(40)},
        question: [2],
        cjk_text: [3],
        " ".join(item.split()[:18]): [],
        " ".join(reversed(item.split())): [],
        "far too short": [],
    }
    texts = [f"{random_text(4, 21)} {text} {random_text(5, 30)}" for text in cases]
    docs = documents(spark, texts)
    leaks = decontamination.find_leaks(docs, benchmark(spark, items))
    flagged = decontamination.flag_leaks(docs, leaks).select(
        "doc_id", "item_ids", "contaminated"
    )
    assert_same_rows(
        flagged,
        [(i, item_ids, bool(item_ids)) for i, item_ids in enumerate(cases.values())],
    )
    for leak in leaks.where("item_id = 0").collect():
        excerpt = " ".join(words(texts[leak.doc_id])[leak.first_word :][: leak.n_words])
        assert (
            0.8 < leak.similarity == pytest.approx(weighted_similarity(item, excerpt))
        )


def test_finds_short_items_and_lines_at_any_offset(spark):
    short_items = [random_text(n, n) for n in range(2, 7)]
    lines = [random_text(20 + n, n) for n in range(4, 11)]
    items = benchmark(
        spark, [*short_items, *(f"{line}\n{random_text(50, 40)}" for line in lines)]
    )
    cases = list(product(enumerate([*short_items, *lines]), range(4)))
    texts = [
        f"{random_text(60, offset)} {passage} {random_text(61, 9)}"
        for (_, passage), offset in cases
    ]
    docs = documents(
        spark, [*texts, replace_words(short_items[-1], 0), replace_words(lines[0], 3)]
    )
    for min_words, options in (4, {}), (2, {"min_words": 2}):
        leaks = decontamination.find_leaks(docs, items, **options)
        actual = leaks.select("doc_id", "item_id", "first_word").collect()
        expected = [
            (doc_id, item_id, offset)
            for doc_id, ((item_id, passage), offset) in enumerate(cases)
            if len(words(passage)) >= min_words
        ]
        assert len(actual) == len(expected)
        assert sorted(map(tuple, actual)) == expected


def test_drop_leaks_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    item = random_text(1, 20)
    clean = random_text(2, 20)
    docs = documents(
        spark, [item, item, clean, item, clean, clean], [1, 1, 1, None, None, 0]
    )
    leaks = decontamination.find_leaks(
        docs, documents(spark, [item], [None]).toDF("item_id", "text")
    )
    assert_same_rows(
        decontamination.drop_leaks(docs, leaks), [(i, clean) for i in (1, None, 0)]
    )


def test_query_flags_only_documents_containing_benchmark_items(
    spark, odd_corpus, odd_texts
):
    items = dict(queries.read_table(spark, odd_corpus, "benchmark").collect())
    normalized = {
        item_id: f" {' '.join(words(item))} " for item_id, item in items.items()
    }
    rows = index_by_doc_id(queries.benchmark_leaks(spark, odd_corpus))
    assert rows.keys() == odd_texts.keys() and any(
        row["contaminated"] for row in rows.values()
    )
    for doc_id, text in odd_texts.items():
        text = f" {' '.join(words(text))} "
        assert rows[doc_id]["item_ids"] == sorted(
            i for i, item in normalized.items() if item in text
        )


def test_corpus_scan_uses_codegen_without_python_udfs(spark, small_data, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = queries.read_table(session, small_data, "documents")
    items = queries.read_table(session, small_data, "benchmark")
    passages = decontamination._build_passages(items, decontamination.MIN_SIMILARITY)
    probes = decontamination._document_shingles(docs)
    decontamination._find_candidate_hits(
        probes, decontamination._build_shingle_index(passages), passages
    ).explain("codegen")
    plan = capsys.readouterr().out
    assert "Python" not in plan and "SortMergeJoin" not in plan
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8_000
