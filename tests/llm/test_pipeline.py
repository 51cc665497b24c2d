"""Tests that each corpus pipeline stage removes exactly the content it targets."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm.queries import TABLES
from staylens.sources.scratch import materialise
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, replace_words, random_text

BENCHMARK_ITEM = random_text(900, 25)
CLEAN_DOCS = {i: random_text(i, 120) for i in range(12)} | {
    12: random_text(12, 90_000),
    None: random_text(13, 60),
}
NEAR_DUPLICATE_DOCS = {20: replace_words(CLEAN_DOCS[3], 60), 21: CLEAN_DOCS[4].upper()}
CONTAMINATED_DOCS = {
    30: f"{random_text(30, 40)} {BENCHMARK_ITEM} {random_text(31, 40)}"
}
LOW_QUALITY_DOCS = dict(enumerate([*EDGE_CASE_TEXTS, "spam " * 100], start=40))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("pipeline")
    with_footer = [
        (i, f"{text}\nAll rights reserved")
        for i, text in (CLEAN_DOCS | NEAR_DUPLICATE_DOCS).items()
    ]
    texts = [
        *with_footer,
        with_footer[0],
        *CONTAMINATED_DOCS.items(),
        *LOW_QUALITY_DOCS.items(),
    ]
    tables = {
        "documents": [(i, text, None, None, None) for i, text in texts],
        "labels": [(1, 1, None), (None, None, None)],
        "benchmark": [(0, BENCHMARK_ITEM), (None, None)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(2).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, corpus) -> list:
    extra_columns = [
        "kept",
        "n_words",
        "kept_text",
        "row",
        "_row",
        "rank",
        "similarity",
        "key_id",
    ]
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = [docs.withColumns({name: F.lit("mine") for name in extra_columns})]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], corpus)))
    return results


def test_each_stage_drops_only_targeted_documents(results):
    ids_by_stage = [
        {row.doc_id for row in result.select("doc_id").collect()} for result in results
    ]
    dropped_ids = [before - after for before, after in pairwise(ids_by_stage)]
    assert dropped_ids == [
        set(LOW_QUALITY_DOCS),
        set(),
        set(NEAR_DUPLICATE_DOCS),
        set(CONTAMINATED_DOCS),
        set(),
    ]


def test_deduplicates_clean_documents_strips_footer_and_preserves_columns(results):
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    expected = [
        (i, text, None, None, len(text), *["mine"] * 8)
        for i, text in CLEAN_DOCS.items()
    ]
    assert_same_rows(results[-2], expected)


def test_run_packs_tokens_of_clean_documents(spark, corpus, results, encode):
    pieces = corpus_pipeline.run(spark, corpus)
    assert_same_rows(pieces, to_tuples(results[-1]))
    expected = [(i, len(encode(text))) for i, text in CLEAN_DOCS.items()]
    assert_same_rows(pieces.groupBy("doc_id").sum("length"), expected)
