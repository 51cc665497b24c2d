"""Operator contract tests for empty tables, null and duplicate rows, and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import (
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    queries,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
)
from staylens.llm.tokenizing import vocabulary_path, with_token_ids
from staylens.sources.scratch import create_scratch_folder
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text

QUERIES = [
    queries.toxicity_scores,
    queries.language_predictions,
    queries.packed_pieces,
    queries.benchmark_leaks,
    queries.secret_spans,
    queries.token_budgets,
    queries.frequent_line_removal,
    queries.token_file_roundtrip,
    queries.near_duplicate_components,
    queries.quality_verdicts,
    corpus_pipeline.run,
]

# Output and intermediate column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"score lang_pred ids start length offset sequence_id rank count secrets prefix_counts".split(),
    *"n_lines kept_text N_WORDS kept label stratum slack similarity words width node group".split(),
    *"key_id key_hash _key_id _lookup__key_id _fields _row _slack _lexed row shard".split(),
    *["a.b", "two words"],
]


def make_labels(docs):
    return docs.selectExpr(
        "doc_id", "int(doc_id % 2) AS toxic", "int(doc_id % 2) AS quality"
    )


def judge_quality(docs):
    measures_df = quality.with_quality_measures(docs)
    return quality.apply_quality_rules(
        measures_df, quality.calibrate_cutoffs(measures_df, make_labels(docs))
    )


def flag_leaks(docs):
    items = documents(docs.sparkSession, [random_text(1, 20)]).toDF("item_id", "text")
    return decontamination.flag_leaks(docs, decontamination.find_leaks(docs, items))


def write_and_read(docs):
    output_dir = create_scratch_folder(docs.sparkSession).path
    token_files.write_tokens(
        docs, output_dir, vocabulary_path(queries.TRAINING_TOKENIZER)
    )
    return token_files.read_documents(docs.sparkSession, output_dir)


def pack(docs):
    tokenized = with_token_ids(docs, vocabulary_path(queries.TRAINING_TOKENIZER))
    return packing.pack_pieces(packing.split_into_pieces(tokenized)).drop("ids")


COLUMN_ADDING_OPERATORS = {
    "toxicity": lambda docs: toxicity.train(docs, make_labels(docs)).score(docs),
    "language": lambda docs: language.train(docs).predict(docs),
    "leaks": flag_leaks,
    "secrets": secret_scan.find_secrets,
    "prefix counts": lambda docs: token_counts.with_prefix_counts(
        docs, vocabulary_path(queries.COUNTING_TOKENIZER)
    ),
    "lines": lambda docs: line_dedup.drop_frequent_lines(
        docs, line_dedup.index_lines(docs, 2), 2, 0
    ),
    "quality": judge_quality,
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "packing": pack,
    "token files": write_and_read,
    "near copies": near_dedup.drop_near_duplicates,
}


def run_concurrently(*actions):
    with ThreadPoolExecutor(len(actions)) as pool:
        return list(pool.map(lambda action: action().drop("text").toArrow(), actions))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_ignores_and_preserves_extra_columns(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 70),
        random_text(1, 70),
        random_text(2, 70),
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, None]
    docs = documents(spark, texts, ids, lang=["en", None] * (len(texts) // 2))
    # These bytes are deliberately invalid UTF-8.
    docs = docs.union(spark.sql("SELECT 60L, string(X'61FF20C3'), 'de'"))
    wide_docs = docs.withColumns(
        {column: F.lit("mine") for column in CONFLICTING_COLUMNS}
    )
    baseline, actual = run_concurrently(
        lambda: OPERATORS[name](docs), lambda: OPERATORS[name](wide_docs)
    )
    assert_same_rows(actual.select(baseline.column_names), to_tuples(baseline))
    if name in COLUMN_ADDING_OPERATORS:
        assert len(baseline) == len(texts) + 1
        for column in CONFLICTING_COLUMNS:
            is_overwritten = column.lower() in baseline.column_names
            assert is_overwritten or actual[column].to_pylist() == ["mine"] * len(
                baseline
            )


def test_empty_tables_return_empty_results(spark, small_data, tmp_path):
    for name in queries.TABLES:
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    for result in run_concurrently(
        *(lambda query=query: query(spark, str(tmp_path)) for query in QUERIES)
    ):
        assert len(result) == 0 and result.schema.field("doc_id").type == pa.int64()
