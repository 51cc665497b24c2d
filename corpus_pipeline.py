"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last return documents with the same columns as their input. `data_dir` contains the tables
in `staylens.llm.queries.TABLES`. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontamination, line_dedup, near_dedup, packing, quality
from staylens.llm.queries import TRAINING_TOKENIZER, read_table
from staylens.llm.tokenizing import vocabulary_path, with_token_ids
from staylens.sources.scratch import materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all with null or empty text."""
    with_metrics = quality.with_quality_measures(
        _select_with_row_struct(docs, "doc_id", "text", "lang")
    )
    calibration = quality.calibrate_cutoffs(
        with_metrics, read_table(spark, data_dir, "labels")
    )
    return (
        quality.apply_quality_rules(with_metrics, calibration)
        .where("kept")
        .select("row.*")
    )


def remove_frequent_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines found in at least ten documents. All rows are kept; null text becomes empty."""
    line_index = line_dedup.index_lines(docs)
    cleaned = line_dedup.drop_frequent_lines(
        _select_with_row_struct(docs, "text"), line_index
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("kept_text").cast("bigint"))
    return cleaned.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row (lowest id) per cluster."""
    return near_dedup.drop_near_duplicates(
        docs, near_dedup.SimilarityConfig.at_least(80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Other rows with the same id are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.drop_leaks(docs, leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece with its token ids and position.

    An empty text yields only the end-of-text token.
    """
    tokenized = with_token_ids(docs, vocabulary_path(TRAINING_TOKENIZER))
    return packing.pack_pieces(packing.split_into_pieces(tokenized))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_frequent_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that protects all input columns from being overwritten."""
    return docs.select(F.struct("*").alias("row"), *columns)
