"""Corpus-level queries for each operator, exposed as functions of `(spark, data_dir)`.

`data_dir` contains the tables in `TABLES`, each stored as `<name>.parquet`. Queries return reports
with one row per document or piece, using digests in place of text and token ids. Vocabulary files
are loaded from the directory set by the `TOKENIZER_DIR` environment variable.

Queries that can be expressed in SQL have a `*_SQL` DuckDB reference implementation for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import (
    decontamination,
    language,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
)
from staylens.llm.columns import sanitized_text
from staylens.llm.labels import is_held_out
from staylens.llm.tokenizing import vocabulary_path, with_token_ids
from staylens.sources.scratch import materialise, new_output_path
from staylens.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOXIC_SCORE = 0.3
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the 25% holdout set from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = toxicity.train(
        docs.where("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int")
    return model.score(docs).select(
        "doc_id", "held_out", "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the 25% holdout set from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = language.train(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the placement of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(
        with_token_ids(docs, vocabulary_path(TRAINING_TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document for benchmark contamination and list the matching items."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    flagged_docs = decontamination.flag_leaks(docs, leaks)
    return flagged_docs.select("doc_id", "contaminated", "similarity", "item_ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = secret_scan.BASE_KINDS
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(secret_scan.format_spans(filter_by_kind(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(F.col("secrets")).alias("spans"),
    )


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many code points fit in the context window."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.with_prefix_counts(
        docs, vocabulary_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents and hash each document's remaining text."""
    docs = read_table(spark, data_dir, "documents")
    return line_dedup.drop_frequent_lines(docs, line_dedup.index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


_LOWER_CASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_EACH_WORD_SQL = """(
    SELECT doc_id, len(words) n_words, unnest(words) word, generate_subscripts(words, 1) place
    FROM split
)"""

FREQUENT_LINE_REMOVAL_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace(
        {_LOWER_CASE_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
    ) AS key
    FROM lines
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def token_file_roundtrip(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all documents' token ids to binary files, then read them back and summarise them."""
    output_dir = destination or new_output_path(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(docs, output_dir, vocabulary_path(TRAINING_TOKENIZER))
    stored_docs = token_files.read_documents(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        docs, near_dedup.SimilarityConfig.at_least(85, miss=1e-6)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL.format("text"))} AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM {_EACH_WORD_SQL} QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM split
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base quality rules and certified per-language cutoffs."""
    metrics = materialise(
        quality.with_quality_measures(read_table(spark, data_dir, "documents")).drop(
            "text"
        )
    )
    calibration = quality.calibrate_cutoffs(
        metrics, read_table(spark, data_dir, "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_docs = quality.apply_quality_rules(metrics, calibration)
    return evaluated_docs.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


BASE_QUALITY_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format("text")} AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM {_EACH_WORD_SQL} WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
    FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1)
),
counted AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM split LEFT JOIN repeated USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split JOIN counted USING (doc_id)
"""
