"""Detect benchmark contamination in documents using only DataFrame operations.

Words are lowercased runs of letters and digits, and a *shingle* is a word bigram. A *passage* is a
whole benchmark item or one of its lines, such as a question without its answers. Very long items
and lines are split into passages of equal length. An *excerpt* is a sliding window over a document
with as many words as the passage, truncated at the document boundaries. Passages and excerpts are
compared by the Jaccard similarity of their shingles, weighted by character count to downweight
common short words.

1. Prefix filtering: index each passage's rarest shingles until the rest weigh too little to reach
   the similarity threshold alone. Every matching excerpt therefore contains an indexed shingle.
2. Candidate generation: look up every document shingle in the index. Keep a hit only if the
   surrounding *region* shares enough weight with the passage, since a region's overlap is an upper
   bound for any excerpt within it.
3. Verification: compare every excerpt around the remaining hits with the passage.

The result equals a brute-force comparison of every passage with every excerpt, regardless of edit
positions, case, whitespace and punctuation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    attach,
    document_key,
    select_keyed_texts,
    sanitized_text,
)
from staylens.operators.joins import join_lookup
from staylens.sources.scratch import materialise

MIN_SIMILARITY = 0.5
INDEX_ROWS = 2_000_000

MIN_WORDS = 4
# Shorter passages match partially by chance, so they require an exact word-for-word match.
MIN_FUZZY_MATCH_WORDS = 7
MAX_PASSAGE_WORDS = 128

# Chinese and Japanese are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = MIN_SIMILARITY,
    min_words: int = MIN_WORDS,
    min_fuzzy_match_words: int = MIN_FUZZY_MATCH_WORDS,
    index_rows: int = INDEX_ROWS,
) -> DataFrame:
    """Return one row per document and matching item of `benchmark` (`item_id`, `text`).

    The output has `doc_id`, the document key, `item_id`, and the best match's `similarity`,
    `n_words` and zero-based `first_word`. Ties go to the longer match, then the earlier one. Rows
    with the same id and text are deduplicated. Items and lines that are null or shorter than
    `min_words` are not evidence of contamination and are ignored. Those shorter than
    `min_fuzzy_match_words` must match word for word. Passages are broadcast in shards of about
    `index_rows` shingles, and each shard requires one scan of the documents.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2, the length of a shingle")
    passages = _build_passages(
        benchmark, min_similarity, min_words, min_fuzzy_match_words
    )
    index = _build_shingle_index(passages)
    num_shards = (passages.agg(F.sum("length")).first()[0] or 0) // index_rows + 1
    probes = _document_shingles(docs)
    shard = F.pmod(F.xxhash64("passage"), F.lit(num_shards))
    hits = (
        _find_candidate_hits(
            probes, index.where(shard == i), passages.where(shard == i)
        )
        for i in range(num_shards)
    )
    excerpts = _extract_excerpts(reduce(DataFrame.union, hits), passages)
    overlap = F.array_intersect("wanted", "excerpt")
    union = F.array_union("wanted", "excerpt")
    match = F.struct("similarity", "n_words", (-F.col("first_word")).alias("earliness"))
    return (
        excerpts.withColumn(
            "similarity", _shingle_weight(overlap) / _shingle_weight(union)
        )
        .where("similarity >= needed AND (editable OR excerpt = wanted)")
        .withColumn("n_words", F.size("excerpt") + 1)
        .groupBy("doc_id", *DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(F.max(match).alias("best"))
        .selectExpr(
            "* EXCEPT (best)",
            "best.similarity",
            "best.n_words",
            "-best.earliness first_word",
        )
    )


def flag_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids`, and the best `similarity` (0 if none)."""
    leaks_by_doc = leaks.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return attach(docs, document_key(), leaks_by_doc).withColumns(
        {
            "contaminated": F.col("similarity").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "similarity": F.coalesce("similarity", F.lit(0.0)),
        }
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the documents that do not appear in `leaks`."""
    return attach(
        docs,
        document_key(),
        materialise(leaks.select(*DOCUMENT_KEY_COLUMNS).distinct()),
        "left_anti",
    )


def _with_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower(sanitized_text()), F.lit(_WORD), 0)
    return df.withColumn("words", words).drop("text")


def _shingles() -> Column:
    num_shingles = F.greatest(F.size("words") - 1, F.lit(0))
    adjacent_words = F.slice("words", 1, num_shingles), F.slice(
        "words", 2, num_shingles
    )
    return F.zip_with(*adjacent_words, lambda a, b: F.concat_ws(" ", a, b))


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _document_shingles(docs: DataFrame) -> DataFrame:
    """Explode each document's `shingles` into rows with their position (`place`) and `hash`."""
    shingled = _with_words(select_keyed_texts(docs)).select(
        "doc_id", *DOCUMENT_KEY_COLUMNS, _shingles().alias("shingles")
    )
    # With an inner explode, Spark would tokenize each text again just to filter out empty arrays.
    exploded = shingled.select(
        "*", F.posexplode_outer("shingles").alias("place", "shingle")
    )
    return exploded.selectExpr("* EXCEPT (shingle)", "xxhash64(shingle) AS hash")


def _build_passages(
    benchmark: DataFrame,
    min_similarity: float,
    min_words: int = MIN_WORDS,
    min_fuzzy_match_words: int = MIN_FUZZY_MATCH_WORDS,
) -> DataFrame:
    """Split benchmark items and their lines into passages, each with a unique `passage` id.

    `wanted` holds the shingles, `length` their count, and `weight` the total weight of the distinct
    ones. `needed` is the similarity threshold, which is 1 unless `editable` allows fuzzy matches.
    """
    item_and_lines = F.array_distinct(
        F.array_prepend(F.split(sanitized_text(), "\n"), sanitized_text())
    )
    items = benchmark.select("item_id", "text").distinct()
    length_expr = f"int(ceil(size(words) / ceil(size(words) / {MAX_PASSAGE_WORDS})))"
    return materialise(
        _with_words(
            items.select("item_id", F.posexplode(item_and_lines).alias("line", "text"))
        )
        .where(F.size("words") >= min_words)
        .withColumn("editable", F.size("words") >= min_fuzzy_match_words)
        .withColumn("length", F.expr(length_expr))
        .withColumn("first", F.expr("explode(sequence(1, size(words), length))"))
        .withColumn(
            "words",
            F.expr("slice(words, least(first, size(words) - length + 1), length)"),
        )
        .select("item_id", "editable", _shingles().alias("wanted"))
        .withColumns(
            {
                "length": F.size("wanted"),
                "weight": _shingle_weight(F.array_distinct("wanted")),
                "needed": F.when(F.col("editable"), min_similarity).otherwise(1.0),
                "passage": F.monotonically_increasing_id(),
            }
        )
    )


def _build_shingle_index(passages: DataFrame) -> DataFrame:
    """Index the `hash` of enough shingles per `passage` that every match contains at least one.

    Any such subset gives the same matches. Preferring shingles that occur in few items, then
    longer ones, minimises false positive hits.
    """
    shingles = passages.withColumn(
        "shingle", F.explode(F.array_distinct("wanted"))
    ).drop("wanted")
    item_counts = shingles.groupBy("shingle").agg(
        F.count_distinct("item_id").alias("items")
    )
    frequency_window = Window.partitionBy("passage").orderBy(
        F.desc("items"), F.length("shingle"), "shingle"
    )
    return materialise(
        join_lookup(shingles, item_counts, ["shingle"])
        .withColumn("so_far", F.sum(F.length("shingle")).over(frequency_window))
        .where("so_far / weight >= needed")
        .select("passage", F.xxhash64("shingle").alias("hash"))
    )


def _find_candidate_hits(
    probes: DataFrame, index: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return the position (`place`) of each index hit whose `region` could match the `passage`.

    Each document is split into segments as long as the passage. Hits in the same segment share a
    region, which starts at `origin` and includes the previous and next segments.
    """
    return (
        probes.join(F.broadcast(index), "hash")
        .join(F.broadcast(passages), "passage")
        .withColumn("origin", F.expr("greatest(place - place % length - length, 0)"))
        .withColumn("region", F.expr("slice(shingles, origin + 1, 3 * length)"))
        .where(
            _shingle_weight(F.array_intersect("region", "wanted")) / F.col("weight")
            >= F.col("needed")
        )
        .select("doc_id", *DOCUMENT_KEY_COLUMNS, "passage", "origin", "region", "place")
    )


def _extract_excerpts(hits: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the shingles of each `excerpt` around the hits, with its `first_word` and passage."""
    regions = materialise(
        hits.groupBy(
            "doc_id", *DOCUMENT_KEY_COLUMNS, "passage", "origin", "region"
        ).agg(F.min("place").alias("first_hit"), F.max("place").alias("last_hit"))
    )
    excerpt_expr = "slice(region, first_word - origin + 1, start + length - first_word)"
    return (
        regions.join(passages, "passage")
        .withColumn(
            "start", F.expr("explode(sequence(first_hit - length + 1, last_hit))")
        )
        .withColumn("first_word", F.expr("greatest(start, 0)"))
        .withColumn("excerpt", F.expr(excerpt_expr))
    )
