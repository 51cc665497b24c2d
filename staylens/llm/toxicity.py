"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights. An insult and a group name
can therefore be harmless separately but toxic together, which a linear model cannot express. Terms
are lowercased words with punctuation removed, plus their stems. Each vocabulary term has its own
feature, and out-of-vocabulary terms are hashed into buckets with one feature per bucket.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    to_list_array,
    offsets_to_segment_ids,
)
from staylens.llm.columns import map_text_chunks
from staylens.llm.factorization import FactorizationMachine
from staylens.llm.labels import deduplicate_labels
from staylens.llm.sparse import SparseRows
from staylens.llm.words import Words
from staylens.operators.joins import keep_matching
from staylens.operators.ordering import top_k
from staylens.sources.scratch import materialise

TRAINING_ROWS = 12_000
BUCKETS = 1 << 15

# Stems are word prefixes of these lengths, in bytes.
_STEM_BYTES = (4, 6)
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_CHUNK_ROWS = 1_024

# Critical value of the likelihood-ratio statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.83
# Feature values are quantized to this many levels in (0, 1].
_QUANTIZATION_LEVELS = 255


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with one feature per sorted `vocabulary` hash, then `buckets` hashed features."""

    vocabulary: np.ndarray
    buckets: int
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability, from 0 to 1, that the text is toxic.

        Empty texts are scored by the bias alone. A model trained without labels always scores 0.1.
        """

        def predict_probabilities(texts: pa.StringArray) -> pa.Array:
            encoded = _encode_features(texts, self.vocabulary, self.buckets)
            return pa.array(
                self.machine.predict(
                    _decode_features(encoded, self.vocabulary, self.buckets)
                )
            )

        return docs.withColumn(
            "score",
            map_text_chunks(predict_probabilities, "double", chunk_rows=_CHUNK_ROWS),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    max_predictive_terms: int = 1_024,
    max_frequent_terms: int = 512,
    rank: int = 8,
    buckets: int = BUCKETS,
) -> ToxicityModel:
    """Train a model on at most `training_rows` documents that have `labels` (`doc_id`, `toxic`).

    Documents are sampled by a hash of `doc_id` and deduplicated on that id. The vocabulary
    combines the most individually predictive terms with the most frequent terms, which may be
    predictive only through interactions. All other terms are hashed into `buckets` buckets. `rank`
    is the number of latent factors; 0 gives a linear model.
    """
    sample = _sample_training_rows(docs, labels, training_rows)
    vocabulary = _select_vocabulary(sample, max_predictive_terms, max_frequent_terms)
    encoded = map_text_chunks(
        lambda texts: _encode_features(texts, vocabulary, buckets),
        "array<bigint>",
        chunk_rows=_CHUNK_ROWS,
    )
    training_data = (
        sample.select("doc_id", "label", encoded.alias("cells"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = _decode_features(
        training_data["cells"].combine_chunks(), vocabulary, buckets
    )
    machine = FactorizationMachine.fit(
        features, training_data["label"].to_numpy(), rank
    )
    return ToxicityModel(vocabulary, buckets, machine)


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    matched_labels = keep_matching(
        deduplicate_labels(labels, "toxic"), texts[["doc_id"]].distinct(), ["doc_id"]
    )
    sampled_labels = F.broadcast(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    )
    return materialise(
        top_k(texts.join(sampled_labels, "doc_id"), ["doc_id"], [F.xxhash64("text")], 1)
    )


def _select_vocabulary(
    sample: DataFrame, max_predictive_terms: int, max_frequent_terms: int
) -> np.ndarray:
    total_docs, total_toxic = sample.agg(F.count("*"), F.count_if("label")).first()
    term_counts = materialise(
        sample.select(
            "label",
            F.explode(map_text_chunks(_distinct_terms, "array<bigint>")).alias("term"),
        )
        .groupBy("term")
        .agg(F.count("*").alias("rows"), F.count_if("label").alias("toxic"))
        .where(F.col("rows") > 1)
    )
    g_statistic = _likelihood_ratio(
        F.col("toxic"), F.col("rows"), F.lit(total_toxic), F.lit(total_docs)
    )
    predictive = term_counts.where(g_statistic >= _G_TEST_THRESHOLD).orderBy(
        g_statistic.desc(), "term"
    )
    # A small sample cannot support many terms that are not predictive on their own.
    frequent = term_counts.orderBy(F.desc("rows"), "term").limit(
        min(max_frequent_terms, total_docs // 16)
    )
    return np.unique(
        predictive.limit(max_predictive_terms)
        .union(frequent)
        .toArrow()["term"]
        .to_numpy()
    )


def _likelihood_ratio(
    toxic_count: Column, doc_count: Column, total_toxic: Column, total_docs: Column
) -> Column:
    """Compute the G-test statistic comparing toxicity rates with and without a term."""

    def log_likelihood(positives: Column, total: Column) -> Column:
        parts = [
            count * F.log(F.greatest(count, F.lit(1)))
            for count in (positives, total - positives, total)
        ]
        return parts[0] + parts[1] - parts[2]

    alt_log_likelihood = log_likelihood(toxic_count, doc_count) + log_likelihood(
        total_toxic - toxic_count, total_docs - doc_count
    )
    return 2 * (alt_log_likelihood - log_likelihood(total_toxic, total_docs))


def _hash_terms(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's 32-bit hash, each term's text index, and each text's word count."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words.of(normalised, _SEPARATORS)
    word_text_ids = offsets_to_segment_ids(words.bounds)
    hashes = [words.hashes()]
    text_ids = [word_text_ids]
    for stem_length in _STEM_BYTES:
        has_stem = words.lengths >= stem_length
        hashes.append(~words.hashes(stem_length)[has_stem])
        text_ids.append(word_text_ids[has_stem])
    terms = (np.concatenate(hashes) >> 32).astype(np.int64)
    return terms, np.concatenate(text_ids), np.diff(words.bounds)


def _distinct_terms(texts: pa.StringArray) -> pa.ListArray:
    terms, text_ids, _ = _hash_terms(texts)
    pairs = np.sort(text_ids << 32 | terms)
    pairs = pairs[flag_run_starts(pairs)]
    return to_list_array(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    )


def _encode_features(
    texts: pa.StringArray, vocabulary: np.ndarray, buckets: int
) -> pa.ListArray:
    """Encode each text's non-zero features as integers packing the index and quantized value.

    Term frequency saturates as in BM25, more slowly for longer texts.
    """
    terms, text_ids, word_counts = _hash_terms(texts)
    vocab_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    feature_indices = np.where(
        vocab_indices >= 0, vocab_indices, len(vocabulary) + terms % buckets
    )
    pairs, counts = np.unique(text_ids << 32 | feature_indices, return_counts=True)
    levels = np.ceil(
        _QUANTIZATION_LEVELS * counts / (counts + 0.25 + word_counts[pairs >> 32] / 400)
    )
    encoded = (pairs & 0xFFFFFFFF) * (_QUANTIZATION_LEVELS + 1) + levels.astype(
        np.int64
    )
    return to_list_array(
        encoded, np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    )


def _decode_features(
    encoded: pa.ListArray, vocabulary: np.ndarray, buckets: int
) -> SparseRows:
    feature_indices, levels = np.divmod(
        encoded.flatten().to_numpy(), _QUANTIZATION_LEVELS + 1
    )
    values = levels.astype(np.float32) / _QUANTIZATION_LEVELS
    offsets = sizes_to_offsets(encoded.value_lengths().to_numpy())
    return SparseRows(offsets, feature_indices, values, len(vocabulary) + buckets)
