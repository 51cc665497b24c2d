"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length up to `LONGEST_GRAM`
shared by two texts, normalised by the geometric mean of their individual n-gram counts
(Ionescu, Popescu and Cahill, "String kernels for native language identification", 2016). Each
language gets a one-vs-rest kernel ridge regression. The Nystroem approximation expresses the
solution in terms of a few *landmark* texts, so training needs only the sums `K'K` and `K'Y` of the
kernel rows `K` against the landmarks, and scoring is one matrix product per chunk of texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import (
    sizes_to_offsets,
    flag_run_starts,
    to_list_array,
    to_byte_buffer,
    to_struct_array,
)
from staylens.llm.columns import map_text_chunks, sanitized_text, with_struct_fields
from staylens.operators.joins import join_lookup
from staylens.operators.ordering import top_k
from staylens.sources.scratch import materialise

UNDETERMINED = "und"
LONGEST_GRAM = 4

# N-gram hash width. The hash and the text's index within its chunk must fit in 32 bits together.
_GRAM_BITS = 20
_CHUNK_ROWS = 128
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of n-gram columns per dense matrix block.
_BLOCK_GRAMS = 1 << 14
_SAMPLE_FILES = 16
# Extra rows kept when downsampling, so sampling variance does not leave small samples short.
_SPARE_ROWS = 50


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights[i]` holds the score of n-gram `grams[i]` for each language.

    The weights are the precomputed product of the landmarks' presence matrix and coefficients.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the top language's regression output clipped to [0, 1].

        Ties go to the first language in sorted order. Texts with no letters get `und` with a
        score of 0, as does every text if the model had no training data.
        """
        return_type = "struct<lang_pred string, score double>"
        return with_struct_fields(
            docs, map_text_chunks(self._predict, return_type, chunk_rows=_CHUNK_ROWS)
        )

    def _predict(self, texts: pa.StringArray) -> pa.StructArray:
        scores = _NgramSets.of(texts).times(self.grams, self.weights.__getitem__)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
            score=pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )


def train(
    docs: DataFrame,
    rows_per_language: int = 2_000,
    num_landmarks: int = 256,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Samples up to `rows_per_language` distinct texts per language by hash. `num_landmarks` is
    split evenly across languages, with a minimum of two each.
    """
    sample = _sample_training_rows(docs, rows_per_language)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel(
            [UNDETERMINED], np.empty(0, np.int32), np.empty((0, 1), np.float32)
        )
    landmarks = sample.where(
        F.col("rank") <= max(num_landmarks // len(languages), 2)
    ).toArrow()
    landmarks = landmarks.sort_by([("lang", "ascending"), ("rank", "ascending")])
    ngram_sets = _NgramSets.from_lists(landmarks["grams"].combine_chunks())
    basis = _Landmarks.of(ngram_sets)
    gram_matrix, targets = np.hsplit(
        _normal_equations(sample, basis, languages), [len(landmarks)]
    )
    penalty = ridge * basis.kernel(ngram_sets)
    coefficients = np.linalg.lstsq(gram_matrix + penalty, targets, rcond=1e-9)[0]
    return LanguageModel(languages, basis.grams, basis.fold(coefficients))


@dataclass(frozen=True)
class _NgramSets:
    """The distinct hashed n-grams of each text in a batch."""

    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> Self:
        """Extract n-grams from lowercased, space-padded texts. Control characters become spaces."""
        padding = " " * LONGEST_GRAM
        padded = pc.binary_join_element_wise(padding, pc.utf8_lower(texts), padding, "")
        code_points = np.frombuffer(
            to_byte_buffer(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        code_points = np.maximum(code_points, ord(" "))
        key_bounds = np.arange(len(texts) + 1, dtype=np.uint32) << _GRAM_BITS
        num_starts = len(code_points) - LONGEST_GRAM + 1
        key_prefixes = np.repeat(key_bounds[:-1], pc.utf8_length(padded).to_numpy())[
            :num_starts
        ]
        keys = np.empty((LONGEST_GRAM, num_starts), np.uint32)
        hashes = np.zeros(num_starts, np.uint32)
        for i in range(LONGEST_GRAM):
            hashes = (
                (hashes ^ (hashes >> 15)) + code_points[i : i + num_starts]
            ) * _GRAM_MULTIPLIER
            keys[i] = key_prefixes | (hashes >> (32 - _GRAM_BITS))
        keys = np.sort(keys.ravel())
        keys = keys[flag_run_starts(keys)]
        grams = (keys & ((1 << _GRAM_BITS) - 1)).astype(np.int32)
        return cls(grams, np.diff(np.searchsorted(keys, key_bounds)))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Self:
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    def to_lists(self) -> pa.ListArray:
        return to_list_array(self.grams, sizes_to_offsets(self.sizes))

    def texts(self) -> np.ndarray:
        """Return the index of the text that each n-gram belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def times(
        self, grams: np.ndarray, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the presence matrix, with L2-normalised rows, by a matrix indexed by `grams`.

        `get_rows` returns rows of that matrix, given positions in `grams`. Only the columns of
        n-grams present in the batch are materialised, one block at a time.
        """
        is_present = np.zeros(1 << _GRAM_BITS, bool)
        is_present[self.grams] = True
        active_rows = np.flatnonzero(is_present[grams])
        gram_to_column = np.full(1 << _GRAM_BITS, -1, np.int32)
        gram_to_column[grams[active_rows]] = np.arange(len(active_rows))
        text_indices = self.texts()
        columns = gram_to_column[self.grams]
        product = np.zeros((len(self.sizes), get_rows(active_rows[:0]).shape[1]))
        for start in range(0, len(active_rows), _BLOCK_GRAMS):
            block = active_rows[start : start + _BLOCK_GRAMS]
            in_block = (columns >= start) & (columns < start + len(block))
            presence = np.zeros((len(self.sizes), len(block)))
            presence[text_indices[in_block], columns[in_block] - start] = 1
            product += presence @ get_rows(block)
        return product / np.sqrt(self.sizes)[:, None]


@dataclass(frozen=True)
class _Landmarks:
    """A bit-packed presence matrix with one row per n-gram in `grams` and one bit per landmark."""

    grams: np.ndarray
    packed: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, ngram_sets: _NgramSets) -> Self:
        grams, rows = np.unique(ngram_sets.grams, return_inverse=True)
        packed = np.zeros((len(grams), len(ngram_sets.sizes) // 8 + 1), np.uint8)
        byte, bit = np.divmod(ngram_sets.texts(), 8)
        np.bitwise_or.at(packed, (rows, byte), (128 >> bit).astype(np.uint8))
        return cls(grams, packed, ngram_sets.sizes)

    def kernel(self, ngram_sets: _NgramSets) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        return ngram_sets.times(self.grams, self._presence) / np.sqrt(self.sizes)

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights that produce the same scores."""
        scaled = coefficients / np.sqrt(self.sizes)[:, None]
        blocks = np.array_split(
            np.arange(len(self.grams)), len(self.grams) // _BLOCK_GRAMS + 1
        )
        return np.vstack(
            [(self._presence(rows) @ scaled).astype(np.float32) for rows in blocks]
        )

    def _presence(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.packed[rows], axis=1, count=len(self.sizes))


def _sample_training_rows(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample training rows for each language and return their `lang`, `rank` and `grams`."""
    labelled = docs.select("text", F.col("lang").cast("string")).where(
        F.col("lang").isNotNull()
    )
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 1) / 2.0**63
    eligible = labelled.where(sanitized_text().rlike(r"\p{L}")).withColumn(
        "draw", hash_fraction
    )
    lang_counts = materialise(
        eligible.select("lang", "draw").distinct().groupBy("lang").count()
    )
    # Downsample frequent languages first to keep the sort small. Duplicate texts share a `draw`
    # value, so the sampling rate is based on the number of distinct texts.
    downsampled = join_lookup(eligible, lang_counts, ["lang"]).where(
        F.col("draw") * F.col("count") <= 2 * rows_per_language + _SPARE_ROWS
    )
    grams = map_text_chunks(
        lambda texts: _NgramSets.of(texts).to_lists(),
        "array<int>",
        chunk_rows=_CHUNK_ROWS,
    )
    deduplicated = top_k(downsampled, ["lang", "draw"], ["draw"], 1)
    sample = top_k(deduplicated.drop("rank"), ["lang"], ["draw"], rows_per_language)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = sample.repartition(min(shuffle_partitions, _SAMPLE_FILES))
    return materialise(repartitioned.select("lang", "rank", grams.alias("grams")))


def _normal_equations(
    sample: DataFrame, basis: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Return `[K'K | K'Y]` by adding up one partial sum from each of the sample's few files."""
    shape = len(basis.sizes), len(basis.sizes) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for chunk in pa.Table.from_batches([batch]).to_batches(_CHUNK_ROWS):
                kernel = basis.kernel(_NgramSets.from_lists(chunk["grams"]))
                class_indices = pc.index_in(
                    chunk["lang"], pa.array(languages)
                ).to_numpy()
                sums += kernel.T @ np.hstack(
                    [kernel, np.eye(len(languages))[class_indices]]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sample.mapInArrow(compute_partial_sums, "sums binary").collect()
    return sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
