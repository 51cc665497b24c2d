"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

Truncating a text changes its final tokens, so prefix counts cannot be derived from the full text's
encoding. However, a token sequence is a valid BPE encoding if and only if every adjacent pair is
the encoding of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
Each prefix therefore ends in the unique token that can follow the last token of the shorter prefix
preceding it, and has one more token than that prefix. A single dynamic programming pass fills the
table of counts; budget checks and truncation are then lookups.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staylens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    to_byte_buffer,
)
from staylens.llm.columns import map_text_chunks, sanitized_text

# SentencePiece encodes a space as this character, and treats it as a space in the input.
_SPACE_MARK = "▁"

# Larger chunks deduplicate more words, but the count table takes four bytes per character.
_CHUNK_BYTES = 1 << 22
_PAIR_CACHE_SIZE = 500_000
# Searching for a longer common prefix between two words would cost more than it saves.
_SHARED_CHARS = 32

# Used to validate a model: the computed counts must match SentencePiece on this text, which is
# sensitive to normalisation and to different splitting rules.
_PROBE_TEXT = " Ｔhe  ﬁrst\tcafé ▁ 12345 <s> \U0001f9ea\U0001f9ea unbelievably\n"


def with_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `prefix_counts`, whose element `i` is the number of tokens in the first `i` code points.

    The array starts with 0, so an empty text gives `[0]`. BOS and EOS tokens are not counted.
    The `.model` file must be BPE with byte fallback and without normalisation.
    """
    counter = _PrefixCounter(Path(model_path).read_bytes())
    if not _PrefixCounter(counter.model).agrees_with_library(_PROBE_TEXT):
        raise ValueError(
            f"{model_path} is not a byte-fallback BPE model that leaves text as it is"
        )
    return docs.withColumn(
        "prefix_counts", map_text_chunks(counter.count, "array<int>", _CHUNK_BYTES)
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_counts", -1).cast("bigint")


def tokens_in_prefix(code_points: Column | int) -> Column:
    """Return the token count of the text truncated to the given number of code points."""
    clamped_index = F.least(
        F.greatest(F.lit(code_points), F.lit(0)), F.size("prefix_counts") - 1
    )
    return F.get("prefix_counts", clamped_index.cast("int")).cast("bigint")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within a non-negative token budget.

    Counts are not monotonic, since completing a word can reduce them. This finds the last prefix
    that fits rather than stopping at the first one over budget.
    """
    fits_reversed = F.reverse(
        F.transform("prefix_counts", lambda count: count <= budget)
    )
    from_end = F.when(
        total_tokens() > budget, F.array_position(fits_reversed, True)
    ).otherwise(1)
    return F.size("prefix_counts") - from_end


def truncated_text(budget: Column | int) -> Column:
    """Return the longest prefix of the text that has at most `budget` tokens."""
    return F.substring(sanitized_text(), 1, longest_prefix_within(budget))


class _PrefixCounter:
    """Computes prefix token counts once per distinct word in a chunk.

    A *word* is a span whose boundaries no token can cross.
    """

    def __init__(self, model: bytes):
        self.model = model
        self.may_follow: dict[tuple[str, str], bool] = {}

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> set[str]:
        sp = self.library
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        regular_ids = (
            i for i in range(sp.vocab_size()) if not any(fn(i) for fn in special_checks)
        )
        return {sp.id_to_piece(i).replace(_SPACE_MARK, " ") for i in regular_ids}

    @cached_property
    def endings(self) -> dict[str, list[str]]:
        """Map each token prefix to its suffix tokens, longest first, then its last character."""
        prefixes = {
            token[:end] for token in self.tokens for end in range(1, len(token) + 1)
        }
        return {
            text: [
                *(text[i:] for i in range(len(text) - 1) if text[i:] in self.tokens),
                text[-1],
            ]
            for text in prefixes
        }

    @cached_property
    def may_join(self) -> np.ndarray:
        """Lookup table of whether two bytes can be adjacent within a token or UTF-8 character."""
        adjacency = np.zeros((256, 256), bool)
        adjacency[:, 0x80:0xC0] = True
        # 0xFF is a safe separator because it never occurs in valid UTF-8.
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, self.tokens)), np.uint8
        )
        adjacency[vocab_bytes[:-1], vocab_bytes[1:]] = True
        return adjacency

    def agrees_with_library(self, text: str) -> bool:
        expected = [
            len(self.library.encode(text[:end])) for end in range(len(text) + 1)
        ]
        return self.count(pa.array([text]))[0].as_py() == expected

    def count(self, texts: pa.StringArray) -> pa.ListArray:
        # SentencePiece prepends a space. Its slot in the table is reused for the empty prefix.
        padded = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, text_offsets = to_byte_buffer(padded)
        is_word_start = np.concatenate(
            [[True], ~self.may_join[data[:-1], data[1:]], [True]]
        )
        is_word_start[text_offsets] = True
        words = to_binary_array(data, np.flatnonzero(is_word_start)).dictionary_encode()
        deltas = self._steps(words.dictionary.cast(pa.string())).take(words.indices)
        deltas = deltas.values.to_numpy().astype(np.int32)
        offsets = sizes_to_offsets(pc.utf8_length(padded).to_numpy())
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        counts = np.cumsum(deltas, out=deltas)
        counts[offsets[:-1]] = 0
        return to_list_array(counts, offsets)

    def _steps(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token count delta for each character of each word."""
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        counts, prev_word = [], ""
        # State per prefix of the previous word: last token, token count, and longest suffix that is
        # a token prefix. Sorting lets the next word reuse most of this state.
        last_tokens, totals, suffixes = [""], [0], [""]
        for word in sorted_words.to_pylist():
            common_len = min(len(prev_word), _SHARED_CHARS)
            while not word.startswith(prev_word[:common_len]):
                common_len -= 1
            del (
                last_tokens[common_len + 1 :],
                totals[common_len + 1 :],
                suffixes[common_len + 1 :],
            )
            for character in word[common_len:]:
                self._extend(character, last_tokens, totals, suffixes)
            counts += totals[1:]
            prev_word = word
        counts = np.array(counts, np.int32)
        offsets = sizes_to_offsets(pc.utf8_length(sorted_words).to_numpy())
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return to_list_array(deltas, offsets).take(np.argsort(order))

    def _extend(
        self, character: str, last_tokens: list, totals: list, suffixes: list
    ) -> None:
        """Append the state for the current prefix extended by one character."""
        suffix_tokens = self.endings
        suffix = suffixes[-1] + character
        while suffix and suffix not in suffix_tokens:
            suffix = suffix[1:]
        for token in suffix_tokens.get(suffix, character):
            pair = last_tokens[-len(token)], token
            is_valid = len(token) == 1 or self.may_follow.get(pair)
            if is_valid or (is_valid is None and self._stays_apart(pair)):
                break
        n_tokens = 1 if token in self.tokens else len(token.encode())
        totals.append(totals[-len(token)] + n_tokens)
        last_tokens.append(token)
        suffixes.append(suffix)

    def _stays_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether a token pair re-encodes to itself, and cache the result.

        A leading newline isolates the pair from the space that SentencePiece prepends.
        """
        if len(self.may_follow) >= _PAIR_CACHE_SIZE:
            self.may_follow.clear()
        last_id = self.library.encode("\n" + "".join(pair))[-1]
        is_valid = (
            self.library.id_to_piece(last_id).replace(_SPACE_MARK, " ") == pair[1]
        )
        self.may_follow[pair] = is_valid
        return is_valid
