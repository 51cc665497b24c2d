"""Full-text tokenization that exactly matches the output of the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staylens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    to_byte_buffer,
)
from staylens.llm.columns import map_text_chunks

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Larger chunks deduplicate more words.
CHUNK_BYTES = 1 << 23

_SPACES = b" \n"
_PUNCTUATION = b".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def with_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Add the binary column `ids`: the text's token ids followed by `end_id`, packed as `ID_TYPE`.

    No other special token is added and nothing is truncated, so an empty text has one id.
    `tokenizer_path` is a `.json` file on the driver; its contents are serialised with the tasks.
    """
    encoder = Encoder(tokenizer_path, end_id)
    return docs.withColumn(
        "ids", map_text_chunks(encoder.encode, "binary", CHUNK_BYTES)
    )


class Encoder:
    """Tokenizes chunks of text, deduplicating words first when that cannot change the ids."""

    def __init__(self, tokenizer_path: str, end_id: int):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.by_word = _respects_word_boundaries(json.loads(self.definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each token's text, indexed by token id."""
        vocabulary = self.tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return the token ids of each text in a chunk, with `end_id` appended."""
        ids, offsets = (
            self._encode_words(texts) if self.by_word else self._encode_each(texts)
        )
        terminated_ids = np.insert(ids, offsets[1:], self.end_id)
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, ID_TYPE)
            for batch in batched(texts.cast(pa.string()).to_pylist(), 64)
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *encoded]), sizes_to_offsets(
            list(map(len, encoded))
        )

    def _encode_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._encode_distinct(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_distinct(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode distinct words, concatenating them into longer inputs where safe.

        Words that start with a space or newline and end in non-whitespace tokenize independently
        in any order, so they can be encoded together.
        """
        data, offsets = to_byte_buffer(words)
        can_concat = _is_one_of(data[offsets[:-1]], _SPACES) & _follows_non_whitespace(
            data, offsets[1:]
        )
        data, offsets = to_byte_buffer(words.filter(can_concat))
        ids, _ = self._encode_each(
            to_binary_array(data, np.append(offsets[:-1:256], offsets[-1]))
        )
        concat_ids = to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), offsets)
        )
        standalone_ids = to_list_array(*self._encode_each(words.filter(~can_concat)))
        indices = (
            np.where(
                can_concat,
                np.cumsum(can_concat),
                len(concat_ids) + np.cumsum(~can_concat),
            )
            - 1
        )
        return pa.concat_arrays([concat_ids, standalone_ids]).take(indices)


def _respects_word_boundaries(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE, so no token crosses `_word_bounds`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            added_token["content"].isascii()
            and not set(added_token["content"].encode()) & set(_SPACES + _PUNCTUATION)
            and not (
                added_token["lstrip"]
                or added_token["rstrip"]
                or added_token["single_word"]
            )
            for added_token in config.get("added_tokens", [])
        )
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Boundaries fall between texts, before a space or newline that follows non-whitespace, and before
    punctuation that follows a-z.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    space_pos = np.flatnonzero(_is_one_of(data, _SPACES))
    is_boundary[space_pos] = _follows_non_whitespace(data, space_pos)
    punct_pos = np.flatnonzero(_is_one_of(data, _PUNCTUATION))
    is_boundary[punct_pos] = (data[punct_pos - 1] >= ord("a")) & (
        data[punct_pos - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether the character ending at each offset is guaranteed not to be whitespace."""
    last = data.take(offsets - 1, mode="clip")
    second_last = data.take(offsets - 2, mode="clip")
    return (last > ord(" ")) & (
        (last < 128) | ~_is_one_of(second_last, _WIDE_SPACE_BYTES)
    )


def _is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup_table = bytes(byte in byte_values for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)
