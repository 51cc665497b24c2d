"""Tests for tokenization, token file storage and per-prefix token counts."""

import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from staylens.llm import queries, token_counts, token_files
from staylens.llm.tokenizing import vocabulary_path, with_token_ids
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_text,
    read_texts,
)

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 　▁aA.,!'=1éà日\U0001f9ea",
    *["  ", "\n\n", " the", "ing", "'s", "==", "23", "<|endoftext|>", "<s>"],
]


def random_fragment_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def count(model_path):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(tokenizer.encode(text))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer_on_full_text(spark, name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    texts = [*EDGE_CASE_TEXTS, *random_fragment_texts(3_000)]
    rows = index_by_doc_id(
        with_token_ids(documents(spark, texts), vocabulary_path(name), end_id=7)
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id]["ids"] == as_bytes([*ids, 7]), repr(text)


def test_token_files_roundtrip_all_documents_in_doc_id_order(
    spread, odd_corpus, odd_texts, encode
):
    expected, start = [], 0
    for doc_id in sorted(odd_texts):
        ids = encode(odd_texts[doc_id])
        expected.append((doc_id, start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    assert_same_rows(queries.token_file_roundtrip(spread, odd_corpus), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_reads_spans_across_block_and_file_boundaries(
    spread, tmp_path, tokenizer_path, encode, plane_bits
):
    texts = [random_text(seed, 3 * seed) for seed in range(40)]
    token_stream = [token for text in texts for token in encode(text)]
    options = {"plane_bits": plane_bits, "block_tokens": 101, "file_tokens": 500}
    token_files.write_tokens(
        documents(spread, texts), str(tmp_path), tokenizer_path, **options
    )
    assert len(list(tmp_path.glob("planes/*.bin"))) > 10
    for start, end in [(0, len(token_stream) + 9), (100, 102), (777, 3_001), (5, 5)]:
        parts = sorted(
            token_files.read_span(spread, str(tmp_path), start, end).collect()
        )
        assert b"".join(part.ids for part in parts) == as_bytes(token_stream[start:end])


def test_frame_stores_one_compressed_plane_and_corruption_is_detected(
    spark, tmp_path, small_data, tokenizer_path, encode
):
    text = "\n".join(read_texts(small_data))
    token_files.write_tokens(documents(spark, [text]), str(tmp_path), tokenizer_path)
    (entry,) = token_files.read_index(spark, str(tmp_path)).collect()
    file_path = Path(tmp_path, entry.file)
    content = file_path.read_bytes()
    token_bytes = as_bytes(encode(text))
    second_plane = zstandard.decompress(
        content[entry.frame_ends[0] : entry.frame_ends[1]]
    )
    assert second_plane == token_bytes[1 : 4 * token_files.BLOCK_TOKENS : 4]
    assert len(content) == entry.frame_ends[-1] < len(token_bytes) / 2
    with pytest.raises(FileExistsError):
        token_files.write_tokens(documents(spark, [""]), str(tmp_path), tokenizer_path)
    # Simulate file corruption by zeroing eight bytes.
    file_path.write_bytes(content[:900] + bytes(8) + content[908:])
    with pytest.raises(PythonException):
        token_files.read_documents(spark, str(tmp_path)).collect()


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, tokenizer_path, encode, monkeypatch
):
    def fail_first_attempt_mid_write(*args, compress=token_files._compress):
        for frame in compress(*args):
            yield frame
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError

    monkeypatch.setattr(token_files, "_compress", fail_first_attempt_mid_write)
    token_files.write_tokens(
        documents(spark, ["lost and found"]), str(tmp_path), tokenizer_path
    )
    assert len(list(tmp_path.glob("planes/*.bin"))) == 2
    stored = token_files.read_documents(spark, str(tmp_path))
    assert_same_rows(stored, [(0, 0, 4, as_bytes(encode("lost and found")))])


def test_writes_null_doc_ids_first_and_keeps_duplicates(
    spark, tmp_path, tokenizer_path
):
    docs = documents(spark, ["a", "a", None, "a"], [5, 5, 1, None])
    token_files.write_tokens(docs, str(tmp_path), tokenizer_path)
    stored = token_files.read_documents(spark, str(tmp_path)).drop("ids")
    assert_same_rows(stored, [(None, 0, 2), (1, 2, 1), (5, 3, 2), (5, 5, 2)])


def test_prefix_counts_match_reference_tokenizer(spark, small_data, model_path, count):
    texts = [
        text[:300] for text in [*EDGE_CASE_TEXTS[1:], *read_texts(small_data)[:20]]
    ]
    texts += [" " * 70, "=" * 90, *random_fragment_texts(2_000)]
    rows = index_by_doc_id(
        token_counts.with_prefix_counts(documents(spark, texts), model_path)
    )
    for doc_id, text in enumerate(texts):
        expected = [count(text[:end]) for end in range(len(text) + 1)]
        assert rows[doc_id]["prefix_counts"] == expected, repr(text)


@pytest.mark.parametrize("budget", [0, 1, 4, 1_000])
def test_truncation_keeps_longest_prefix_within_budget(
    spark, model_path, count, budget
):
    texts = [
        "",
        "information is unbelievably international",
        "\U0001f9ea x",
        random_text(1, 9),
    ]
    assert count("informati") > count("information") == 1
    actual = token_counts.with_prefix_counts(
        documents(spark, texts), model_path
    ).select(
        "text",
        token_counts.truncated_text(budget),
        token_counts.tokens_in_prefix(budget),
    )
    prefixes = {text: [text[:end] for end in range(len(text) + 1)] for text in texts}
    truncated = {
        text: max(p for p in prefixes[text] if count(p) <= budget) for text in texts
    }
    assert_same_rows(
        actual, [(text, truncated[text], count(text[:budget])) for text in texts]
    )


def test_full_text_counts_match_reference_tokenizer(
    spark, odd_corpus, odd_texts, count
):
    rows = index_by_doc_id(queries.token_budgets(spark, odd_corpus))
    assert rows.keys() == odd_texts.keys() and any(
        row["over_limit"] for row in rows.values()
    )
    for doc_id, text in odd_texts.items():
        *stats, prefix_len = rows[doc_id].values()
        assert stats == [doc_id, len(text.encode()), count(text), count(text) > 4096]
        assert count(text[:prefix_len]) <= 4096 and (
            prefix_len == len(text) or count(text[: prefix_len + 1]) > 4096
        )
