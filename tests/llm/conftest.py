"""Shared input data and tokenizer fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from staylens.llm.queries import TABLES, TRAINING_TOKENIZER
from staylens.llm.tokenizing import vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, table


@pytest.fixture(scope="session")
def odd_corpus(small_data, tmp_path_factory) -> str:
    """Write the small dataset plus two copies of each edge-case text and one multi-chunk text."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(0, 90_000)]
    edge_case_docs = table(
        texts, ids=[(-1) ** i * (2**40 + i) for i in range(len(texts))]
    )
    for name in TABLES:
        source_table = pq.read_table(f"{small_data}/{name}.parquet")
        tables = (
            [source_table, edge_case_docs] if name == "documents" else [source_table]
        )
        pq.write_table(
            pa.concat_tables(tables, promote_options="default"),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="session")
def odd_documents(odd_corpus) -> pa.Table:
    return pq.read_table(f"{odd_corpus}/documents.parquet")


@pytest.fixture(scope="session")
def odd_texts(odd_documents) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in odd_documents.to_pylist()}


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_path(TRAINING_TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_path):
    """Return a reference encoder that gets token ids directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
