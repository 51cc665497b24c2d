"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Edge cases such as nulls, whitespace, fake secrets, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    f"made-up secret = '{'0f' * 16}'",
    "made-up AKIA0000EXAMPLE0000",
    "One two",
    "one  TWO",
    "one two three four five",
    "a a a a a a a",
    "\x00 \x1c \x85 \xa0   are no ASCII white space",
    "İstanbul STRASSE straße ǅ ﬁ K",
    "日本語のテキストです。 \U0001f9ea\U0001f9ea é",
    "line\r\nLine \r\nline\r\n\r\n",
    "<|endoftext|> <s> </s> ▁ <unk>",
    "x" * 5_000,
]


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words. Different seeds share words only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def table(
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
    **extra_columns,
) -> pa.Table:
    """Build an Arrow table of documents, numbered from 0 unless `ids` are given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    return pa.table({"doc_id": ids, "text": texts, **extra_columns})


def documents(spark: SparkSession, *args, **kwargs) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. Arguments are passed to `table`."""
    return spark.createDataFrame(table(*args, **kwargs)).coalesce(3)


def read_texts(data_dir: str) -> list[str]:
    """Read the document texts from `data_dir`."""
    return pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows as dictionaries, keyed by `doc_id`."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def run_sql(sql: str, docs: pa.Table) -> pa.Table:
    """Run DuckDB SQL with `docs` registered as the `documents` table."""
    with duckdb.connect() as conn:
        return conn.register("documents", docs).sql(sql).to_arrow_table()
