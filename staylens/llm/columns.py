"""Helpers for adding result columns to a documents DataFrame with arbitrary extra columns."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.arrays import chunks
from staylens.operators.joins import join_lookup

# Bytes of text a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 19

DOCUMENT_KEY_COLUMNS = ("key_id", "key_hash")


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies a document by its id and text."""
    doc_id = F.col("doc_id").cast("bigint")
    return dict(
        zip(
            DOCUMENT_KEY_COLUMNS,
            (F.coalesce(doc_id, F.lit(0)), F.xxhash64(doc_id, "text")),
        )
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the `DOCUMENT_KEY_COLUMNS` used to join results back."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").withColumns(
        document_key()
    )


def map_text_chunks(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    chunk_rows: int = 10_000,
) -> Column:
    """Apply `func` to chunks of sanitized text in an Arrow UDF, giving a `return_type` column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(
                func, chunks(texts.cast(pa.string()), chunk_bytes, chunk_rows)
            )
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitized_text()
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct_col)
    columns = {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    return df.withColumns(columns).drop(name)


def attach(
    df: DataFrame, keys: Mapping[str, Column], lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `lookup`'s non-key columns onto `df`, replacing any columns with the same name.

    `keys` maps each join key in `lookup` to an expression over `df`.
    """
    value_columns = [name for name in lookup.columns if name not in keys]
    aliases = {name: unique_column_name(df, name) for name in keys}
    keyed = df.withColumns({aliases[name]: key for name, key in keys.items()}).drop(
        *value_columns
    )
    joined = join_lookup(
        keyed, lookup.withColumnsRenamed(aliases), list(aliases.values()), how
    )
    return joined.drop(*aliases.values())
