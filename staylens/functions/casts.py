"""Strict casts from exported strings to typed values.

Spark's built-in casts are too lenient for ingestion: they parse `1.5d` as a double and `2023-06` as
a date. These helpers validate each value against its type's regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in an export. These match the defaults of pandas' CSV reader.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

_INTEGER = r"[+-]?[0-9]++"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_present(col_name: str) -> Column:
    """Check that a string column's value is not a null token. Returns null for null input."""
    return F.expr(_is_present_sql(col_name))


def cast_or_null(col_name: str, dtype: str) -> Column:
    """Cast a string column to `dtype`, returning null for missing or invalid values.

    Strings are not trimmed. Other types ignore leading and trailing spaces.
    """
    if dtype == "string":
        return F.expr(f"IF({_is_present_sql(col_name)}, {col_name}, NULL)")
    sql = rf"IF({col_name} RLIKE r'\A *+{_TYPE_PATTERNS[dtype]} *+\z', try_cast({col_name} AS {dtype}), NULL)"
    if dtype == "double":
        # Values that overflow a double are parsed as infinity.
        sql = f"nullif(nullif({sql}, double('Infinity')), double('-Infinity'))"
    return F.expr(sql)


def is_invalid(col_name: str, dtype: str) -> Column:
    """Check whether a string column's value is present but cannot be cast to `dtype`."""
    return (
        F.isnull(cast_or_null(col_name, dtype))
        & F.isnotnull(col_name)
        & is_present(col_name)
    )


def _is_present_sql(col_name: str) -> str:
    return f"{col_name} NOT IN {tuple(NULL_TOKENS)}"
