"""Text normalisation for titles and labels."""

import re
import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def title_key(title: Column | str) -> Column:
    """Build the key used to match reposts by removing spaces and lowercasing A-Z in a title."""
    return F.translate(title, string.ascii_uppercase + " ", string.ascii_lowercase)


def title_words(title: Column | str) -> Column:
    """Tokenize a full title into distinct lowercase words. A null title yields an empty array."""
    words = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.coalesce(F.array_distinct(words), F.array())


def spelling_key(label: Column | str) -> Column:
    """Normalise a label's case, spacing and Unicode form.

    Spark has no built-in NFC normalisation, so this uses a pandas UDF. Apply it to distinct
    labels rather than to every listing.
    """

    @F.pandas_udf("string")
    def normalise_labels(labels: pd.Series) -> pd.Series:
        return labels.map(
            lambda text: re.sub(
                " +", " ", unicodedata.normalize("NFC", text).lower().strip(" ")
            ),
            na_action="ignore",
        )

    return normalise_labels(label)
