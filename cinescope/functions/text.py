"""Text normalisation for matching titles and names.

Spark has no Unicode NFKC function, so normalisation runs as an Arrow-batched
pandas UDF; everything after it (splitting, grouping) stays in the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word is a maximal run of Unicode letters, combining marks and decimal digits.
WORD_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}]+"
WHITESPACE_RUN = r"\s+"


def _nfkc_lower(value):
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).lower()


@F.pandas_udf(StringType())
def nfkc_lower(values: pd.Series) -> pd.Series:
    """Unicode NFKC followed by full lower-casing."""
    return values.map(_nfkc_lower)


def normalise_key(c: str | Column) -> Column:
    """NFKC, lower case, white-space runs collapsed to one space and trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(nfkc_lower(c), r"(?U)\s+", " "))


def words(c: str | Column) -> Column:
    """Distinct words of a text after NFKC and lower-casing; empty array for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    pieces = F.split(nfkc_lower(c), WORD_SEPARATOR, -1)
    return F.coalesce(F.array_distinct(F.filter(pieces, lambda w: w != "")),
                      F.array().cast("array<string>"))
