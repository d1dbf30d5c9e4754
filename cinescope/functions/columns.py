"""Column expressions shared by the jobs: parsing rules and predicates.

The dumps deliver every value as text with ``\\N`` for a missing value. These
expressions turn that text into typed values and evaluate entirely inside the
JVM, so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dump's missing-value marker: a backslash followed by a capital N.
MISSING = "\\N"

# Number formats accepted when parsing dump text; \z also refuses a trailing line end.
DIGITS = r"^[0-9]+\z"
FOUR_DIGITS = r"^[0-9]{4}\z"
DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Credit categories that count as acting under exact matching.
ACTING_CATEGORIES = ("actor", "actress")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Digits alone become an int; anything else (``\\N``, empty, ``90 min``) is NULL."""
    c = col_of(c)
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def parse_year(c: str | Column) -> Column:
    """A year counts only when it is exactly four digits."""
    c = col_of(c)
    return F.when(c.rlike(FOUR_DIGITS), c.cast("int"))


def parse_rating(c: str | Column) -> Column:
    """Digits with at most one dot become a double (``NaN``, ``7,5``, ``1e3`` do not)."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def is_malformed_number(c: str | Column, pattern: str = DIGITS) -> Column:
    """True when a numeric field is neither missing nor parsable."""
    c = col_of(c)
    return c.isNotNull() & (c != MISSING) & ~c.rlike(pattern)


def split_items(c: str | Column) -> Column:
    """A comma list as an array in original order, empty items removed; ``\\N`` or NULL gives NULL."""
    c = col_of(c)
    return F.when(c.isNull() | (c == MISSING), F.lit(None).cast("array<string>")).otherwise(
        F.filter(F.split(c, ",", -1), lambda item: item != ""))


def distinct_items(c: str | Column) -> Column:
    """Distinct non-empty comma items, each once; empty array when there are none."""
    return F.coalesce(F.array_distinct(split_items(c)), F.array().cast("array<string>"))


def decade_of(year: str | Column) -> Column:
    year = col_of(year)
    return (year - F.pmod(year, F.lit(10))).cast("int")


def acting_exact(category: str | Column = "category") -> Column:
    """Category is exactly ``actor`` or ``actress``."""
    return col_of(category).isin(*ACTING_CATEGORIES)


def acting_substring(category: str | Column = "category") -> Column:
    """Category contains ``actor`` or ``actress`` (so ``voice_actor`` counts, ``Actor`` does not)."""
    category = col_of(category)
    return category.contains("actor") | category.contains("actress")


def acting_profession(profession: str | Column = "primaryProfession") -> Column:
    """Some comma item of the profession list contains ``actor`` or ``actress``.

    A comma never occurs inside either word, so testing the whole list is the
    same as testing each item, and needs no array.
    """
    return F.coalesce(acting_substring(profession), F.lit(False))


def rating_tenths(rating: str | Column) -> Column:
    """A one-decimal rating as a whole number of tenths, for exact sums and means."""
    return F.round(col_of(rating) * 10).cast("bigint")


def mean_of_tenths(tenths_sum: Column, count: Column) -> Column:
    """Mean rating from a sum of tenths: one division, so it is reproducible."""
    return tenths_sum.cast("double") / (count * 10).cast("double")


def format_rating(rating: str | Column) -> Column:
    """A rating printed with one decimal, as ``9.0`` or ``7.5``; NULL stays NULL."""
    rating = col_of(rating)
    return F.when(rating.isNotNull(), F.format_string("%.1f", rating))
