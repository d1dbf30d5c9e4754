"""Typed views of the raw dumps.

These conversions are the single definition of how dump text becomes typed
columns; ingest, the catalogue and every analytic job use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from cinescope.functions.columns import (DECIMAL, DIGITS, MISSING, parse_int, parse_rating,
                                         split_items)
from cinescope.sources import dumps

TITLES_SCHEMA = StructType([
    StructField("tconst", StringType()),
    StructField("titleType", StringType()),
    StructField("primaryTitle", StringType()),
    StructField("originalTitle", StringType()),
    StructField("isAdult", IntegerType()),
    StructField("startYear", IntegerType()),
    StructField("endYear", IntegerType()),
    StructField("runtimeMinutes", IntegerType()),
    StructField("genres", ArrayType(StringType())),
])

RATINGS_SCHEMA = StructType([
    StructField("tconst", StringType()),
    StructField("averageRating", DoubleType()),
    StructField("numVotes", IntegerType()),
])

CREDITS_SCHEMA = StructType([
    StructField("tconst", StringType()),
    StructField("ordering", IntegerType()),
    StructField("nconst", StringType()),
    StructField("category", StringType()),
    StructField("job", StringType()),
    StructField("characters", StringType()),
])

PEOPLE_SCHEMA = StructType([
    StructField("nconst", StringType()),
    StructField("primaryName", StringType()),
    StructField("birthYear", IntegerType()),
    StructField("deathYear", IntegerType()),
    StructField("primaryProfession", ArrayType(StringType())),
    StructField("knownForTitles", ArrayType(StringType())),
])

CATALOG_SCHEMA = StructType(TITLES_SCHEMA.fields + [
    StructField("averageRating", DoubleType()),
    StructField("numVotes", IntegerType()),
])

NUMERIC_TITLE_FIELDS = ["isAdult", "startYear", "endYear", "runtimeMinutes"]


def is_short_title_line(columns: list[str] | None = None) -> Column:
    """A title row whose line ended early: some field is NULL."""
    fields = columns or dumps.TITLE_COLUMNS
    return F.greatest(*[F.col(c).isNull() for c in fields])


def title_bad_number() -> Column:
    """A numeric title field is neither ``\\N`` nor digits alone."""
    return F.greatest(*[F.col(c).isNotNull() & (F.col(c) != MISSING) & ~F.col(c).rlike(DIGITS)
                        for c in NUMERIC_TITLE_FIELDS])


def typed_titles(raw: DataFrame, *more: Column) -> DataFrame:
    """Dump text to typed title columns, with ``more`` made from the text; text columns are copied unchanged."""
    return raw.select(
        "tconst", "titleType", "primaryTitle", "originalTitle",
        *[parse_int(c).alias(c) for c in NUMERIC_TITLE_FIELDS],
        split_items("genres").alias("genres"),
        *more,
    )


def rating_parses() -> Column:
    return F.col("averageRating").rlike(DECIMAL) & F.col("numVotes").rlike(DIGITS) \
        & F.col("numVotes").try_cast("int").isNotNull()


def typed_ratings(raw: DataFrame) -> DataFrame:
    """Ratings whose rating and vote count both parse, typed; others are left out."""
    return (raw.filter(rating_parses())
            .select("tconst",
                    parse_rating("averageRating").alias("averageRating"),
                    parse_int("numVotes").alias("numVotes")))


def typed_credits(raw: DataFrame) -> DataFrame:
    def text(c):
        return F.when(F.col(c) != MISSING, F.col(c)).alias(c)
    return raw.select("tconst", parse_int("ordering").alias("ordering"), "nconst", "category",
                      text("job"), text("characters"))


def typed_people(raw: DataFrame) -> DataFrame:
    return raw.select("nconst", "primaryName",
                      parse_int("birthYear").alias("birthYear"),
                      parse_int("deathYear").alias("deathYear"),
                      split_items("primaryProfession").alias("primaryProfession"),
                      split_items("knownForTitles").alias("knownForTitles"))


def rated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ratings that parse: ``tconst, averageRating, numVotes``."""
    return typed_ratings(dumps.ratings(spark, source_dir))


UPDATES_SCHEMA = StructType([
    StructField("update_id", LongType()),
    StructField("tconst", StringType()),
    StructField("averageRating", DoubleType()),
    StructField("numVotes", LongType()),
    StructField("event_time", TimestampType()),
    StructField("arrival_time", TimestampType()),
    StructField("source", StringType()),
])
