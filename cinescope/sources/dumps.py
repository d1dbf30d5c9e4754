"""Readers for the raw catalogue dumps stored as Parquet string tables.

Each dump is a Parquet table whose columns hold the dump text unchanged. An
exact repeat of a row is one record delivered twice, and rows sharing their key
are always identical, so de-duplicating on the key after projecting only the
needed columns gives the distinct rows while shuffling the fewest bytes. Spark
plans this as a sort-based aggregate on the key, whose output is both
hash-partitioned and sorted on the key: a following sort-merge join on that
key needs neither a second exchange nor a second sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

TITLES = "title_basics"
RATINGS = "title_ratings"
CREDITS = "title_principals"
PEOPLE = "name_basics"
UPDATES = "rating_updates"

# Column order of each dump, and the key whose rows are identical copies.
TITLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
                 "startYear", "endYear", "runtimeMinutes", "genres"]
RATING_COLUMNS = ["tconst", "averageRating", "numVotes"]
CREDIT_COLUMNS = ["tconst", "ordering", "nconst", "category", "job", "characters"]
PEOPLE_COLUMNS = ["nconst", "primaryName", "birthYear", "deathYear",
                  "primaryProfession", "knownForTitles"]
UPDATE_COLUMNS = ["update_id", "tconst", "averageRating", "numVotes", "event_time",
                  "arrival_time", "source"]

KEYS = {
    TITLES: ["tconst"],
    RATINGS: ["tconst"],
    CREDITS: ["tconst", "ordering"],
    PEOPLE: ["nconst"],
    UPDATES: ["update_id"],
}


def dump_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_dump(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All rows of one dump, repeats included."""
    return spark.read.parquet(dump_path(source_dir, table))


def distinct_rows(spark: SparkSession, source_dir: str, table: str,
                  columns: list[str] | None = None, where: Column | None = None) -> DataFrame:
    """Distinct rows of a dump, projected to ``columns`` plus the key.

    ``where`` is applied before de-duplication. Copies of a row are identical,
    so this gives the same rows, and the predicate reaches the Parquet scan
    instead of waiting behind the aggregate.
    """
    key = KEYS[table]
    df = read_dump(spark, source_dir, table)
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*key, *[c for c in columns if c not in key])
    # Partitioned by the first key column alone, rows also suit a following join on it.
    return (df.repartition(key[0]) if len(key) > 1 else df).dropDuplicates(key)


def titles(spark: SparkSession, source_dir: str, *columns: str, where: Column | None = None) -> DataFrame:
    return distinct_rows(spark, source_dir, TITLES, list(columns) if columns else None, where)


def ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_rows(spark, source_dir, RATINGS)


def credits(spark: SparkSession, source_dir: str, *columns: str, where: Column | None = None) -> DataFrame:
    return distinct_rows(spark, source_dir, CREDITS, list(columns) if columns else None, where)


def people(spark: SparkSession, source_dir: str, *columns: str, where: Column | None = None) -> DataFrame:
    return distinct_rows(spark, source_dir, PEOPLE, list(columns) if columns else None, where)


def updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_rows(spark, source_dir, UPDATES)
