"""Ingest: raw dumps to typed Parquet tables, with malformed rows set aside.

Each ingest writes the typed table and, where rows can be malformed, a
quarantine table holding those rows unchanged with a reason. In strict mode
the job fails on the first malformed row instead. Outputs are written as new
committed attempts (see ``cinescope.sources.storage``), so a rerun never mixes
with an earlier or unfinished one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.columns import DECIMAL, DIGITS, is_malformed_number
from cinescope.session import scratch_location
from cinescope.sources import dumps, storage, typed
from cinescope.sources.tsv import read_tsv


def title_problem() -> Column:
    """Why a raw title row is malformed: ``short_line``, ``bad_number`` or NULL."""
    return (F.when(typed.is_short_title_line(), F.lit("short_line"))
            .when(typed.title_bad_number(), F.lit("bad_number")))


def rating_problem() -> Column:
    ok = F.col("averageRating").rlike(DECIMAL) & F.col("numVotes").rlike(DIGITS)
    return F.when(F.coalesce(~ok, F.lit(True)), F.lit("bad_number"))


def credit_problem() -> Column:
    return F.when(F.coalesce(~F.col("ordering").rlike(DIGITS), F.lit(True)), F.lit("bad_number"))


def person_problem() -> Column:
    bad = is_malformed_number("birthYear") | is_malformed_number("deathYear")
    return F.when(F.coalesce(bad, F.lit(False)), F.lit("bad_year"))


def fail_on_problem(raw: DataFrame, problem: Column, table: str) -> DataFrame:
    """Stop the job at the first row with a problem."""
    message = F.concat(F.lit(f"malformed {table} row: "), F.coalesce(F.col(raw.columns[0]), F.lit("")),
                       F.lit(" ("), problem, F.lit(")"))
    # A predicate, not a projected column: a column nobody reads would be pruned away.
    return raw.filter(F.when(problem.isNotNull(), F.raise_error(message)).isNull())


def _ingest(spark: SparkSession, source_dir: str, raw: DataFrame, problem: Column | None, convert,
            table: str, output_dir: str | None, strict: bool, keep_problem_rows: bool) -> DataFrame:
    output_dir = output_dir or scratch_location(spark, f"ingest-{table}")
    if problem is not None and strict:
        raw = fail_on_problem(raw, problem, table)
    source = raw.filter(problem.isNull()) if (problem is not None and not keep_problem_rows) else raw
    folder = storage.write_parquet(spark, convert(source), f"{output_dir}/{table}")
    if problem is not None and not strict:
        # The problem depends on the row alone and copies are identical, so the
        # few bad rows are picked before de-duplication and only they shuffle.
        bad = dumps.distinct_rows(spark, source_dir, table, raw.columns, where=problem.isNotNull())
        quarantine = bad.select(*raw.columns).withColumn("reason", problem)
        storage.write_parquet(spark, quarantine, f"{output_dir}/{table}_quarantine")
    return spark.read.parquet(folder)


def ingest_titles(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  strict: bool = False) -> DataFrame:
    """Typed titles, one per distinct title; malformed lines are kept and also quarantined."""
    raw = dumps.titles(spark, source_dir).select(*dumps.TITLE_COLUMNS)
    return _ingest(spark, source_dir, raw, title_problem(), typed.typed_titles, dumps.TITLES, output_dir,
                   strict, keep_problem_rows=True)


INGEST_TITLES_SQL = """
SELECT DISTINCT tconst, titleType, primaryTitle, originalTitle,
  CASE WHEN regexp_full_match(isAdult, '[0-9]+') THEN TRY_CAST(isAdult AS INTEGER) END AS isAdult,
  CASE WHEN regexp_full_match(startYear, '[0-9]+') THEN TRY_CAST(startYear AS INTEGER) END AS startYear,
  CASE WHEN regexp_full_match(endYear, '[0-9]+') THEN TRY_CAST(endYear AS INTEGER) END AS endYear,
  CASE WHEN regexp_full_match(runtimeMinutes, '[0-9]+') THEN TRY_CAST(runtimeMinutes AS INTEGER) END
    AS runtimeMinutes,
  CASE WHEN genres IS NULL OR genres = '\\N' THEN NULL
       ELSE list_filter(string_split(genres, ','), lambda x: x <> '') END AS genres
FROM title_basics
"""


def ingest_ratings(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   strict: bool = False) -> DataFrame:
    """Typed ratings; rows whose rating or vote count does not parse are quarantined."""
    raw = dumps.ratings(spark, source_dir).select(*dumps.RATING_COLUMNS)
    problem = F.when(~F.coalesce(typed.rating_parses(), F.lit(False)), F.lit("bad_number"))
    return _ingest(spark, source_dir, raw, problem, typed.typed_ratings, dumps.RATINGS, output_dir, strict,
                   keep_problem_rows=False)


INGEST_RATINGS_SQL = """
SELECT DISTINCT tconst, averageRating::DOUBLE AS averageRating, numVotes::INTEGER AS numVotes
FROM title_ratings
WHERE regexp_full_match(averageRating, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
  AND regexp_full_match(numVotes, '[0-9]+')
"""


def ingest_principals(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed credits, one per distinct (tconst, ordering)."""
    raw = dumps.credits(spark, source_dir).select(*dumps.CREDIT_COLUMNS)
    return _ingest(spark, source_dir, raw, None, typed.typed_credits, dumps.CREDITS, output_dir, False, True)


INGEST_PRINCIPALS_SQL = """
SELECT DISTINCT tconst,
  CASE WHEN regexp_full_match(ordering, '[0-9]+') THEN TRY_CAST(ordering AS INTEGER) END AS ordering,
  nconst, category,
  CASE WHEN job <> '\\N' THEN job END AS job,
  CASE WHEN characters <> '\\N' THEN characters END AS characters
FROM title_principals
"""


def ingest_people(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  strict: bool = False) -> DataFrame:
    """Typed people with list columns; rows with an unparsable year are also quarantined."""
    raw = dumps.people(spark, source_dir).select(*dumps.PEOPLE_COLUMNS)
    return _ingest(spark, source_dir, raw, person_problem(), typed.typed_people, dumps.PEOPLE, output_dir,
                   strict, keep_problem_rows=True)


INGEST_PEOPLE_SQL = """
SELECT DISTINCT nconst, primaryName,
  CASE WHEN regexp_full_match(birthYear, '[0-9]+') THEN TRY_CAST(birthYear AS INTEGER) END AS birthYear,
  CASE WHEN regexp_full_match(deathYear, '[0-9]+') THEN TRY_CAST(deathYear AS INTEGER) END AS deathYear,
  CASE WHEN primaryProfession IS NULL OR primaryProfession = '\\N' THEN NULL
       ELSE list_filter(string_split(primaryProfession, ','), lambda x: x <> '') END AS primaryProfession,
  CASE WHEN knownForTitles IS NULL OR knownForTitles = '\\N' THEN NULL
       ELSE list_filter(string_split(knownForTitles, ','), lambda x: x <> '') END AS knownForTitles
FROM name_basics
"""


PROBLEMS = {
    dumps.TITLES: (dumps.TITLE_COLUMNS, title_problem),
    dumps.RATINGS: (dumps.RATING_COLUMNS, rating_problem),
    dumps.CREDITS: (["tconst", "ordering"], credit_problem),
    dumps.PEOPLE: (["nconst", "birthYear", "deathYear"], person_problem),
}


def malformed_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed input rows per table and reason, to accept or reject an ingest run.

    A row's problem depends on the row alone and copies are identical, so each
    table is filtered to its problem rows before de-duplication: only those
    few rows are shuffled, not the whole dumps.
    """
    parts = []
    for table, (columns, problem) in PROBLEMS.items():
        bad = dumps.distinct_rows(spark, source_dir, table, columns, where=problem().isNotNull())
        parts.append(bad.select(F.lit(table).alias("table_name"), problem().alias("reason")))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name", "reason").agg(F.count("*").alias("n"))


_BAD_NUMBER = "({c} IS NOT NULL AND {c} <> '\\N' AND NOT regexp_full_match({c}, '[0-9]+'))"

MALFORMED_ROWS_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM title_basics),
tr AS (SELECT CASE
    WHEN tconst IS NULL OR titleType IS NULL OR primaryTitle IS NULL OR originalTitle IS NULL
      OR isAdult IS NULL OR startYear IS NULL OR endYear IS NULL OR runtimeMinutes IS NULL
      OR genres IS NULL THEN 'short_line'
    WHEN {_BAD_NUMBER.format(c='isAdult')} OR {_BAD_NUMBER.format(c='startYear')}
      OR {_BAD_NUMBER.format(c='endYear')} OR {_BAD_NUMBER.format(c='runtimeMinutes')} THEN 'bad_number'
  END AS reason FROM t),
r AS (SELECT CASE WHEN NOT coalesce(regexp_full_match(averageRating, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                    AND regexp_full_match(numVotes, '[0-9]+'), false) THEN 'bad_number' END AS reason
      FROM (SELECT DISTINCT * FROM title_ratings)),
p AS (SELECT CASE WHEN NOT coalesce(regexp_full_match(ordering, '[0-9]+'), false) THEN 'bad_number' END
      AS reason FROM (SELECT DISTINCT * FROM title_principals)),
n AS (SELECT CASE WHEN {_BAD_NUMBER.format(c='birthYear')} OR {_BAD_NUMBER.format(c='deathYear')}
      THEN 'bad_year' END AS reason FROM (SELECT DISTINCT * FROM name_basics)),
u AS (SELECT 'title_basics' AS table_name, reason FROM tr
      UNION ALL SELECT 'title_ratings', reason FROM r
      UNION ALL SELECT 'title_principals', reason FROM p
      UNION ALL SELECT 'name_basics', reason FROM n)
SELECT table_name, reason, count(*)::BIGINT AS n FROM u WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def orphan_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings whose title is missing from the title dump, values as raw text."""
    known = dumps.read_dump(spark, source_dir, dumps.TITLES).select("tconst")
    # Orphans are few: find them among raw rows, then de-duplicate only those.
    orphans = dumps.read_dump(spark, source_dir, dumps.RATINGS).join(known, "tconst", "left_anti")
    return orphans.dropDuplicates(dumps.KEYS[dumps.RATINGS]).select(*dumps.RATING_COLUMNS)


ORPHAN_RATINGS_SQL = """
SELECT DISTINCT tconst, averageRating, numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics t WHERE t.tconst = r.tconst)
"""


def read_titles_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Typed titles, one per distinct title, from tab-separated dump files (plain, gzip or bzip2)."""
    raw = read_tsv(spark, path, dumps.TITLE_COLUMNS, ("titleType", "primaryTitle", "originalTitle")).dropDuplicates(["tconst"])
    return typed.typed_titles(raw)


def titles_by_codec(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Typed titles read from each compressed dump, tagged with its codec name."""
    parts = [read_titles_tsv(spark, path).select(F.lit(codec).alias("codec"), "*")
             for codec, path in paths.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


TITLES_BY_CODEC_SQL = f"""
SELECT 'gzip' AS codec, * FROM ({INGEST_TITLES_SQL})
UNION ALL SELECT 'bzip2' AS codec, * FROM ({INGEST_TITLES_SQL})
"""


def titles_to_parquet(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Convert the title dump to typed Parquet row for row, with no shuffle.

    Unlike ``ingest_titles`` nothing is de-duplicated or checked, so the plan is
    a scan, a projection and a write: one task per input split and no
    exchange, which is the cheapest way to make the dump columnar once.
    """
    output_dir = output_dir or scratch_location(spark, "titles-parquet")
    raw = dumps.read_dump(spark, source_dir, dumps.TITLES).select(*dumps.TITLE_COLUMNS)
    folder = storage.write_parquet(spark, typed.typed_titles(raw).to(typed.TITLES_SCHEMA), output_dir)
    return spark.read.schema(typed.TITLES_SCHEMA).parquet(folder)


TITLES_TO_PARQUET_SQL = INGEST_TITLES_SQL.replace("SELECT DISTINCT", "SELECT", 1)


def dump_changes(newer: DataFrame, earlier: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` of every record that differs between two dumps of one table.

    ``change`` is ``added``, ``removed`` or ``changed``; only the last names fields, in dump order. Fields
    are compared as written, and a missing field equals a missing field alone. Repeated rows count once.
    """
    fields = [c for c in newer.columns if c != key]

    def side(dump: DataFrame, name: str) -> DataFrame:
        return dump.dropDuplicates([key]).select(key, F.struct(*fields).alias(name))

    both = side(newer, "new").join(side(earlier, "old"), key, "full")
    different = F.filter(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in fields]),
                         lambda name: name.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.select(key, change.alias("change"), different.alias("changed_columns"))
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns"))))
