"""Per-person jobs: credit counts, rankings, profiles and data-quality views.

People link to titles two ways: credits in the principals dump and the short
known-for list of each person. Jobs state which link they use.

Scale notes. One person may hold a large share of all credits. Every count per
person is aggregated partially before its shuffle, so the hot key arrives as
one partial count per map task; per-person top-k lists use a filtered
``row_number``, which Spark limits per map partition before the shuffle.
Aggregates are computed before joining to ``name_basics``, so the join sees one
row per person. Only the global top ten is broadcast, a size fixed by ``k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.columns import (FOUR_DIGITS, MISSING, acting_exact, acting_profession,
                                         acting_substring, decade_of, distinct_items, mean_of_tenths,
                                         parse_int, parse_year, rating_tenths, split_items)
from cinescope.functions.text import normalise_key
from cinescope.operators.aggregates import collect_distinct, collect_sorted, count_and_mean, count_by
from cinescope.operators.ranking import top_k, top_k_per_group
from cinescope.session import checkpoint_root
from cinescope.sources import dumps, typed

AS_OF_YEAR = 2021


def acting_credits(spark: SparkSession, source_dir: str, match: str = "exact") -> DataFrame:
    """Distinct acting credits ``tconst, ordering, nconst``; the category test runs before de-duplication."""
    predicate = acting_exact() if match == "exact" else acting_substring()
    return dumps.credits(spark, source_dir, "nconst", where=predicate).select("tconst", "ordering", "nconst")


def credited_titles(spark: SparkSession, source_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct ``nconst, tconst`` of credits, shuffled once by title, which also serves a join with titles."""
    credits = dumps.read_dump(spark, source_dir, dumps.CREDITS)
    credits = credits if where is None else credits.filter(where)
    return credits.select("nconst", "tconst").repartition("tconst").distinct()


def credit_counts(credits: DataFrame) -> DataFrame:
    return count_by(credits, ["nconst"])


def titles_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """All title ids each person is credited on, any category, sorted, repeats kept."""
    # Repeats go while credits are spread by title: one person may hold a large share of all credits.
    # A single shuffle by range then serves both the lists and the final order.
    credits = (dumps.read_dump(spark, source_dir, dumps.CREDITS).select("nconst", "tconst", "ordering")
               .repartition("tconst").distinct().select("nconst", "tconst").repartitionByRange("nconst"))
    return collect_sorted(credits, "nconst", "tconst", "titles").orderBy("nconst")


TITLES_PER_PERSON_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals)
SELECT nconst, list_sort(list(tconst)) AS titles FROM c GROUP BY nconst ORDER BY nconst
"""


def top_actors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` people with most acting credits; names are attached after the cut."""
    best = top_k(credit_counts(acting_credits(spark, source_dir, "substring")),
                 [F.desc("n"), F.asc("nconst")], k, rank_col=None)
    # The cut leaves at most k rows, so broadcasting them is bounded by k, and only their people are de-duplicated.
    names = dumps.read_dump(spark, source_dir, dumps.PEOPLE).select("nconst", "primaryName")
    return (names.join(F.broadcast(best), "nconst").dropDuplicates(["nconst"])
            .select("nconst", "primaryName", "n").orderBy(F.desc("n"), F.asc("nconst")))


_ACTING_SUBSTRING_SQL = "(category LIKE '%actor%' OR category LIKE '%actress%')"
_ACTING_EXACT_SQL = "category IN ('actor', 'actress')"
_RATED_SQL = """SELECT DISTINCT tconst, averageRating::DOUBLE AS averageRating, numVotes::INTEGER AS numVotes
FROM title_ratings WHERE regexp_full_match(averageRating, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
  AND regexp_full_match(numVotes, '[0-9]+')"""

TOP_ACTORS_SQL = f"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE {_ACTING_SUBSTRING_SQL}),
n AS (SELECT nconst, count(*)::BIGINT AS n FROM c GROUP BY nconst ORDER BY n DESC, nconst LIMIT 10),
p AS (SELECT DISTINCT nconst, primaryName FROM name_basics)
SELECT n.nconst, p.primaryName, n.n FROM n JOIN p USING (nconst) ORDER BY n.n DESC, n.nconst
"""


def acting_people(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Distinct people whose profession list names acting."""
    return dumps.people(spark, source_dir, *columns, where=acting_profession())


def known_for_links(people: DataFrame) -> DataFrame:
    """(nconst, tconst) for each known-for item, empty items removed."""
    return people.select("nconst", F.explode(split_items("knownForTitles")).alias("tconst"))


def top_actors_known_for(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Actors ranked by how many of their known-for titles are movies."""
    links = known_for_links(acting_people(spark, source_dir, "knownForTitles"))
    movie_ids = dumps.titles(spark, source_dir, where=F.col("titleType") == "movie").select("tconst")
    counts = links.join(movie_ids, "tconst", "left_semi").groupBy("nconst").agg(F.count("*").alias("n"))
    ranked = top_k(counts, [F.desc("n"), F.asc("nconst")], k)
    return ranked.select(F.col("rank").cast("int"), "nconst", "n")


_ACTOR_PEOPLE_SQL = """SELECT DISTINCT nconst, primaryName, birthYear, deathYear, primaryProfession,
  knownForTitles FROM name_basics"""
_KNOWN_FOR_SQL = f"""
SELECT nconst, unnest(list_filter(string_split(knownForTitles, ','), lambda x: x <> '')) AS tconst
FROM ({_ACTOR_PEOPLE_SQL})
WHERE (primaryProfession LIKE '%actor%' OR primaryProfession LIKE '%actress%')
  AND knownForTitles IS NOT NULL AND knownForTitles <> '\\N'
"""

TOP_ACTORS_KNOWN_FOR_SQL = f"""
WITH k AS ({_KNOWN_FOR_SQL}),
m AS (SELECT DISTINCT tconst FROM title_basics WHERE titleType = 'movie'),
n AS (SELECT nconst, count(*)::BIGINT AS n FROM k WHERE tconst IN (SELECT tconst FROM m) GROUP BY nconst)
SELECT (row_number() OVER (ORDER BY n DESC, nconst))::INTEGER AS rank, nconst, n FROM n
ORDER BY n DESC, nconst LIMIT 10
"""


def rated_titles(spark: SparkSession, source_dir: str, movies_only: bool) -> DataFrame:
    """``tconst, primaryTitle, averageRating`` of rated titles present in the title dump."""
    where = F.col("titleType") == "movie" if movies_only else None
    titles = dumps.titles(spark, source_dir, "primaryTitle", where=where)
    return titles.join(typed.rated(spark, source_dir), "tconst").select("tconst", "primaryTitle",
                                                                         "averageRating")


def best_linked_titles(links: DataFrame, titles: DataFrame, k: int) -> DataFrame:
    """Per person, the ``k`` best-rated linked titles, by rating then id."""
    joined = links.join(titles, "tconst")
    best = top_k_per_group(joined, ["nconst"], [F.desc("averageRating"), F.asc("tconst")], k)
    return best.select("nconst", F.col("rank").cast("int"), "tconst", "primaryTitle", "averageRating")


def actor_top_movies(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Each actor's ``k`` best-rated known-for movies."""
    links = known_for_links(acting_people(spark, source_dir, "knownForTitles"))
    return best_linked_titles(links, rated_titles(spark, source_dir, movies_only=True), k)


def _best_linked_sql(links_sql: str, movies_only: bool, k: int) -> str:
    where = "WHERE titleType = 'movie'" if movies_only else ""
    return f"""
WITH l AS ({links_sql}),
t AS (SELECT DISTINCT tconst, primaryTitle FROM title_basics {where}),
r AS ({_RATED_SQL}),
j AS (SELECT l.nconst, t.tconst, t.primaryTitle, r.averageRating,
             row_number() OVER (PARTITION BY l.nconst ORDER BY r.averageRating DESC, t.tconst) AS rn
      FROM l JOIN t ON l.tconst = t.tconst JOIN r ON r.tconst = t.tconst)
SELECT nconst, rn::INTEGER AS rank, tconst, primaryTitle, averageRating FROM j WHERE rn <= {k}
"""


ACTOR_TOP_MOVIES_SQL = _best_linked_sql(_KNOWN_FOR_SQL, True, 3)


def actor_hits(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each credited actor's ``k`` best-rated titles, from exact acting credits."""
    links = acting_credits(spark, source_dir, "exact").select("nconst", "tconst")
    return best_linked_titles(links, rated_titles(spark, source_dir, movies_only=False), k)


ACTOR_HITS_SQL = _best_linked_sql(
    f"SELECT nconst, tconst FROM (SELECT DISTINCT tconst, ordering, nconst, category FROM title_principals) "
    f"WHERE {_ACTING_EXACT_SQL}", False, 10)


def actor_hits_known_for(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Each actor's ``k`` best-rated known-for titles of any type."""
    links = known_for_links(acting_people(spark, source_dir, "knownForTitles"))
    return best_linked_titles(links, rated_titles(spark, source_dir, movies_only=False), k)


ACTOR_HITS_KNOWN_FOR_SQL = _best_linked_sql(_KNOWN_FOR_SQL, False, 10)


def profile_actors(people: DataFrame, credits: DataFrame, ratings: DataFrame,
                   as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Name, age, rated acting credits and their mean rating per person with a birth year."""
    per_person = count_and_mean(credits.join(ratings.select("tconst", "averageRating"), "tconst"),
                                "nconst", "averageRating", mean_name="meanRating")
    born = people.select("nconst", "primaryName", parse_year("birthYear").alias("birth"),
                         parse_year("deathYear").alias("death")).filter(F.col("birth").isNotNull())
    return per_person.join(born, "nconst").select(
        "nconst", "primaryName",
        (F.coalesce("death", F.lit(as_of_year)) - F.col("birth")).cast("int").alias("age"),
        "n", "meanRating")


def actor_profiles(spark: SparkSession, source_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Profiles of actors by profession with a birth year and at least one rated acting credit."""
    people = acting_people(spark, source_dir, "primaryName", "birthYear", "deathYear")
    return profile_actors(people, acting_credits(spark, source_dir, "substring"),
                          typed.rated(spark, source_dir), as_of_year)


def actor_profiles_any_profession(spark: SparkSession, source_dir: str,
                                  as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """``actor_profiles`` for anyone, whatever their listed profession."""
    people = dumps.people(spark, source_dir, "primaryName", "birthYear", "deathYear")
    return profile_actors(people, acting_credits(spark, source_dir, "substring"),
                          typed.rated(spark, source_dir), as_of_year)


def _profiles_sql(profession_filter: bool) -> str:
    prof = "AND (primaryProfession LIKE '%actor%' OR primaryProfession LIKE '%actress%')" \
        if profession_filter else ""
    return f"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE {_ACTING_SUBSTRING_SQL}),
r AS ({_RATED_SQL}),
a AS (SELECT c.nconst, count(*)::BIGINT AS n, sum(round(r.averageRating * 10)::BIGINT) AS s
      FROM c JOIN r USING (tconst) GROUP BY c.nconst),
p AS (SELECT DISTINCT nconst, primaryName, birthYear::INTEGER AS b,
        CASE WHEN regexp_full_match(deathYear, '[0-9]{{4}}') THEN deathYear::INTEGER END AS d
      FROM name_basics WHERE regexp_full_match(birthYear, '[0-9]{{4}}') {prof})
SELECT a.nconst, p.primaryName, (coalesce(p.d, 2021) - p.b)::INTEGER AS age, a.n,
       a.s::DOUBLE / (a.n * 10)::DOUBLE AS meanRating
FROM a JOIN p USING (nconst)
"""


ACTOR_PROFILES_SQL = _profiles_sql(True)
ACTOR_PROFILES_ANY_PROFESSION_SQL = _profiles_sql(False)


def top_actors_per_birth_decade(counts: DataFrame, people: DataFrame, k: int,
                                with_names: bool) -> DataFrame:
    born = people.select("nconst", "primaryName", decade_of(parse_year("birthYear")).alias("decade")) \
        .filter(F.col("decade").isNotNull())
    best = top_k_per_group(counts.join(born, "nconst"), ["decade"], [F.desc("n"), F.asc("nconst")], k)
    columns = ["decade", F.col("rank").cast("int").alias("rank"), "nconst"]
    columns += ["primaryName", "n"] if with_names else ["n"]
    return best.select(*columns).orderBy("decade", "rank")


def generation_top_actors(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per birth decade, the ``k`` people with most exact acting credits, with names."""
    counts = credit_counts(acting_credits(spark, source_dir, "exact"))
    people = dumps.people(spark, source_dir, "primaryName", "birthYear")
    return top_actors_per_birth_decade(counts, people, k, with_names=True)


def generation_top_actor_ids(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Per birth decade, the ``k`` people with most acting credits by substring match, ids only."""
    counts = credit_counts(acting_credits(spark, source_dir, "substring"))
    people = dumps.people(spark, source_dir, "primaryName", "birthYear")
    return top_actors_per_birth_decade(counts, people, k, with_names=False)


def _generation_sql(acting_sql: str, with_names: bool) -> str:
    name = "primaryName, " if with_names else ""
    return f"""
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals WHERE {acting_sql}),
n AS (SELECT nconst, count(*)::BIGINT AS n FROM c GROUP BY nconst),
p AS (SELECT DISTINCT nconst, primaryName, birthYear::INTEGER AS b FROM name_basics
      WHERE regexp_full_match(birthYear, '[0-9]{{4}}')),
j AS (SELECT (p.b - p.b % 10)::INTEGER AS decade, n.nconst, p.primaryName, n.n,
             row_number() OVER (PARTITION BY p.b - p.b % 10 ORDER BY n.n DESC, n.nconst) AS rn
      FROM n JOIN p USING (nconst))
SELECT decade, rn::INTEGER AS rank, nconst, {name}n FROM j WHERE rn <= 10 ORDER BY decade, rank
"""


GENERATION_TOP_ACTORS_SQL = _generation_sql(_ACTING_EXACT_SQL, True)
GENERATION_TOP_ACTOR_IDS_SQL = _generation_sql(_ACTING_SUBSTRING_SQL, False)


def person_career_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last release year and number of dated titles of every credited person."""
    links = credited_titles(spark, source_dir)
    dated = dumps.titles(spark, source_dir, "startYear").select(
        "tconst", parse_year("startYear").alias("year")).filter(F.col("year").isNotNull())
    spans = links.join(dated, "tconst").groupBy("nconst").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count("*").alias("n_titles"))
    return spans.select("nconst", "first_year", "last_year",
                        (F.col("last_year") - F.col("first_year")).cast("int").alias("span_years"),
                        "n_titles")


PERSON_CAREER_SPAN_SQL = """
WITH l AS (SELECT DISTINCT nconst, tconst FROM title_principals),
t AS (SELECT DISTINCT tconst, startYear::INTEGER AS year FROM title_basics
      WHERE regexp_full_match(startYear, '[0-9]{4}'))
SELECT nconst, min(year) AS first_year, max(year) AS last_year, (max(year) - min(year))::INTEGER AS span_years,
       count(*)::BIGINT AS n_titles
FROM l JOIN t USING (tconst) GROUP BY nconst
"""


def person_top_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """The genre each actor works in most, over distinct titles of exact acting credits."""
    links = credited_titles(spark, source_dir, acting_exact())
    genres = dumps.titles(spark, source_dir, "genres").select(
        "tconst", distinct_items("genres").alias("genres")).filter(F.size("genres") > 0)
    per_title = links.join(genres, "tconst")
    listed = per_title.groupBy("nconst").agg(F.count("*").alias("n_titles"))
    counts = (per_title.select("nconst", F.explode("genres").alias("genre"))
              .groupBy("nconst", "genre").agg(F.count("*").alias("n")))
    best = top_k_per_group(counts, ["nconst"], [F.desc("n"), F.asc("genre")], 1, rank_col=None)
    return best.join(listed, "nconst").select("nconst", "genre", "n", "n_titles")


PERSON_TOP_GENRE_SQL = f"""
WITH l AS (SELECT DISTINCT nconst, tconst FROM title_principals WHERE {_ACTING_EXACT_SQL}),
t AS (SELECT DISTINCT tconst, genres FROM title_basics WHERE genres IS NOT NULL AND genres <> '\\N'),
g AS (SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre FROM t),
h AS (SELECT l.nconst, g.tconst, g.genre FROM l JOIN g USING (tconst) WHERE g.genre <> ''),
c AS (SELECT nconst, genre, count(*)::BIGINT AS n FROM h GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY n DESC, genre) AS rn FROM c),
m AS (SELECT nconst, count(DISTINCT tconst)::BIGINT AS n_titles FROM h GROUP BY nconst)
SELECT b.nconst, b.genre, b.n, m.n_titles FROM b JOIN m USING (nconst) WHERE rn = 1
"""


def category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits, distinct people and distinct titles per category as written."""
    credits = dumps.credits(spark, source_dir, "nconst", "category")
    return credits.groupBy("category").agg(
        F.count("*").alias("n_credits"), F.countDistinct("nconst").alias("n_people"),
        F.countDistinct("tconst").alias("n_titles"))


CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering, nconst, category FROM title_principals)
SELECT category, count(*)::BIGINT AS n_credits, count(DISTINCT nconst)::BIGINT AS n_people,
       count(DISTINCT tconst)::BIGINT AS n_titles FROM c GROUP BY category
"""


def cast_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many titles have each number of credits."""
    sizes = dumps.credits(spark, source_dir).groupBy("tconst").agg(F.count("*").alias("cast_size"))
    return sizes.groupBy("cast_size").agg(F.count("*").alias("n_titles"))


CAST_SIZE_DISTRIBUTION_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering FROM title_principals),
s AS (SELECT tconst, count(*)::BIGINT AS cast_size FROM c GROUP BY tconst)
SELECT cast_size, count(*)::BIGINT AS n_titles FROM s GROUP BY cast_size
"""


def orphan_credits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits naming a person or a title absent from the people or title dumps."""
    # Orphans are few: flag raw credits, then de-duplicate only the flagged ones.
    credits = dumps.read_dump(spark, source_dir, dumps.CREDITS).select("tconst", "ordering", "nconst")
    # Stored first: only a join without an aggregate on its key can split a person with very many credits.
    checkpoint_root(spark)
    people_ids = dumps.read_dump(spark, source_dir, dumps.PEOPLE).select("nconst").distinct() \
        .withColumn("has_person", F.lit(True)).checkpoint()
    title_ids = dumps.read_dump(spark, source_dir, dumps.TITLES).select("tconst").distinct() \
        .withColumn("has_title", F.lit(True))
    flagged = credits.join(people_ids, "nconst", "left").join(title_ids, "tconst", "left")
    missing = (F.when(F.col("has_person").isNull() & F.col("has_title").isNull(), F.lit("both"))
               .when(F.col("has_person").isNull(), F.lit("person"))
               .when(F.col("has_title").isNull(), F.lit("title")))
    return (flagged.select("tconst", "ordering", "nconst", missing.alias("missing"))
            .filter(F.col("missing").isNotNull()).dropDuplicates(dumps.KEYS[dumps.CREDITS]))


ORPHAN_CREDITS_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals),
f AS (SELECT c.*, c.nconst IN (SELECT nconst FROM name_basics) AS hp,
             c.tconst IN (SELECT tconst FROM title_basics) AS ht FROM c)
SELECT tconst, ordering, nconst,
  CASE WHEN NOT hp AND NOT ht THEN 'both' WHEN NOT hp THEN 'person' ELSE 'title' END AS missing
FROM f WHERE NOT hp OR NOT ht
"""


def known_for_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known-for titles a person holds no credit on, and whether the title exists."""
    people = dumps.people(spark, source_dir, "knownForTitles")
    links = people.select("nconst", F.explode(distinct_items("knownForTitles")).alias("tconst"))
    credited = dumps.read_dump(spark, source_dir, dumps.CREDITS).select("nconst", "tconst")
    unmatched = links.join(credited, ["nconst", "tconst"], "left_anti")
    title_ids = dumps.read_dump(spark, source_dir, dumps.TITLES).select("tconst").distinct() \
        .withColumn("title_exists", F.lit(True))
    return (unmatched.join(title_ids, "tconst", "left")
            .select("nconst", "tconst", F.coalesce("title_exists", F.lit(False)).alias("title_exists")))


KNOWN_FOR_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT nconst, knownForTitles FROM name_basics
           WHERE knownForTitles IS NOT NULL AND knownForTitles <> '\\N'),
k AS (SELECT DISTINCT nconst, unnest(string_split(knownForTitles, ',')) AS tconst FROM p),
u AS (SELECT * FROM k WHERE tconst <> '' AND NOT EXISTS (
        SELECT 1 FROM title_principals c WHERE c.nconst = k.nconst AND c.tconst = k.tconst))
SELECT nconst, tconst, tconst IN (SELECT tconst FROM title_basics) AS title_exists FROM u
"""


def people_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised names shared by two or more people, with their ids."""
    people = dumps.people(spark, source_dir, "primaryName")
    keyed = people.select("nconst", normalise_key("primaryName").alias("name_key")) \
        .filter(F.col("name_key").isNotNull())
    groups = collect_distinct(keyed, "name_key", "nconst", "nconsts") \
        .withColumn("n_people", F.size("nconsts").cast("bigint"))
    return groups.filter(F.col("n_people") >= 2).select("name_key", "n_people", "nconsts")


def people_year_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """People whose birth or death year is unusable or implausible, first issue only."""
    birth, death = F.col("birthYear"), F.col("deathYear")
    usable_birth, usable_death = birth.rlike(FOUR_DIGITS), death.rlike(FOUR_DIGITS)
    issue = (F.when((birth != MISSING) & ~usable_birth, F.lit("bad_birth_year"))
             .when((death != MISSING) & ~usable_death, F.lit("bad_death_year"))
             .when(usable_birth & usable_death & (death.cast("int") < birth.cast("int")),
                   F.lit("death_before_birth"))
             .when(usable_death & (birth == MISSING), F.lit("death_without_birth")))
    # The issue depends on the row alone, so it is tested before de-duplication.
    people = dumps.people(spark, source_dir, "birthYear", "deathYear", where=issue.isNotNull())
    return people.select("nconst", "birthYear", "deathYear", issue.alias("issue"))


PEOPLE_YEAR_ANOMALIES_SQL = """
WITH p AS (SELECT DISTINCT nconst, birthYear, deathYear FROM name_basics),
q AS (SELECT *, regexp_full_match(birthYear, '[0-9]{4}') AS ub, regexp_full_match(deathYear, '[0-9]{4}') AS ud
      FROM p),
i AS (SELECT nconst, birthYear, deathYear, CASE
    WHEN birthYear <> '\\N' AND NOT ub THEN 'bad_birth_year'
    WHEN deathYear <> '\\N' AND NOT ud THEN 'bad_death_year'
    WHEN ub AND ud AND deathYear::INTEGER < birthYear::INTEGER THEN 'death_before_birth'
    WHEN ud AND birthYear = '\\N' THEN 'death_without_birth' END AS issue FROM q)
SELECT * FROM i WHERE issue IS NOT NULL
"""


def profession_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per listed profession, and how many list it first."""
    people = dumps.people(spark, source_dir, "primaryProfession")
    items = people.select(F.posexplode(distinct_items("primaryProfession")).alias("pos", "profession"))
    return items.groupBy("profession").agg(
        F.count("*").alias("n_people"),
        F.count(F.when(F.col("pos") == 0, True)).alias("n_main"))


PROFESSION_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT nconst, primaryProfession FROM name_basics
           WHERE primaryProfession IS NOT NULL AND primaryProfession <> '\\N'),
l AS (SELECT nconst, list_filter(string_split(primaryProfession, ','), lambda x: x <> '') AS items FROM p),
e AS (SELECT DISTINCT nconst, unnest(items) AS profession, items[1] AS main FROM l)
SELECT profession, count(*)::BIGINT AS n_people, count(*) FILTER (WHERE profession = main)::BIGINT AS n_main
FROM e GROUP BY profession
"""


def director_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per director: rated directed titles, their mean rating and total votes, with the name."""
    directed = credited_titles(spark, source_dir, F.col("category") == "director")
    title_ids = dumps.titles(spark, source_dir).select("tconst")
    rated = title_ids.join(typed.rated(spark, source_dir), "tconst")
    per_director = directed.join(rated, "tconst").groupBy("nconst").agg(
        F.count("*").alias("n_titles"),
        F.sum(rating_tenths("averageRating")).alias("tenths_sum"),
        F.sum(F.col("numVotes").cast("bigint")).alias("total_votes"))
    names = dumps.people(spark, source_dir, "primaryName")
    return per_director.join(names, "nconst", "left").select(
        "nconst", "primaryName", "n_titles",
        mean_of_tenths(F.col("tenths_sum"), F.col("n_titles")).alias("mean_rating"), "total_votes")


DIRECTOR_RATINGS_SQL = f"""
WITH d AS (SELECT DISTINCT nconst, tconst FROM title_principals WHERE category = 'director'),
t AS (SELECT DISTINCT tconst FROM title_basics),
r AS ({_RATED_SQL}),
a AS (SELECT d.nconst, count(*)::BIGINT AS n, sum(round(r.averageRating * 10)::BIGINT) AS s,
             sum(r.numVotes)::BIGINT AS v
      FROM d JOIN t USING (tconst) JOIN r USING (tconst) GROUP BY d.nconst),
p AS (SELECT DISTINCT nconst, primaryName FROM name_basics)
SELECT a.nconst, p.primaryName, a.n AS n_titles, a.s::DOUBLE / (a.n * 10)::DOUBLE AS mean_rating,
       a.v AS total_votes
FROM a LEFT JOIN p USING (nconst)
"""


def title_type_runtime_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact runtime count, mean, minimum, lower median and maximum per title type.

    The median is an exact discrete percentile; Spark keeps one count per
    distinct runtime value, a small domain, rather than every row.
    """
    titles = dumps.titles(spark, source_dir, "titleType", "runtimeMinutes")
    runtimes = titles.select("titleType", parse_int("runtimeMinutes").alias("runtime")) \
        .filter(F.col("runtime").isNotNull())
    return runtimes.groupBy("titleType").agg(
        F.count("*").alias("n"),
        (F.sum(F.col("runtime").cast("bigint")).cast("double") / F.count("*").cast("double"))
        .alias("mean_runtime"),
        F.min("runtime").alias("min_runtime"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY runtime)").cast("int").alias("median_runtime"),
        F.max("runtime").alias("max_runtime"))


TITLE_TYPE_RUNTIME_STATS_SQL = """
WITH t AS (SELECT DISTINCT tconst, titleType, runtimeMinutes FROM title_basics),
r AS (SELECT titleType, TRY_CAST(runtimeMinutes AS INTEGER) AS rt FROM t
      WHERE regexp_full_match(runtimeMinutes, '[0-9]+') AND TRY_CAST(runtimeMinutes AS INTEGER) IS NOT NULL),
o AS (SELECT titleType, rt, row_number() OVER (PARTITION BY titleType ORDER BY rt) AS pos,
             count(*) OVER (PARTITION BY titleType) AS n FROM r)
SELECT titleType, max(n)::BIGINT AS n, sum(rt)::DOUBLE / count(*)::DOUBLE AS mean_runtime,
       min(rt) AS min_runtime, max(rt) FILTER (WHERE pos = (n + 1) // 2) AS median_runtime,
       max(rt) AS max_runtime
FROM o GROUP BY titleType
"""


def duplicate_title_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different title ids with the same normalised title, year and type."""
    titles = dumps.titles(spark, source_dir, "titleType", "primaryTitle", "startYear")
    keyed = titles.select("tconst", "titleType", parse_year("startYear").alias("year"),
                          normalise_key("primaryTitle").alias("title_key")) \
        .filter(F.col("year").isNotNull() & F.col("title_key").isNotNull())
    groups = keyed.groupBy("title_key", "year", "titleType").agg(
        F.sort_array(F.collect_list("tconst")).alias("tconsts"), F.count("*").alias("n"))
    return groups.filter(F.col("n") >= 2).select("title_key", "year", "titleType", "tconsts", "n")


def actor_rating_arc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per actor and release decade, the rated titles they act in and their mean rating.

    Exact acting credits; each (actor, title) counts once however many billing
    positions it has. Titles need a four-digit year and a rating that parses.
    """
    links = credited_titles(spark, source_dir, acting_exact())
    dated = dumps.titles(spark, source_dir, "startYear").select(
        "tconst", decade_of(parse_year("startYear")).alias("decade")).filter(F.col("decade").isNotNull())
    rated = dated.join(typed.rated(spark, source_dir).select("tconst", "averageRating"), "tconst")
    arc = links.join(rated, "tconst").withColumn("key", F.struct("nconst", "decade"))
    summary = count_and_mean(arc, "key", "averageRating", count_name="n_titles", mean_name="mean_rating")
    return summary.select("key.nconst", "key.decade", "n_titles", "mean_rating")


ACTOR_RATING_ARC_SQL = f"""
WITH l AS (SELECT DISTINCT nconst, tconst FROM title_principals WHERE {_ACTING_EXACT_SQL}),
t AS (SELECT DISTINCT tconst, startYear::INTEGER AS y FROM title_basics
      WHERE regexp_full_match(startYear, '[0-9]{{4}}')),
r AS ({_RATED_SQL})
SELECT l.nconst, (t.y - t.y % 10)::INTEGER AS decade, count(*)::BIGINT AS n_titles,
       sum(round(r.averageRating * 10)::BIGINT)::DOUBLE / (count(*) * 10)::DOUBLE AS mean_rating
FROM l JOIN t USING (tconst) JOIN r USING (tconst) GROUP BY 1, 2
"""
