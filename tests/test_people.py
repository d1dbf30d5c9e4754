import unicodedata

import duckdb
import pytest
import regex

from cinescope.plans import people
from tests.conftest import assert_same_rows

CASES = [
    (people.titles_per_person, people.TITLES_PER_PERSON_SQL, True),
    (people.top_actors, people.TOP_ACTORS_SQL, True),
    (people.top_actors_known_for, people.TOP_ACTORS_KNOWN_FOR_SQL, True),
    (people.actor_top_movies, people.ACTOR_TOP_MOVIES_SQL, False),
    (people.actor_hits, people.ACTOR_HITS_SQL, False),
    (people.actor_hits_known_for, people.ACTOR_HITS_KNOWN_FOR_SQL, False),
    (people.actor_profiles, people.ACTOR_PROFILES_SQL, False),
    (people.actor_profiles_any_profession, people.ACTOR_PROFILES_ANY_PROFESSION_SQL, False),
    (people.generation_top_actors, people.GENERATION_TOP_ACTORS_SQL, True),
    (people.generation_top_actor_ids, people.GENERATION_TOP_ACTOR_IDS_SQL, True),
    (people.person_career_span, people.PERSON_CAREER_SPAN_SQL, False),
    (people.person_top_genre, people.PERSON_TOP_GENRE_SQL, False),
    (people.category_counts, people.CATEGORY_COUNTS_SQL, False),
    (people.cast_size_distribution, people.CAST_SIZE_DISTRIBUTION_SQL, False),
    (people.orphan_credits, people.ORPHAN_CREDITS_SQL, False),
    (people.known_for_mismatch, people.KNOWN_FOR_MISMATCH_SQL, False),
    (people.people_year_anomalies, people.PEOPLE_YEAR_ANOMALIES_SQL, False),
    (people.profession_counts, people.PROFESSION_COUNTS_SQL, False),
    (people.director_ratings, people.DIRECTOR_RATINGS_SQL, False),
    (people.title_type_runtime_stats, people.TITLE_TYPE_RUNTIME_STATS_SQL, False),
    (people.actor_rating_arc, people.ACTOR_RATING_ARC_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_its_sql(spark, request, data, job, sql, ordered):
    source = request.getfixturevalue(data)
    assert_same_rows(job(spark, source), source, sql, ordered=ordered)


def _key(text):
    text = unicodedata.normalize("NFKC", text).lower()
    return " ".join(regex.split(r"\s+", text)).strip()


def test_name_collisions_match_python(spark, odd):
    rows = duckdb.sql(f"SELECT DISTINCT nconst, primaryName FROM read_parquet('{odd}/name_basics.parquet')"
                      ).fetchall()
    groups = {}
    for nconst, name in rows:
        if name is not None:
            groups.setdefault(" ".join(_key(name).split()), []).append(nconst)
    want = {k: (len(v), sorted(v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.name_key: (r.n_people, list(r.nconsts))
           for r in people.people_name_collisions(spark, odd).collect()}
    assert got == want


def test_duplicate_titles_match_python(spark, odd):
    rows = duckdb.sql(f"SELECT DISTINCT tconst, titleType, primaryTitle, startYear "
                      f"FROM read_parquet('{odd}/title_basics.parquet')").fetchall()
    groups = {}
    for tconst, ttype, title, year in rows:
        if title is None or year is None or not regex.fullmatch(r"[0-9]{4}", year):
            continue
        groups.setdefault((" ".join(_key(title).split()), int(year), ttype), []).append(tconst)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.title_key, r.year, r.titleType): list(r.tconsts)
           for r in people.duplicate_title_candidates(spark, odd).collect()}
    assert got == want
