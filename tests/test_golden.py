"""Hand-checked answers on a tiny catalogue.

Every row below is made up for the test. Together they cover delimiters and
an open quote inside titles, rating ties at the 9.0 boundary, a rating with no
title, a credit whose person is missing, a repeated credit under two billing
positions, ``voice_actor`` (substring but not exact acting), a short line, an
unparsable rating, a capitalised type, a trailing comma in a genre list and
exact repeats of whole rows.
"""

import pytest

from cinescope.plans import  ingest, people

M = "\\N"

TITLES = [
    # tconst, titleType, primaryTitle, startYear, genres
    ("tt01", "movie", "Alpha: One", "1994", "Drama,Crime"),
    ("tt02", "movie", "Beta, The", "1994", "Drama"),
    ("tt03", "movie", '"Gamma', "1994", "Comedy"),
    ("tt04", "tvMovie", "Delta", "1994", "Comedy"),
    ("tt05", "movie", "Epsilon", M, "Drama"),
    ("tt06", "movie", "Zeta", "2001", M),
    ("tt07", "short", "Eta %& Co", "2003", "Drama"),
    ("tt08", "Movie", "Theta", "1994", "Horror,"),
]
RATINGS = [("tt01", "9.0", "100"), ("tt02", "9.0", "250"), ("tt04", "9.5", "10"), ("tt05", "8.9", "40"),
           ("tt07", "6.0", "5"), ("tt99", "7.5", "1"), ("tt08", "n/a", "3")]
CREDITS = [("tt01", "nm1", "actress"), ("tt01", "nm2", "actor"), ("tt01", "nm3", "actor"),
           ("tt01", "nm4", "director"), ("tt02", "nm1", "actress"), ("tt02", "nm2", "actor"),
           ("tt03", "nm1", "actress"), ("tt04", "nm4", "actor"), ("tt04", "nm4", "actor"),
           ("tt07", "nm9", "actor"), ("tt07", "nm2", "voice_actor"), ("tt99", "nm2", "actor")]
PEOPLE = [("nm1", "Ana", "1950", "2000", "actress", "tt01,tt02,tt04"),
          ("nm2", "Bo", "1959", M, "actor,producer", "tt01,tt03,tt05"),
          ("nm3", "Cy", M, M, "actor", M),
          ("nm4", "Di", "1970", M, "director", "tt01")]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tiny")
    title_rows = [(t, ty, name, name, "0", y, M, M, g) for t, ty, name, y, g in TITLES]
    title_rows += [("tt09", "movie", "Iota", None, None, None, None, None, None)]  # a short line
    title_rows += title_rows[:2]  # exact repeats
    spark.createDataFrame(title_rows, "tconst string, titleType string, primaryTitle string, "
                          "originalTitle string, isAdult string, startYear string, endYear string, "
                          "runtimeMinutes string, genres string").write.parquet(f"{folder}/title_basics.parquet")
    spark.createDataFrame(RATINGS + RATINGS[:1], "tconst string, averageRating string, numVotes string") \
        .write.parquet(f"{folder}/title_ratings.parquet")
    positions, credit_rows = {}, []
    for t, n, c in CREDITS:
        positions[t] = positions.get(t, 0) + 1
        credit_rows.append((t, str(positions[t]), n, c, M, M))
    spark.createDataFrame(credit_rows + credit_rows[:1], "tconst string, ordering string, nconst string, "
                          "category string, job string, characters string") \
        .write.parquet(f"{folder}/title_principals.parquet")
    spark.createDataFrame(PEOPLE, "nconst string, primaryName string, birthYear string, deathYear string, "
                          "primaryProfession string, knownForTitles string") \
        .write.parquet(f"{folder}/name_basics.parquet")
    return str(folder)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_malformed_rows(spark, tiny):
    got = set(rows(ingest.malformed_rows_report(spark, tiny), "table_name", "reason", "n"))
    assert got == {("title_basics", "short_line", 1), ("title_ratings", "bad_number", 1)}


def test_top_actors_cut_before_names(spark, tiny):
    got = rows(people.top_actors(spark, tiny), "nconst", "n")
    assert got == [("nm2", 4), ("nm1", 3), ("nm4", 2), ("nm3", 1)]


def test_actor_hits_keep_repeated_credits(spark, tiny):
    got = {}
    for n, rank, t in rows(people.actor_hits(spark, tiny), "nconst", "rank", "tconst"):
        got.setdefault(n, []).append((rank, t))
    assert {n: [t for _, t in sorted(v)] for n, v in got.items()} == {
        "nm1": ["tt01", "tt02"], "nm2": ["tt01", "tt02"], "nm3": ["tt01"], "nm4": ["tt04", "tt04"],
        "nm9": ["tt07"]}


def test_profiles(spark, tiny):
    got = set(rows(people.actor_profiles(spark, tiny), "nconst", "age", "n", "meanRating"))
    assert got == {("nm1", 50, 2, 9.0), ("nm2", 62, 4, 7.875)}
    anyone = set(rows(people.actor_profiles_any_profession(spark, tiny), "nconst", "age", "n", "meanRating"))
    assert anyone == got | {("nm4", 51, 2, 9.5)}


def test_strict_ingest_fails_on_malformed_line(spark, tiny, tmp_path):
    with pytest.raises(Exception, match="malformed"):
        ingest.ingest_titles(spark, tiny, str(tmp_path / "strict"), strict=True)


def test_ingest_quarantine_keeps_lines_unchanged(spark, tiny, tmp_path):
    from cinescope.sources import storage
    out = str(tmp_path / "ingest")
    typed_rows = ingest.ingest_ratings(spark, tiny, out).collect()
    assert {r.tconst for r in typed_rows} == {"tt01", "tt02", "tt04", "tt05", "tt07", "tt99"}
    quarantine = storage.read_current_parquet(spark, f"{out}/title_ratings_quarantine").collect()
    assert [(r.tconst, r.averageRating, r.numVotes, r.reason) for r in quarantine] == \
        [("tt08", "n/a", "3", "bad_number")]
