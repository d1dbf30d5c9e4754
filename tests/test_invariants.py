"""Relations that must hold between jobs, whatever the data."""

from pyspark.sql import functions as F

from cinescope.plans import  people
from cinescope.sources import dumps
from cinescope.sources.tsv import read_tsv, write_tsv


def keys(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_profiles_by_profession_are_profiles_of_anyone(spark, odd):
    cols = ("nconst", "age", "n", "meanRating")
    assert keys(people.actor_profiles(spark, odd), *cols) <= \
        keys(people.actor_profiles_any_profession(spark, odd), *cols)


def test_results_survive_repartitioning(spark, sf001):
    first = keys(people.generation_top_actors(spark, sf001), "decade", "rank", "nconst", "n")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = keys(people.generation_top_actors(spark, sf001), "decade", "rank", "nconst", "n")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_plain_tsv_round_trip(spark, sf001, tmp_path):
    raw = dumps.read_dump(spark, sf001, dumps.TITLES).select(*dumps.TITLE_COLUMNS) \
        .filter(F.col("genres").isNotNull())
    path = str(tmp_path / "titles")
    write_tsv(raw, path, dumps.TITLE_COLUMNS)
    back = read_tsv(spark, path, dumps.TITLE_COLUMNS)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))
