from pyspark.sql import functions as F

from cinescope.plans import prediction
from cinescope.sources import dumps, typed


def _titles(spark, source):
    return dumps.titles(spark, source).select(*dumps.TITLE_COLUMNS)


def test_rating_model_beats_mean_and_ignores_held_out_labels(spark, sf001):
    titles, ratings = _titles(spark, sf001), typed.rated(spark, sf001)
    scored, metrics = prediction.predict_ratings(titles, ratings)
    m = metrics.first()
    assert m.model_rmse <= 0.95 * m.baseline_rmse
    rows = scored.collect()
    assert len(rows) == titles.count()
    assert all(1.0 <= r.predicted_rating <= 10.0 for r in rows)
    without_held_out = ratings.filter(~F.col("tconst").endswith("0"))
    again, _ = prediction.predict_ratings(titles, without_held_out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_genre_model_beats_majority_and_ignores_held_out_labels(spark, sf001):
    titles = _titles(spark, sf001)
    scored, metrics = prediction.predict_genres(titles)
    m = metrics.first()
    assert m.model_accuracy >= m.baseline_accuracy + 0.05
    rows = scored.collect()
    assert len(rows) == titles.count()
    seen = {g for (g,) in titles.filter(~F.col("tconst").endswith("0"))
            .select(F.explode(F.split("genres", ","))).collect()}
    assert {r.predicted_genre for r in rows} <= seen
    blanked = titles.withColumn("genres", F.when(F.col("tconst").endswith("0"), F.lit("\\N"))
                                .otherwise(F.col("genres")))
    again, _ = prediction.predict_genres(blanked)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_models_run_on_rows_with_missing_fields(spark, odd):
    titles = _titles(spark, odd)
    scored, metrics = prediction.predict_genres(titles)
    assert scored.count() == titles.count()
    scored, metrics = prediction.predict_ratings(titles, typed.rated(spark, odd))
    assert scored.filter("predicted_rating IS NULL").count() == 0
