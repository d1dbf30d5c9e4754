"""Predicting ratings and genres from catalogue fields.

Both models learn only from title_basics fields: type, adult flag, year,
runtime, listed genres (for ratings) and the words of the primary title.
Titles whose id ends in 0 are held out: they never reach training, and the
held-out error is reported beside a constant baseline so a run can be judged.
What words say about a title comes from plain aggregates over the whole catalogue,
joined back to the titles, so no vocabulary is cut or passes through the driver.
Ratings are then learned with Spark ML.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.functions.columns import decade_of, distinct_items, parse_int, parse_year, rating_tenths
from cinescope.functions.text import words
from cinescope.session import scratch_location
from cinescope.sources import dumps, storage, typed

MIN_RATING, MAX_RATING = 1.0, 10.0
FOLDS = 5
# What a word says counts half when this many titles have it.
RARE_TITLES = 30


def is_held_out(tconst: str = "tconst"):
    """Held-out titles: the id ends in the digit 0."""
    return F.col(tconst).endswith("0")


def title_features(titles: DataFrame) -> DataFrame:
    """Model inputs per distinct title, from raw title text only."""
    year = parse_year("startYear")
    runtime = parse_int("runtimeMinutes")
    return titles.select(
        "tconst",
        # Spark ML cannot name a category with an empty string.
        F.when(F.coalesce(F.col("titleType"), F.lit("")) == "", F.lit("(missing)"))
        .otherwise(F.col("titleType")).alias("type"),
        F.coalesce(decade_of(year).cast("string"), F.lit("none")).alias("decade"),
        F.coalesce(year, F.lit(0)).cast("double").alias("year"),
        F.coalesce(F.log1p(runtime), F.lit(-1.0)).alias("log_runtime"),
        F.coalesce(F.least(F.floor(runtime / 15), F.lit(12)).cast("string"), F.lit("none")).alias("runtime_band"),
        F.coalesce(parse_int("isAdult"), F.lit(-1)).cast("double").alias("adult"),
        distinct_items("genres").alias("genre_list"),
        words("primaryTitle").alias("words"))


def word_effects(features: DataFrame, rated: DataFrame) -> DataFrame:
    """``tconst, word_mean, word_low, word_high``: how ratings of other titles with a title's words differ from the mean.

    Every word counts. Titles fall into ``FOLDS`` groups by a hash of their id, and a title only sees ratings
    of the other groups, so its own rating never helps to predict it. Words of few titles stay near the mean.
    """
    folder = scratch_location(features.sparkSession, "word-ratings")
    fold = F.pmod(F.xxhash64("tconst"), F.lit(FOLDS)).cast("int")
    tenths = rating_tenths("label")
    mean = rated.agg(F.avg(tenths)).first()[0] or 0.0
    in_fold = [F.when(fold == i, tenths) for i in range(FOLDS)]
    # Stored first, so that the join below can split a word that very many titles have.
    (rated.select("tconst", "label", F.explode("words").alias("word")).groupBy("word")
     .agg(F.array(*[F.coalesce(F.sum(t), F.lit(0)) for t in in_fold]).alias("tenths"), F.array(*map(F.count, in_fold)).alias("titles"))
     .write.parquet(folder))

    def of_others(name: str) -> Column:
        return F.aggregate(name, F.lit(0).cast("long"), lambda total, n: total + n) - F.get(name, fold)

    effect = (of_others("tenths") - mean * of_others("titles")) / (of_others("titles") + RARE_TITLES)
    # Whole numbers add up to the same in any order.
    return (features.select("tconst", F.explode("words").alias("word")).join(features.sparkSession.read.parquet(folder), "word")
            .select("tconst", F.round(effect * 1e6).cast("long").alias("effect")).groupBy("tconst")
            .agg((F.sum("effect") / F.count("*")).alias("word_mean"), F.min("effect").cast("double").alias("word_low"),
                 F.max("effect").cast("double").alias("word_high")))


def rating_model() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="type", outputCol="type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="type_ix", outputCol="type_vec", handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True),
        VectorAssembler(inputCols=["type_vec", "genre_vec", "word_mean", "word_low", "word_high", "year", "log_runtime", "adult"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxDepth=5, maxIter=40, stepSize=0.1,
                     seed=7),
    ])


def predict_ratings(titles: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predicted rating for every title, and held-out error beside the mean baseline."""
    spark = titles.sparkSession
    folder = scratch_location(spark, "rating-features")
    title_features(titles).write.parquet(f"{folder}/titles")
    features = spark.read.parquet(f"{folder}/titles")
    labels = ratings.select("tconst", F.col("averageRating").alias("label"))
    effects = word_effects(features, features.filter(~is_held_out()).join(labels, "tconst"))
    features.drop("words").join(effects, "tconst", "left").fillna(0.0, ["word_mean", "word_low", "word_high"]) \
        .write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    labelled = features.join(labels, "tconst")
    training = labelled.filter(~is_held_out())
    model = rating_model().fit(training)
    scored = model.transform(features).select(
        "tconst", F.least(F.lit(MAX_RATING), F.greatest(F.lit(MIN_RATING), F.col("prediction")))
        .alias("predicted_rating"))
    mean_label = training.agg(F.avg("label")).first()[0]
    held = scored.join(labelled.filter(is_held_out()).select("tconst", "label"), "tconst") \
        .withColumn("baseline", F.lit(mean_label))
    metrics = held.agg(F.count("*").alias("n_held_out"),
                       F.sqrt(F.avg((F.col("predicted_rating") - F.col("label")) ** 2)).alias("model_rmse"),
                       F.sqrt(F.avg((F.col("baseline") - F.col("label")) ** 2)).alias("baseline_rmse"))
    return scored, metrics


def rating_prediction(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Predict every title's rating; held-out and baseline error are stored beside the predictions."""
    output_dir = output_dir or scratch_location(spark, "rating-prediction")
    titles = dumps.titles(spark, source_dir).select(*dumps.TITLE_COLUMNS)
    scored, metrics = predict_ratings(titles, typed.rated(spark, source_dir))
    storage.write_parquet(spark, metrics, f"{output_dir}/metrics")
    folder = storage.write_parquet(spark, scored, f"{output_dir}/predictions")
    return spark.read.parquet(folder)


def genre_weights(signs: DataFrame, shares: dict[str, float]) -> DataFrame:
    """``sign, weights``: for each genre, how a sign changes the odds of it, in millionths of a logarithm.

    ``signs`` holds one row for each genre and sign of a training title, ``shares`` the genres' shares of all
    titles. Signs of few titles are drawn towards these shares, so every word can count.
    """
    counts = signs.groupBy("sign").agg(F.count("*").alias("n"), *[F.count(F.when(F.col("genre") == g, 1)).alias(f"g{i}")
                                                                   for i, g in enumerate(shares)])
    return counts.select("sign", F.array(*[
        F.round(1e6 * F.log((F.col(f"g{i}") / share + RARE_TITLES) / (F.col("n") + RARE_TITLES))).cast("long")
        for i, share in enumerate(shares.values())]).alias("weights"))


def predict_genres(titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A suggested genre for every title, and held-out accuracy beside the majority baseline.

    A naive Bayes model made of plain aggregates: type, decade, runtime and every word of a title
    are signs, whose weights are joined to the titles and added up for each genre.
    """
    spark = titles.sparkSession
    folder = scratch_location(spark, "genre-features")
    fields = [F.concat(F.lit(f"{name}="), F.col(name)) for name in ("type", "decade", "runtime_band")]
    title_features(titles).select("tconst", "genre_list", F.concat(F.array(*fields), "words").alias("signs")) \
        .write.parquet(f"{folder}/titles")
    features = spark.read.parquet(f"{folder}/titles")
    training = features.filter(~is_held_out()).select("signs", F.explode("genre_list").alias("genre"))
    # One row for each genre name.
    sizes = training.groupBy("genre").count().orderBy(F.desc("count"), "genre").collect()
    shares = {row["genre"]: row["count"] / sum(r["count"] for r in sizes) for row in sizes}
    majority = next(iter(shares), None)
    # Stored first, so that the join below can split a sign that very many titles have.
    genre_weights(training.select("genre", F.explode("signs").alias("sign")), shares).write.parquet(f"{folder}/weights")
    totals = features.select("tconst", F.explode("signs").alias("sign")).join(spark.read.parquet(f"{folder}/weights"), "sign") \
        .groupBy("tconst").agg(*[F.sum(F.get("weights", F.lit(i))).alias(f"g{i}") for i in range(len(shares))])
    # The first of the largest wins, which is the more frequent genre.
    scores = [F.struct((F.col(f"g{i}") + round(1e6 * math.log(share))).alias("score"), F.lit(-i).alias("place"), F.lit(genre).alias("genre"))
              for i, (genre, share) in enumerate(shares.items())]
    best = totals.select("tconst", F.array_max(F.array(*scores))["genre"].alias("best"))
    best.write.parquet(f"{folder}/best")
    scored = features.select("tconst", "genre_list").join(spark.read.parquet(f"{folder}/best"), "tconst", "left") \
        .select("tconst", F.coalesce("best", F.lit(majority)).alias("predicted_genre"), "genre_list")
    held = scored.filter(is_held_out() & (F.size("genre_list") > 0))
    metrics = held.agg(
        F.count("*").alias("n_held_out"),
        F.avg(F.array_contains("genre_list", F.col("predicted_genre")).cast("double")).alias("model_accuracy"),
        F.avg(F.array_contains("genre_list", F.lit(majority)).cast("double")).alias("baseline_accuracy"))
    return scored.select("tconst", "predicted_genre"), metrics


def genre_prediction(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Suggest a genre for every title; held-out and baseline accuracy are stored beside them."""
    output_dir = output_dir or scratch_location(spark, "genre-prediction")
    titles = dumps.titles(spark, source_dir).select(*dumps.TITLE_COLUMNS)
    scored, metrics = predict_genres(titles)
    storage.write_parquet(spark, metrics, f"{output_dir}/metrics")
    folder = storage.write_parquet(spark, scored, f"{output_dir}/predictions")
    return spark.read.parquet(folder)
