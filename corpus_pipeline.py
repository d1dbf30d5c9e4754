"""Prepare the ``documents`` table for training, stage by stage.

Each stage reads what the one before it kept and is stored as Parquet, so a
stopped run can go on from the last stage that finished. All stages but the
last keep the columns of ``documents``:

1. drop documents of poor quality, as learned from the ``labels`` table
2. keep one document of each group of near duplicates
3. drop documents that contain an item of the ``benchmark`` table
4. repeat and leave out documents until sources meet their weights
5. write token files and return their index

Every stage takes NULL and empty texts, very long ones, repeated rows and
tables without rows; the modules it calls say what becomes of them. Further
columns pass through unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm import decontamination, mixing, near_duplicates, quality, token_files
from cinescope.session import scratch_location


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model finds at least as likely good as poor."""
    model = quality.fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_quality(docs, model, score_col="__quality")
    return scored.filter(F.col("__quality") >= 0.5).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 on five-word shingles."""
    return near_duplicates.without_near_duplicates(docs, shingle_words=5, threshold=0.8)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: sources weigh 5, 2 and 1 in turn."""
    # Other columns step aside for those that the mix adds, whatever their names.
    aside = {c: f"__aside_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(aside), weights=[5, 2, 1], share=1.5, most=2.0)
    return mixing.repeated(mixed).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def token_stream(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Index of the token files that hold the documents in order of id."""
    folder = scratch_location(spark, "token-files")
    token_files.write_token_files(docs, folder, token_files.default_tokenizer())
    return token_files.read_token_index(spark, folder)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_test_items),
    ("mixing", mixed_sources),
    ("token_files", token_stream),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    folder = scratch_location(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
