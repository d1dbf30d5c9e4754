"""Exact duplicates through a persistent index of text digests.

The index is a table bucketed and sorted by digest, one row for each different
text seen so far. A new batch is reduced to one row per digest first, so a
text that was copied any number of times is one row before anything is joined.
A sort-merge anti-join against the index, which is not shuffled because it is
stored in buckets, finds the digests that are new, and only those are appended.

Everything runs on DataFrame functions inside the JVM.

Odd input: a NULL text counts as empty, and all empty texts are copies of each
other. A NULL id sorts first. Repeated rows are copies; where several share
the id that stays, ``kept`` is true for each of them. An empty table gives no
rows and leaves the index as it is.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.session import scratch_location

EXACT_DUPLICATES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), groups AS (
    SELECT text_sha256, count(*) AS group_size, arg_min(doc_id, (-n_chars, doc_id)) AS keep_id
    FROM hashed GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed JOIN groups USING (text_sha256)
"""


def text_digest(text_col: str) -> Column:
    """SHA-256 of a text without its spaces, tabs and line breaks."""
    bare = F.translate(F.coalesce(F.col(text_col), F.lit("")), " \t\n\x0b\x0c\r", "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


class DigestIndex:
    """An index of known texts, kept as a bucketed table at ``location``.

    Opening the same location again, also from another session, continues the
    index. ``buckets`` is fixed when the index is created; choose it so that a
    bucket of the expected size fits a task.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64) -> None:
        self.spark, self.buckets = spark, buckets
        self.folder = location.rstrip("/")
        self.table = "digest_index_" + hashlib.sha256(self.folder.encode()).hexdigest()[:32]

    def _create(self, id_type: str) -> None:
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, n_chars INT)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{self.folder}'""")

    def known(self) -> DataFrame:
        """``digest, keep_id, n_chars`` of every different text in the index."""
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch and return ``id_col, keep_id, group_size, kept, digest`` for each of its rows.

        Of equal texts within the batch the longest original stays, then the
        smallest id. A text that an earlier batch brought keeps that batch's
        row. ``group_size`` counts rows of this batch.
        """
        self._create(documents.schema[id_col].dataType.simpleString())
        folder = scratch_location(self.spark, "exact-duplicates")
        documents.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest"),
                         F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars")) \
            .write.parquet(f"{folder}/digests")
        digests = self.spark.read.parquet(f"{folder}/digests")

        best = F.min(F.struct((-F.col("n_chars")).alias("order"), "id"))
        digests.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")) \
            .select("digest", "group_size", F.col("best.id").alias("id"), (-F.col("best.order")).alias("n_chars")) \
            .write.parquet(f"{folder}/groups")
        groups = self.spark.read.parquet(f"{folder}/groups")

        new = groups.join(self.known().hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("id").alias("keep_id"), "n_chars").repartition(self.buckets, "digest") \
            .write.mode("append").insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

        groups.join(self.known().select("digest", "keep_id").hint("merge"), "digest") \
            .select("digest", "group_size", "keep_id").write.parquet(f"{folder}/stays")
        stays = self.spark.read.parquet(f"{folder}/stays")
        return (digests.join(stays, "digest")
                .select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in the ``documents`` table, found through a new index."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    index = DigestIndex(spark, scratch_location(spark, "digest-index"))
    return index.add(documents).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
