"""Mix sources to target weights by repeating and leaving out documents.

Each source gets a target size from its weight. The rate target / size says
how often its documents appear: every document is emitted ``floor(rate)`` times
plus one more copy with a probability equal to the fraction.

Extra copies are drawn by a hash, so the same input gives the same mix.
Documents of one source and similar size are dealt by hash into parts of about
``PART_ROWS`` rows, and a part spaces its draws evenly from a hashed start. Each
document keeps its probability, while the source as a whole lands next to its
target even when a few documents are very long, and no task sorts more than a
few parts of a hot source.

Everything runs on DataFrame functions inside the JVM. The only table that one
task handles has one row for each source and size class.

Odd input: a NULL source is a source of its own, the last in order. NULL and
empty texts have size 0 and are emitted at their source's rate. Rows that
repeat are documents like any other. A source of size 0 has target 0. Columns
named like the result's are replaced. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinescope.session import scratch_location

PART_ROWS = 500


def word_count(text_col: str) -> Column:
    """Number of words separated by spaces, tabs and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in order of name take the ``weights`` in turn and divide ``share``
    times all sizes. No target exceeds ``most`` times its source; what is cut
    off goes to the others by weight. That level is found in one pass: sources
    fill up in the order of limit / weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sized = sizes.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))) \
        .withColumn("limit", F.lit(most) * F.col("source_size"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    # What a unit of weight gets when all earlier sources are full. It rises as long as the next
    # source fills up too and falls afterwards, so the highest value is the level all others share.
    levelled = sized.withColumn("level", left / F.sum("weight").over(onward))
    target = F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 20) -> DataFrame:
    """``documents`` with ``size, source_size, target`` and ``copies``, how often the mix takes each row."""
    added = ["size", "source_size", "target", "copies"]
    kept = [c for c in documents.columns if c not in added]
    source = F.struct(F.col(source_col).alias("source"))
    sized = (documents.select(*kept, word_count(text_col).alias("size"), source.alias("__source"))
             .withColumn("__class", F.log2(F.col("size") + 1).cast("int"))
             .withColumn("__draw", F.xxhash64(F.lit(seed), F.col(id_col))))
    folder = scratch_location(documents.sparkSession, "mixing")
    sized.groupBy("__source", "__class").agg(F.sum("size").alias("class_size"), F.count("*").alias("rows")) \
        .write.parquet(f"{folder}/classes")
    classes = documents.sparkSession.read.parquet(f"{folder}/classes")
    sizes = classes.groupBy("__source.source").agg(F.sum("class_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).select(F.struct("source").alias("__source"), "source_size", "target")
    parts = F.ceil(F.col("rows") / PART_ROWS).alias("__parts")
    classes.join(targets, "__source").select("__source", "__class", parts, "source_size", "target") \
        .write.parquet(f"{folder}/targets")
    # Read from storage its size is known, so Spark sends it to all tasks if it is small and shuffles otherwise.
    targets = documents.sparkSession.read.parquet(f"{folder}/targets")

    placed = sized.join(targets, ["__source", "__class"]) \
        .withColumn("__part", F.pmod(F.xxhash64("__draw"), F.col("__parts")))
    part = ["__source", "__class", "__part"]
    row = F.row_number().over(Window.partitionBy(*part).orderBy("__draw", id_col, "size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    fraction = F.col("__rate") - F.floor("__rate")
    start = F.pmod(F.xxhash64(F.lit(seed), *part), F.lit(1 << 30)) / F.lit(1 << 30)
    extra = F.floor(F.col("__row") * fraction + start) - F.floor((F.col("__row") - 1) * fraction + start)
    return (placed.withColumn("__row", row).withColumn("__rate", rate)
            .withColumn("copies", (F.floor("__rate") + extra).cast("long")).select(*kept, *added))


def repeated(mixed: DataFrame) -> DataFrame:
    """Every row of a mix as often as it is taken."""
    return mixed.filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 5, 2 and 1 in turn and share 150 % of all words."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix_sources(documents, weights=[5, 2, 1], share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
