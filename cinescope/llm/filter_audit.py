"""What text filters remove, alone and together, and how their order matters.

A filter is a condition that a failing document meets. One more filter fails
every document whose text also stands under a smaller id:

1. Each text is read once. Its failures become bits, its hash a join key.
2. Texts whose hash occurs more than once are semi-joined with the smallest
   id of each such text: on hash, exact text and smaller id. The other side
   has one row for each different text, so a text with any number of copies is
   compared once a copy, and Spark can split a hot hash over tasks.
3. The ids found join the failures of the other filters in one table, which is
   added up to one row for each combination of failures.

All further questions, such as what each order of the filters removes at each
step, are answered from those combinations, of which there are at most
2 ** filters in each part of the corpus.

Odd input: a NULL text counts as empty. A NULL id is no copy of anything and
makes no copies. Rows that share id and text are one document delivered again:
each counts, and none fails for the others. A NULL part is the part ``''``. Labels that
repeat an id count if any of them is set. Very long texts are compared whole.
Only the named columns are read, so others may have any name. An empty table
gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.session import scratch_location

ORDER_EFFECTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT d.doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
           coalesce((SELECT bool_or(l.quality = 1) FROM labels l WHERE l.doc_id = d.doc_id), false) AS good,
           coalesce((SELECT bool_or(l.toxic = 1) FROM labels l WHERE l.doc_id = d.doc_id), false) AS toxic
    FROM documents d
), first_ids AS (
    SELECT text, min(doc_id) AS first_id FROM texts GROUP BY text
), failures AS (
    SELECT part, good, toxic,
           (CASE WHEN len(words) < 200 THEN 'A' ELSE '' END)
           || (CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END)
           || (CASE WHEN 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * len(text) THEN 'C' ELSE '' END)
           || (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END)
           || (CASE WHEN doc_id > first_id THEN 'E' ELSE '' END) AS failed
    FROM texts JOIN first_ids USING (text)
), combinations AS (
    SELECT part, failed, count(*) AS n, count(*) FILTER (WHERE good) AS good, count(*) FILTER (WHERE toxic) AS toxic
    FROM failures GROUP BY part, failed
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step, filter_order[step] AS letter, filter_order[1:step - 1] AS earlier
    FROM orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) WHERE len(filter_order) = 5
), effects AS (
    SELECT part, filter_order, step::INTEGER AS step, letter,
           sum(n * (NOT hit AND NOT fails)::INT)::BIGINT AS kept, sum(n * (fails AND NOT hit)::INT)::BIGINT AS removed,
           sum(n * (fails AND hit)::INT)::BIGINT AS redundant, sum(n * (failed = letter)::INT)::BIGINT AS unique_fails,
           sum(good * (fails AND NOT hit)::INT)::BIGINT AS good_lost,
           sum(toxic * (fails AND NOT hit)::INT)::BIGINT AS toxic_lost
    FROM (SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS hit
          FROM combinations, steps)
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM effects
"""


def word_list(text: Column) -> Column:
    """Words of a text: runs of characters other than space, tab, line and form feeds."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def text_filters(text_col: str = "text", least_words: int = 200, least_distinct: int = 50, most_capitals: int = 2,
                 marks: str = r"[#$%&*|]") -> dict[str, Column]:
    """Failure conditions on a text, by letter.

    A: too few words. B: too small a percentage of distinct words. C: too large a percentage of
    capitals A-Z. D: one of the ``marks`` occurs.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = word_list(text)
    return {"A": F.size(words) < least_words,
            "B": 100 * F.size(F.array_distinct(words)) < least_distinct * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > most_capitals * F.char_length(text),
            "D": text.rlike(marks)}


def failure_combinations(documents: DataFrame, filters: dict[str, Column], labels: DataFrame | None = None,
                         label_conditions: dict[str, Column] | None = None, id_col: str = "doc_id",
                         text_col: str = "text", part_col: str = "source") -> DataFrame:
    """``part, failed, documents`` and a count for each label: documents that fail exactly the filters in ``failed``.

    ``failed`` is a bit mask: the filters in order from bit 0 on, then the filter that fails texts
    which stand under a smaller id too. ``label_conditions`` are conditions on ``labels`` by name.
    """
    spark = documents.sparkSession
    folder = scratch_location(spark, "filter-audit")
    text, part = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(part_col), F.lit(""))
    bits = sum((F.when(condition, 1 << bit).otherwise(0) for bit, condition in enumerate(filters.values())), F.lit(0))
    documents.select(F.col(id_col).alias("id"), part.alias("part"), bits.alias("failed"),
                     F.xxhash64(text).alias("hash")).write.parquet(f"{folder}/texts")
    rows = spark.read.parquet(f"{folder}/texts")

    # Only hashes that occur more than once can belong to copies.
    rows.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash").write.parquet(f"{folder}/repeated")
    repeated = documents.select(F.col(id_col).alias("id"), part.alias("part"), text.alias("text"), F.xxhash64(text).alias("hash")) \
        .join(spark.read.parquet(f"{folder}/repeated"), "hash", "left_semi")
    repeated.groupBy("hash", "text").agg(F.min("id").alias("first")).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    later = repeated.join(first, (repeated["hash"] == first["hash"]) & (repeated["text"] == first["text"])
                          & (first["first"] < repeated["id"]), "left_semi")

    # Rows with the same id and text fail alike, so a document's failures meet under both.
    found = later.select("id", "part", F.lit(1 << len(filters)).alias("failed"), "hash", F.lit(0).alias("documents"))
    failed = rows.withColumn("documents", F.lit(1)).unionByName(found).groupBy("id", "hash", "part") \
        .agg(F.bit_or("failed").alias("failed"), F.sum("documents").alias("documents"))

    names = list(label_conditions or {})
    if labels is not None:
        marked = labels.groupBy(F.col(id_col).alias("id")) \
            .agg(*[F.max(F.coalesce(condition, F.lit(False))).alias(name) for name, condition in label_conditions.items()])
        failed = failed.join(marked, "id", "left")
    counts = [F.sum(F.when(F.col(name), F.col("documents")).otherwise(0)).alias(name) for name in names]
    return failed.groupBy("part", "failed").agg(F.sum("documents").alias("documents"), *counts)


def order_effects(combinations: DataFrame, letters: str, label_cols: list[str]) -> DataFrame:
    """What every order of the filters does at every step, for each part.

    ``kept`` documents are left after the step, ``removed`` go in it, ``redundant`` ones fail its filter
    but went before, ``unique_fails`` fail this filter alone, ``<label>_lost`` are the labelled ones among
    the removed, and ``shapley`` adds up what the filter removes over all orders.
    """
    # A step depends on its filter and on which filters came before, not on their order.
    orders = ["".join(order) for order in permutations(letters)]
    steps: dict[tuple[int, str], list[tuple[str, int]]] = {}
    for order in orders:
        for place, letter in enumerate(order):
            earlier = sum(1 << letters.index(x) for x in order[:place])
            steps.setdefault((earlier, letter), []).append((order, place + 1))
    kinds = F.array(*[F.struct(F.lit(earlier).alias("earlier"), F.lit(1 << letters.index(letter)).alias("filter"))
                      for earlier, letter in steps])
    failed, earlier, own = F.col("failed"), F.col("earlier"), F.col("filter")
    before, fails = failed.bitwiseAND(earlier) != 0, failed.bitwiseAND(own) != 0

    def total(condition: Column, count: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")

    effects = combinations.select("*", F.inline(kinds)).groupBy("part", "earlier", "filter").agg(
        total(~before & ~fails).alias("kept"), total(fails & ~before).alias("removed"),
        total(fails & before).alias("redundant"), total(failed == own).alias("unique_fails"),
        *[total(fails & ~before, name).alias(f"{name}_lost") for name in label_cols])
    places = combinations.sparkSession.createDataFrame(
        [(earlier, 1 << letters.index(letter), where) for (earlier, letter), where in steps.items()],
        "earlier int, filter int, places array<struct<filter_order: string, step: int>>")
    placed = effects.join(F.broadcast(places), ["earlier", "filter"])
    shapley = placed.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.size("places")).alias("shapley"))
    return placed.select("*", F.inline("places")).join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        *[f"{name}_lost" for name in label_cols], "shapley")


def document_filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effects of five filters on the ``documents`` table, for every source, order and step."""
    combinations = failure_combinations(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), text_filters(),
        labels=spark.read.parquet(f"{tables_dir}/labels.parquet"),
        label_conditions={"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})
    folder = scratch_location(spark, "filter-combinations")
    combinations.write.parquet(folder)
    return order_effects(spark.read.parquet(folder), "ABCDE", ["good", "toxic"])
