"""Near-duplicate documents by a multi-index join of MinHash signatures.

Each document is its set of distinct word shingles. Documents whose sets have
a Jaccard similarity of at least ``threshold`` are linked, and links join
documents into components of which the smallest id stays.

1. One pass over the texts computes MinHash values of every set. Documents
   with the same set become one node, so exact copies cost nothing later.
2. The first ``CHUNKS * WIDTH`` values form a signature that is split into
   chunks. Two signatures that differ in at most ``CHUNKS * (ERRORS + 1) - 1``
   places have, by the pigeonhole principle, a chunk with at most ``ERRORS``
   differing places. Enumerating which place of a chunk is wrong gives
   ``CHUNKS * WIDTH`` keys a document, and such a pair shares a key for certain.
   A pair at similarity 0.8 shares one with probability 0.9997.
3. Every bucket of equal keys first compares its members with one leader: the
   member with the most company in all its buckets, usually the original of a
   family of copies. That is linear in the bucket, however large.
4. Buckets that still hold several components compare their members with
   about eight of them, picked by hash. This too is linear, and it links most
   copies that have moved too far from the leader.
5. Only members of buckets that even then hold several components are compared
   with each other. Like the steps before, this tests a 512-value sketch inside
   the join, which passes on pairs that may reach the threshold.
6. Every candidate pair is confirmed on the full shingle sets.

Nothing limits the size of a bucket or the number of partners.

Odd input: NULL or empty texts have no shingles and are linked with nothing;
a NULL id forms a document like any other; repeated rows are exact copies and
share a component; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.text_arrays import mix, shingle_sets, slices, small_batches, utf8_bytes, word_hashes
from cinescope.operators.graph import star_components
from cinescope.session import scratch_location

CHUNKS, WIDTH, ERRORS = 6, 5, 1
SKETCH_VALUES = 512
# How many members of a bucket, on average, all others are compared with before any two of them are.
GUIDES = 8
_SEEDS = mix(np.arange(1, 2 * SKETCH_VALUES + 1, dtype=np.uint64)).astype(np.uint32)
_FLIPS, _FACTORS = _SEEDS[:SKETCH_VALUES, None], _SEEDS[SKETCH_VALUES:, None] | np.uint32(1)
SKETCH = [f"sketch{i}" for i in range(SKETCH_VALUES // 32)]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH_VALUES`` MinHash values of a non-empty set of 64-bit shingle hashes."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SKETCH_VALUES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for first in range(0, len(folded), 4096):
        part = (folded[None, first:first + 4096] ^ _FLIPS) * _FACTORS
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """Keys of ``(documents, SKETCH_VALUES)`` MinHash values: each chunk with one place left out."""
    kept = values[:, :CHUNKS * WIDTH].astype(np.uint64)
    places = mix(kept + (np.arange(CHUNKS * WIDTH, dtype=np.uint64) << np.uint64(32)))
    chunks = places.reshape(len(values), CHUNKS, WIDTH)
    # A sum of mixed values identifies the set of places that went into it.
    without = chunks.sum(axis=2, dtype=np.uint64)[:, :, None] - chunks
    salt = np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH)
    return mix(without + salt).reshape(len(values), CHUNKS * WIDTH)


def packed_sketch(values: np.ndarray) -> np.ndarray:
    """Two bits of every MinHash value, packed into 64-bit words."""
    bits = (mix(values.astype(np.uint64)) & np.uint64(3)).reshape(len(values), -1, 32)
    return (bits << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=2, dtype=np.uint64)


def sketch_distance(left: str, right: str) -> Column:
    """In how many places the sketches of two join sides differ, as a JVM expression."""
    total = F.lit(0)
    for name in SKETCH:
        changed = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        pairs = changed.bitwiseOR(F.shiftrightunsigned(changed, 1)).bitwiseAND(F.lit(0x5555555555555555))
        total = total + F.bit_count(pairs)
    return total


def furthest_sketch(threshold: float, deviations: float = 3.0) -> int:
    """The sketch distance that a pair at the threshold exceeds with probability of about 0.001."""
    differs = 0.75 * (1 - threshold)
    return math.ceil(SKETCH_VALUES * differs + deviations * math.sqrt(SKETCH_VALUES * differs * (1 - differs)))


def _set_id(shingles: np.ndarray) -> np.uint64:
    return mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64))[0]


def _profiles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(2))
            for first, last in slices(offsets):
                part = offsets[first:last + 1]
                words = word_hashes(data[part[0]:part[-1]], part - part[0])
                count = last - first
                sizes, nodes = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.uint64)
                values = np.zeros((count, SKETCH_VALUES), dtype=np.uint32)
                for i, shingles in enumerate(shingle_sets(*words, size)):
                    if len(shingles):
                        sizes[i], nodes[i], values[i] = len(shingles), _set_id(shingles), minhash(shingles)
                keys = pa.ListArray.from_arrays(
                    pa.array(np.arange(count + 1, dtype=np.int32) * (CHUNKS * WIDTH)),
                    pa.array(chunk_keys(values).view(np.int64).ravel()))
                sketch = packed_sketch(values).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), batch.column(1).slice(first, count), pa.array(sizes), pa.array(nodes.view(np.int64)), keys,
                     *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(len(SKETCH)))],
                    names=["id", "row", "n_shingles", "node", "keys", *SKETCH])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(0))
            for first, last in slices(offsets):
                part = offsets[first:last + 1]
                sets = list(shingle_sets(*word_hashes(data[part[0]:part[-1]], part - part[0]), size))
                bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = np.concatenate(sets) if sets else np.zeros(0, dtype=np.uint64)
                nodes = np.array([_set_id(s) if len(s) else 0 for s in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat.view(np.int64)))],
                    names=["node", "shingles"])
    return run


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an intermediate table to shared storage and read it back, which ends its lineage."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _confirmed(pairs: DataFrame, profiles: DataFrame, documents: DataFrame, size: int,
               threshold: float, folder: str, name: str) -> DataFrame:
    """The pairs of nodes ``(a, b)`` whose full shingle sets reach the threshold."""
    percent = round(threshold * 10_000)
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    # One row for each node is enough: all rows of a node have the same set.
    rows = (profiles.groupBy("node").agg(F.min("row").alias("row")).join(wanted, "node", "left_semi")
            .select("row").distinct())
    texts = documents.join(rows, "row", "left_semi")
    sets = _stored(texts.select("text").mapInArrow(_sets(size), "node long, shingles array<long>")
                   .dropDuplicates(["node"]), folder, f"{name}-sets")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b"))
    shared = F.size(F.array_intersect("left", "right"))
    return (both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total"))
            .filter(F.col("shared") * 10_000 >= percent * (F.col("total") - F.col("shared")))
            .select("a", "b"))


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id; repeated rows have the same key."""
    return F.xxhash64(id_col, text_col)


def near_duplicate_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; ``kept`` marks the row that has it.
    """
    labels = _labelled_rows(documents, id_col, text_col, shingle_words, threshold)
    return (labels.select(F.col("id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def _labelled_rows(documents: DataFrame, id_col: str, text_col: str, shingle_words: int,
                   threshold: float) -> DataFrame:
    """``id, row, n_shingles, first`` per row; ``first`` holds the id and row key that its component keeps."""
    folder = scratch_location(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row"),
                                 F.col(text_col).alias("text"))
    id_type = documents.schema["id"].dataType.simpleString()
    sketch = ", ".join(f"{name} long" for name in SKETCH)
    small_batches(documents.sparkSession)
    profiles = _stored(documents.mapInArrow(
        _profiles(shingle_words), f"id {id_type}, row long, n_shingles long, node long, keys array<long>, {sketch}"),
        folder, "profiles")

    nodes = _stored(profiles.filter("n_shingles > 0").select("node", "keys", *SKETCH).dropDuplicates(["node"]),
                    folder, "nodes")
    keyed = nodes.select("node", F.posexplode("keys").alias("place", "key"))
    shared = _stored(keyed.groupBy("key").agg(F.count("*").alias("company")).filter("company > 1"), folder, "buckets")
    members = _stored(keyed.join(shared, "key"), folder, "members")
    company = members.groupBy("node").agg(F.sum("company").alias("company"))
    nodes = _stored(nodes.join(company, "node"), folder, "accompanied")

    members = _stored(members.drop("company").join(nodes.drop("keys"), "node"), folder, "sketched")
    leaders = _stored(members.groupBy("key").agg(F.max(F.struct("company", "node", *SKETCH)).alias("leader"))
                      .select("key", "leader.*").drop("company"), folder, "leaders")
    near = sketch_distance("m", "l") <= furthest_sketch(threshold)
    to_leader = (members.alias("m").join(leaders.alias("l"), (F.col("m.key") == F.col("l.key"))
                                         & (F.col("m.node") != F.col("l.node")) & near)
                 .select(F.least("m.node", "l.node").alias("a"), F.greatest("m.node", "l.node").alias("b")).distinct())
    to_leader = _stored(to_leader, folder, "leader-pairs")
    links = _stored(_confirmed(to_leader, profiles, documents, shingle_words, threshold, folder, "leader"),
                    folder, "leader-links")

    # A few guides in every open bucket link most of what its leader missed.
    rest = _open_members(members, links, nodes, folder, "guided")
    guides = rest.filter(F.pmod(F.xxhash64("key", "node"), F.col("size")) < GUIDES)
    apart = (F.col("m.key") == F.col("l.key")) & (F.col("m.component") != F.col("l.component")) & near
    to_guide = _stored(rest.alias("m").join(guides.alias("l"), apart)
                       .select(F.least("m.node", "l.node").alias("a"), F.greatest("m.node", "l.node").alias("b")).distinct(),
                       folder, "guide-pairs")
    more = _confirmed(to_guide, profiles, documents, shingle_words, threshold, folder, "guide")
    links = _stored(links.unionByName(more), folder, "guide-links")

    # In buckets of up to ``GUIDES`` members all were guides.
    rest = _open_members(rest.filter(F.col("size") > GUIDES), links, nodes, folder, "open")
    # Two members meet in every bucket they share; only the first of these passes them on.
    met_before = F.arrays_overlap(F.slice("m.keys", F.lit(1), F.col("m.place")), F.slice("l.keys", F.lit(1), F.col("m.place")))
    across = (rest.alias("m").join(rest.alias("l"), apart & (F.col("m.node") < F.col("l.node")) & ~met_before)
              .select(F.col("m.node").alias("a"), F.col("l.node").alias("b")).distinct()
              .join(to_leader.unionByName(to_guide), ["a", "b"], "left_anti"))
    across = _stored(across, folder, "other-pairs")
    more = _confirmed(across, profiles, documents, shingle_words, threshold, folder, "other")
    links = _stored(links.unionByName(more), folder, "links")

    labelled = _with_component(profiles.select("id", "row", "n_shingles", "node"), links)
    labelled = _stored(labelled, folder, "labelled")
    smallest = _stored(labelled.filter("n_shingles > 0").groupBy("component")
                       .agg(F.min(F.struct("id", "row")).alias("smallest")), folder, "smallest")
    alone = F.col("n_shingles") == 0
    return (labelled.withColumn("component", F.when(~alone, F.col("component"))).join(smallest, "component", "left")
            .select("id", "row", "n_shingles",
                    F.when(alone, F.struct("id", "row")).otherwise(F.col("smallest")).alias("first")))


def _open_members(members: DataFrame, links: DataFrame, nodes: DataFrame, folder: str, name: str) -> DataFrame:
    """Members, with their sketches, of the buckets that ``links`` leave in several components."""
    grouped = _stored(_with_component(members.select("key", "node", "place"), links), folder, f"{name}-grouped")
    open_keys = _stored(grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                   F.count("*").alias("size"))
                        .filter("low < high").select("key", "size"), folder, f"{name}-buckets")
    return _stored(grouped.join(open_keys, "key").join(nodes.drop("company"), "node"), folder, f"{name}-members")


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Rows with the component of their ``node``, itself where it has no link."""
    components = star_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return (rows.join(components.withColumnRenamed("vertex", "node"), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def without_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each component, with all columns of ``documents``; repeated rows are dropped too."""
    labels = _labelled_rows(documents, id_col, text_col, shingle_words, threshold)
    dropped = labels.filter(F.col("row") != F.col("first.row")).select(F.col("row").alias("__row_key")).distinct()
    return (documents.withColumn("__row_key", _row_key(id_col, text_col)).dropDuplicates(["__row_key"])
            .join(dropped, "__row_key", "left_anti").select(*documents.columns))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the ``documents`` table on four-word shingles at a similarity of 0.8."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_components(documents, shingle_words=4, threshold=0.8)
