"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves, ordered by id within their group. While a level has several
nodes, every ``WIDTH`` consecutive ones become the digest of their digests. The
roots of all groups, in order of group, form one more tree, whose root stands
for the whole dataset. A row's proof holds its siblings on the way up, so anyone
with the root can check the row without the rest of the data.

Digests travel as in time-forward processing of a graph on disk. Every node has
a label, and labels grow towards the root. A digest is a message to the node
that needs it, queued by that node's label, so by the time a node is reached
all its children's messages lie at the head of the queue.

* Between tasks the queue is a table that Spark sorts by label. A task receives
  runs of ``WIDTH ** LEVELS`` neighbouring nodes, and what it sends on are
  messages for the next sweep, one a run. A billion leaves take three sweeps.
* Within a run a heap holds the messages on their way.

A reversed sweep then visits nodes from the root down. Each node hands its own
proof, with the siblings added, to its children, until it arrives at the leaves.

Groups may be of any size: no task holds more than a run, and rows are numbered
from counts per sorted partition, not in one place.

Odd input: NULL values are marked in a leaf and differ from every text. A NULL
group comes first and is a group of its own. Rows that share an id are ordered
by digest, NULL ids first; equal rows are leaves side by side. Very long values are digested
whole. Columns outside ``columns`` don't matter, whatever their names. A table
without rows gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cinescope.session import scratch_location

WIDTH = 3
LEVELS = 7
RUN = WIDTH ** LEVELS
BATCH = 2000
PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(columns: list[str], changed: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row: every value with its length in bytes before it, ``-`` for NULL."""
    values = [(changed or {}).get(name, F.col(name)).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _digest(texts: list[str]) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(size: int) -> int:
    """Levels from ``size`` nodes up to one, within one run."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def run_nodes(leaves: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digests of a run by label ``(level, place)``, found in order of label."""
    known: dict[tuple[int, int], str] = {}
    queue = [((0, place), 0, digest) for place, digest in enumerate(leaves)]
    while queue:
        label, _, digest = heapq.heappop(queue)
        received = [digest]
        while queue and queue[0][0] == label:
            received.append(heapq.heappop(queue)[2])
        level, place = label
        known[label] = _digest(received) if level else digest
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // WIDTH), place % WIDTH, known[label]))
    return known


def run_proofs(leaves: list[str], levels: int, above: list[dict]) -> list[list[dict]]:
    """Proofs of a run's leaves, handed down in reversed order of label from the proof ``above`` the run."""
    known = run_nodes(leaves, levels)
    proofs = {(levels, 0): above}
    for level, place in sorted(known, reverse=True):
        if level == levels:
            continue
        first = place // WIDTH * WIDTH
        run = [known[level, p] for p in range(first, first + WIDTH) if (level, p) in known]
        siblings = {"left": "".join(run[:place - first]), "right": "".join(run[place - first + 1:])}
        proofs[level, place] = [siblings, *proofs[level + 1, place // WIDTH]]
    return [proofs[0, place] for place in range(len(leaves))]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The messages to each run, which lie side by side."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, run in groupby(rows, key=itemgetter("tree", "run")):
        yield list(run)


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


_UP = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("digest", pa.string()), ("size", pa.int64())])


def _sweep_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def messages() -> Iterator[dict]:
        for run in _runs(batches):
            size = run[0]["size"]
            levels = _levels(size)
            root = run_nodes([row["digest"] for row in run], levels)[levels, 0]
            yield {"tree": run[0]["tree"], "place": run[0]["run"], "digest": root, "size": -(-size // RUN)}
    return _batches(messages(), _UP)


def _sweep_down(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def messages() -> Iterator[dict]:
            for above, *run in _runs(batches):
                proofs = run_proofs([row["digest"] for row in run], _levels(run[0]["size"]), above["proof"])
                yield from (row | {"proof": proof} for row, proof in zip(run, proofs))
        return _batches(messages(), schema)
    return sweep


def _queued(messages: DataFrame) -> DataFrame:
    """Messages in order of the run that they are for, and of their place in it."""
    return messages.repartition("tree", "run").sortWithinPartitions("tree", "run", "place")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _numbered(rows: DataFrame, group: str, order: list[Column], folder: str) -> DataFrame:
    """``rows`` with ``place``, their number within ``group``, and ``size``, the group's number of rows."""
    key = F.col(group).asc_nulls_first()
    # Spark numbers rows by partition and place in it, which is the order of groups and rows.
    ordered = _stored(rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
                      .withColumn("at", F.monotonically_increasing_id()), f"{folder}/ordered")
    part = F.shiftright("at", 33)
    keyed = F.struct(F.col(group).alias("key"))
    parts = ordered.groupBy(keyed.alias("group"), part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = _stored(parts.select("group", "part", F.sum("rows").over(whole).alias("size"), F.min("first").over(whole).alias("tree"),
                                 (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift")), f"{folder}/parts")
    return ordered.withColumn("group", keyed).withColumn("part", part).join(parts, ["group", "part"]) \
        .withColumn("place", F.col("at") + F.col("shift")).drop("group", "part", "shift", "at")


class Forest:
    """Trees over nodes ``tree, place, digest, size`` with any further columns; every sweep up is stored."""

    def __init__(self, nodes: DataFrame, folder: str) -> None:
        self.sweeps = [nodes]
        largest = nodes.agg(F.max("size")).first()[0] or 0
        while largest > 1:
            messages = self._in_runs(self.sweeps[-1]).select("tree", "run", "place", "digest", "size")
            up = _queued(messages).mapInArrow(_sweep_up, "tree long, place long, digest string, size long")
            self.sweeps.append(_stored(up, f"{folder}/sweep-{len(self.sweeps)}"))
            largest = -(-largest // RUN)

    @staticmethod
    def _in_runs(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("run", F.floor(F.col("place") / RUN))

    def roots(self) -> DataFrame:
        """``tree, digest`` of every tree."""
        return self.sweeps[-1].select("tree", "digest")

    def proofs(self, above: DataFrame) -> DataFrame:
        """The nodes with ``proof``, continued by the proofs ``tree, proof`` above the roots."""
        proofs = above.select("tree", F.lit(0).cast("long").alias("place"), "proof")
        # The reversed sweeps end at the leaves; without any sweep the roots are the leaves.
        for nodes in reversed(self.sweeps[:-1] or self.sweeps):
            parents = proofs.select("tree", F.col("place").alias("run"), F.lit(-1).cast("long").alias("place"), "proof")
            messages = self._in_runs(nodes).unionByName(parents, allowMissingColumns=True)
            schema = nodes.withColumn("proof", F.lit(None).cast(PROOF)).schema
            proofs = _queued(messages).mapInArrow(_sweep_down(to_arrow_schema(schema)), schema)
        return proofs


def build_manifest(documents: DataFrame, columns: list[str], group_col: str = "source", id_col: str = "doc_id",
                   carried: dict[str, Column] | None = None) -> DataFrame:
    """``id_col, leaf, subroot, root, proof`` of every row, and the ``carried`` expressions.

    ``subroot`` is the root of the row's group. ``proof`` lists, from the leaf up, the digests that
    stand left and right of the row's node on each level.
    """
    folder = scratch_location(documents.sparkSession, "manifest")
    extra = carried or {}
    leaves = _stored(documents.select(F.col(id_col).alias("id"), F.col(group_col).alias("source"), leaf_digest(columns).alias("digest"),
                                      *[value.alias(f"carried_{i}") for i, value in enumerate(extra.values())]), f"{folder}/leaves")
    rows = _stored(_numbered(leaves, "source", [F.col("id").asc_nulls_first(), F.col("digest")], f"{folder}/rows"), f"{folder}/nodes")
    trees = Forest(rows, f"{folder}/trees")

    # Trees are named by their first row's number, which grows with the group.
    subroots = trees.roots().select(F.lit(0).alias("all"), F.col("tree").alias("subtree"), "digest")
    groups = _stored(_numbered(subroots, "all", [F.col("subtree")], f"{folder}/groups"), f"{folder}/group-nodes")
    top = Forest(groups, f"{folder}/top")
    nothing = F.array().cast(PROOF).alias("proof")
    above = top.proofs(top.roots().select("tree", nothing)).join(top.roots().select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    above = _stored(above, f"{folder}/above")
    return trees.proofs(above.select("tree", "proof")).join(above.drop("proof"), "tree").select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof",
        *[F.col(f"carried_{i}").alias(name) for i, name in enumerate(extra)])


def folded(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """The root that a leaf digest leads to along a proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    # A level at which the node has no siblings still digests it.
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 of all siblings in a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the ``documents`` table, checked against a copy that lost line ends in half of its texts.

    ``folded_root`` is what the row's proof makes of the copy's row; ``verified`` tells whether that is the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    copy = leaf_digest(columns, {"text": F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))})
    manifest = build_manifest(spark.read.parquet(f"{tables_dir}/documents.parquet"), columns, carried={"copy": copy})
    return (manifest.withColumn("folded_root", folded("copy"))
            .select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
