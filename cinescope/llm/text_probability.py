"""How probable a language model finds each text.

The model mixes three views of every word, given the words before it:

* its share of all words in the training documents
* the product of its subword ids' probabilities after the ids before them (``contexts``)
* its share of the words before it in the same text, which counts for more the longer the text

Everything is counted over the whole text of all training documents, in three passes of Spark:

1. Tasks count words by 64-bit hash, and subword ids. One shuffle adds up.
2. Tasks count which id follows which, in tables of fixed size that are added up by block.
3. Every text is scored. Counts of the ``COMMON`` most frequent words are sent to all tasks.
   Other words, which no text repeats often enough to be a hot key, are joined with their
   counts and added up per text.

Odd input: NULL and empty texts consist of the end token alone. Rows that repeat are scored
alike, whatever their ids. A NULL id counts as a training document where the caller's
condition says so. Very long texts are scored whole. Other columns are ignored. Without
training documents all words are unknown, and all ids are equally probable.
An empty table gives no rows.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm import contexts
from cinescope.llm.pieces import PieceTable, ragged
from cinescope.llm.text_arrays import lower, mix as mix_bits, run_hashes, slices, small_batches, utf8_bytes, word_places
from cinescope.session import scratch_location

COMMON = 200_000
COUNTED_WORDS = 4_000_000
SLICE_BYTES = 400_000
# Share of the counted words in the mix with subword ids.
COUNTED_SHARE = 0.2
# After so many words of a text, what it has said so far counts as much as all the rest.
OWN_WORDS = 1000
# Columns of words that are too rare to be sent to all tasks.
RARE = ["words", "subwords", "repeats", "place"]
# How this vocabulary splits a text before it encodes the parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _pieces(ranks: bytes) -> tuple[PieceTable, int]:
    """Ids of words, remembered by all tasks of a Python worker, and the id that no word has: the end."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    return PieceTable(lambda words: [encoding.encode_ordinary(" " + word) for word in words]), len(table)


class Words:
    """Words of a slice of texts: hashes, ids, and the bounds of each text's words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, pieces: PieceTable | None = None) -> None:
        data = lower(data)
        starts, ends = word_places(data, offsets) if len(data) else (np.zeros(0, np.int64),) * 2
        self.hashes = run_hashes(data, starts, ends) if len(starts) else np.zeros(0, np.uint64)
        self.bounds = np.searchsorted(starts, offsets)
        if pieces is not None:
            self.ids, self.sizes = pieces.ids(data, starts, ends, self.hashes) if len(starts) else (np.zeros(0, np.int32),) * 2

    def stream(self, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with an end before and after each, the places of the words' ids in it, and those of the first ends."""
        firsts = np.concatenate(([0], np.cumsum(self.sizes)))[self.bounds]
        begins = firsts[:-1] + np.arange(len(firsts) - 1)
        own = ragged(begins + 1, np.diff(firsts))
        ids = np.full(len(self.ids) + len(firsts), end, np.int64)
        ids[own] = self.ids
        return ids, own, begins

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word stands before in its text, and how many words do."""
        sizes = np.diff(self.bounds)
        text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        keys = mix_bits(self.hashes + mix_bits(text))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        before = np.empty(len(keys), np.int64)
        before[order] = np.arange(len(keys)) - np.repeat(first, np.diff(first, append=len(keys)))
        return before, np.arange(len(keys)) - np.repeat(self.bounds[:-1], sizes)


def _count_words(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Word counts of a task's texts, sent on whenever ``COUNTED_WORDS`` words have been met, and at last its id counts."""
    held, size = [], 0
    pieces, end = _pieces(ranks.value)
    ids = np.zeros(end + 1, np.int64)

    def counts(found: np.ndarray, times: np.ndarray, are_ids: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(found), are_ids)), pa.array(found.view(np.int64)), pa.array(times)],
                                          names=["is_id", "word", "n"])

    for batch in batches:
        data, offsets = utf8_bytes(batch.column(0))
        for first, last in slices(offsets, SLICE_BYTES):
            words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], pieces)
            ids += np.bincount(words.ids, minlength=end + 1)
            ids[end] += last - first
            held.append(words.hashes)
            size += len(held[-1])
            if size >= COUNTED_WORDS:
                yield counts(*np.unique(np.concatenate(held), return_counts=True), False)
                held, size = [], 0
    if size:
        yield counts(*np.unique(np.concatenate(held), return_counts=True), False)
    found = np.flatnonzero(ids)
    yield counts(found, ids[found], True)


def count_words(documents: DataFrame, ranks: Broadcast, text_col: str = "text") -> DataFrame:
    """``is_id, word, n``: how often each word, told by its hash, and each subword id occurs."""
    return documents.select(text_col).mapInArrow(lambda batches: _count_words(batches, ranks), "is_id boolean, word long, n long") \
        .groupBy("is_id", "word").agg(F.sum("n").alias("n"))


def learn_contexts(documents: DataFrame, numbers: contexts.Numbers, ranks: Broadcast, text_col: str = "text") -> contexts.ContextModel:
    """The model of ids after others, from the whole text of all ``documents``."""
    sent = documents.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, end = _pieces(ranks.value)
        counts = np.zeros(16 * contexts.ROWS, np.uint32)
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(0))
            for first, last in slices(offsets, SLICE_BYTES):
                words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], pieces)
                for _, cells in sent.value.cells(words.stream(end)[0]):
                    np.add.at(counts, cells, np.uint32(1))
        for block, part in enumerate(counts.reshape(-1, 16 * contexts.BLOCK)):
            cells = np.flatnonzero(part)
            if len(cells):
                yield pa.RecordBatch.from_pydict({"block": [block], "cells": [cells.astype(np.int32).tobytes()], "n": [part[cells].tobytes()]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)))
        for block, parts in groupby(rows, itemgetter(0)):
            counts = np.zeros(16 * contexts.BLOCK, np.int64)
            for _, cells, n in parts:
                counts[np.frombuffer(cells.as_buffer(), np.int32)] += np.frombuffer(n.as_buffer(), np.uint32)
            share, left = contexts.shares(counts.reshape(-1, 16), block * contexts.BLOCK)
            yield pa.RecordBatch.from_pydict({"block": [block], "share": [share.tobytes()], "rest": [left.tobytes()]})

    found = documents.select(text_col).mapInArrow(count, "block long, cells binary, n binary") \
        .repartition("block").sortWithinPartitions("block").mapInArrow(add_up, "block long, share binary, rest binary").toArrow()
    model = contexts.ContextModel(numbers)
    for block, share, left in zip(found.column(0).to_pylist(), found.column(1), found.column(2)):
        first, last = block * contexts.BLOCK, (block + 1) * contexts.BLOCK
        model.share[16 * first:16 * last] = np.frombuffer(share.as_buffer(), np.float32)
        model.left[first:last] = np.frombuffer(left.as_buffer(), np.float32)
    return model


class TextScorer:
    """Scores texts in a task with what was learned from the corpus."""

    def __init__(self, ranks: bytes, model: contexts.ContextModel, common: tuple[np.ndarray, np.ndarray], total: int,
                 different: int, ends: int) -> None:
        self.pieces, self.end = _pieces(ranks)
        self.model = model
        self.common, self.counts = common
        self.total, self.different, self.ends = total, different, ends

    def words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability by subword ids of every word, and of every text's end."""
        ids, own, begins = words.stream(self.end)
        found = self.model.log10(ids)
        firsts = np.cumsum(words.sizes) - words.sizes
        return np.add.reduceat(found[own - 1], firsts) if len(own) else np.zeros(0), found[np.append(begins[1:], len(found)) - 1]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Of every text: tokens, known ones, base and score without its rare words, then the rare words, their probabilities, and what stands before them."""
        words = Words(data, offsets, self.pieces)
        subwords, ends = self.words(words)
        place = np.minimum(np.searchsorted(self.common, words.hashes), max(len(self.common) - 1, 0))
        known = self.common[place] == words.hashes if len(self.common) else np.zeros(len(words.hashes), bool)
        n = np.where(known, self.counts[place] if len(self.common) else 0, 0)
        repeats, place = words.repeats()
        mixed = np.where(known, mix(n / max(self.total, 1), subwords, repeats, place), 0)
        base = np.log10(n + 1.0)

        def total(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
            return sums[words.bounds[1:]] - sums[words.bounds[:-1]]

        tokens = np.diff(words.bounds) + 1
        base = total(base) + np.log10(self.ends + 1.0) - tokens * np.log10(self.total + self.different + 1.0)
        score = total(mixed) + mix(np.full(len(ends), self.ends / max(self.total, 1)), ends, 0, tokens - 1)
        rare = np.concatenate(([0], np.cumsum(~known)))[words.bounds]
        return tokens, total(known).astype(np.int64) + (self.ends > 0), base, score, rare, words.hashes[~known], subwords[~known], repeats[~known], place[~known]


def mix(share: np.ndarray, subwords: np.ndarray, repeats: np.ndarray | int, place: np.ndarray) -> np.ndarray:
    """Log10 of the mix of a word's share of all words, its log10 probability by subwords, and its share of the ``place`` words before it."""
    alone = subwords + np.log10((1 - COUNTED_SHARE) * OWN_WORDS)
    with np.errstate(divide="ignore"):
        return np.maximum(alone, np.log10(repeats + OWN_WORDS * COUNTED_SHARE * share + 10.0 ** alone)) - np.log10(place + OWN_WORDS)


def _mixed_column(share: Column, subwords: Column, repeats: Column, place: Column) -> Column:
    alone = subwords + F.lit(float(np.log10((1 - COUNTED_SHARE) * OWN_WORDS)))
    counted = repeats + OWN_WORDS * COUNTED_SHARE * share
    return F.when(counted > 0, F.log10(counted + F.pow(F.lit(10.0), alone))).otherwise(alone) - F.log10(place + OWN_WORDS)


def text_probabilities(documents: DataFrame, learned: Column, ranks_file: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``id_col, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    Tokens are words with A-Z lower-cased and one end. The model learns from the documents that
    ``learned`` is true of. ``n_known`` tokens occur in those, which hold ``train_tokens``.
    ``base_score`` adds up log10((c + 1) / (N + V + 1)) for tokens that occur c times among N, of
    which V differ. ``score`` is the model's log10 probability.
    """
    spark = documents.sparkSession
    small_batches(spark)
    folder = scratch_location(spark, "text-probability")
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    training = documents.filter(F.coalesce(learned, F.lit(False)))

    count_words(training, ranks, text_col).write.partitionBy("is_id").parquet(f"{folder}/counts")
    both = spark.read.schema("word long, n long, is_id boolean").parquet(f"{folder}/counts")
    counts, ids = (both.filter(F.col("is_id") == are_ids).drop("is_id") for are_ids in (False, True))
    summary = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    ends = training.count()
    total, different = (summary.n or 0) + ends, summary.words + (ends > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON).toArrow()
    hashes = common.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    frequent = hashes[order], common.column("n").to_numpy()[order]

    end = ranks.value.count(b"\n") + (not ranks.value.endswith(b"\n"))
    id_counts = np.zeros(end + 1, np.int64)
    found = ids.toArrow()
    id_counts[found.column("word").to_numpy()] = found.column("n").to_numpy()
    model = learn_contexts(training, contexts.Numbers(id_counts, end), ranks, text_col)
    sent = spark.sparkContext.broadcast((model, frequent, total, different, ends))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(ranks.value, *sent.value)
        for batch in batches:
            data, offsets = utf8_bytes(batch.column(2))
            for first, last in slices(offsets, SLICE_BYTES):
                tokens, known, base, score, rare, *rare_words = scorer.score(
                    data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                bounds = pa.array(rare.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first), *map(pa.array, (tokens, known, base, score)),
                     *(pa.ListArray.from_arrays(bounds, pa.array(values.astype(kind)))
                       for values, kind in zip(rare_words, (np.int64, np.float32, np.int32, np.int32)))],
                    names=["row", "id", "tokens", "known", "base", "score", *RARE])

    kind = documents.schema[id_col].dataType.simpleString()
    documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), text_col).mapInArrow(
        run, f"row long, id {kind}, tokens long, known long, base double, score double, "
        "words array<long>, subwords array<float>, repeats array<int>, place array<int>") \
        .write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    rare = scores.select("row", F.inline(F.arrays_zip(*RARE))).join(counts.withColumnRenamed("word", "words"), "words", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    added = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more_base"), F.count(F.when(F.col("n") > 0, 1)).alias("more_known"),
                                    F.sum(_mixed_column(F.col("n") / F.lit(float(max(total, 1))), F.col("subwords").cast("double"),
                                                        F.col("repeats"), F.col("place"))).alias("more_score"))

    def sum_of(name: str) -> Column:
        return (F.col(name) + F.coalesce(F.col(f"more_{name}"), F.lit(0))).alias(name)

    return scores.drop(*RARE).join(added, "row", "left").select(
        F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"), sum_of("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        sum_of("base").alias("base_score"), sum_of("score"))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_probabilities(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Probability of every text in ``documents``, learned from six sevenths of them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return text_probabilities(documents, ~held_out, ranks_file or default_ranks()).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
