"""Text quality as a supervised average of subword embeddings.

A document is the average of learned vectors of its hashed words, word pairs
and character n-grams, followed by a softmax. A word that repeats the word
before it counts as a repeat mark instead, so that looping text is recognised
whatever the word.

Training takes a bounded sample of labelled documents (``per_class`` of each
class, drawn by hash) as feature counts to the driver, where numpy runs
stochastic gradient descent. For scoring, every hashed feature's vector is
multiplied with the output layer once, so a task only looks up one number per
feature; it reads every whole text.

Odd input: NULL and empty texts have no features and get one fixed score.
NULL labels are not learned from; with a single class in the labels every
score is the prior. Other columns and repeated rows pass through; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.text_arrays import slices, small_batches, utf8_bytes, word_hashes

BUCKET_BITS = 16
GRAM_SIZES = (2, 3, 4)
FIXED_POINT = 1 << 24


def hashed_features(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray]]]:
    """``(first row, buckets, bounds)``: per kind of feature, all buckets and each document's bounds in them."""
    data, offsets = utf8_bytes(texts)
    shift = np.uint64(64 - BUCKET_BITS)
    factor = np.uint64(0x9E3779B97F4A7C15)
    for first, last in slices(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        words, places = word_hashes(part, bounds)
        repeats = np.zeros(len(words), dtype=bool)
        repeats[1:] = words[1:] == words[:-1]
        repeats[places[:-1][places[:-1] < len(words)]] = False
        marked = np.where(repeats, np.uint64(1), words)
        pairs = marked[:-1] * factor + marked[1:] if len(words) else marked
        buckets = [(marked * factor) >> shift, (pairs * factor) >> shift]
        limits = [(places[:-1], places[1:]), (places[:-1], np.maximum(places[1:] - 1, places[:-1]))]
        rolling = np.zeros(len(part), dtype=np.uint32)
        symbols = part.astype(np.uint32)
        for size in range(1, max(GRAM_SIZES) + 1):
            usable = max(len(part) - size + 1, 0)
            rolling = (rolling[:usable] * np.uint32(0x01000193)) ^ (symbols[size - 1:] + np.uint32(size))
            if size in GRAM_SIZES:
                buckets.append((rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
                limits.append((bounds[:-1], np.maximum(bounds[1:] - size + 1, bounds[:-1])))
        yield first, buckets, limits


@dataclass
class QualityModel:
    """``lookup[bucket]`` is a feature's say for class 1 in fixed point; ``bias`` the prior's."""

    lookup: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of class 1 for each text."""
        scores = []
        for _, buckets, limits in hashed_features(texts):
            total, count = 0, 0
            for found, (starts, ends) in zip(buckets, limits):
                # Whole numbers add up exactly, so a score does not depend on the batch.
                sums = np.concatenate(([0], np.cumsum(self.lookup[found])))
                total = total + sums[ends] - sums[starts]
                count = count + ends - starts
            logit = total / FIXED_POINT / np.maximum(count, 1) + self.bias
            scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        return np.concatenate(scores) if scores else np.zeros(0)


def train(buckets: list[np.ndarray], counts: list[np.ndarray], labels: np.ndarray, prior: float,
          dimensions: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 11) -> QualityModel:
    """Fit vectors and output layer on documents given as distinct buckets with their counts."""
    width = 1 << BUCKET_BITS
    prior_logit = float(np.log(prior / (1 - prior))) if 0 < prior < 1 else (20.0 if prior >= 1 else -20.0)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(width, dtype=np.int64), prior_logit)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (width, dimensions)).astype(np.float32) / dimensions
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    target = np.eye(2, dtype=np.float32)[labels]
    squares, output_squares = np.full(width, 1e-8, np.float32), np.full((dimensions, 2), 1e-8, np.float32)
    # Classes weigh alike in training; the cut between them takes the prior into account.
    share = (0.5 / np.bincount(labels, minlength=2) * len(labels))[labels].astype(np.float32)
    for epoch in range(epochs):
        for document in random.permutation(len(labels)):
            found, weight = buckets[document], counts[document]
            if not len(found):
                continue
            hidden = weight @ vectors[found]
            logits = hidden @ output + bias
            odds = np.exp(logits - logits.max())
            error = (odds / odds.sum() - target[document]) * share[document]
            step = rate * (1 - epoch / epochs)
            back, slope = output @ error, np.outer(hidden, error)
            # Steps shrink with the gradients seen so far, so rare features learn as fast as common ones.
            output_squares += slope ** 2
            squares[found] += weight ** 2 * float(back @ back)
            output -= step * 0.2 * slope / np.sqrt(output_squares)
            bias -= step * 0.02 * error
            vectors[found] -= (step * 0.2 * weight / np.sqrt(squares[found]))[:, None] * back
    say = vectors @ (output[:, 1] - output[:, 0])
    logits = np.array([float(weight @ say[found]) for found, weight in zip(buckets, counts)])
    return QualityModel(np.round(say * FIXED_POINT).astype(np.int64), -best_cut(logits, labels, prior))


def best_cut(logits: np.ndarray, labels: np.ndarray, prior: float) -> float:
    """The cut between the classes with the fewest expected errors when class 1 has the share ``prior``."""
    order = np.argsort(logits)
    logits, labels = logits[order], labels[order]
    weight = np.where(labels == 1, prior / (labels == 1).sum(), (1 - prior) / (labels == 0).sum())
    # errors[i]: weight of ones below plus zeros above a cut in front of document i.
    below = np.concatenate(([0], np.cumsum(weight * (labels == 1))))
    above = np.concatenate((np.cumsum((weight * (labels == 0))[::-1])[::-1], [0]))
    errors = (below + above)[1:-1]
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    widest = best[np.argmax(logits[best + 1] - logits[best])]
    return float(logits[widest] + logits[widest + 1]) / 2


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, buckets, limits in hashed_features(batch.column(1)):
            rows = len(limits[0][0])
            found, counts = [], []
            for row in range(rows):
                values, times = np.unique(np.concatenate([b[s[row]:e[row]].astype(np.uint32) for b, (s, e)
                                                          in zip(buckets, limits)]), return_counts=True)
                found.append(values.astype(np.uint16).tobytes())
                counts.append((times / max(times.sum(), 1)).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array(found, pa.binary()),
                                              pa.array(counts, pa.binary())], names=["label", "buckets", "counts"])


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", per_class: int = 1500) -> QualityModel:
    """Learn ``label_col`` (0 or 1) from about ``per_class`` labelled documents of each class."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .filter("id IS NOT NULL AND label IN (0, 1)")
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    prior = sizes.get(1, 0) / max(sum(sizes.values()), 1) if sizes else 0.5
    share = F.when(F.col("label") == 1, min(1.0, per_class / max(sizes.get(1, 0), 1))) \
        .otherwise(min(1.0, per_class / max(sizes.get(0, 0), 1)))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(1 << 30)
    # The limit bounds what is broadcast to the scan of the texts.
    sample = F.broadcast(labels.filter(draw < share).limit(4 * per_class))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")
    rows = texts.select("label", "text").mapInArrow(_feature_counts, "label int, buckets binary, counts binary") \
        .toArrow()
    # Tasks end in any order; training in a fixed one gives the same model again.
    rows = sorted(zip(rows.column("label").to_pylist(), rows.column("buckets").to_pylist(),
                      rows.column("counts").to_pylist()))
    return train([np.frombuffer(b, np.uint16) for _, b, _ in rows], [np.frombuffer(c, np.float32) for _, _, c in rows],
                 np.array([label for label, _, _ in rows], dtype=np.int64), prior)


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """All columns of ``documents`` with ``score_col``, the probability of good quality."""
    small_batches(documents.sparkSession)
    kept = [c for c in documents.columns if c != score_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(batch.column(kept.index(text_col))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*kept, score_col])

    rows = documents.select(*kept)
    return rows.mapInArrow(run, rows.withColumn(score_col, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out)
    model = fit_quality_model(documents, labels)
    return (score_quality(documents, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
