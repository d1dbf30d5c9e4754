"""Language identification in two steps: family first, then close relatives.

A text is described by the frequencies of its hashed character n-grams. Linear
support vector machines, one for every pair of families, pick the family;
machines for every pair of languages inside it pick the language. Closely
related languages are thus told apart only by what separates them.

Training takes a bounded sample of labelled rows (``per_label`` rows of each
language, drawn by hash) to the driver and fits the machines with numpy.
Prediction reads every whole text in tasks.

Odd input: a text that is NULL or has no letter gets ``und`` with score 0.
NULL labels and labelled texts without letters are not learned from. With one
learned language everything with a letter is that language; with none,
everything is ``und``. Other columns and repeated rows pass through; an empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinescope.llm.text_arrays import slices, small_batches, utf8_bytes

UNDETERMINED = "und"
BUCKET_BITS = 13
GRAM_SIZES = (1, 2, 3, 4)

# ISO 639-1 codes by language family; a language missing here is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}


def gram_frequencies(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(first row, frequencies)`` for runs of rows; each row sums to 1, or to 0 without a letter."""
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    # Only letters tell a language; everything else becomes one space.
    letters = pc.replace_substring_regex(lowered, pattern=r"[^\p{L}]+", replacement=" ")
    data, offsets = utf8_bytes(letters)
    width = 1 << BUCKET_BITS
    for first, last in slices(offsets, 1 << 19):
        part = data[offsets[first]:offsets[last]].astype(np.uint32)
        bounds = offsets[first:last + 1] - offsets[first]
        counts = np.zeros((last - first, width), dtype=np.float32)
        rolling = np.zeros(len(part), dtype=np.uint32)
        for size in GRAM_SIZES:
            usable = max(len(part) - size + 1, 0)
            rolling = (rolling[:usable] * np.uint32(0x01000193)) ^ (part[size - 1:] + np.uint32(size))
            buckets = (rolling * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
            for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                if end - start >= size and not (end - start == 1 and part[start] == 32):
                    counts[row] += np.bincount(buckets[start:end - size + 1], minlength=width)
        totals = counts.sum(axis=1, keepdims=True)
        yield first, np.divide(counts, totals, out=counts, where=totals > 0)


def fit_machine(rows: np.ndarray, positive: np.ndarray, epochs: int = 40, penalty: float = 1e-4,
                seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine, by averaged stochastic subgradients."""
    signs = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.mean(), 0.5 / (1 - positive.mean())).astype(np.float32)
    random = np.random.default_rng(seed)
    weights, average = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float64)
    bias = average_bias = 0.0
    step = kept = 0
    for epoch in range(epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), 32):
            batch = order[start:start + 32]
            step += 1
            rate = 1.0 / (penalty * (step + 1 / penalty))
            wrong = signs[batch] * (rows[batch] @ weights + bias) < 1
            pull = signs[batch] * share[batch] * wrong / len(batch)
            weights = weights * np.float32(1 - rate * penalty) + np.float32(rate) * (pull @ rows[batch])
            bias += rate * 0.1 * float(pull.sum())
            if epoch >= epochs // 2:
                average += weights
                average_bias += bias
                kept += 1
    return (average / kept).astype(np.float32), average_bias / kept


@dataclass
class Choice:
    """One-versus-one machines over ``names``."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None
    biases: np.ndarray | None = None

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Choice:
        choice = cls(sorted(set(labels)))
        machines = []
        for a, b in combinations(range(len(choice.names)), 2):
            use = (labels == choice.names[a]) | (labels == choice.names[b])
            machines.append(fit_machine(rows[use], labels[use] == choice.names[a]))
            choice.pairs.append((a, b))
        if machines:
            choice.weights = np.stack([w for w, _ in machines], axis=1)
            choice.biases = np.array([b for _, b in machines], dtype=np.float32)
        return choice

    def pick(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winner's index and the mean confidence of its machines, for each row."""
        votes = np.zeros((len(rows), len(self.names)))
        if not self.pairs:
            return np.zeros(len(rows), dtype=int), np.ones(len(rows))
        sure = 1 / (1 + np.exp(-2 * np.clip(rows @ self.weights + self.biases, -20, 20)))
        for place, (a, b) in enumerate(self.pairs):
            votes[:, a] += sure[:, place]
            votes[:, b] += 1 - sure[:, place]
        votes /= len(self.names) - 1
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(rows)), best]


@dataclass
class LanguageModel:
    """A machine set for families and one for the languages of each family."""

    scale: float
    families: Choice
    languages: dict[str, Choice]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, family_of: dict[str, str]) -> LanguageModel:
        scale = 1 / max(float(np.linalg.norm(rows, axis=1).mean()), 1e-9) if len(rows) else 1.0
        rows = rows * np.float32(scale)
        family = np.array([family_of.get(label, label) for label in labels], dtype=object)
        return cls(scale, Choice.fit(rows, family),
                   {name: Choice.fit(rows[family == name], labels[family == name]) for name in sorted(set(family))})

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        names, scores = np.full(len(rows), UNDETERMINED, dtype=object), np.zeros(len(rows))
        known = rows.any(axis=1)
        if not self.languages or not known.any():
            return names, scores
        rows = rows * np.float32(self.scale)
        family, sure = self.families.pick(rows)
        for place, name in enumerate(self.families.names):
            here = known & (family == place)
            if here.any():
                best, inner = self.languages[name].pick(rows[here])
                names[here] = np.array(self.languages[name].names, dtype=object)[best]
                scores[here] = sure[here] * inner
        return names, scores


def _sampled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows in gram_frequencies(batch.column(1)):
            packed = [row.astype(np.float16).tobytes() for row in rows * 1000]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), pa.array(packed, pa.binary())],
                                             names=["label", "grams"])


def fit_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang",
                       per_label: int = 500, family_of: dict[str, str] | None = None) -> LanguageModel:
    """Learn from about ``per_label`` rows of each label, drawn by a hash of the text."""
    labelled = labelled.select(F.col(label_col).alias("label"), F.col(text_col).alias("text")) \
        .filter("label IS NOT NULL AND text IS NOT NULL")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not sizes:
        return LanguageModel(1.0, Choice([]), {})
    share = F.create_map(*[F.lit(v) for label, n in sizes.items() for v in (label, min(1.0, per_label / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = labelled.filter(draw < share[F.col("label")]).limit(2 * per_label * len(sizes))
    small_batches(labelled.sparkSession)
    rows = sample.mapInArrow(_sampled_rows, "label string, grams binary").toArrow()
    labels = np.array(rows.column("label").to_pylist(), dtype=object)
    grams = np.array([np.frombuffer(g, dtype=np.float16) for g in rows.column("grams").to_pylist()], dtype=np.float32)
    grams = grams.reshape(len(labels), 1 << BUCKET_BITS) / 1000
    known = grams.any(axis=1)
    return LanguageModel.fit(grams[known], labels[known], FAMILY_OF if family_of is None else family_of)


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``documents`` but the text, with ``lang_pred`` and ``score`` from the whole text."""
    kept = [c for c in documents.columns if c not in (text_col, "lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, rows in gram_frequencies(batch.column(0)):
                found, sure = model.predict(rows)
                names.extend(found)
                scores.extend(sure)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], names=[*kept, "lang_pred", "score"])

    narrow = documents.select(F.col(text_col), *[F.col(c) for c in kept])
    schema = documents.select(*kept).withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema
    return narrow.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet") \
        .select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents.select("doc_id", "held_out", "text"), model)
