"""Token ids of a corpus: encoding, ORC files in document order, and length statistics.

Token files are ORC: ids are run-length encoded integers, a row index and a
Bloom filter on the document id let readers skip stripes, and stripes are read
in parallel. Each task writes a run of documents in order and numbers it, so a
document's place in the whole token stream is the total of the runs before its
own plus what precedes it in its run, however many files a run fills.

Length statistics start from one exact histogram, a row for each encoded
length. Suffix sums over it answer totals, quantiles and truncated totals for
every context limit at once.

Odd input: a NULL text is an empty document, which has the end id alone, or
length 0 in the histogram. Rows that share an id stand next to each other, in
order of length and checksum. NULL ids come first. A very long text is one row
and is encoded in one piece, in memory of some twenty times its size. Other
columns are ignored, whatever their names. An empty table gives no rows.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinescope.llm.pieces import PieceTable
from cinescope.llm.text_arrays import run_hashes, slices, small_batches, utf8_bytes
from cinescope.session import scratch_location

SLICE_BYTES = 500_000
LIMIT_BLOCK = 4096
# Rarer kinds of white space before a common one.
_NOT_BY_PIECE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \t\n\x0b\f\r]"
# Kinds of bytes: 1 is white space, 2 an ASCII letter, 3 punctuation other than the apostrophe, which contractions begin with.
_KIND = np.array([1 if chr(b) in " \t\n\x0b\f\r" else 2 if b < 128 and chr(b).isalpha() else
                  3 if chr(b) in string.punctuation and b != 39 else 0 for b in range(256)], dtype=np.uint8)

# How byte-level tokenizers spell bytes: printable ones as themselves, the others as letters from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class Encoder:
    """Encodes texts with a byte-level tokenizer, each different piece only once while it is remembered.

    Such a tokenizer never joins what stands before white space with what
    follows, nor a letter with the punctuation after it. So a text's ids are
    those of its pieces, each with the white space before it. Texts with a
    token that was added to the vocabulary as a whole, such as an end mark, or
    with rarer kinds of white space before a common one are encoded as they are.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.not_by_piece = "|".join([_NOT_BY_PIECE, *added])
        self.table = PieceTable(self._pieces)

    def _pieces(self, texts: list[str]) -> list[list[int]]:
        """Ids of pieces. One of letters alone is a single word to the tokenizer, which its model takes directly."""
        tokenize, found, rest = self.tokenizer.model.tokenize, [], []
        for place, text in enumerate(texts):
            if text.isalpha() or (text[0] == " " and text[1:].isalpha()):
                found.append([token.id for token in tokenize(text.encode().decode("latin-1").translate(_BYTE_LETTERS))])
            else:
                found.append([])
                rest.append(place)
        for place, ids in zip(rest, self._whole([texts[place] for place in rest])):
            found[place] = ids
        return found

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Ids of consecutive texts, in slices of bounded size."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        data, offsets = utf8_bytes(texts)
        for first, last in slices(offsets, SLICE_BYTES):
            yield self._slice(texts.slice(first, last - first), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])

    def _slice(self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray) -> pa.LargeListArray:
        ids, bounds = self._by_piece(data, offsets)
        found = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids))
        whole = pc.match_substring_regex(texts, self.not_by_piece)
        places = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        if not len(places):
            return found
        rest = self._whole(texts.filter(whole).to_pylist())
        order = np.arange(len(texts))
        order[places] = len(texts) + np.arange(len(places))
        return pa.chunked_array([found, pa.array(rest, pa.large_list(pa.int32()))]).combine_chunks().take(pa.array(order))

    def _by_piece(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(offsets), dtype=np.int64)
        kind = _KIND[data]
        # The second byte of an accented Latin letter.
        kind[1:][(data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)] = 2
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[1:-1] = ((kind[1:] == 1) & (kind[:-1] != 1)) | ((kind[1:] == 3) & (kind[:-1] == 2))
        begins[offsets] = True
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))
        ids, counts = self.table.ids(data, starts, ends, run_hashes(data, starts, ends))
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that words met before stay known."""
    return Encoder(tokenizer_json)


def _encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], Encoder]:
    """Sends the tokenizer's definition to the tasks, which need not see the file."""
    small_batches(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: _shared_encoder(definition.value)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``id_col, run, run_start, ids`` as ORC files in ascending order of ``id_col``.

    ``ids`` ends with ``end_id``; ``run_start`` counts the ids before the document in its run.
    """
    make_encoder = _encoder(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, number = make_encoder(), 0, TaskContext.get().partitionId()
        for batch in batches:
            first = 0
            for ids in encoder.encode(batch.column(1)):
                bounds = ids.offsets.to_numpy() - ids.offsets[0].as_py()
                ended = np.insert(ids.flatten().to_numpy(), bounds[1:], end_id).astype(np.int32)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(ids)), pa.array(np.full(len(ids), number, np.int32)),
                     pa.array(start + bounds[:-1]), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ended))],
                    names=["id", "run", "run_start", "ids"])
                first += len(ids)
                start += int(bounds[-1])

    rows = documents.select(id_col, text_col)
    ordered = rows.repartitionByRange(id_col).sortWithinPartitions(id_col, F.length(text_col), F.xxhash64(text_col))
    kind = rows.schema[id_col].dataType.simpleString()
    (ordered.mapInArrow(run, f"id {kind}, run int, run_start long, ids array<int>").withColumnRenamed("id", id_col)
     .write.option("orc.bloom.filter.columns", id_col).option("orc.bloom.filter.fpp", "0.01")
     .option("orc.compress", "ZSTD").orc(folder))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        bounds = ids.offsets.to_numpy().astype(np.int64)
        flat = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
        sums = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                                         names=["id", "run", "run_start", "n_tokens", "ids_crc32"])


def stream_starts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``, the place in the whole stream, from ``run``, ``run_start`` and ``n_tokens``."""
    # One row a run is all that is summed in one place.
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("run").agg(F.sum("n_tokens").alias("total")) \
        .select("run", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(runs, "run").withColumn("start", F.col("before") + F.col("run_start"))


def read_token_index(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, start, n_tokens, ids_crc32`` of every document in token files.

    ``start`` is the document's place in the stream of all files; the checksum covers its ids as
    little-endian 32-bit numbers.
    """
    stored = spark.read.orc(folder)
    kind = stored.schema[id_col].dataType.simpleString()
    rows = stored.select(id_col, "run", "run_start", "ids").mapInArrow(
        _checksums, f"id {kind}, run int, run_start long, n_tokens long, ids_crc32 long")
    index = scratch_location(spark, "token-index")
    rows.write.parquet(index)
    return stream_starts(spark.read.parquet(index)).select(F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")


def length_histogram(documents: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``length, documents``: how many documents have each encoded length."""
    make_encoder = _encoder(documents.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = make_encoder()
        for batch in batches:
            for ids in encoder.encode(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pc.list_value_length(ids).cast(pa.int64())], names=["length"])

    return documents.select(text_col).mapInArrow(run, "length long").groupBy("length") \
        .agg(F.count("*").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What a context limit of each occurring length means for the corpus.

    ``documents`` have exactly this length, ``longer_documents`` exceed it, ``share_within`` do not
    (so the smallest limit with ``share_within >= q`` is the q-quantile), ``total_tokens`` is the
    untruncated total and ``truncated_tokens`` what is left when longer documents are cut at the limit.

    Suffix sums run over blocks of lengths first and then inside each block, so no task sees them all.
    """
    rows = histogram.withColumn("tokens", F.col("length") * F.col("documents")) \
        .withColumn("block", F.floor(F.col("length") / LIMIT_BLOCK))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    summed = rows.join(blocks, "block") \
        .withColumn("longer_documents", F.col("later_documents") + F.coalesce(F.sum("documents").over(longer), F.lit(0))) \
        .withColumn("longer_tokens", F.col("later_tokens") + F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
    return summed.select(
        F.col("length").alias("context_limit"), "documents", "longer_documents",
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("share_within"), "total_tokens",
        (F.col("total_tokens") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents"))
        .alias("truncated_tokens"))


def truncated_totals(limits: DataFrame, lengths: list[int]) -> DataFrame:
    """``context_limit, truncated_tokens`` for any given lengths, from the rows of ``context_limits``."""
    def tokens(length: int) -> Column:
        below = F.max(F.when(F.col("context_limit") <= length, F.struct("context_limit", "truncated_tokens", "longer_documents")))
        # Below the shortest document, all documents are cut at the limit.
        everything = F.max(F.col("documents") + F.col("longer_documents"))
        return F.coalesce(below["truncated_tokens"] + (length - below["context_limit"]) * below["longer_documents"],
                          length * everything, F.lit(0))

    answers = F.array(*[F.struct(F.lit(n).cast("long").alias("context_limit"), tokens(n).alias("truncated_tokens")) for n in lengths])
    return limits.agg(answers.alias("answers")).select(F.inline("answers"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and return their index."""
    folder = scratch_location(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, tokenizer_file or default_tokenizer())
    return read_token_index(spark, folder)


def document_context_limits(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Totals, quantiles and truncated totals of the ``documents`` table for every context limit."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    # The histogram is used more than once; stored, every text is encoded only once.
    folder = scratch_location(spark, "length-histogram")
    length_histogram(documents, tokenizer_file or default_tokenizer()).write.parquet(folder)
    return context_limits(spark.read.parquet(folder))
