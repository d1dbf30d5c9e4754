"""Find benchmark items inside documents, allowing for a budget of edits.

Documents and items are compared in lower case with every run of characters
other than letters and digits as one space. An item of ``n`` characters may differ by
``k = floor(error_rate * n)`` insertions, deletions and substitutions. It is
cut into ``k + 1`` pieces: by the pigeonhole principle at least one of them
occurs unchanged in any passage within the budget. An Aho-Corasick automaton
finds all pieces of all items in one pass over a document, and Myers'
bit-parallel algorithm computes the edit distance around every hit.

Items are sent to the tasks in blocks of at most ``BLOCK_CHARS`` characters,
one pass over the documents each, so a benchmark collection of any size works
with bounded memory. Documents are never shuffled.

Items with fewer than ``least_chars`` characters must occur unchanged and as
whole words. Those too short to identify a text, such as a single word, would
match by chance: they are not searched for, and a warning names their ids.

Odd input: NULL texts and items match nothing. Repeated items
with one id count once a document; repeated documents give repeated rows. A
table without rows gives no matches.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cinescope.llm.text_arrays import small_batches
from cinescope.session import scratch_location

BLOCK_CHARS = 2_000_000
_OTHER = re.compile(r"[\W_]+")
_UNSPACED = "\u2e80"  # Chinese and Japanese, which put no spaces between words, begin here.
_log = logging.getLogger(__name__)


def normalised(text: str | None) -> str:
    return _OTHER.sub(" ", text.lower()).strip() if text else ""


def identifies(item: str) -> bool:
    """Whether a normalised item is long enough not to occur by chance: three words, or eight characters without spaces."""
    return len(item) >= 12 and item.count(" ") >= 2 or sum(char >= _UNSPACED for char in item) >= 8


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word of a normalised text goes on across ``start`` or ``end``."""
    return all(not 0 < place < len(text) or " " in text[place - 1:place + 1] or max(text[place - 1:place + 1]) >= _UNSPACED
               for place in (start, end))


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """``(offset, piece)`` for ``budget + 1`` pieces of nearly equal length."""
    for i in range(budget + 1):
        start, end = i * len(item) // (budget + 1), (i + 1) * len(item) // (budget + 1)
        yield start, item[start:end]


def best_distance(masks: dict[str, int], length: int, text: str) -> int:
    """The smallest edit distance between an item and any part of ``text`` (Myers 1999).

    ``masks`` has for each character the bits of its places in the item.
    """
    everything, high = (1 << length) - 1, 1 << (length - 1)
    positive, negative, score = everything, 0, length
    best = score
    for char in text:
        match = masks.get(char, 0)
        vertical = match | negative
        horizontal = (((match & positive) + positive) ^ positive) | match
        up = negative | ~(horizontal | positive)
        down = positive & horizontal
        if up & high:
            score += 1
        elif down & high:
            score -= 1
            if score < best:
                best = score
        up, down = up << 1, down << 1
        positive = (down | ~(vertical | up)) & everything
        negative = up & vertical & everything
    return best


class ItemFinder:
    """Finds normalised items in texts; built once in every task."""

    def __init__(self, items: list[tuple[object, str]], error_rate: float, least_chars: int) -> None:
        self.least_chars = least_chars
        self.items = []
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (item_id, text) in enumerate(items):
            budget = int(error_rate * len(text)) if len(text) >= least_chars else 0
            masks: dict[str, int] = {}
            for place, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << place
            self.items.append((item_id, text, budget, masks))
            for offset, piece in pieces(text, budget):
                places.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        if places:
            self.automaton.make_automaton()

    def matches(self, text: str | None) -> dict[object, int]:
        """Edit distance of every item that occurs in ``text`` within its budget."""
        text = normalised(text)
        found: dict[object, int] = {}
        if not self.items or not text:
            return found
        tried: dict[int, int] = {}
        for end, (size, where) in self.automaton.iter(text):
            for number, offset in where:
                item_id, item, budget, masks = self.items[number]
                start = end + 1 - size - offset
                # A window that was tried just before covers every alignment of this hit.
                if found.get(item_id) == 0 or tried.get(number) == start:
                    continue
                tried[number] = start
                if len(item) < self.least_chars:
                    if whole_words(text, start, end + 1):
                        found[item_id] = 0
                    continue
                if text.startswith(item, max(start, 0)):
                    found[item_id] = 0
                    continue
                window = text[max(start - budget, 0):start + len(item) + budget]
                distance = best_distance(masks, len(item), window)
                if distance <= budget:
                    found[item_id] = min(distance, found.get(item_id, distance))
        return found


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, least_chars: int) -> Iterator[list[tuple[object, str]]]:
    """Normalised items in blocks of bounded size, streamed partition by partition."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col), F.col(text_col)).filter(F.col(text_col).isNotNull())
    for item_id, text in rows.toLocalIterator():
        text = normalised(text)
        if len(text) >= least_chars or identifies(text):
            block.append((item_id, text))
            size += len(text)
        else:
            _log.warning("Benchmark item %s is too short to be searched for", item_id)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _finder(spark: SparkSession, block: list[tuple[object, str]], error_rate: float,
            least_chars: int) -> Callable[[], ItemFinder]:
    small_batches(spark)
    sent = spark.sparkContext.broadcast(block)
    return lambda: ItemFinder(sent.value, error_rate, least_chars)


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", error_rate: float = 0.05,
                      least_chars: int = 40) -> DataFrame:
    """``id_col, item_id_col, distance`` for every item that a document contains within the budget."""
    spark = documents.sparkSession
    item_type = benchmark.schema[item_id_col].dataType
    arrow_type = to_arrow_type(item_type)
    schema = T.StructType([documents.schema[id_col], T.StructField("item", item_type),
                           T.StructField("distance", T.IntegerType())])
    narrow = documents.select(id_col, text_col)
    result = None
    for block in _blocks(benchmark, item_id_col, item_text_col, least_chars):
        finder = _finder(spark, block, error_rate, least_chars)

        def run(batches: Iterator[pa.RecordBatch], finder: Callable[[], ItemFinder] = finder) -> Iterator[pa.RecordBatch]:
            search = finder()
            for batch in batches:
                rows, items, distances = [], [], []
                for row, text in enumerate(batch.column(1)):
                    for item_id, distance in search.matches(text.as_py()).items():
                        rows.append(row)
                        items.append(item_id)
                        distances.append(distance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, arrow_type),
                     pa.array(distances, pa.int32())], names=schema.names)
        found = narrow.mapInArrow(run, schema)
        result = found if result is None else result.unionByName(found)
    if result is None:
        result = spark.createDataFrame([], schema)
    return result.withColumnRenamed("item", item_id_col)


def without_benchmarks(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", error_rate: float = 0.05, least_chars: int = 40) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item, with all their columns."""
    place = documents.columns.index(text_col)
    spark = documents.sparkSession
    for number, block in enumerate(_blocks(benchmark, item_id_col, item_text_col, least_chars)):
        if number:
            # Stored in between, so that a task holds the search tables of a single block.
            folder = scratch_location(spark, "without-benchmarks")
            documents.write.parquet(folder)
            documents = spark.read.parquet(folder)
        finder = _finder(spark, block, error_rate, least_chars)

        def run(batches: Iterator[pa.RecordBatch], finder: Callable[[], ItemFinder] = finder) -> Iterator[pa.RecordBatch]:
            search = finder()
            for batch in batches:
                yield batch.filter(pa.array([not search.matches(t.as_py()) for t in batch.column(place)], pa.bool_()))
        documents = documents.mapInArrow(run, documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ``documents`` contain which items of the ``benchmark`` table, with at most a twentieth of it edited."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                             spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
