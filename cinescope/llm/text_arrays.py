"""Texts of an Arrow column as flat byte arrays, with words hashed in bulk.

Tasks receive documents in Arrow batches. Instead of looping over characters,
the helpers here view a whole batch as one array of UTF-8 bytes and compute
word hashes for all of its documents with a few numpy passes. Every document
is read in full; batches are cut into slices of bounded size, so memory
depends on the slice (or on one very long document), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 20
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_FACTOR = 0x9E3779B97F4A7C15
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send texts to Python in batches of at most ``rows``, unless the session already asks for fewer.

    Texts are large rows: ten thousand of them, Spark's default, can fill hundreds of megabytes in
    each task and, once more, in the executor's JVM.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a string column; NULL counts as empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[ends[0]:ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive documents of about ``limit`` bytes; a longer document stands alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that sums and minima of them behave like random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(self.up):
            size = max(count, SLICE_BYTES + 1)
            for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
                powers = np.full(size, factor, dtype=np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers))
        return self.up[:count], self.down[:count]


_powers = _Powers()


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``."""
    up, down = _powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ends)`` of all words: runs of bytes other than space, tab and line or form feeds."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    return starts, np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _ASCII_LOWER[data]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: 64-bit hashes of all words, and where each document's words begin.

    Words are runs of characters other than space, tab and line or form feeds,
    with A-Z lower-cased. Document ``i`` owns ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    data = lower(data)
    starts, ends = word_places(data, offsets)
    return run_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each document's distinct ``size``-word shingles as sorted 64-bit hashes.

    With fewer words the whole sequence is the only shingle; without words the
    set is empty.
    """
    factor = np.uint64(_FACTOR)
    rolling = np.zeros(max(len(hashes) - size + 1, 0), dtype=np.uint64)
    for place in range(size):
        rolling = rolling * factor + hashes[place:place + len(rolling)]
    rolling = mix(rolling)
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= size:
            yield np.unique(rolling[first:last - size + 1])
        elif last > first:
            short = np.uint64(last - first)
            with np.errstate(over="ignore"):
                for value in hashes[first:last]:
                    short = short * factor + value
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
