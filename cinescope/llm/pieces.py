"""Token ids of text pieces, remembered by hash in memory of fixed size.

A text falls into pieces that a tokenizer encodes independently of each other,
such as words with the space before them. Most pieces of a corpus are common,
so a task looks all pieces of a slice of text up at once with numpy and only
calls the tokenizer for pieces that it has not met or has forgotten.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

SLOT_BITS = 19
POOL_IDS = 4_000_000


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of every run, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class PieceTable:
    """Remembers the ids of pieces: at most about 35 MB, whatever the vocabulary of the corpus.

    A piece, told by its 64-bit hash, may lie in either of two slots. The
    first keeps the piece that came first, which is likely a common one; in
    the second a newer piece takes the place of an older one. Ids lie in a
    shared pool. When the pool is full, everything is forgotten and learned
    anew.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        # Hash, first place in the pool, and number of ids of the piece in each slot.
        self.known = np.zeros(2 << SLOT_BITS, dtype=np.uint64)
        self.starts = np.zeros(2 << SLOT_BITS, dtype=np.int32)
        self.counts = np.full(2 << SLOT_BITS, -1, dtype=np.int32)
        self.pool, self.used = np.zeros(POOL_IDS, dtype=np.int32), 0

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        return first, (hashes & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) + (1 << SLOT_BITS)

    def ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, counts)``: the ids of all pieces ``data[start:end]`` in order, and how many each has."""
        slots, second = self._slots(hashes)
        slots = np.where(self.known[slots] == hashes, slots, second)
        places, counts = self.starts[slots], self.counts[slots]
        missing = np.flatnonzero((self.known[slots] != hashes) | (counts < 0))
        if not len(missing):
            return self.pool[ragged(places, counts)], counts
        new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        text, first = data.tobytes(), missing[first]
        found = self.encode([text[a:b].decode("utf-8") for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        pool = self.pool
        full = self.used + len(flat) > len(pool)
        if full:
            pool = np.concatenate((pool[:self.used], flat))
        else:
            pool[self.used:self.used + len(flat)] = flat
        begins = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
        places[missing], counts[missing] = begins[which], sizes[which]
        if full:
            self._forget()
        else:
            self.used += len(flat)
            slots, second = self._slots(new)
            slots = np.where(self.counts[slots] < 0, slots, second)
            # Of pieces that share a slot all three arrays take the last.
            self.known[slots], self.starts[slots], self.counts[slots] = new, begins, sizes
        return pool[ragged(places, counts)], counts
