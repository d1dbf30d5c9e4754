"""A model of token ids after the ids before them, made of nothing but counts.

Ids are numbered by how common they are, and a number is written in digits of base 16. For each digit
the model knows how often each value came after the same digits before it, and after the same one or two
ids before it as well. Such a row of 16 counts is told by a hash, so the tables keep their size whatever
the corpus holds. Rows that meet in one place add up, and the sum still gives a distribution.

A digit's probability mixes its share of the longest context's row with its probability by the shorter
ones. These count for more the more different digits have followed. The probabilities of all ids add up
to one, and counts of several parts of a corpus simply add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Rows for the digits alone, after the last id and after the last two ids, as powers of two.
ROW_BITS = (17, 18, 20)
# How much each context leaves to the shorter ones, in counts for each different digit that followed.
CAUTION = (1, 2, 12)
STARTS = np.cumsum([0, *(1 << bits for bits in ROW_BITS)]).tolist()
ROWS = STARTS[-1]
# Rows are handled in blocks, none of which holds rows of two contexts.
BLOCK = 1 << 13
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    x ^= x >> np.uint64(32)
    return x


class Numbers:
    """The number of each id, common ids first; ``end`` is the id that stands before and after every text."""

    def __init__(self, counts: np.ndarray, end: int) -> None:
        self.number = np.empty(len(counts), np.int32)
        self.number[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.end = self.number[end]
        self.digits = 4 if len(counts) <= 1 << 16 else 5

    def cells(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every digit's place and cells for all ids but the first, by shorter contexts first."""
        numbers = self.number[ids].astype(np.uint64)
        last, wanted = numbers[:-1], numbers[1:]
        before = np.concatenate((last[:1], last[:-1]))
        # The text before is not seen.
        before[last == self.end] = self.end
        one = _mixed(last + np.uint64(1))
        two = _mixed(one + before + np.uint64(1))
        for place in range(self.digits):
            shift = np.uint64(4 * (self.digits - place - 1))
            # The digits before follow a one, so that each place has rows of its own.
            known = (wanted >> shift >> np.uint64(4)) + np.uint64(1 << 4 * place)
            digit = (wanted >> shift & np.uint64(15)).astype(np.int64)
            yield place, known.astype(np.int64) * 16 + digit
            # Two ids say little more than one about the first digit, which is zero for most.
            for start, bits, context in list(zip(STARTS[1:], ROW_BITS[1:], (one, two)))[:1 if place == 0 else 2]:
                row = _mixed(context + known) * _ODD >> np.uint64(64 - bits)
                yield place, (row.astype(np.int64) + start) * 16 + digit


def shares(rows: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Of counts in whole rows from row ``first`` on: each digit's share, and what the row leaves to shorter contexts."""
    caution = CAUTION[int(np.searchsorted(STARTS, first, "right")) - 1]
    left = caution * np.maximum((rows > 0).sum(1), 1)
    total = rows.sum(1) + left
    return (rows / total[:, None]).astype(np.float32), (left / total).astype(np.float32)


class ContextModel:
    """Probabilities of ids by the ``shares`` of all rows."""

    def __init__(self, numbers: Numbers) -> None:
        self.numbers = numbers
        self.share, self.left = np.zeros(16 * ROWS, np.float32), np.ones(ROWS, np.float32)

    def log10(self, ids: np.ndarray) -> np.ndarray:
        """Log10 probability of each id but the first after those before it."""
        product, chance, now = np.ones(len(ids) - 1), np.float32(1 / 16), 0
        for place, cell in self.numbers.cells(ids):
            if place > now:
                product *= chance
                chance, now = np.float32(1 / 16), place
            chance = self.share.take(cell) + self.left.take(cell >> 4) * chance
        return np.log10(product * chance)
