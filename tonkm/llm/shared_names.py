"""Digests of sequences, and filters of bounded size over the digests of a corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonkm.llm.common import shuffles_dropped

FILTER_BITS = 26


def bitmap_of(names: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap with the bit of every value of column ``name`` set.

    It has 2**bits bits at any size of the corpus, so it can be broadcast. Names
    that share a bit by chance pass too: it only saves work and decides nothing.
    """
    place = F.col("name").bitwiseAND(F.lit((1 << bits) - 1))
    with shuffles_dropped(names.sparkSession):
        rows = (names.select(F.shiftright(place, 6).cast("int").alias("at"), F.expr("shiftleft(1L, cast(name & 63 as int))").alias("bit"))
                .groupBy("at").agg(F.expr("bit_or(bit)").alias("bits")).toArrow())
    out = np.zeros(1 << (bits - 6), np.int64)
    out[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return out.view(np.uint64)


def shared_filter(names: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The bitmap of the values of column ``name`` that occur at least twice."""
    return bitmap_of(names.groupBy("name").count().where("count > 1"), bits)


def passes(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit name may be in the bitmap."""
    place = names & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of many ranges, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def mixed_bits(a: np.ndarray, b) -> np.ndarray:
    """A 64-bit digest of two numbers, element by element."""
    x = a ^ (np.atleast_1d(np.asarray(b, np.uint64)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class RangeDigests:
    """Digests of any ranges of one sequence of numbers, from sums of powers modulo 2**64."""

    BASE = 0xD1342543DE82EF95

    def __init__(self, numbers: np.ndarray) -> None:
        n = len(numbers)
        with np.errstate(over="ignore"):
            powers = np.full(n + 1, self.BASE, np.uint64)
            inverse = np.full(n + 1, pow(self.BASE, -1, 1 << 64), np.uint64)
            powers[0] = inverse[0] = 1
            self.inverse = np.multiply.accumulate(inverse)
            self.sums = np.r_[np.uint64(0), np.cumsum(numbers * np.multiply.accumulate(powers)[:n], dtype=np.uint64)]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed_bits((self.sums[end] - self.sums[start]) * self.inverse[start], end - start)


def all_but_first(keys: list[np.ndarray], *place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have an equal row by ``keys`` at an earlier ``place`` (compared column by column).

    The second array marks spare rows: they equal the first of their keys in place too.
    """
    order = np.lexsort((*reversed(place), *keys))
    again, spare = np.zeros((2, len(order)), bool)
    if len(order):
        alike = np.r_[False, np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])]
        first = order[np.maximum.accumulate(np.where(alike, 0, np.arange(len(order))))[alike]]
        rest = order[alike]
        same = np.logical_and.reduce([p[rest] == p[first] for p in place])
        again[rest], spare[rest] = ~same, same
    return again, spare
