"""Substring dedup by recompression: repeated passages found through shared names.

A text is a sequence of words. First every run of one word gets a name, then in
each round every pair of neighbours whose first name is in one half of all names
and whose second is in the other. A name is a digest of what it stands for, so
all tasks give equal names without a common dictionary. Equal passages thus get
equal names inside, wherever they stand; only near their ends may names reach
over the edge. Each name knows how far that context goes.

Every window of words is filed under the longest name that the window alone
determines. Windows in a row under one name form a stretch. Only stretches whose
name occurs elsewhere are shuffled, and equal stretches are counted as one before
single windows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonkm.llm.common import stored, text_or_empty, words_of
from tonkm.llm.shared_names import RangeDigests, all_but_first, mixed_bits, passes, shared_filter, spread

ROUNDS = 5
WORDS_AT_ONCE = 300_000


@dataclass
class Level:
    """Names in text order, the words each stands for, and the words it depends on."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray


def _name_runs(words: np.ndarray) -> Level:
    first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
    end = np.r_[first[1:], len(words)]
    return Level(mixed_bits(words[first], end - first), first, end, first - 1, end + 1)


def _name_pairs(level: Level, number: int) -> Level:
    names, n = level.names, len(level.names)
    left = (mixed_bits(names, number) & np.uint64(1)).astype(bool)
    joins = np.zeros(n, bool)                       # a pair begins here
    joins[:-1] = left[:-1] & ~left[1:]
    stay = np.r_[True, ~joins[:-1]]
    at = np.flatnonzero(stay)
    pair, alone_left = joins[at], left[at] & ~joins[at]
    after, before = np.minimum(at + 1, n - 1), np.maximum(at - 1, 0)
    return Level(np.where(pair, mixed_bits(mixed_bits(names[at], 7), names[after]), names[at]), level.start[at],
                 np.where(pair, level.end[after], level.end[at]),
                 np.where(pair | alone_left, level.needs_from[at], np.where(at > 0, level.needs_from[before], -1)),
                 np.where(pair | alone_left, np.where(at < n - 1, level.needs_to[after], level.needs_to[at] + 1), level.needs_to[at]))


def _first_best(value: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Position of the smallest value in each range; the leftmost of equal ones."""
    size, out = high - low, np.zeros(len(low), np.int64)
    table, width = np.arange(len(value)), 1
    while True:
        here = np.flatnonzero((size >= width) & (size < 2 * width))
        a, b = table[low[here]], table[high[here] - width]
        out[here] = np.where(value[b] < value[a], b, a)
        if not (size >= 2 * width).any():
            return out
        a, b = table[:-width], table[width:]
        table, width = np.where(value[b] < value[a], b, a), 2 * width


def stretches(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, first window and number of windows of every stretch.

    ``words`` are the word digests of several texts in a row and ``counts`` their
    numbers of words. Windows are numbered by their first word.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    windows = np.flatnonzero(text[: max(0, len(text) - window + 1)] == text[window - 1:]) if len(text) >= window else np.zeros(0, np.int64)
    if not len(windows):
        return np.zeros(0, np.uint64), windows, windows
    # Between two texts stands a name of its own, so that no name reaches over.
    edges = np.cumsum(counts)[:-1]
    spaced = np.insert(words, edges, mixed_bits(np.arange(len(edges)).astype(np.uint64), 11))
    level = _name_runs(spaced)
    for number in range(ROUNDS):
        level = _name_pairs(level, number)
    at = windows + text[windows]                     # in the spaced sequence
    low = np.searchsorted(level.needs_from, at, "left")
    high = np.searchsorted(level.needs_to, at + window, "right")
    long_first = (np.uint64(63) - np.minimum(level.end - level.start, 63).astype(np.uint64)) << np.uint64(58)
    chosen, none = np.zeros(len(at), np.int64), high <= low
    chosen[~none] = _first_best(long_first | (level.names >> np.uint64(6)), low[~none], high[~none])
    names = level.names[chosen]
    if none.any():                                   # inside a long run only the words themselves are certain
        own = _first_best(spaced, at[none], at[none] + window)
        chosen[none], names[none] = own + len(level.names), spaced[own]
    first = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)])
    return names[first], windows[first], np.diff(np.r_[first, len(windows)])


def _portions(column: pa.ListArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows from, to, their word digests in a row and the number of each."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + WORDS_AT_ONCE, "right")) - 1)
        yield start, stop, values[offsets[start]:offsets[stop]], np.diff(offsets[start:stop + 1])
        start = stop


def _row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Order of a row: its id, null first; rows with equal ids are told apart by their text."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("id"), F.hash(text_or_empty(text_col)).alias("tag")


def repeated_stretches(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word ranges (id, tag, start, length) covered by windows that also start earlier.

    Earlier means a smaller id, or the same text further up.
    """
    digests = F.transform(words_of(F.col(text_col)), lambda w: F.xxhash64(w))
    source = docs.select(*_row_key(id_col, text_col), digests.alias("words"))

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words, counts in _portions(batch.column(0)):
                yield pa.record_batch({"name": stretches(words, counts, window)[0].view(np.int64)})

    bitmap = docs.sparkSession.sparkContext.broadcast(shared_filter(source.select("words").mapInArrow(names, "name long")))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches with shared names. What repeats an earlier one of the batch is settled here."""
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            parts, sources = [], []
            for row, _, words, counts in _portions(batch.column(2)):
                name, first, n = stretches(words, counts, window)
                keep = passes(bitmap.value, name)
                name, first, n = name[keep], first[keep], n[keep]
                starts = np.cumsum(counts) - counts
                text = np.searchsorted(starts + counts, first, "right")
                parts.append((name, RangeDigests(words).of(first, first + n + window - 1), ids[row + text], tags[row + text],
                              (first - starts[text]).astype(np.int32), n.astype(np.int32)))
                sources.append((words, first))
            name, content, own, tag, start, n = (np.concatenate(c) for c in zip(*parts))
            again, spare = all_but_first([name, content], own, tag, start)
            # Only the first stretches need digests of their single windows: 96 bits each.
            fresh, keys, others, at = ~again & ~spare, [], [], 0
            for words, first in sources:
                new, count = fresh[at:at + len(first)], n[at:at + len(first)].astype(np.int64)
                each, at = spread(first[new], count[new]), at + len(first)
                keys.append(RangeDigests(words).of(each, each + window).view(np.int64))
                others.append((RangeDigests(mixed_bits(words, 17)).of(each, each + window) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            name, content, own, tag, start, n, again = (c[~spare] for c in (name, content, own, tag, start, n, again))
            offsets = np.r_[0, np.cumsum(np.where(again, 0, n))].astype(np.int32)
            keys, others = (pa.ListArray.from_arrays(offsets, np.concatenate(k)) for k in (keys, others))
            salt = np.where(again, np.arange(1, len(again) + 1), 0).astype(np.int32)
            yield pa.record_batch({"name": name.view(np.int64), "content": content.view(np.int64), "salt": salt,
                                   "id": own, "tag": tag, "start": start, "n": n, "keys": keys, "others": others})

    # Settled stretches have a salt, so that many copies of one do not meet in a task.
    # Repeated rows share id, tag and start, hence the rank: none of them comes after the other.
    found = source.mapInArrow(shared, "name long, content long, salt int, id long, tag int, start int, n int, keys array<long>, others array<int>")
    rank = F.rank().over(Window.partitionBy("name", "content", "salt").orderBy("id", "tag", "start"))
    is_first = (F.col("rank") == 1) & (F.col("salt") == 0)
    marked = stored(found.withColumn("rank", rank).select(
        "id", "tag", "start", "n", is_first.alias("is_first"), *[F.when(is_first, F.col(c)).alias(c) for c in ("keys", "others")]), "stretches")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Single windows of the first stretches, again settled within the batch where possible."""
        for batch in batches:
            own, tag, start, n = (c.to_numpy() for c in batch.columns[:4])
            own, tag, start = np.repeat(own, n), np.repeat(tag, n), spread(start, n).astype(np.int32)
            key, other = (c.flatten().to_numpy() for c in batch.columns[4:])
            again, spare = all_but_first([key, other], own, tag, start)
            salt = np.where(again, np.arange(1, len(again) + 1), 0).astype(np.int32)
            yield pa.record_batch({"key": key, "other": other, "salt": salt, "id": own, "tag": tag, "start": start}).filter(pa.array(~spare))

    rank = F.rank().over(Window.partitionBy("key", "other", "salt").orderBy("id", "tag", "start"))
    later = (marked.where("is_first").select("id", "tag", "start", "n", "keys", "others")
             .mapInArrow(windows, "key long, other int, salt int, id long, tag int, start int")
             .withColumn("rank", rank).where("rank > 1 or salt > 0").select("id", "tag", "start", F.lit(window).alias("length")))
    again = marked.where("not is_first").select("id", "tag", "start", (F.col("n") + window - 1).alias("length"))
    return stored(again.unionByName(later), "repeats")


def drop_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated words, and with n_words, n_removed and ``words_left``.

    A word goes if a window over it has a word sequence that also starts earlier, in
    a row with a smaller id or further up in the same text. ``words_left`` has the
    others joined by one space; it is null where nothing was removed. Null and empty
    texts have no words. Repeated rows (equal id and text) are one document: none is
    a repeat of the other. Columns of ``docs`` with the three new names are replaced.
    """
    made = ("n_words", "n_removed", "words_left")
    ranges = (repeated_stretches(docs, window, id_col, text_col).groupBy("id", "tag")
              .agg(F.collect_list(F.struct("start", "length")).alias("_ranges")))
    rest = [c for c in docs.columns if c not in made]
    key, tag = _row_key(id_col, text_col)
    joined = (docs.select(*rest, key.alias("_id"), tag.alias("_tag"))
              .join(ranges.select(F.col("id").alias("_id"), F.col("tag").alias("_tag"), "_ranges"), ["_id", "_tag"], "left")
              .drop("_id", "_tag"))
    at = rest.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, left = [], [], []
            for text, ranges in zip(batch.column(at), batch.column(len(rest))):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if not ranges.is_valid:
                    removed.append(0)
                    left.append(None)
                    continue
                start, length = (c.to_numpy(zero_copy_only=False) for c in ranges.values.flatten())
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                removed.append(len(words) - int(stays.sum()))
                left.append(b" ".join(words[i] for i in np.flatnonzero(stays)).decode())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(left, pa.string())], [*rest, *made])

    schema = joined.select(*rest, F.lit(0).cast("long").alias(made[0]), F.lit(0).cast("long").alias(made[1]), F.lit("").alias(made[2])).schema
    schema[made[2]].nullable = True
    return joined.mapInArrow(cut, schema)
