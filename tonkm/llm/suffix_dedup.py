"""Substring dedup on bytes by a column-wise Burrows-Wheeler transform of many pieces.

Every window of bytes is filed under its anchor: the 32 bytes in it with the
smallest digest. Windows in a row with one anchor make a piece, so equal windows
always lie in pieces of the same anchor, at the same distance from it. Pieces
whose anchor occurs once cannot repeat and are left out.

The other pieces of an anchor stand in columns counted from it. From the last
column to the first, each piece puts in one symbol; a stable sort by that symbol
brings the pieces into the order of what follows, and the common prefixes of
neighbours are carried along. Where a common prefix is as long as the window,
both neighbours hold a repeated string. Pieces reach a task as one sorted stream,
of which it holds a few anchors at a time.

An anchor may stand in more surroundings than fit in a task. Windows that start close
together share a long core, so such pieces are cut into parts of a few windows each,
and the parts are filed under anchor and core. What still is too much is cut finer.
The parts are compared in the same way as whole pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonkm.llm.common import stored, text_or_empty
from tonkm.llm.recompression import _row_key
from tonkm.llm.shared_names import mixed_bits, passes, shared_filter

ANCHOR = 32
BYTES_AT_ONCE = 1 << 21
PIECES_AT_ONCE = 20_000   # different pieces of a name that a task compares; with more, they are cut into parts
WINDOWS_A_PART = (24, 3, 1)
NO_SYMBOL = 256
APART = -(1 << 30)   # common prefix with the piece of another anchor

_LETTERS = mixed_bits(np.arange(256).astype(np.uint64), 3)


def _anchor_digests(data: np.ndarray) -> np.ndarray:
    """A digest of the 32 bytes that begin at each place, by doubling."""
    digest, width = _LETTERS[data], 1
    while width < ANCHOR:
        digest = digest[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + digest[width:]
        digest ^= digest >> np.uint64(32)
        width *= 2
    return digest


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    have = 1
    while 2 * have <= width:
        values, have = np.minimum(values[:-have], values[have:]), 2 * have
    return np.minimum(values[: len(values) - (width - have)], values[width - have:]) if have < width else values


def pieces(data: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Name, first window, number of windows and anchor's place of each piece of texts in a row."""
    none = np.zeros(0, np.int64)
    ends = np.cumsum(counts)
    fits = np.flatnonzero(counts >= window)
    if not len(fits):
        return none.astype(np.uint64), none, none, none
    digest = _anchor_digests(data)
    places = np.uint64((1 << 27) - 1)                # the place makes the leftmost of equal digests the smallest
    anchor = (_smallest(digest & ~places | np.arange(len(digest), dtype=np.uint64), window - ANCHOR + 1) & places).astype(np.int64)
    new = np.r_[True, anchor[1:] != anchor[:-1]]
    starts = (ends - counts)[fits]
    new[starts] = True
    last = ends[fits] - window                       # last window of each text
    new[last[last + 1 < len(new)] + 1] = True
    first = np.flatnonzero(new)
    n = np.diff(np.r_[first, len(new)])
    text = np.searchsorted(starts, first, "right") - 1
    inside = (text >= 0) & (first <= last[np.maximum(text, 0)])
    first, n = first[inside], n[inside]
    return mixed_bits(digest[anchor[first]], 5), first, n, anchor[first]


def repeated_parts(owners: np.ndarray, texts: list[bytes], anchors: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the range covered by windows that another piece of its owner also has.

    ``owners`` is sorted; ``anchors`` are the anchors' places in the pieces. All
    windows hold the anchor, so what they cover is one range; it is empty (0, 0)
    where nothing repeats.
    """
    m, lengths = len(texts), np.fromiter(map(len, texts), np.int64, len(texts))
    before = int(anchors.max())
    columns = np.full((before + int((lengths - anchors).max()), m), NO_SYMBOL, np.int16)
    for i, (text, at) in enumerate(zip(texts, anchors.tolist())):
        columns[before - at: before - at + len(text), i] = np.frombuffer(text, np.uint8)
    number = np.r_[0, np.cumsum(owners[1:] != owners[:-1])] * (NO_SYMBOL + 1)
    order, common = np.arange(m), np.where(np.r_[True, owners[1:] != owners[:-1]], APART, 0)
    low, high = np.full(m, -1), np.full(m, -1)
    for c in range(len(columns) - 1, -1, -1):
        key = number[order] + columns[c][order]
        moved = np.argsort(key, kind="stable") if (key[1:] < key[:-1]).any() else np.arange(m)
        key, order = key[moved], order[moved]
        alike = np.r_[False, (key[1:] == key[:-1]) & (key[1:] % (NO_SYMBOL + 1) != NO_SYMBOL)]
        longer = common[moved]
        # Where others stood between two neighbours, the shortest common prefix on the way counts.
        far = np.flatnonzero(alike & np.r_[False, moved[1:] != moved[:-1] + 1])
        if len(far):
            far = far[np.argsort(moved[far])]
            spans = np.stack([moved[far - 1] + 1, moved[far] + 1], 1).ravel()
            longer[far] = np.minimum.reduceat(np.r_[common, 0], spans)[::2]
        common = np.where(alike, longer + 1, np.where(np.r_[True, number[order][1:] != number[order][:-1]], APART, 0))
        hits = np.flatnonzero(common >= window)
        if len(hits):
            both = np.unique(np.r_[order[hits], order[hits - 1]])
            low[both] = c
            high[both] = np.where(high[both] < 0, c, high[both])
    shift = before - anchors
    return np.where(low < 0, 0, low - shift), np.where(low < 0, 0, high - shift + window)


def _portions(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes in a row and sizes of about ``BYTES_AT_ONCE`` of texts."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
        yield start, data[offsets[start]:offsets[stop]], np.diff(offsets[start:stop + 1])
        start = stop


def _different(some: DataFrame) -> DataFrame:
    """Each different piece of a name once, with the number of its copies."""
    return (some.groupBy("name", F.xxhash64("piece").alias("content"))
            .agg(F.sum("copies").alias("copies"), F.min(F.struct("anchor", "piece")).alias("p"))
            .select("name", "content", "copies", "p.anchor", "p.piece"))


def _parts(windows: int, window: int):
    """A function that cuts pieces into parts of at most ``windows`` windows, filed under name and core."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, content, copies, anchor, piece in zip(*(c.to_pylist() for c in batch.columns)):
                # Windows are told apart by how far before the anchor they start.
                farthest, nearest = anchor, anchor - (len(piece) - window)
                for block in range(nearest // windows, farthest // windows + 1):
                    low, high = max(nearest, block * windows), min(farthest, block * windows + windows - 1)
                    core = piece[anchor - block * windows: anchor - block * windows - windows + 1 + window]
                    digest = hashlib.blake2b(core, digest_size=8, key=f"{name} {block}".encode()).digest()
                    rows.append((name, content, anchor - high, int.from_bytes(digest, "little", signed=True), copies, high,
                                 piece[anchor - high: anchor - low + window]))
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], t) for i, t in enumerate(types)],
                                             ["of", "whole", "offset", "name", "copies", "anchor", "piece"])
    return cut


def _compare(window: int):
    """A function over different pieces sorted by name that finds what each shares with others of its name."""

    def done(rows: list[tuple]) -> pa.RecordBatch:
        owners = np.array([r[0] for r in rows], np.int64)
        low, high = repeated_parts(owners, [r[4] for r in rows], np.array([r[3] for r in rows], np.int64), window)
        whole = np.array([r[2] > 1 for r in rows])
        low, high = np.where(whole, 0, low), np.where(whole, [len(r[4]) for r in rows], high)
        return pa.record_batch({"name": owners, "content": np.array([r[1] for r in rows], np.int64),
                                "low": low.astype(np.int32), "high": high.astype(np.int32)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            if sum(len(r[4]) for r in held) > BYTES_AT_ONCE:
                last = next((i for i in range(len(held) - 1, 0, -1) if held[i][0] != held[i - 1][0]), 0)
                if last:
                    yield done(held[:last])
                    held = held[last:]
        if held:
            yield done(held)
    return compare


def shared_by_others(found: DataFrame, window: int, finer: tuple[int, ...] = WINDOWS_A_PART) -> DataFrame:
    """Rows (name, content, low, high): the range of each different piece that others of its name also have.

    ``found`` has pieces (name, copies, anchor, piece). Names with more different
    pieces than a task compares are cut into parts first, ``finer`` each time; parts of
    one window are equal if their names are.
    """
    judge = lambda some: some.repartition("name").sortWithinPartitions("name").mapInArrow(
        _compare(window), "name long, content long, low int, high int").where("high > low")
    many = stored(found.groupBy("name").count().where(F.col("count") > PIECES_AT_ONCE).select("name"), "frequent-names") if finer else None
    if many is None or many.isEmpty():
        return judge(_different(found))
    different = stored(_different(found.join(many, "name", "left_semi")), "frequent-pieces")
    crowded = different.groupBy("name").count().where(F.col("count") > PIECES_AT_ONCE)
    few = _different(found.join(many, "name", "left_anti")).unionByName(different.join(crowded, "name", "left_anti"))
    parts = stored(different.join(crowded, "name", "left_semi").select("name", "content", "copies", "anchor", "piece").mapInArrow(
        _parts(finer[0], window), "of long, whole long, offset int, name long, copies long, anchor int, piece binary"), "parts")
    inner = shared_by_others(parts.select("name", "copies", "anchor", "piece"), window, finer[1:])
    # All windows of a piece hold its anchor, so what its parts share is one range.
    whole = (parts.select("of", "whole", "offset", "name", F.xxhash64("piece").alias("content")).join(inner, ["name", "content"])
             .groupBy(F.col("of").alias("name"), F.col("whole").alias("content"))
             .agg(F.min(F.col("offset") + F.col("low")).alias("low"), F.max(F.col("offset") + F.col("high")).alias("high")))
    return judge(few).unionByName(whole)


def repeated_ranges(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (id, tag, start, length) covered by strings of ``window`` bytes that also start elsewhere."""
    source = docs.select(*_row_key(id_col, text_col), text_or_empty(text_col).alias("text"))

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, counts in _portions(batch.column(0)):
                yield pa.record_batch({"name": pieces(data, counts, window)[0].view(np.int64)})

    bitmap = docs.sparkSession.sparkContext.broadcast(shared_filter(source.select("text").mapInArrow(names, "name long")))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, data, counts in _portions(batch.column(2)):
                name, first, n, anchor = (x for x in pieces(data, counts, window))
                keep = passes(bitmap.value, name)
                name, first, n, anchor = name[keep], first[keep], n[keep], anchor[keep]
                starts, raw = np.cumsum(counts) - counts, data.tobytes()
                text = np.searchsorted(starts + counts, first, "right")
                yield pa.record_batch({
                    "name": name.view(np.int64), "id": ids[row + text], "tag": tags[row + text],
                    "start": (first - starts[text]).astype(np.int32), "anchor": (anchor - first).astype(np.int32),
                    "piece": pa.array([raw[a:b] for a, b in zip(first.tolist(), (first + n + window - 1).tolist())], pa.binary())})

    found = stored(source.mapInArrow(shared, "name long, id long, tag int, start int, anchor int, piece binary"), "pieces")
    judged = shared_by_others(found.select("name", F.lit(1).cast("long").alias("copies"), "anchor", "piece"), window)
    return stored(found.select("name", F.xxhash64("piece").alias("content"), "id", "tag", "start").join(judged, ["name", "content"]).select(
        "id", "tag", (F.col("start") + F.col("low")).alias("start"), (F.col("high") - F.col("low")).alias("length")), "repeats")


def drop_repeated_bytes(docs: DataFrame, window: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with n_bytes, n_removed, n_spans and ``bytes_left``.

    A byte goes if a string of ``window`` bytes over it also starts anywhere else, in
    another row or in the same text; every occurrence goes. ``bytes_left`` are the
    others in a row; a cut may fall inside a character, so they are binary. Null
    texts are empty. Repeated rows repeat each other. Columns of ``docs`` with the
    four new names are replaced.
    """
    made = ("n_bytes", "n_removed", "n_spans", "bytes_left")
    ranges = (repeated_ranges(docs, window, id_col, text_col).distinct().groupBy("id", "tag")
              .agg(F.collect_list(F.struct("start", "length")).alias("_ranges")))
    rest = [c for c in docs.columns if c not in made]
    key, tag = _row_key(id_col, text_col)
    joined = (docs.select(*rest, key.alias("_id"), tag.alias("_tag"))
              .join(ranges.select(F.col("id").alias("_id"), F.col("tag").alias("_tag"), "_ranges"), ["_id", "_tag"], "left")
              .drop("_id", "_tag"))
    at = rest.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(at), batch.column(len(rest))):
                data = (text.as_py() or "").encode()
                if not ranges.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                start, length = (c.to_numpy(zero_copy_only=False) for c in ranges.values.flatten())
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int((gone & ~np.r_[False, gone[:-1]]).sum())
                rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], [*rest, *made])

    zero = F.lit(0).cast("long")
    schema = joined.select(*rest, *(zero.alias(c) for c in made[:3]), F.lit(b"").alias(made[3])).schema
    return joined.mapInArrow(cut, schema)
