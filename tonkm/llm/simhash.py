"""SimHash near-duplicates: fingerprints linked within a few bits, found by BK-trees.

Two 64-bit fingerprints that differ in at most four bits agree in at least two of
six blocks of bits. So every fingerprint goes to one shard per pair of blocks, and
each shard is searched alone by a BK-tree, whose children are keyed by their
Hamming distance to the parent. Shards report only links that join two groups,
never all pairs; links of all shards make the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonkm.llm.common import stored, text_or_empty
from tonkm.llm.components import connected_components

BLOCKS = 6
SHARD_MOST = 4096  # fingerprints of a shard's part; larger shards are searched part against part


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of the word shingles; 0 for a text without words.

    A-Z are lower-cased; bytes.split() parts exactly at the space and U+0009-U+000D.
    A bit is 1 if more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    ends = (ends - 1).tolist()
    pairs = zip(starts, ends[shingle - 1:]) if len(words) >= shingle else [(0, len(line))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in pairs], "<u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounds the memory of the bit table
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def _text_key(text_col: str) -> Column:
    """Tells rows without an id apart."""
    return F.xxhash64(text_or_empty(text_col))


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and signed 64-bit ``fp`` of every row; a null or empty text has 0. Rows without an id have a ``text_key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch({"id": batch.column(0), "fp": pa.array(values.view(np.int64)), "text_key": batch.column(2)})

    key = F.when(F.col(id_col).isNull(), _text_key(text_col)).alias("text_key")
    return docs.select(F.col(id_col).cast("long").alias("id"), text_col, key).mapInArrow(run, "id long, fp long, text_key long")


class BKTree:
    """Fingerprints by Hamming distance. ``near`` follows only edges within the radius."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        if len(self.values) == 1:
            return
        at = 0
        while True:
            d = (value ^ self.values[at]).bit_count()
            if d not in self.children[at]:
                self.children[at][d] = len(self.values) - 1
                return
            at = self.children[at][d]

    def near(self, value: int, radius: int) -> Iterator[tuple[int, int]]:
        """Position and distance of every value within the radius."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            d = (value ^ self.values[at]).bit_count()
            if d <= radius:
                yield at, d
            todo += [c for e, c in self.children[at].items() if d - radius <= e <= d + radius]


def joining_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Position pairs that connect what lies within ``radius``, at most one per value.

    The tree holds centres. A value within half the radius of a centre joins that
    centre's group without entering the tree, so a dense cluster stays a small tree.
    Members of two groups are compared only while the groups are not yet connected.
    """
    parent, half = list(range(len(values))), radius // 2

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    tree, centres, members, links = BKTree(), [], [], []
    for i, value in enumerate(values):
        found = sorted((d, at) for at, d in tree.near(value, radius + half))
        home = found[0][1] if found and found[0][0] <= half else None
        for d, at in found:
            if root(i) != root(centres[at]):
                other = centres[at] if d <= radius else next(
                    (m for m in members[at] if (value ^ values[m]).bit_count() <= radius), None)
                if other is not None:
                    links.append((i, other))
                    parent[root(i)] = root(other)
        if home is None:
            tree.add(value)
            centres.append(i)
            members.append([i])
        else:
            members[home].append(i)
    return links


def _block_masks() -> list[int]:
    """The bits of each pair of blocks."""
    edges = [round(64 * k / BLOCKS) for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` has one row (id, fp) per different fingerprint. The links connect
    everything that is near, without listing every pair.
    """
    if radius > BLOCKS - 2:
        raise ValueError(f"blocks of bits find at most {BLOCKS - 2} differing bits")
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*[F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("bits"))
                     for k, m in enumerate(_block_masks())])
    sharded = prints.select("id", "fp", F.explode(keys).alias("key")).select("id", "fp", "key.k", "key.bits")
    sizes = sharded.groupBy("k", "bits").count().where("count > 1")
    parts = F.ceil(F.col("count") / SHARD_MOST).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    # With more than one part, part i meets part j in group (min, max): no group outgrows two parts.
    grouped = (sharded.join(sizes, ["k", "bits"]).withColumn("parts", parts).withColumn("mine", mine)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("id", "fp", F.xxhash64("k", "bits", F.least("mine", "other"), F.greatest("mine", "other")).alias("shard")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; one shard is held at a time."""
        ids, values, last, out = [], [], None, []

        def flush():
            if len(ids) > 1:
                out.extend((ids[i], ids[j]) for i, j in joining_links(values, radius))

        for batch in batches:
            for i, v, s in zip(*(c.to_pylist() for c in batch.columns)):
                if s != last:
                    flush()
                    ids, values, last = [], [], s
                ids.append(i)
                values.append(v & 0xFFFFFFFFFFFFFFFF)
            if out:
                yield pa.record_batch({"a": [a for a, _ in out], "b": [b for _, b in out]})
                out = []
        flush()
        if out:
            yield pa.record_batch({"a": [a for a, _ in out], "b": [b for _, b in out]})

    return (grouped.repartition("shard").sortWithinPartitions("shard", "id")
            .mapInArrow(search, "a long, b long").distinct())


def _grouped(docs: DataFrame, shingle: int, radius: int, id_col: str, text_col: str) -> DataFrame:
    """Every row's id, fp and text_key, its group (the smallest fingerprint in it) and the group's smallest id.

    Fingerprints are what is linked, as an id may be null.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "simhash-prints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "simhash-distinct")
    links = connected_components(near_links(distinct.select(F.col("fp").alias("id"), "fp"), radius))
    groups = stored(distinct.join(links, distinct.fp == links.node, "left")
                    .select("fp", "least", F.coalesce("component", "fp").alias("group")), "simhash-groups")
    ids = groups.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(groups.select("fp", "group").join(ids, "group"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits) and component_id.

    The component is the smallest id reachable over links; it is null if no row there
    has an id. Texts without words all have fingerprint 0 and are linked like any
    others. Rows with equal texts share one fingerprint, which takes part in the
    search once. An empty table gives no rows. Other columns of ``docs`` are not read.
    """
    return _grouped(docs, shingle, radius, id_col, text_col).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that stand for their component: the one with the smallest id.

    Repeated rows with that id all stay only if their texts are in different components.
    Where no row of a component has an id, one of its rows stays.
    """
    found = _grouped(docs, shingle, radius, id_col, text_col)
    named = docs.join(found.where("id = component_id").select(F.col("id").alias(id_col)).distinct(), id_col, "left_semi")
    keys = found.where("id is null and component_id is null").groupBy("group").agg(F.min("text_key").alias("_text_key")).select("_text_key")
    unnamed = (docs.where(F.col(id_col).isNull()).withColumn("_text_key", _text_key(text_col))
               .join(keys, "_text_key", "left_semi").dropDuplicates(["_text_key"]))
    return named.select(*docs.columns).unionAll(unnamed.select(*docs.columns))
