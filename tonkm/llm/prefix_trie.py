"""Prefix trie of conversations: which openings many conversations share, and what caching them saves.

Every conversation becomes a path, a digest of 16 bytes per turn. Paths are dealt to
shards by sampled splitters. A node of the trie can only reach over two shards if it
is the start of a splitter's path, so those nodes, the skeleton, are broadcast. Each
shard streams its sorted paths and finishes all other nodes by itself. For skeleton
nodes it hands on partial sums, which are added up before the skeleton is finished.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonkm.llm.common import stored

TURN = 16                    # bytes of a turn's digest
NO_ID = -(1 << 63)
IDS_A_PIECE = 100_000
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_NODE_TYPES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_FOUND_TYPES = _NODE_TYPES + ", above int, node int, chars long, last_id long, ids string"


@dataclass(frozen=True)
class TrieConfig:
    turns_per_shard: int = 20_000    # there are never more shards than shuffle partitions
    samples_per_shard: int = 20
    splitter_turns: int = 64         # bounds the skeleton: so many nodes per shard at most


@dataclass
class _Node:
    depth: int
    chars: int
    skeleton: int | None
    first: int | None = None         # smallest member
    convs: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None            # over the ends that were already put away
    waiting: list[list] = field(default_factory=list)   # finished children, which lack this node's smallest member


def _least(a: int | None, b: int | None) -> int | None:
    return min((x for x in (a, b) if x is not None), default=None)


def as_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row (id, turns) per conversation from rows (id, turn, role, text).

    Turns are ordered by number, null first, then by role and text; a null role or
    text becomes empty. A conversation has to fit into a row, as a text does.
    """
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    row = F.struct("turn", blank("role"), blank("text"))
    said = F.transform(F.array_sort(F.collect_list(row)), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return turns.groupBy(id_col).agg(said.alias("turns"))


def _paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    blank = lambda c: F.coalesce(c, F.lit(""))
    name = lambda t: F.md5(F.concat(F.octet_length(blank(t.role)).cast("string"), F.lit(":"), blank(t.role), blank(t.text)))
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    return conversations.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.unhex(F.array_join(F.transform(turns, name), "")).alias("path"),
        F.transform(turns, lambda t: F.length(blank(t.text))).alias("chars"))


def choose_splitters(sample: list[tuple[bytes, int]], shards: int) -> list[tuple[bytes, int]]:
    """At most ``shards - 1`` different places (path, id) that part a sample evenly."""
    sample = sorted(sample)
    return sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []


def skeleton_of(splitters: list[tuple[bytes, int]]) -> dict[bytes, int]:
    """Every start of a splitter's path with a number; parents come before their children."""
    starts = {b""} | {path[:n] for path, _ in splitters for n in range(TURN, len(path) + 1, TURN)}
    return {start: i for i, start in enumerate(sorted(starts, key=lambda s: (len(s), s)))}


def shard_nodes(skeleton: dict[bytes, int]):
    """A function over sorted batches (path, id, chars) of a shard, yielding its nodes.

    Finished nodes have ``above`` where their parent is in the skeleton. Partial sums
    have ``node``, the number of a skeleton node, and so have pieces of its ends' ids.
    """
    def ids_text(ids: list[int]) -> str:
        return ",".join(str(i) for i in ids if i != NO_ID)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _FOUND_TYPES.split(", ")]
        types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}
        schema = pa.schema([(n, types[c.split()[1]]) for n, c in zip(names, _FOUND_TYPES.split(", "))])
        out: list[list] = []
        stack: list[_Node] = []

        def put_away(node: _Node) -> None:
            """Keep a node's ends as text or digest, so that a node with many stays small."""
            text = ids_text(node.ends)
            if text and node.skeleton is not None:
                ids = [i for i in node.ends if i != NO_ID]
                out.append([ids[0], *[None] * 8, node.skeleton, None, ids[-1], text])
            elif text:
                if node.digest is None:
                    node.digest = hashlib.sha256(text.encode())
                else:
                    node.digest.update(b"," + text.encode())
            node.ends = []

        def close() -> None:
            node = stack.pop()
            put_away(node)
            if node.skeleton is not None:
                out.append([node.first, node.depth, None, node.convs, node.children, node.leaves, node.saved, None,
                            None, node.skeleton, node.chars, None, None])
                return
            parent = stack[-1]
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.chars
            ends = (node.digest or hashlib.sha256()).hexdigest()
            row = [node.first, node.depth, None, node.convs, node.children, node.leaves, node.saved, ends, parent.skeleton,
                   *[None] * 4]
            for child in node.waiting:
                child[2] = node.first
            out.extend(node.waiting)
            (parent.waiting if parent.skeleton is None else out).append(row)
            parent.first = _least(parent.first, node.first)
            parent.convs += node.convs
            parent.children += 1
            parent.leaves += node.leaves
            parent.saved += node.saved

        def ready() -> pa.RecordBatch:
            rows, out[:] = out[:], []
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        before = b""
        for batch in batches:
            for path, id_, chars in zip(*(c.to_pylist() for c in batch.columns)):
                depth, common = len(path) // TURN, 0
                if stack:
                    while common < min(depth, len(before) // TURN) and path[common * TURN:(common + 1) * TURN] == before[common * TURN:(common + 1) * TURN]:
                        common += 1
                    while len(stack) > common + 1:
                        close()
                else:
                    stack.append(_Node(0, 0, 0))
                for d in range(common + 1, depth + 1):
                    known = stack[-1].skeleton is not None
                    stack.append(_Node(d, chars[d - 1], skeleton.get(path[: d * TURN]) if known else None))
                end = stack[-1]
                end.first = _least(end.first, None if id_ == NO_ID else id_)
                end.convs += 1
                end.ends.append(id_)
                if len(end.ends) >= IDS_A_PIECE:
                    put_away(end)
                before = path
            if out:
                yield ready()
        while stack:
            close()
        if out:
            yield ready()
    return stream


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the joined pieces of each node, which arrive in order."""
    node, digest, done = None, None, []
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if number != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = number, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    done += [(node, digest.hexdigest())] if digest else []
    yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.int32()), "ends": pa.array([d for _, d in done], pa.string())})


def _finish_skeleton(skeleton: dict[bytes, int], sums: dict[int, dict], ends: dict[int, str]) -> list[tuple]:
    """The skeleton's nodes with their whole figures, from the deepest up."""
    up = {number: skeleton[path[:-TURN]] for path, number in skeleton.items() if path}
    for number in sorted(sums, reverse=True):
        own = sums[number]
        own["leaves"] = own["leaves"] or 1
        own["saved"] += (own["convs"] - 1) * own["chars"]
        if number in up:
            parent = sums[up[number]]
            parent["first"] = _least(own["first"], parent["first"])
            for figure in ("convs", "leaves", "saved"):
                parent[figure] += own[figure]
            parent["children"] += 1
    none = hashlib.sha256().hexdigest()
    return [(n, s["first"], s["depth"], sums[up[n]]["first"] if n in up else None, s["convs"], s["children"], s["leaves"], s["saved"],
             ends.get(n, none)) for n, s in sums.items()]


def prefix_trie(conversations: DataFrame, config: TrieConfig = TrieConfig(), id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per different sequence of first turns, the empty one (the root) included.

    ``turns`` is an array of structs (role, text), null fields taken as empty; a null
    or empty array is a conversation without turns. Conversations that start with the
    sequence are the node's members. Returned are ``conv_id``, the smallest member;
    ``depth``, the turns of the sequence; the parent's ``parent_conv_id``; the numbers
    of members and children; and for the subtree with the node itself ``n_leaves``,
    nodes without children, and ``saved_tokens``, characters of last turns that all
    members but one need not read again. ``ends_sha256`` is a digest of the ascending
    ids of members that end at the node: their list may be of any length, and one task
    streams it in order.

    Rows count each time, also with equal ids; those without an id are members but are
    in no list, and a node with nothing else has a null ``conv_id``. An empty table
    gives no rows. Only the skeleton's sums reach the Spark driver.
    """
    spark = conversations.sparkSession
    paths = stored(_paths(conversations, id_col, turns_col), "trie-paths")
    rows, turns = paths.agg(F.count("*"), F.sum(F.size("chars"))).first()
    shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + (turns or 0) // config.turns_per_shard)
    start = F.substring("path", 1, config.splitter_turns * TURN)
    share = min(1.0, config.samples_per_shard * shards / max(rows, 1))
    sample = [(bytes(r.path), r.id) for r in paths.select(start.alias("path"), "id").sample(share, seed=7).collect()] if shards > 1 else []
    splitters = choose_splitters(sample, shards)
    skeleton = skeleton_of(splitters)
    shared = spark.sparkContext.broadcast((splitters, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            shard = pa.array([bisect_right(shared.value[0], place) for place in places], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], ["id", "path", "chars", "shard"])

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shard_nodes(shared.value[1])(batches)

    dealt = paths.mapInArrow(deal, "id long, path binary, chars array<int>, shard int").repartitionById(len(splitters) + 1, F.col("shard"))
    found = stored(dealt.sortWithinPartitions("path", "id").select("path", "id", "chars").mapInArrow(nodes, _FOUND_TYPES), "trie-nodes")

    sums = {r.node: r.asDict() for r in found.where("node is not null and ids is null").groupBy("node").agg(
        F.min("conv_id").alias("first"), F.max("depth").alias("depth"), F.max("chars").alias("chars"), F.sum("n_convs").alias("convs"),
        F.sum("n_children").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")).collect()}
    pieces = found.where("ids is not null").select("node", "ids", "conv_id", "last_id").repartition("node") \
        .sortWithinPartitions("node", "conv_id", "last_id").select("node", "ids")
    ends = {r.node: r.ends for r in pieces.mapInArrow(_digests, "node int, ends string").collect()}
    top = spark.createDataFrame(_finish_skeleton(skeleton, sums, ends), "_node int, " + _NODE_TYPES)
    finished = found.where("node is null").join(
        F.broadcast(top.select(F.col("_node").alias("above"), F.col("conv_id").alias("_up"))), "above", "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_up"))
    return finished.select(*NODE_COLUMNS).unionByName(top.select(*NODE_COLUMNS))
