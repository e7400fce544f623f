"""Merkle manifest of a dataset: one digest for the whole, one per group, and a proof per row.

Digests travel forward in the order of the nodes that wait for them. Inside a block of
leaves that order is kept by a priority queue; from block to block Spark's sorted
shuffle is the queue, on disk where it has to be. A sweep back from the root then
delivers to every node the siblings above it, until each leaf has its whole proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonkm.llm.common import stored

FAN = 8                # children of a node
LEVELS_A_BLOCK = 4     # a task holds the tree over 8**4 nodes at a time
BLOCK = FAN ** LEVELS_A_BLOCK
STEPS = "array<struct<before:string,after:string>>"
_NODE = "tree long, at long, total long, digest string"


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 over values, each as its length in bytes, a colon and its text; null is a dash."""
    parts = []
    for c in columns:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def levels_over(nodes: int) -> int:
    """How often runs of nodes become one node until a single one is left."""
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // FAN), levels + 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest over a block, and the digests that each inner node (level, place) received."""
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)] if levels else []
    received: dict[tuple[int, int], list[str]] = {}
    top = digests[0]
    while queue:
        level, place = node = queue[0][0]
        run = received[node] = []
        while queue and queue[0][0] == node:
            run.append(heappop(queue)[2])
        top = hashlib.sha256("".join(run).encode()).hexdigest()
        if level < levels:
            heappush(queue, ((level + 1, place // FAN), place, top))
    return top, received


def sweep_down(received: dict[tuple[int, int], list[str]], above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """The proof of every node of a block: its siblings left and right at each level, then those above the block."""
    levels = max((level for level, _ in received), default=0)
    proofs = {(levels, 0): above}
    for (level, place), run in reversed(received.items()):
        rest = proofs.pop((level, place))
        for i in range(len(run)):
            proofs[level - 1, place * FAN + i] = [("".join(run[:i]), "".join(run[i + 1:])), *rest]
    return [proofs[0, i] for i in range(len(proofs))]


def _sorted_block(rows: pa.Table) -> tuple[pa.Table, list[str], int]:
    rows = rows.sort_by("at")
    return rows, rows.column("digest").to_pylist(), min(LEVELS_A_BLOCK, levels_over(rows.column("total")[0].as_py()))


def _block_digest(rows: pa.Table) -> pa.Table:
    rows, digests, levels = _sorted_block(rows)
    first = rows.slice(0, 1).to_pylist()[0]
    return pa.table({"tree": [first["tree"]], "at": [first["at"] // BLOCK], "total": [-(-first["total"] // BLOCK)],
                     "digest": [sweep_up(digests, levels)[0]]})


def _with_proofs(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows, digests, levels = _sorted_block(rows)
    top = above.to_pylist()[0]
    proofs = sweep_down(sweep_up(digests, levels)[1], [(s["before"], s["after"]) for s in top["proof"]])
    steps = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
    offsets = np.r_[0, np.cumsum([len(p) for p in proofs])].astype(np.int32)
    out = rows.append_column("proof", pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(steps, ["before", "after"])))
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([top[name]] * len(rows), pa.string()))
    return out


def _grow(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Nodes (tree, at, total, digest) and, round by round, those over their blocks, up to one per tree."""
    rounds = [nodes]
    while most > 1 or len(rounds) == 1:
        blocks = rounds[-1].select("tree", "at", "total", "digest").groupBy("tree", F.expr(f"at div {BLOCK}"))
        rounds.append(stored(blocks.applyInArrow(_block_digest, _NODE), "manifest"))
        most = -(-most // BLOCK)
    return rounds


def _deliver(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first nodes with their proofs, from what stands above the last ones."""
    for nodes in reversed(rounds[:-1]):
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields)
        above = nodes.groupBy("tree", F.expr(f"at div {BLOCK}")).cogroup(above.groupBy("tree", "at")).applyInArrow(
            _with_proofs, f"{fields}, proof {STEPS}, subroot string, root string")
    return above


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (part, id, digest, …) with the tree of their part, their place in it and its size.

    Leaves are sorted by range, and a range is numbered by the task that has it. Where
    its numbers begin follows from the counts, one per part and range.
    """
    order = [F.asc_nulls_first("part"), F.asc_nulls_first("id"), "digest"]
    placed = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("place")), "manifest-leaves")
    counts = placed.groupBy("part", "range").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    part = Window.partitionBy("part")
    begins = counts.select(
        F.col("part").alias("_part"), F.col("range").alias("_range"), F.sum("n").over(part).cast("long").alias("total"),
        (F.sum("n").over(part.orderBy("range")) - F.col("n") - F.col("first")).alias("_shift"))
    trees = begins.select("_part", "total").distinct().select(
        F.col("_part").alias("_of"), F.row_number().over(Window.orderBy(F.asc_nulls_first("_part"))).cast("long").alias("tree"))
    begins = begins.join(trees, F.col("_part").eqNullSafe(F.col("_of")))
    return (placed.join(begins, F.col("part").eqNullSafe(F.col("_part")) & (F.col("range") == F.col("_range")))
            .withColumn("at", F.col("place") + F.col("_shift"))
            .drop("place", "range", "_part", "_range", "_shift", "_of"))


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
             group_col: str = "lang", carried: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: id, group, the ``carried`` columns, leaf, proof, subroot and root.

    A leaf is the digest of a row's ``columns``. In each group the leaves stand by id,
    null first, and runs of eight become one node until a single one is left, the
    subroot. Subroots, by group with null first, lead to the root in the same way.
    ``proof`` has one step per level: the siblings' digests before and after.

    Rows with equal ids stand by digest, and repeated rows are leaves of their own. An
    empty table gives no rows. Groups should be few, as languages are: their numbering
    is one sorted pass over them.
    """
    own = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carried)]
    leaves = stored(docs.select(F.col(group_col).alias("part"), F.col(id_col).alias("id"), leaf_digest(*columns).alias("digest"), *own), "manifest-digests")
    numbered = stored(_numbered(leaves), "manifest-numbers")
    most, trees = numbered.agg(F.max("total"), F.max("tree")).first()
    rounds = _grow(numbered, most or 0)
    subroots = rounds[-1].select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(trees or 0).cast("long").alias("total"), "digest")
    over = _grow(subroots, trees or 0)
    root = over[-1].select("tree", "at", F.array().cast(STEPS).alias("proof"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = _deliver(over, root).select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), "proof", F.col("digest").alias("subroot"), "root")
    return _deliver(rounds, stored(tops, "manifest-roots")).select(
        F.col("id").alias(id_col), F.col("part").alias(group_col), *[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carried)],
        F.col("digest").alias("leaf"), "proof", "subroot", "root")
