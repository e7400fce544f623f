"""Mix sources to target weights: equal blocks of words, apportioned by Sainte-Laguë.

Sources get whole numbers of equal blocks by the highest quotients of their
targets, and each source's blocks are dealt to its shards in the same way. Inside
a shard the documents stand in seeded order as one stream of words; the quota is
read from the start of that stream, round and round, so a document is taken at
most one time more often than another of its shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonkm.llm.common import stored, words_of


@dataclass(frozen=True)
class MixConfig:
    weights: tuple[float, ...] = (5, 2, 1)   # by order of sources, repeating
    share: float = 1.0                       # words of the mix per word of the input
    most_repeats: int = 3
    block_words: int = 64                    # fewer where a source's target is under ``least_blocks`` of them
    least_blocks: int = 8
    shard_words: int = 1_000_000             # a shard has about so many words ...
    most_shards: int = 1 << 16               # ... and more where there would be more shards
    seed: int = 7


def targets(sizes: list[int], config: MixConfig) -> list[float]:
    """Words wanted of each source: by weight, at most ``most_repeats`` times its size.

    What a source cannot give is shared by weight among those that still can.
    """
    weights = [config.weights[i % len(config.weights)] for i in range(len(sizes))]
    left, open_, out = config.share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / total > config.most_repeats * sizes[i]}
        for i in full or open_:
            out[i] = float(config.most_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def sainte_lague(votes, seats: int, most) -> np.ndarray:
    """Whole seats by the highest quotients votes / (2 k + 1), at most ``most`` each.

    A divisor is searched that gives nearly all seats at once; the last ones go
    out one by one. Ties go to the earlier entry.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[votes > 0].sum()))
    given = lambda d: np.minimum(np.floor(votes / d + 0.5), most).astype(np.int64)
    low, high = 0.0, 4 * votes.max(initial=0) + 1      # at high nobody gets a seat
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if given(middle).sum() <= seats else (middle, high)
    out = given(high)
    for _ in range(seats - int(out.sum())):
        out[np.argmax(np.where(out < most, votes / (2 * out + 1), -1))] += 1
    return out


def mix_plan(docs: DataFrame, config: MixConfig = MixConfig(), id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with size, source_size, target and taken: words the mix takes of each row.

    Sources are ordered by code point, null last. Rows with a null or empty text
    have size 0 and are never taken; repeated rows count each time; an empty table
    gives no rows. Columns of ``docs`` with these four names are replaced.

    Only per-shard totals reach the Spark driver: at most ``most_shards`` plus one
    per source, where the sources are those a mix is configured for.
    """
    made = ("size", "source_size", "target", "taken")
    rest = [c for c in docs.columns if c not in made]
    order = F.xxhash64(F.lit(config.seed), F.col(id_col))
    tie = F.xxhash64(*[F.col(c) for c in rest if c in (text_col, id_col)])
    sized = docs.select(*rest, F.size(words_of(F.col(text_col))).cast("long").alias("size"),
                        order.alias("_order"), tie.alias("_tie"))
    fine = sized.groupBy(F.col(source_col).alias("s"), F.pmod("_order", F.lit(config.most_shards)).alias("f"))
    counts = stored(fine.agg(F.sum("size").alias("size")), "mix-sizes")
    by_source = {r.s: r.size for r in counts.groupBy("s").agg(F.sum("size").alias("size")).collect()}
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [by_source[s] for s in names]
    wanted = targets(sizes, config)

    words = max(config.shard_words, -(-sum(sizes) // config.most_shards))
    shards = [min(config.most_shards, max(1, -(-n // words))) for n in sizes]
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(s, n, t, k) for s, n, t, k in zip(names, sizes, wanted, shards)],
        "s string, source_size long, target double, shards int")
    per_shard: dict[str | None, dict[int, int]] = {s: {} for s in names}
    for r in (counts.join(F.broadcast(sources), counts.s.eqNullSafe(sources.s))
              .groupBy(sources.s, F.pmod("f", "shards").alias("shard")).agg(F.sum("size").alias("size")).collect()):
        per_shard[r.s][r.shard] = r.size

    block = max(1, min(config.block_words, int(min((t for t in wanted if t > 0), default=0)) // config.least_blocks))
    quotas = sainte_lague(wanted, round(sum(wanted) / block), [config.most_repeats * n // block for n in sizes])
    rows = []
    for s, n, t, quota in zip(names, sizes, wanted, quotas):
        own = sorted(per_shard[s].items())
        dealt = sainte_lague([v for _, v in own], int(quota), [config.most_repeats * v // block for _, v in own])
        rows += [(s, k, n, t, int(q) * block, v) for (k, v), q in zip(own, dealt)]
    plan = spark.createDataFrame(rows, "_s string, _shard long, source_size long, target double, _take long, _all long")
    shard_count = sources.select(F.col("s").alias("_of"), F.col("shards").alias("_shards"))

    start = F.sum("size").over(Window.partitionBy("_s", "_shard").orderBy("_order", id_col, "_tie")
                               .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.expr("_take div greatest(_all, 1)")
    rest_words = F.expr("_take % greatest(_all, 1)") - F.coalesce(F.col("_start"), F.lit(0))
    return (sized.join(F.broadcast(shard_count), F.col(source_col).eqNullSafe(F.col("_of")))
            .withColumn("_k", F.pmod(F.pmod("_order", F.lit(config.most_shards)), "_shards"))
            .join(F.broadcast(plan), F.col(source_col).eqNullSafe(F.col("_s")) & (F.col("_k") == F.col("_shard")))
            .withColumn("_start", start)
            .withColumn("taken", whole * F.col("size") + F.greatest(F.lit(0), F.least("size", rest_words)))
            .select(*rest, *made))


def mixed(docs: DataFrame, config: MixConfig = MixConfig(), text_col: str = "text", **columns) -> DataFrame:
    """The mix itself: each row as often as it is taken, with the columns of ``docs``.

    A last partial turn gives the first words of the text with their white space
    as it was; at most one document of a shard is cut so.
    """
    plan = mix_plan(docs, config, text_col=text_col, **columns)
    turns = F.expr("sequence(1, cast(ceil(taken / size) as int))")
    left = F.least(F.col("size"), F.col("taken") - (F.col("_turn") - 1) * F.col("size"))
    pieces = F.split(F.col(text_col), r"(?<=\S)(?=\s)")
    cut = F.array_join(F.slice(pieces, F.lit(1), F.col("_left").cast("int")), "")
    text = F.when(F.col("_left") < F.col("size"), cut).otherwise(F.col(text_col))
    return (plan.where("taken > 0").withColumn("_turn", F.explode(turns)).withColumn("_left", left)
            .withColumn(text_col, text).select(*docs.columns))
