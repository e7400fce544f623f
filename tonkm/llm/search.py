"""Exact top-k search by BM25: inverted indexes per shard with block-max WAND.

Document counts, lengths and document frequencies are taken over the whole corpus,
so scores of all shards compare and the best of each shard merge exactly. Scores
are whole numbers inside, small enough for floats to add up exactly, which makes the
bounds of WAND exact as well.

Texts are split into words once. A shard is whatever documents a task reads
together, so postings are never shuffled. Queries come to the shards in blocks of
bounded size. The documents are searched in rounds, each over three times as many as all
before it. The k-th best score that a query has found is its bar in the next round: about
3 k documents of a round pass it, however many documents and shards there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tonkm.llm.common import stored
from tonkm.llm.shared_names import bitmap_of, passes, spread

BLOCK = 64
COMMON = 12       # words in more than one document in so many are common in a shard
SCORES = 1 << 20  # about so many scores are held together
LEVELS = 10       # the most rounds that follow the first ...
LEAST_LEVELS = 3  # ... and the fewest: in the first, queries have no bar yet
UNIT = 1 << 15    # a weight of 1; scores are products of two weights, and 100,000 of them stay below 2 ** 53


@dataclass(frozen=True)
class SearchConfig:
    k: int = 10
    k1: float = 1.2
    b: float = 0.75
    query_words: int | None = None  # ask only with so many words of a document, those with the highest (1 + ln tf) idf; None: with all
    least_documents: int = 2     # words in fewer documents are not asked for: only the query itself has them
    shard_documents: int = 10_000
    query_block: int = 100_000   # queries that go to all shards together, at most ...
    block_words: int = 5_000_000  # ... and about how many words they have in all
    first_share: int = 4         # one document in so many is searched before the others, of these again one in so many before the rest, ...
    first_documents: int = 4096  # ... until the first round has at most about so many


def terms_of(text: Column) -> Column:
    """Digests of the words of a text: runs of letters, marks and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def level_of(doc: Column, share: int) -> Column:
    """A level drawn by the document's id: one document in ``share`` is above level 0, of these one in ``share`` above level 1, ..."""
    return reduce(Column.__add__, [(F.pmod(F.xxhash64(doc), F.lit(share**n)) == 0).cast("int") for n in range(1, LEVELS + 1)])


def term_counts(docs: DataFrame, asks: Column, id_col: str, text_col: str) -> DataFrame:
    """One row (id, asks, length, terms, tfs) per document: its different words and how often it has each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                lengths = np.diff(part.column(2).offsets.to_numpy())
                terms, row = part.column(2).flatten().to_numpy(), np.repeat(np.arange(len(part)), lengths)
                order = np.lexsort((terms, row))
                terms, row = terms[order], row[order]
                at = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])][: len(terms)])
                offsets = pa.array(np.searchsorted(row[at], np.arange(len(part) + 1)), pa.int32())
                yield pa.record_batch({
                    "id": part.column(0), "asks": part.column(1), "length": pa.array(lengths, pa.int64()),
                    "terms": pa.ListArray.from_arrays(offsets, pa.array(terms[at])),
                    "tfs": pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.r_[at, len(terms)]), pa.int32()))})

    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), terms_of(F.col(text_col)).alias("terms"))
    return rows.mapInArrow(run, "id long, asks boolean, length long, terms array<long>, tfs array<int>")


def document_frequencies(counts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Rows (term, df) of the words in the bitmap ``wanted``."""
    bitmap = counts.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(0).flatten().to_numpy()
            terms, n = np.unique(terms[passes(bitmap.value, terms.view(np.uint64))], return_counts=True)
            yield pa.record_batch({"term": terms, "n": n})

    return counts.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("df"))


@dataclass(frozen=True)
class QueryBlock:
    """Queries one after the other; each begins at its place in ``starts``. ``terms`` are places in the sorted ``words``."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(rows: pa.Table) -> QueryBlock:
        """From rows (query_id, terms, weights)."""
        lists = rows.column("terms").combine_chunks()
        starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words, places = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        weights = rows.column("weights").combine_chunks().flatten().to_numpy().astype(np.int32)
        return QueryBlock(rows.column("query_id").to_numpy(), words, starts, places.astype(np.int32), weights)


class ShardIndex:
    """Postings of one shard, with the best weight of each common word in each block of documents.

    Postings are (term, row, weight), each term and row once; ``ids`` has the document of
    each row and ``n_terms`` is the number of terms there are. Common words have a weight
    for most documents, so theirs are kept as a table of words by documents.
    """

    def __init__(self, ids: np.ndarray, n_terms: int, terms: np.ndarray, rows: np.ndarray, weights: np.ndarray) -> None:
        self.ids, self.n_blocks = ids, -(-len(ids) // BLOCK)
        common = np.flatnonzero(np.bincount(terms, minlength=n_terms) * COMMON > len(ids))
        self.column = np.full(n_terms, -1)
        self.column[common] = np.arange(len(common))
        column = self.column[terms]
        self.common = np.zeros((len(common), self.n_blocks * BLOCK))
        self.common[column[column >= 0], rows[column >= 0]] = weights[column >= 0]
        self.best = self.common.reshape(len(common), self.n_blocks, BLOCK).max(axis=2)
        terms, rows, weights = (x[column < 0] for x in (terms, rows, weights))
        order = np.argsort(terms, kind="stable")
        self.rows, self.weights = rows[order].astype(np.int64), weights[order].astype(float)   # as they are added up
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def scores(self, query: np.ndarray, terms: np.ndarray, weights: np.ndarray, bars: np.ndarray) -> np.ndarray:
        """Scores of all documents for a few queries; those that can't be above a query's bar may lack a part.

        ``query`` says to which query each term belongs, in ascending order. Rare words are added up first,
        query by query, so that the sums stay in the processor's cache. The lists of common words are read
        only in blocks where they can still lift a document over the bar.
        """
        column = self.column[terms]
        rare, common = column < 0, column >= 0
        starts, of_rare = self.starts[terms[rare]], weights[rare].astype(float)
        n = self.starts[terms[rare] + 1] - starts
        total = np.empty((len(bars), self.n_blocks * BLOCK))
        for q, (a, b) in enumerate(pairwise(np.searchsorted(query[rare], np.arange(len(bars) + 1)).tolist())):
            at = spread(starts[a:b], n[a:b])
            total[q] = np.bincount(self.rows[at], np.repeat(of_rare[a:b], n[a:b]) * self.weights[at], total.shape[1])
        total = total.reshape(len(bars), self.n_blocks, BLOCK)
        asked = np.zeros((len(bars), len(self.common)))
        asked[query[common], column[common]] = weights[common]
        live = total.max(axis=2) + asked @ self.best > bars[:, None]
        for block in np.flatnonzero(live.any(axis=0)).tolist():
            able = np.flatnonzero(live[:, block])
            total[able, block] += asked[able] @ self.common[:, block * BLOCK:(block + 1) * BLOCK]
        return total.reshape(len(bars), -1)[:, :len(self.ids)]

    def best_above(self, scores: np.ndarray, k: int, bar: int, leave_out: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents above ``bar``, higher scores first and smaller ids first among equals."""
        found = np.flatnonzero(scores > bar)
        found = found[self.ids[found] != leave_out] if leave_out is not None else found
        if len(found) > k:
            found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
        ids, scores = self.ids[found], scores[found].astype(np.int64)
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, bar: int = 0, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents for one query."""
        return self.best_above(self.scores(np.zeros(len(terms), int), terms, weights, np.array([bar]))[0], k, bar, leave_out)

    def search_all(self, asked: QueryBlock, bars: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Place, ids and scores of each query of a block, some queries at a time."""
        step = max(1, SCORES // (self.n_blocks * BLOCK))
        for a in range(0, len(asked.ids), step):
            b = min(a + step, len(asked.ids))
            own = slice(asked.starts[a], asked.starts[b])
            query = np.repeat(np.arange(b - a), np.diff(asked.starts[a:b + 1]))
            for q, scores in enumerate(self.scores(query, asked.terms[own], asked.weights[own], bars[a:b]), a):
                yield q, *self.best_above(scores, k, int(bars[q]), int(asked.ids[q]))


def hits(counts: DataFrame, shared: Broadcast[QueryBlock], bars: np.ndarray, mean: float, config: SearchConfig) -> DataFrame:
    """Rows (query_id, id, score), stored: each shard's best documents above its bar for each query of a block."""
    shared_bars = counts.sparkSession.sparkContext.broadcast(bars)

    def index_of(batches: list[pa.RecordBatch]) -> ShardIndex:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, length, lists, tfs = (table.column(c).combine_chunks() for c in ("id", "length", "terms", "tfs"))
        ids, length, words = ids.to_numpy(), length.to_numpy(), shared.value.words
        by_length = np.argsort(length, kind="stable")   # documents of like length have like weights: closer bounds
        row = np.empty(len(ids), np.int64)
        row[by_length] = np.arange(len(ids))
        terms, tf = lists.flatten().to_numpy(), tfs.flatten().to_numpy()
        place = np.minimum(np.searchsorted(words, terms), len(words) - 1).astype(np.int32)
        asked = words[place] == terms
        doc = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(lists.offsets.to_numpy()))[asked]
        place, tf = place[asked], tf[asked]
        weight = UNIT * tf * (config.k1 + 1) / (tf + config.k1 * (1 - config.b + config.b * length[doc] / mean))
        return ShardIndex(ids[by_length], len(words), place, row[doc], np.rint(weight).astype(np.int32))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardIndex]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= config.shard_documents:
                index, held = index_of(held), []   # the batches are let go before the search
                del batch
                yield index
        if sum(map(len, held)):
            index, held = index_of(held), []
            batch = None
            yield index

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        bars = shared_bars.value.copy()
        for index in shards(batches):
            found = []
            for q, ids, scores in index.search_all(asked, bars, config.k):
                if len(ids) == config.k:
                    bars[q] = max(bars[q], scores[-1] - 1)  # an equal score with a smaller id still counts
                found.append((np.full(len(ids), asked.ids[q]), ids, scores))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], ["query_id", "id", "score"])

    found = stored(counts.select("id", "length", "terms", "tfs").mapInArrow(run, "query_id long, id long, score long"), "hits")
    shared_bars.unpersist()
    return found


def best_of(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def rounds_of(counts: DataFrame, config: SearchConfig) -> list[DataFrame]:
    """The documents of each round, the smallest round first."""
    sizes = {r.level: r.n for r in counts.groupBy("level").agg(F.count("*").alias("n")).collect()}
    needed = math.ceil(math.log(max(1, sum(sizes.values()) / config.first_documents), config.first_share))
    top = min(LEVELS, max(LEAST_LEVELS, needed))
    rounds = [(sum(n for level, n in sizes.items() if level >= top), F.col("level") >= top)]
    rounds += [(sizes.get(level, 0), F.col("level") == level) for level in range(top - 1, -1, -1)]
    return [counts.where(own).coalesce(max(1, round(n / config.first_documents))) for n, own in rounds]  # small files are read together


def search_in_rounds(rounds: list[DataFrame], block: QueryBlock, mean: float, config: SearchConfig) -> DataFrame:
    """Rows (query_id, id, score) with the best documents of all rounds, and some more, for each query of a block."""
    shared = rounds[0].sparkSession.sparkContext.broadcast(block)
    order, bars = np.argsort(block.ids), np.zeros(len(block.ids), np.int64)
    found = hits(rounds[0], shared, bars, mean, config)
    for documents in rounds[1:]:
        reached = best_of(found, config.k).where(F.col("rank") == config.k).select("query_id", "score").toArrow()
        place = order[np.searchsorted(block.ids, reached.column("query_id").to_numpy(), sorter=order)]
        bars[place] = reached.column("score").to_numpy() - 1   # an equal score with a smaller id still counts
        found = found.unionAll(hits(documents, shared, bars, mean, config))
    shared.unpersist()
    return found


def top_documents(counts: DataFrame, queries: DataFrame, mean: float, config: SearchConfig = SearchConfig()) -> DataFrame:
    """The ``k`` best documents (query_id, rank, id, score) for each query, without the query itself.

    ``counts`` are the documents' words from ``term_counts``, each with its level, and ``mean`` their mean
    length. ``queries`` has rows (query_id, terms, weights): digests of different words and their
    idf in whole units. Documents without any of a query's words are no hits.
    """
    size = queries.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.size("terms")), F.lit(0)).alias("words")).first()
    n_blocks = max(1, -(-size.n // config.query_block), -(-size.words // config.block_words))
    parts = []
    rounds = rounds_of(counts, config)
    for n in range(n_blocks):
        block = QueryBlock.of(queries.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == n).toArrow())
        if len(block.ids):
            parts.append(search_in_rounds(rounds, block, mean, config))
    found = reduce(DataFrame.unionAll, parts) if parts else counts.sparkSession.createDataFrame([], "query_id long, id long, score long")
    return best_of(found, config.k).select("query_id", "rank", "id", (F.col("score") / UNIT**2).alias("score"))


def similar_to(docs: DataFrame, chosen: Column, config: SearchConfig = SearchConfig(), id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """For each document that ``chosen`` picks, the ``k`` documents most like it.

    Its query is every different word of the whole text that another document has too. Null and empty texts
    ask for nothing and have no hits. Rows without an id are left out. Rows with equal
    ids are documents of their own, but ask together and are no hits of each other.
    """
    counts = term_counts(docs, chosen, id_col, text_col).withColumn("level", level_of(F.col("id"), config.first_share))
    counts = stored(counts, "word-counts", "level")
    total = counts.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    asked = counts.where("asks").select("id", F.explode(F.arrays_zip("terms", "tfs")).alias("word")).select(
        "id", F.col("word.terms").alias("term"), F.col("word.tfs").alias("tf"))
    df = document_frequencies(counts, bitmap_of(asked.select(F.col("term").alias("name")))).where(F.col("df") >= config.least_documents)
    idf = F.log1p((total.n - F.col("df") + 0.5) / (F.col("df") + 0.5))
    words = asked.groupBy("id", "term").agg(F.sum("tf").alias("tf")).join(df, "term")
    if config.query_words is not None:
        telling = (1 + F.log("tf")) * F.log(F.lit(total.n + 1) / F.col("df"))
        rank = F.row_number().over(Window.partitionBy("id").orderBy(telling.desc(), "term"))
        words = words.withColumn("rank", rank).where(F.col("rank") <= config.query_words)
    queries = (words.groupBy(F.col("id").alias("query_id")).agg(F.collect_list(F.struct("term", F.round(UNIT * idf).cast("long").alias("weight"))).alias("words"))
               .select("query_id", F.col("words.term").alias("terms"), F.col("words.weight").alias("weights")))
    return top_documents(counts, stored(queries, "queries"), max(total.mean or 0, 1.0), config).withColumnRenamed("id", id_col)
