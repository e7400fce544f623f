"""Drop lines that many documents share, and return which lines stay as bitmaps.

Digests of lines are dealt to tasks by range, each range sorted by digest, then by
document (largest id first) and by place in the text. A task streams its range and
sees the first holder of every line before the others. A frequent line may reach
over several ranges, however many rows it has: what its neighbours cannot know is
then settled from the few rows that each of them hands on.

The result holds no text: one compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tonkm.llm.common import stored, text_or_empty

SPACE_CHARACTERS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class LineConfig:
    least_chars: int = 20      # shorter lines always stay
    least_docs: int = 3        # a line in fewer documents always stays


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without white space at its ends and with A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(SPACE_CHARACTERS)), ascii_uppercase, ascii_lowercase)


def _row_key(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("id"), F.xxhash64(text_or_empty(text_col)).alias("tag")]


def shared_lines(least_docs: int):
    """A function over the record batches (a, b, id, tag, at) of one sorted range of lines.

    It yields the lines to drop. The first and the last digest of the range may go on
    in the neighbouring ranges: lines of their first ``least_docs - 1`` documents are
    handed on with the digest, and ``many`` says if there were more documents.
    """
    def part(rows: pa.RecordBatch, which: np.ndarray, open_: bool, many: bool = True) -> pa.RecordBatch:
        rows = rows.filter(pa.array(which))
        key = [c if open_ else pa.nulls(len(rows), pa.int64()) for c in rows.columns[:2]]
        return pa.RecordBatch.from_arrays([*key, *rows.columns[2:], pa.array(np.full(len(rows), many))],
                                          ["a", "b", "id", "tag", "at", "many"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, held_many, at_first_key = None, False, True
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pa.concat_batches([held, batch])
            a, b = (c.to_numpy() for c in rows.columns[:2])
            doc = rows.column(2).dictionary_encode("encode").indices.to_numpy()
            new_key = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]
            docs = np.cumsum(new_key | np.r_[True, doc[1:] != doc[:-1]])
            starts = np.flatnonzero(new_key)
            key = np.cumsum(new_key) - 1
            rank = docs - docs[starts][key] + 1
            many = np.maximum.reduceat(rank, starts) >= least_docs
            many[0] |= held_many
            last, surely = key == len(starts) - 1, rank >= least_docs
            first = (key == 0) & at_first_key
            yield part(rows, surely | (~last & ~first & (rank > 1) & many[key]), False)
            if at_first_key and len(starts) > 1:
                yield part(rows, first & ~surely, True, bool(many[0]))
                at_first_key = False
            # The current digest's first documents wait until their number is known.
            held, held_many = rows.filter(pa.array(last & ~surely)), bool(many[-1])
        if held is not None:
            yield part(held, np.ones(len(held), bool), True, held_many)
    return stream


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for dropped in batch.column(2):
            places = dropped.values.to_numpy()
            bits = np.ones(-(-(int(places.max()) + 1) // 8) * 8, bool)
            bits[places] = False
            keep.append(zlib.compress(np.packbits(bits).tobytes()))
        count = pa.array(batch.column(2).value_lengths().to_numpy(), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), count, pa.array(keep, pa.binary())],
                                         ["id", "tag", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, config: LineConfig = LineConfig(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, tag, n_dropped, keep) per document that loses lines.

    A line that at least ``least_docs`` documents hold stays only in the one with the
    largest id, there as often as it occurs. ``keep`` is a compressed bitmap with a
    bit per line, 1 for those that stay. It ends with the last byte that drops a line;
    lines behind it stay. ``tag`` is a digest of the text.

    Rows with equal ids are one document, and so are rows without an id, which come
    after all others. Null and empty texts have one empty line. An empty table gives
    no rows.
    """
    lines = docs.select(*_row_key(id_col, text_col), F.posexplode(F.split(text_or_empty(text_col), "\n")).alias("at", "line"))
    keys = lines.select("id", "tag", "at", line_key(F.col("line")).alias("key")).where(F.length("key") >= config.least_chars)
    # Stored, because dealing by range reads its input twice.
    keys = stored(keys.select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"), "id", "tag", "at"), "line-keys")
    order = ["a", "b", F.desc_nulls_last("id"), "tag", "at"]
    id_type = docs.schema[id_col].dataType.simpleString()
    found = stored(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        shared_lines(max(2, config.least_docs)), f"a long, b long, id {id_type}, tag long, at int, many boolean"), "lines")
    handed_on = found.where("a is not null")
    totals = handed_on.groupBy("a", "b").agg(
        F.max("id").alias("top"), (F.bool_or("many") | (F.count_distinct(F.struct("id")) >= config.least_docs)).alias("shared"))
    settled = handed_on.join(totals.where("shared"), ["a", "b"]).where(~F.col("id").eqNullSafe(F.col("top")))
    columns = ["id", "tag", "at"]
    dropped = found.where("a is null").select(*columns).unionByName(settled.select(*columns))
    return dropped.groupBy("id", "tag").agg(F.collect_set("at").alias("places")).mapInArrow(
        _bitmaps, f"id {id_type}, tag long, n_dropped long, keep binary")


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of a text that a bitmap keeps; null without a bitmap."""
    out = []
    for words, bitmap in zip(text, keep):
        if bitmap is None:
            out.append(None)
            continue
        lines = (words or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)).tolist()
        out.append("\n".join(line for line, stay in zip_longest(lines, bits[: len(lines)], fillvalue=1) if stay))
    return pd.Series(out, dtype=object)


def drop_common_lines(docs: DataFrame, config: LineConfig = LineConfig(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with n_lines (before), n_dropped and ``lines_left``, null where nothing was dropped.

    Columns of ``docs`` with these names are replaced.
    """
    made = ("n_lines", "n_dropped", "lines_left")
    rest = [c for c in docs.columns if c not in made]
    maps = keep_bitmaps(docs, config, id_col, text_col).select(
        F.col("id").alias("_of"), F.col("tag").alias("_text"), F.col("n_dropped").alias("_n"), F.col("keep").alias("_keep"))
    key, tag = _row_key(id_col, text_col)
    text = text_or_empty(text_col)
    joined = docs.select(*rest, key.alias("_id"), tag.alias("_tag")).join(
        maps, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_tag") == F.col("_text")), "left")
    return joined.select(
        *rest, F.size(F.split(text, "\n")).cast("long").alias("n_lines"), F.coalesce("_n", F.lit(0)).alias("n_dropped"),
        kept_lines(F.when(F.col("_keep").isNotNull(), text), F.col("_keep")).alias("lines_left"))
