"""A price index that compares every item only with itself.

Log rates are fitted as an item's level plus a month's level, weighted by trips. The
items, of which there may be any number, are eliminated first: what is left are as
many equations as there are months. Every task sums up the equations of its items.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_equations(cells: DataFrame, item: Sequence[str], months: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Matrix and right side of the equations for the months' levels.

    ``cells`` has one row (month, item…, rate, weight) per month and item. An item has
    at most one cell a month. Those with a single cell say nothing about months.
    """
    places = {m: i for i, m in enumerate(months)}
    size = len(months)
    series = cells.groupBy(*item).agg(F.collect_list(F.struct("month", F.col("weight").cast("double").alias("w"), F.ln("rate").alias("y"))).alias("s")) \
        .where(F.size("s") > 1).select("s")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            column = batch.column(0)
            for start in range(0, len(column), 1024):
                part = column.slice(start, 1024)
                month, w, y = (c.to_numpy(zero_copy_only=False) for c in part.flatten().flatten())
                row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                at = np.fromiter((places[m] for m in month), np.int64, len(month))
                all_w = np.bincount(row, w)
                y = y - (np.bincount(row, w * y) / all_w)[row]
                share = np.zeros((len(part), size))
                share[row, at] = w / np.sqrt(all_w[row])
                total[:, :size] -= share.T @ share
                total[np.arange(size), np.arange(size)] += np.bincount(at, w, size)
                total[:, size] += np.bincount(at, w * y, size)
        place = np.flatnonzero(total)
        yield pa.record_batch({"place": place, "value": total.ravel()[place]})

    total = np.zeros(size * (size + 1))
    for r in series.mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[r.place] = r.value
    total = total.reshape(size, size + 1)
    return total[:, :size], total[:, size]


def linked_to_first(matrix: np.ndarray) -> np.ndarray:
    """Which months are linked to the first by shared items, also through other months."""
    linked = np.zeros(len(matrix), bool)
    linked[:1] = True
    while True:
        more = linked | (matrix[linked] != 0).any(axis=0)
        if (more == linked).all():
            return linked
        linked = more


def month_levels(matrix: np.ndarray, right: np.ndarray) -> list[float | None]:
    """The months' levels with the first at 0; None for months that are not linked to it."""
    own = np.flatnonzero(linked_to_first(matrix))[1:]
    levels: list[float | None] = [None] * len(matrix)
    levels[:1] = [0.0] * min(1, len(levels))
    for m, level in zip(own, np.linalg.solve(matrix[np.ix_(own, own)], right[own]) if len(own) else []):
        levels[m] = float(level)
    return levels


def like_for_like_index(cells: DataFrame, item: Sequence[str]) -> DataFrame:
    """month, items (its cells) and index, 100 in the first month; null where no items link a month to it.

    Only one row per month and the sums between months reach the Spark driver.
    """
    counts = {r.month: r.items for r in cells.groupBy("month").agg(F.count(F.lit(1)).alias("items")).collect()}
    months = sorted(counts)
    levels = month_levels(*month_equations(cells, item, months)) if months else []
    rows = [(m, counts[m], None if level is None else float(100 * np.exp(level))) for m, level in zip(months, levels)]
    return cells.sparkSession.createDataFrame(rows, "month int, items long, index double")
