"""Months in which a price level shifts for good, by exact segmentation of each series."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BreakConfig:
    """When a shift counts: it must explain more than ``penalty`` × noise × ln(months) of the deviations."""

    penalty: float = 3.0
    min_months: int = 3       # a level holds at least so many months
    min_noise: float = 0.01   # series without noise of their own still vary by so much (in logs)


def series_noise(y: np.ndarray, cfg: BreakConfig) -> float:
    """A month's usual deviation, from the median change between months: a few shifts hardly raise it."""
    return max(cfg.min_noise, float(np.median(np.abs(np.diff(y)))) / 0.6745 / 2 ** 0.5)


def deviations(y: np.ndarray) -> np.ndarray:
    """[start, end]: the sum of absolute deviations of ``y[start:end]`` from its median."""
    n = len(y)
    out = np.zeros((n, n + 1))
    for start in range(n):
        low: list[float] = []    # the lower half, negated, so that the median is on top
        high: list[float] = []
        low_sum = high_sum = 0.0
        for end, v in enumerate(y[start:].tolist(), start + 1):
            up = -heappushpop(low, -v)
            low_sum += v - up
            heappush(high, up)
            high_sum += up
            if len(high) > len(low):
                down = heappop(high)
                heappush(low, -down)
                high_sum, low_sum = high_sum - down, low_sum + down
            out[start, end] = high_sum - low_sum - low[0] * (len(low) - len(high))
    return out


def level_starts(y: np.ndarray, cfg: BreakConfig = BreakConfig()) -> list[int]:
    """Where the levels of a series begin, the first at 0.

    Of all ways to cut the series, this one has the least sum of absolute deviations
    from the levels' medians plus the penalty of each cut. A single odd month leaves
    medians as they are, so it makes no level.
    """
    n = len(y)
    if n < 2 * cfg.min_months:
        return [0]
    apart, cut = deviations(y), cfg.penalty * series_noise(y, cfg) * np.log(n)
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = -cut
    for end in range(cfg.min_months, n + 1):
        total = best[:end - cfg.min_months + 1] + cut + apart[:end - cfg.min_months + 1, end]
        start[end] = total.argmin()
        best[end] = total[start[end]]
    starts = [int(start[n])]
    while starts[-1]:
        starts.append(int(start[starts[-1]]))
    return starts[::-1]


def level_breaks(series: DataFrame, key: str, cfg: BreakConfig = BreakConfig()) -> DataFrame:
    """One row per shift: key, month (first of the new level), log_change between the levels' medians, months_before and months_after.

    ``series`` has rows (month, key, value), at most one per month and key; null values are
    left out. A key's series is as long as the history has months, however many rows lie behind it.
    """
    lists = series.where(F.col(key).isNotNull() & F.col("value").isNotNull()).groupBy(F.col(key).alias("key")) \
        .agg(F.array_sort(F.collect_list(F.struct("month", F.col("value").cast("double").alias("value")))).alias("s")) \
        .where(F.size("s") >= 2 * cfg.min_months)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, points in zip(batch.column(0).to_pylist(), batch.column(1)):
                month, y = (c.to_numpy(zero_copy_only=False) for c in points.values.flatten())
                edges = [*level_starts(y, cfg), len(y)]
                levels = [np.median(y[a:b]) for a, b in zip(edges, edges[1:])]
                rows += [(name, month[b], levels[i + 1] - levels[i], b - edges[i], edges[i + 2] - b) for i, b in enumerate(edges[1:-1])]
            columns = zip(*rows) if rows else [()] * 5
            types = (pa.string(), pa.int32(), pa.float64(), pa.int32(), pa.int32())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["key", "month", "log_change", "months_before", "months_after"])

    return lists.mapInArrow(run, "key string, month int, log_change double, months_before int, months_after int").withColumnRenamed("key", key)
