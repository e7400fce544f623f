"""How far trucks must run empty because loads do not return.

Loads leave trucks over at some places and missing at others. The shortest empty runs
that even this out are found month by month, on roads that had loads that month. A
month's graph has at most one node per municipality and one edge per pair of them,
whatever the number of registry lines, so one task can hold it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAR = 1 << 60


def loaded_legs(rows: DataFrame) -> DataFrame:
    """Per month and directed pair of codes: trips, their km, and the sum and number of the rows' km."""
    return rows.where("trips > 0 and km > 0 and origin_code <> dest_code").groupBy("month", "origin_code", "dest_code").agg(
        F.sum("trips").alias("trips"), F.sum(F.col("trips") * F.col("km")).alias("trip_km"), F.sum("km").alias("km_sum"),
        F.count(F.lit(1)).alias("rows"))


def truck_balances(legs: DataFrame) -> DataFrame:
    """month, place, surplus: trucks that arrive loaded less those that leave loaded; below 0 trucks are short."""
    ends = F.inline(F.array(F.struct(F.col("dest_code").alias("place"), F.col("trips").alias("n")),
                            F.struct(F.col("origin_code").alias("place"), (-F.col("trips")).alias("n"))))
    return legs.select("month", ends).groupBy("month", "place").agg(F.sum("n").alias("surplus"))


def roads(legs: DataFrame) -> DataFrame:
    """month, a, b, km: pairs of places with loads in either direction, and their mean distance."""
    return legs.groupBy("month", F.least("origin_code", "dest_code").alias("a"), F.greatest("origin_code", "dest_code").alias("b")).agg(
        (F.sum("km_sum") / F.sum("rows")).alias("km"))


def cheapest_runs(a: np.ndarray, b: np.ndarray, km: np.ndarray, surplus: np.ndarray) -> np.ndarray:
    """Trucks to send empty from a to b over each road (below 0: from b to a), at the least total distance.

    Shortest ways from all places with spare trucks are found at once, then every place
    that is short takes what its nearest one can give. Ways may take back earlier runs.
    Distances are counted in thousandths of the shortest road.
    """
    runs, left, n = np.zeros(len(a), np.int64), surplus.astype(np.int64), len(surplus)
    length = np.rint(km / km.min() * 1000).astype(np.int64)
    tail, head, road = np.r_[a, b], np.r_[b, a], np.tile(np.arange(len(a)), 2)
    sign = np.repeat([1, -1], len(a))
    order = np.argsort(head, kind="stable")
    tail, head, road, sign = tail[order], head[order], road[order], sign[order]
    starts = np.searchsorted(head, np.arange(n))
    while (left > 0).any():
        cost = np.where(runs[road] * sign < 0, -length[road], length[road])
        distance, by = np.where(left > 0, 0, FAR), np.full(n, -1)
        while True:
            reach = np.where(distance[tail] < FAR, distance[tail] + cost, FAR)
            best = np.minimum.reduceat(reach, starts)
            better = best < distance
            if not better.any():
                break
            arcs = np.flatnonzero(better[head] & (reach == best[head]))
            by[head[arcs]] = arcs
            distance[better] = best[better]
        short = np.flatnonzero(left < 0)
        for place in short[np.argsort(distance[short], kind="stable")].tolist():
            way, at = [], place
            while by[at] >= 0:
                way.append(by[at])
                at = tail[by[at]]
            back = [abs(runs[road[i]]) for i in way if cost[i] < 0]
            trucks = min(-left[place], left[at], *back)
            for i in way if trucks > 0 else ():
                runs[road[i]] += sign[i] * trucks
            left[at], left[place] = left[at] - max(trucks, 0), left[place] + max(trucks, 0)
    return runs


def _month_runs(road: pd.DataFrame, balance: pd.DataFrame) -> pd.DataFrame:
    codes = balance["place"].to_numpy()
    order = np.argsort(codes)
    codes, surplus = codes[order], balance["surplus"].to_numpy()[order]
    runs = cheapest_runs(np.searchsorted(codes, road["a"]), np.searchsorted(codes, road["b"]), road["km"].to_numpy(), surplus)
    out = pd.DataFrame({"month": road["month"], "from_code": np.where(runs > 0, road["a"], road["b"]),
                        "to_code": np.where(runs > 0, road["b"], road["a"]), "trips": np.abs(runs), "km": road["km"]})
    return out[runs != 0]


def empty_runs(legs: DataFrame) -> DataFrame:
    """month, from_code, to_code, trips, km: empty runs that even out every place's balance, at the least distance."""
    return roads(legs).groupBy("month").cogroup(truck_balances(legs).groupBy("month")).applyInPandas(
        _month_runs, "month int, from_code long, to_code long, trips long, km double")
