"""Price shifts, the influence of single corridors and stored load quantiles."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tonkm.catalog import market as M
from tonkm.catalog import market_sql as S
from tonkm.operators.breaks import BreakConfig, level_breaks, level_starts, series_noise
from tonkm.operators.facts import corridor_rows
from tonkm.operators.influence import factor_influence
from tonkm.plans import loads as LD
from tonkm.sources import tables as T


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_influence_matches_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(M.corridor_influence(spark, tables_dir).toPandas(), duck_frame(tables_dir, S.CORRIDOR_INFLUENCE_SQL), rel=1e-7, abs_=1e-8)


def test_influence_by_hand(spark):
    rows = [(1, "a", 1.0, 2.0), (1, "b", 2.0, 2.0), (1, "c", 9.0, 2.0), (1, "d", None, 2.0), (2, "a", 5.0, 5.0), (3, "a", 4.0, 4.0), (3, "b", 4.0, 4.0)]
    got = factor_influence(spark.createDataFrame(rows, "month int, corridor string, log_change double, factor double"))
    assert {(r.month, r.corridor): r.factor_without for r in got.collect()} == {
        (1, "a"): 5.5, (1, "b"): 5.0, (1, "c"): 1.5, (2, "a"): None, (3, "a"): 4.0, (3, "b"): 4.0}


def least_cost(y, cfg):
    """The least cost over every way to cut a series."""
    def cost(edges):
        return sum(np.abs(y[a:b] - np.median(y[a:b])).sum() for a, b in zip(edges, edges[1:])) + (len(edges) - 2) * cut
    n, cut = len(y), cfg.penalty * series_noise(y, cfg) * math.log(len(y))
    ways = [(0, *c, n) for k in range(n // cfg.min_months) for c in itertools.combinations(range(1, n), k)]
    return min(cost(w) for w in ways if min(np.diff(w)) >= cfg.min_months), cost


@pytest.mark.parametrize("seed", range(30))
def test_levels_cost_least_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    cfg = BreakConfig(min_months=int(rng.integers(1, 4)), penalty=float(rng.choice([0.5, 3.0])))
    y = rng.normal(0, 0.05, int(rng.integers(2 * cfg.min_months, 12)))
    y[len(y) // 2:] += rng.choice([0.0, 0.4])
    y[rng.integers(len(y))] += rng.choice([0.0, 1.0])
    least, cost = least_cost(y, cfg)
    assert cost([*level_starts(y, cfg), len(y)]) == pytest.approx(least)


def test_shifts_of_made_up_series(spark):
    rng = random.Random(5)
    months = [202301 + m % 12 + 100 * (m // 12) for m in range(24)]
    value = {"flat": lambda m: 1.0, "shift": lambda m: 0.3 * (m >= 10), "odd month": lambda m: 0.5 * (m == 7), "there and back": lambda m: 0.4 * (6 <= m < 15)}
    rows = [(month, key, f(m) + rng.gauss(0, 0.01)) for key, f in value.items() for m, month in enumerate(months)]
    rows += [(202301, "short", 1.0), (202302, "short", 9.0), (202301, None, 1.0), (202301, "empty", None)]
    rng.shuffle(rows)
    series = spark.createDataFrame(rows, "month int, corridor string, value double")
    got = sorted((r.corridor, r.month, round(r.log_change, 1), r.months_before, r.months_after) for r in level_breaks(series, "corridor").collect())
    assert got == [("shift", months[10], 0.3, 10, 14), ("there and back", months[6], 0.4, 6, 9), ("there and back", months[15], -0.4, 9, 9)]
    assert level_breaks(series.limit(0), "corridor").count() == 0


def test_a_corridor_that_turns_dearer_is_found(spark, sf0001, scratch):
    facts = T.freight_extract(spark, sf0001)
    rows = corridor_rows(facts)
    busiest = rows.groupBy("corridor").agg(F.count_distinct("month").alias("n"), F.sum("trips").alias("t")).orderBy(F.desc("n"), F.desc("t")).first().corridor
    months = sorted(r.month for r in rows.where(F.col("corridor") == busiest).select("month").distinct().collect())
    since = months[len(months) // 2]
    dearer = (F.concat_ws(" → ", "origin_name", "dest_name") == busiest) & (F.col("month") >= since)
    facts.withColumn("paid", F.when(dearer, F.col("paid") * 20).otherwise(F.col("paid"))).write.parquet(T.table_path(scratch, "freight_extract"))
    got = {r.month: r.log_change for r in M.price_breaks(spark, scratch).where(F.col("corridor") == busiest).collect()}
    assert got[since] > 2


def exact_loads(facts):
    rows = corridor_rows(facts).where("trips > 0 and kg is not null").select("month", "corridor", (F.col("kg") / 1000 / F.col("trips")).alias("load"))
    out = {}
    for r in rows.collect():
        out.setdefault((r.month // 100, r.corridor), []).append(r.load)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_quartiles_are_near_exact_ones(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    want = exact_loads(T.freight_extract(spark, tables_dir).where("month is not null"))
    got = {(r.year, r.corridor): r for r in M.stored_load_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(want)
    for key, loads in want.items():
        loads, r = np.sort(loads), got[key]
        assert r.lines == len(loads)
        for p, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            below, upto = np.searchsorted(loads, value, "left") / len(loads), np.searchsorted(loads, value, "right") / len(loads)
            assert below - 0.01 <= p <= upto + 0.01


def test_only_new_months_are_added(spark, sf0001, scratch):
    facts = T.freight_extract(spark, sf0001)
    months = sorted(r.month for r in facts.select("month").distinct().collect())
    store = f"{scratch}/loads"
    assert LD.add_new_months(facts.where(F.col("month") < months[-2]), store) == months[:-2]
    assert LD.add_new_months(facts, store) == months[-2:]
    assert LD.add_new_months(facts, store) == []
    LD.write_load_sketches(facts.where(F.col("month") == months[0]), store)  # a revised month is replaced, not added
    lines = LD.read_load_sketches(spark, store).agg(F.sum("lines")).first()[0]
    assert lines == facts.count()
