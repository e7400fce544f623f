"""Market and revision queries, against reference SQL, brute-force versions and hand-worked cases."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_frame
from tonkm.catalog import index as X
from tonkm.catalog import market as M
from tonkm.catalog import market_sql as S
from tonkm.catalog import revisions as R
from tonkm.config import IngestConfig
from tonkm.operators import facts as FX
from tonkm.operators.alerts import alert_thresholds
from tonkm.operators.cells import aggregate_cells
from tonkm.operators.effects import like_for_like_index
from tonkm.operators.order import group_medians
from tonkm.operators.returns import cheapest_runs
from tonkm.plans import index as IX
from tonkm.sources import tables as T
from tonkm.sources.extracts import read_extracts

CASES = [
    (M.reference_cost_gap, S.REFERENCE_COST_GAP_SQL),
    (M.move_precision, S.MOVE_PRECISION_SQL),
    (R.alert_calibration, S.ALERT_CALIBRATION_SQL),
    (R.change_breakdown, S.CHANGE_BREAKDOWN_SQL),
    (R.source_revisions, S.SOURCE_REVISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, request, folder, query, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables_dir).toPandas(), duck_frame(tables_dir, sql), rel=1e-7, abs_=1e-8)


def test_thresholds_by_hand(spark):
    scores = spark.createDataFrame([("a", -3.0), ("a", 1.0), ("a", 1.0), ("a", 2.0), ("a", None), ("b", 0.5), ("c", None)], "s string, z double")
    got = {(r.s, r.one_in): (r.scores, r.threshold, r.alerts) for r in alert_thresholds(scores, (1, 2, 4, 5), ("s",)).collect()}
    assert got == {("a", 1): (4, 1.0, 2), ("a", 2): (4, 1.0, 2), ("a", 4): (4, 2.0, 1), ("a", 5): (4, 3.0, 0),
                   **{("b", n): (1, 0.5, 0) for n in (1, 2, 4, 5)}}


def test_a_backtest_knows_only_what_was_known(spark, sf0001):
    got = M.alert_backtest(spark, sf0001).toPandas()
    facts = T.freight_extract(spark, sf0001)
    months = sorted(r.month for r in facts.select("month").distinct().collect())
    for cut in months[-1:-8:-3]:
        scores = IX.build_index(FX.corridor_rows(facts.where(F.col("month") <= cut))).scores.where("z is not null").collect()
        earlier = sorted(abs(r.z) for r in scores if r.month < cut)
        want = []
        for one_in in (10, 20, 100):
            threshold = min((t for t in earlier if sum(u > t for u in earlier) * one_in <= len(earlier)), default=None)
            want += [(r.corridor, one_in, r.residual, r.z, threshold, threshold is not None and abs(r.z) > threshold)
                     for r in scores if r.month == cut]
        own = got[got.month == cut]
        assert len(own) == len(want)
        by_key = {(r.corridor, r.one_in): r for r in own.itertuples()}
        for corridor, one_in, residual, z, threshold, alert in want:
            r = by_key[corridor, one_in]
            assert (r.residual, r.z) == pytest.approx((residual, z)) and r.alert == alert
            assert r.threshold == pytest.approx(threshold) if threshold is not None else np.isnan(r.threshold)


def fitted_levels(cells):
    """Month levels by least squares over all unknowns, with the first month at 0."""
    months, items = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    a, y = np.zeros((len(cells), len(months) + len(items))), np.zeros(len(cells))
    for i, (month, item, rate, weight) in enumerate(cells):
        a[i, months.index(month)] = a[i, len(months) + items.index(item)] = weight ** 0.5
        y[i] = weight ** 0.5 * np.log(rate)
    levels = np.linalg.lstsq(np.delete(a, 0, axis=1), y, rcond=None)[0][:len(months) - 1]
    return dict(zip(months, [0.0, *levels]))


def test_like_for_like_levels_equal_a_whole_fit(spark, sf0001):
    rows = FX.corridor_rows(T.freight_extract(spark, sf0001)).where("cargo_code is not null")
    cells = aggregate_cells(rows, ("cargo_code",)).where("rate > 0 and trips > 0").collect()
    want = fitted_levels([(r.month, (r.corridor, r.cargo_code), r.rate, r.trips) for r in cells])
    got = {r.month: r for r in M.like_for_like_index(spark, sf0001).collect()}
    assert set(got) == {r.month for r in cells} and sum(r["items"] for r in got.values()) == len(cells)
    linked = [m for m, r in got.items() if r["index"] is not None]
    assert len(linked) > 20
    for m in linked:
        assert np.log(got[m]["index"] / 100) == pytest.approx(want[m], abs=1e-8)


def test_like_for_like_links_and_changes(spark):
    # Made-up rates: month 3 meets the first only through month 2, month 4 only itself.
    cells = [(1, "a", 10.0, 5), (2, "a", 20.0, 1), (2, "b", 3.0, 2), (3, "b", 6.0, 9), (3, "c", 99.0, 1), (4, "d", 1.0, 1)]
    df = spark.createDataFrame(cells, "month int, item string, rate double, weight long")
    got = [tuple(r) for r in like_for_like_index(df, ["item"]).orderBy("month").collect()]
    assert [r[:2] for r in got] == [(1, 1), (2, 2), (3, 2), (4, 1)] and got[3][2] is None
    assert [r[2] for r in got[:3]] == pytest.approx([100, 200, 400])
    assert like_for_like_index(df.limit(0), ["item"]).count() == 0


def test_medians_of_groups_larger_than_a_range(spark):
    rng = random.Random(2)
    rows = [("big", float(rng.randrange(400))) for _ in range(3001)] + [("same", 7.0)] * 500 + [("two", 1.0), ("two", 4.0), ("one", 3.0)]
    got = group_medians(spark.createDataFrame(rows, "k string, v double").repartition(6), ["k"], "v").collect()
    assert {r.k: r.median for r in got} == {k: float(np.median([v for g, v in rows if g == k])) for k in ("big", "same", "two", "one")}


def least_distance(n, roads, surplus):
    """The least total distance, truck by truck, over all ways to pair spare trucks with places that are short."""
    far = [[0 if i == j else 10 ** 9 for j in range(n)] for i in range(n)]
    for a, b, km in roads:
        far[a][b] = far[b][a] = km
    for k in range(n):
        for i in range(n):
            for j in range(n):
                far[i][j] = min(far[i][j], far[i][k] + far[k][j])
    spare = [p for p, s in enumerate(surplus) for _ in range(max(s, 0))]
    short = [p for p, s in enumerate(surplus) for _ in range(max(-s, 0))]

    @cache
    def rest(i, taken):
        return 0 if i == len(spare) else min(
            far[spare[i]][p] + rest(i + 1, taken | 1 << j) for j, p in enumerate(short) if not taken >> j & 1)
    return rest(0, 0)


@pytest.mark.parametrize("seed", range(60))
def test_empty_runs_are_the_shortest(seed):
    rng = random.Random(seed)
    n = rng.randrange(2, 8)
    pairs = [(i, rng.randrange(i)) for i in range(1, n)] + [(a, b) for a in range(n) for b in range(a) if rng.random() < 0.3]
    roads = [(min(p), max(p), rng.randrange(1, 60)) for p in sorted({(min(p), max(p)) for p in pairs})]
    surplus = [0] * n
    for _ in range(rng.randrange(8)):
        surplus[rng.randrange(n)] += 1
        surplus[rng.randrange(n)] -= 1
    a, b, km = (np.array(c) for c in zip(*roads))
    runs = cheapest_runs(a, b, km.astype(float), np.array(surplus))
    left = np.array(surplus)
    np.add.at(left, a, -runs)
    np.add.at(left, b, runs)
    assert not left.any() and (np.abs(runs) * km).sum() == least_distance(n, roads, surplus)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_empty_returns_even_out_every_place(spark, request, folder, scratch):
    tables_dir = request.getfixturevalue(folder)
    got = M.empty_returns(spark, tables_dir, scratch).toPandas()
    assert_same_rows(got[["month", "loaded_trips", "loaded_km"]], duck_frame(tables_dir, S.LOADED_TRIPS_SQL))
    runs, balances = spark.read.parquet(f"{scratch}/runs"), spark.read.parquet(f"{scratch}/balances")
    moved = runs.selectExpr("month", "from_code as place", "-trips as surplus").unionByName(runs.selectExpr("month", "to_code as place", "trips as surplus"))
    assert balances.unionByName(moved).groupBy("month", "place").agg(F.sum("surplus").alias("s")).where("s <> 0").count() == 0
    total = {r.month: r.km for r in runs.groupBy("month").agg(F.sum(F.col("trips") * F.col("km")).alias("km")).collect()}
    assert all(r.empty_km == pytest.approx(total.get(r.month, 0.0)) for r in got.itertuples())


def test_revised_months_give_the_index_of_a_full_run(spark, sf0001, scratch):
    low = IngestConfig(min_rows=10)
    first = R.revise_history(spark, sf0001, scratch, low).toPandas()
    replaced = {r.month for r in spark.read.parquet(f"{scratch}/reports").where("status = 'replaced'").collect()}
    changed = {r.month for r in R.source_revisions(spark, sf0001).where("changed").collect()}
    assert replaced and replaced <= changed and set(first[first.replaced].month) <= replaced
    new = read_extracts(spark, f"{scratch}/extracts")
    assert {r.month for r in new.select("month").distinct().collect()} == replaced
    facts = T.freight_extract(spark, sf0001).where(~F.col("month").isin(sorted(replaced))).unionByName(new)
    facts.write.parquet(T.table_path(f"{scratch}/whole", "freight_extract"))
    assert_same_rows(first.drop(columns="replaced"), X.corridor_index_history(spark, f"{scratch}/whole").toPandas())
    again = R.revise_history(spark, sf0001, scratch, low).toPandas()
    assert not again.replaced.any()
    assert_same_rows(again.drop(columns="replaced"), first.drop(columns="replaced"))


def test_a_revised_month_that_fails_stays_as_it_was(spark, sf0001, scratch):
    got = R.revise_history(spark, sf0001, scratch).toPandas()
    reports = spark.read.parquet(f"{scratch}/reports").collect()
    assert reports and {(r.status, r.failed_check) for r in reports} == {("failed", "min_rows")}
    assert not got.replaced.any()
    assert_same_rows(got.drop(columns="replaced"), X.corridor_index_history(spark, sf0001).toPandas())
