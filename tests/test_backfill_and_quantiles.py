"""Queries without reference SQL, against brute-force versions of the same results."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tonkm.catalog import index as Q
from tonkm.config import IndexConfig
from tonkm.operators import facts as FX
from tonkm.plans import cycle as CY
from tonkm.plans import index as IX
from tonkm.sources.tables import freight_extract


def snapshot_at(spark, tables_dir, cut):
    facts = freight_extract(spark, tables_dir).where(F.col("month") <= cut)
    ix = IX.build_index(FX.corridor_rows(facts, IndexConfig()), IndexConfig())
    return IX.latest_snapshot(ix).withColumn("as_of", F.lit(cut))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_backfill_equals_one_index_per_cut(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    backfill = Q.index_backfill(spark, tables_dir).toPandas()
    months = sorted(r.month for r in freight_extract(spark, tables_dir).select("month").distinct().collect())
    # Early, middle and late cuts: membership, gaps and scores all change along the history.
    for cut in sorted({months[0], months[2], months[len(months) // 2], months[-2], months[-1]}):
        expected = snapshot_at(spark, tables_dir, cut).toPandas()
        got = backfill[backfill.as_of == cut]
        cols = ["as_of", "period", "corridor", "rate", "change_pct", "residual_pct", "trips", "z", "density"]
        assert_same_rows(got[cols], expected[cols])


def test_membership_changes_follow_the_backfill(spark, sf001):
    backfill = Q.index_backfill(spark, sf001).toPandas()
    sets = {a: set(g.corridor) for a, g in backfill.groupby("as_of")}
    cuts = sorted(sets)
    expected = set()
    for prev, cur in zip(cuts, cuts[1:]):
        expected |= {(cur, c, "entered") for c in sets[cur] - sets[prev]}
        expected |= {(cur, c, "left") for c in sets[prev] - sets[cur]}
    got = {(r.as_of, r.corridor, r.change) for r in CY.membership_changes(
        Q.index_backfill(spark, sf001)).collect()}
    assert got == expected


def exact_quantile(values, q):
    s = sorted(values)
    return s[max(0, math.ceil(q * len(s)) - 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_density_quartiles_within_one_percent_rank(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = {r.corridor: r for r in Q.density_quartiles(spark, tables_dir).collect()}
    top = {r.corridor for r in Q.top_corridors(spark, tables_dir).collect()}
    rows = FX.corridor_rows(freight_extract(spark, tables_dir)) \
        .where(F.col("kg").isNotNull() & (F.col("trips") > 0)) \
        .select("corridor", (F.col("kg") / 1000 / F.col("trips")).alias("t")).toPandas()
    by = {c: list(g.t) for c, g in rows.groupby("corridor") if c in top}
    assert set(got) == set(by)
    for c, values in by.items():
        assert got[c].n == len(values)
        for q, v in ((0.25, got[c].p25), (0.5, got[c].p50), (0.75, got[c].p75)):
            lo = exact_quantile(values, max(q - 0.01, 0.0))
            hi = exact_quantile(values, min(q + 0.01, 1.0))
            assert lo <= v <= hi


def test_rate_matrix_holds_the_kept_rates(spark, sf001):
    wide = Q.rate_matrix(spark, sf001).toPandas().set_index("month")
    long = Q.kept_panel(spark, sf001).toPandas()
    assert set(wide.columns) == set(long.corridor)
    for r in long.itertuples():
        cell = wide.loc[r.month, r.corridor]
        assert (cell is None and r.rate is None) or cell == pytest.approx(r.rate)
    assert wide.notna().sum().sum() == long.rate.notna().sum()


def test_index_document_matches_the_snapshot(spark, sf001):
    import json
    doc = json.loads(Q.index_document(spark, sf001).first().body)
    snap = {r.corridor: r for r in Q.latest_snapshot(spark, sf001).collect()}
    assert set(doc["corredores"]) == set(snap)
    assert doc["corredores_excluidos_por_volatilidad"] == sorted(
        r.corridor for r in Q.volatile_corridors(spark, sf001).collect())
    for c, fields in doc["corredores"].items():
        assert fields["flete_ton_km"] == snap[c].rate and fields["viajes"] == snap[c].trips
        assert "z_sombra" in fields  # a missing score is written as null, not dropped
