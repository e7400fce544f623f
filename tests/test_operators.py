"""Hand-computed cases for every boundary and trap of the index and bulletin rules.

All rows here are invented for the tests.
"""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tonkm.config import BulletinConfig, IndexConfig, IngestConfig
from tonkm.functions import describe as W
from tonkm.functions import numbers as N
from tonkm.functions import text as TX
from tonkm.operators import bulletin as B
from tonkm.operators import facts as FX
from tonkm.operators import panel as P
from tonkm.operators import quality as Q
from tonkm.operators.cells import aggregate_cells
from tonkm.operators.robust import robust_scores
from tonkm.plans import index as IX
from tonkm.schema import EXTRACT_SCHEMA
from tonkm.sources import index_docs as D
from tonkm.sources import workbooks as WB
from tonkm.sources.extracts import with_period


def one_col(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def col_values(df, name):
    return [r[name] for r in df.collect()]


# ---------------------------------------------------------------- scalar functions

def test_round_exact_is_half_even_on_the_binary_value(spark):
    df = one_col(spark, [0.15, 0.25, 0.35, 2.675, 2.5, -0.04, None])
    got = df.select(N.round_exact("x", 1).alias("r1"), N.round_exact("x", 2).alias("r2"),
                    N.round_exact("x", 0).alias("r0")).collect()
    assert [r.r1 for r in got[:3]] == [0.1, 0.2, 0.3]
    assert got[3].r2 == 2.67
    assert got[4].r0 == 2.0
    assert got[5].r1 == 0.0 and math.copysign(1, got[5].r1) == 1.0  # no negative zero
    assert got[6].r1 is None


def test_describe_move_and_vs_market(spark):
    df = one_col(spark, [2.9, 3.0, -8.5, None, 12.5])
    got = df.select(W.describe_move("x").alias("m"), W.describe_vs_market("x").alias("v")).collect()
    assert [r.m for r in got] == ["estable", "subió 3%", "bajó 8%", None, "subió 12%"]
    assert [r.v for r in got] == ["igual que el promedio", "3% más que el promedio",
                                  "8% menos que el promedio", None, "12% más que el promedio"]


@pytest.mark.parametrize("place,short,table", [
    ("SANTA MARTA MAGDALENA", "Santa", "Santa Marta"),
    ("BOGOTA BOGOTA D. C.", "Bogota", "Bogota Bogota D."),
    ("SANTA FE DE LOS ANDES ALTIPLANO D. C.", "Santa", "Santa Fe De Los Andes Altiplano D."),
    ("PUERTO-CLARO LITORAL", "Puerto-Claro", "Puerto-Claro"),
    ("ÑARIGUA", "Ñarigua", "Ñarigua"),
    ("ORTEGAL", "Ortegal", "Ortegal"),
    ("DOBLE  ESPACIO", "Doble", "Doble "),
    ("FINAL ", "Final", "Final"),
])
def test_place_forms(spark, place, short, table):
    row = spark.createDataFrame([(place,)], "p string").select(
        TX.short_place("p").alias("s"), TX.table_place("p").alias("t")).first()
    assert (row.s, row.t) == (short, table)


def test_money_count_and_periods(spark):
    df = spark.createDataFrame([(1234.5, 4063, 202607), (None, None, None)], "r double, n long, m int")
    got = df.select(N.format_money("r").alias("c"), N.format_count("n").alias("t"),
                    N.month_text("m").alias("p")).collect()
    assert (got[0].c, got[0].t, got[0].p) == ("$1,234", "4,063", "2026-07")
    assert (got[1].c, got[1].t, got[1].p) == (None, None, None)


def test_sorted_median(spark):
    df = spark.createDataFrame([([0.01, 0.02, 0.04, 0.50],), ([3.0, 1.0, 2.0],), ([],)], "a array<double>")
    got = col_values(df.select(N.sorted_median(F.array_sort(F.filter("a", lambda v: v.isNotNull()))).alias("m")), "m")
    assert got[0] == pytest.approx(0.03) and got[1] == 2.0 and got[2] is None


def test_sorted_median_matches_sorting_by_hand(spark):
    arrays = [[None, 4.0, None, 1.0], [None], [5.0], [2.0, -1.0, 2.0, 7.0, -3.0, 0.5], [1.0, 1.0]]
    df = spark.createDataFrame([(a,) for a in arrays], "a array<double>")
    got = col_values(df.select(N.sorted_median(F.array_sort(F.filter("a", lambda v: v.isNotNull()))).alias("m")), "m")

    def by_hand(values):
        v = sorted(x for x in values if x is not None)
        if not v:
            return None
        mid = len(v) // 2
        return v[mid] if len(v) % 2 else (v[mid - 1] + v[mid]) / 2

    assert got == [by_hand(a) for a in arrays]
    sorted_got = col_values(df.select(N.sorted_median(F.array_sort(F.filter("a", lambda x: x.isNotNull())))
                                      .alias("m")), "m")
    assert sorted_got == got


# ---------------------------------------------------------------- eligibility and cells

def fact(month=202401, vehicle="Tractocamión 3S3", o=1, on="A X", d=2, dn="B Y", trips=10,
         kg=300000.0, km=400.0, paid=1.0e6, zero=0, liquid=0):
    return (month, vehicle, o, on, d, dn, "000001", "CARGA", trips, kg, km, paid, zero, liquid, 0.0, 0.0, 0.0)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def test_eligibility_boundaries(spark):
    rows = [
        fact(km=200.0),                      # kept: km >= 200
        fact(km=199.0),                      # dropped
        fact(vehicle=None),                  # dropped: a null vehicle fails
        fact(o=None),                        # kept: a missing code keeps the row
        fact(o=5, d=5),                      # dropped: same codes
        fact(vehicle="TRACTO-CAMIÓN 3S3"),   # dropped: not 'tractocam'
        fact(vehicle="TRACTOCAMION 3S2  "),  # kept: case and trailing spaces do not matter
        fact(vehicle="Tractocamión"),  # kept: decomposed accent after 'tractocami'
        fact(zero=1),                        # dropped: one zero-value trip drops the row
        fact(liquid=1),                      # dropped
        fact(paid=0.0),                      # dropped
        fact(paid=None),                     # dropped: a null fails its test
        fact(kg=None, trips=None),           # kept: no condition on kg or trips
    ]
    kept = FX.eligible_rows(facts_df(spark, rows), IndexConfig())
    assert kept.count() == 5


def test_rate_is_not_paid_over_tonne_km(spark):
    rows = [fact(paid=6_000_000.0, kg=30_000.0, km=400.0), fact(paid=3_000_000.0, kg=10_000.0, km=600.0)]
    cells = aggregate_cells(FX.corridor_rows(facts_df(spark, rows)))
    assert cells.first().rate == pytest.approx(450.0)


def test_null_name_has_no_corridor(spark):
    rows = [fact(on=None), fact()]
    labels = FX.corridor_labels(FX.corridor_rows(facts_df(spark, rows)))
    assert [(r.corridor, r.rows) for r in labels.collect()] == [("A X → B Y", 1)]


def test_zero_kg_cell_has_no_rate(spark):
    cells = aggregate_cells(FX.corridor_rows(facts_df(spark, [fact(kg=0.0, trips=0)])))
    row = cells.first()
    assert row.rate is None and row.density is None and row.trips == 0


def test_light_boundary(spark):
    rows = [fact(dn="HEAVY Z", trips=1, kg=10_000.0), fact(dn="LIGHT Z", trips=1, kg=9_999.0),
            fact(dn="EMPTY Z", trips=0, kg=5_000.0)]
    ix = IX.build_index(FX.corridor_rows(facts_df(spark, rows)), IndexConfig())
    assert [r.corridor for r in ix.light.collect()] == ["A X → LIGHT Z"]


def test_top_ties_break_by_label(spark):
    rows = [fact(dn=f"D{i} Z", trips=5) for i in range(5)]
    ix = IX.build_index(FX.corridor_rows(facts_df(spark, rows)), IndexConfig(top_n=3))
    assert [r.corridor for r in ix.top.orderBy("rank").collect()] == ["A X → D0 Z", "A X → D1 Z", "A X → D2 Z"]


# ---------------------------------------------------------------- panel

def grid_of(spark, rates):
    """rates: {corridor: {month: rate}} → dense cells with ranks and the dense list."""
    names = sorted(rates)
    cells = [(m, c, r, names.index(c) + 1) for c in names for m, r in rates[c].items()]
    dense_cells = spark.createDataFrame(cells, "month int, corridor string, rate double, rank int")
    dense = spark.createDataFrame([(i + 1, c) for i, c in enumerate(names)], "rank int, corridor string")
    return P.panel_grid(dense_cells, dense, len(names))


def test_missing_month_voids_that_change_and_the_next(spark):
    e = math.e
    grid = grid_of(spark, {"a": {1: 1.0, 2: e, 3: e * e, 4: e ** 3}, "b": {1: 1.0, 3: e, 4: e * e}})
    ch = {(r.month, r.corridor): r.log_change for r in P.scored_changes(grid).collect()}
    assert ch[(3, "b")] is None and ch[(2, "b")] is None
    assert ch[(4, "b")] == pytest.approx(1.0)
    assert ch[(3, "a")] == pytest.approx(1.0)


def test_month_missing_everywhere_is_bridged(spark):
    e = math.e
    grid = grid_of(spark, {"a": {1: 1.0, 3: e}, "b": {1: 1.0, 3: e * e}})
    rows = P.scored_changes(grid).collect()
    assert sorted((r.month, r.corridor, round(r.log_change, 9)) for r in rows) == [(3, "a", 1.0), (3, "b", 2.0)]


def test_volatility_and_factor(spark):
    e = math.e
    # 'v' changes by +0.15 then -0.15: sample deviation 0.212 > 0.20, volatile.
    # 'k1'..'k4' change by 0.01, 0.02, 0.04, 0.50 in month 2: factor 0.03.
    rates = {"v": {1: 1.0, 2: e ** 0.15, 3: 1.0}}
    for name, c in (("k1", 0.01), ("k2", 0.02), ("k3", 0.04), ("k4", 0.50)):
        rates[name] = {1: 1.0, 2: e ** c}
    rows = {(r.month, r.corridor): r for r in P.scored_changes(grid_of(spark, rates)).collect()}
    assert rows[(2, "v")].volatility == pytest.approx(0.2121320, rel=1e-6)
    assert rows[(2, "v")].volatile and rows[(2, "v")].residual is None
    assert rows[(2, "k1")].factor == pytest.approx(0.03)
    assert not rows[(2, "k4")].volatile  # a single non-zero change is not volatile


def residual_rows(spark, values):
    rows = [(m + 1, "c", v) for m, v in enumerate(values)]
    return spark.createDataFrame(rows, "month int, corridor string, residual double")


def last_scores(spark, values):
    out = robust_scores(residual_rows(spark, values), IndexConfig()).orderBy("month").collect()
    return out[-1]


def test_robust_score_cases(spark):
    alt5 = [0.05, -0.05] * 6
    assert last_scores(spark, alt5 + [0.10]).z == pytest.approx(1.349)
    alt1 = [0.01, -0.01] * 6
    assert last_scores(spark, alt1 + [0.10]).z == pytest.approx(3.3725)
    assert last_scores(spark, alt5[:11] + [0.10]).z is None
    gap = alt5[:6] + [None] + alt5[6:] + [0.10]
    last = last_scores(spark, gap)
    assert last.z is None and last.z_skip == pytest.approx(1.349)


def test_later_residuals_never_change_an_earlier_score(spark):
    base = [0.05, -0.05] * 6 + [0.10, 0.02]
    early = robust_scores(residual_rows(spark, base), IndexConfig()).where("month = 13").first().z
    later = robust_scores(residual_rows(spark, base + [5.0, -7.0]), IndexConfig()) \
        .where("month = 13").first().z
    assert early == pytest.approx(later)


# ---------------------------------------------------------------- workbook checks

def decoded_case(spark, cells_rows, headers=None, file_month=202607):
    """Invented sheet rows of one workbook, given as dicts of header → text."""
    from tonkm.schema import REQUIRED_HEADERS
    headers = headers or list(REQUIRED_HEADERS)
    files = spark.createDataFrame([("EstadisticasRNDC_%d.xlsx" % file_month, headers)],
                                  "file_name string, headers array<string>")
    rows = spark.createDataFrame(
        [(i, files.first().file_name, [r.get(h) for h in headers]) for i, r in enumerate(cells_rows)],
        "row_id long, file_name string, cells array<string>")
    accepted = WB.accepted_files(files.withColumn("folder", F.lit("crudo/")))
    decoded = WB.decode_rows(rows, WB.header_positions(accepted))
    return Q.file_stats(decoded, accepted)


def good_row(**over):
    row = {"MES": "202607", "KILOGRAMOS": "1000", "VIAJESTOTALES": "1", "KILOMETROS": "300",
           "VALORESPAGADOS": "5", "VIAJESVALORCERO": "0", "VIAJESLIQUIDOS": "0", "GALONES": "0",
           "MERCANCIA": "CARGA"}
    row.update(over)
    return row


def status(spark, rows, min_rows=1, headers=None):
    stats = decoded_case(spark, rows, headers)
    return Q.ingest_status(stats, IngestConfig(min_rows=min_rows)).first()


def test_min_rows_boundary(spark):
    assert status(spark, [good_row()] * 3, min_rows=3).status == "written"
    assert status(spark, [good_row()] * 2, min_rows=3).failed_check == "min_rows"
    assert status(spark, [], min_rows=3).failed_check == "min_rows"


def test_numeric_and_negative_checks(spark):
    assert status(spark, [good_row(KILOGRAMOS="abc")]).failed_check == "numeric"
    assert status(spark, [good_row(KILOGRAMOS="12.500,5")]).failed_check == "numeric"
    assert status(spark, [good_row(KILOGRAMOS="-1")]).failed_check == "non_negative"
    assert status(spark, [good_row(KILOGRAMOS=None), good_row(KILOGRAMOS=" "),
                          good_row(KILOGRAMOS="NA"), good_row(KILOGRAMOS="N/A")]).status == "written"
    assert status(spark, [good_row(KILOGRAMOSREGRESO="-1")]).status == "written"


def test_single_month_check(spark):
    assert status(spark, [good_row(), good_row(MES="202606")]).failed_check == "single_month"
    assert status(spark, [good_row(MES="202606")]).failed_check == "single_month"
    assert status(spark, [good_row(MES=None)]).failed_check == "single_month"
    assert status(spark, [good_row(MES=" 202607 ")]).status == "written"


def test_label_share_warns_without_failing(spark):
    one = [good_row(MERCANCIA=None)] + [good_row()] * 9
    two = [good_row(MERCANCIA=None)] * 2 + [good_row()] * 8
    assert not status(spark, one).warning
    s = status(spark, two + [good_row(MERCANCIA=None)])
    assert s.warning and s.status == "written"


def test_required_columns_and_renamed_header(spark):
    from tonkm.schema import REQUIRED_HEADERS
    headers = ["KILOGRAMOS NETOS" if h == "KILOGRAMOS" else h for h in REQUIRED_HEADERS] + ["EXTRA"]
    stats = decoded_case(spark, [good_row()], headers)
    got = Q.check_required_columns(stats).first()
    assert got.missing == ["KILOGRAMOS"] and not got.passed


def test_file_names(spark):
    files = spark.createDataFrame(
        [("EstadisticasRNDC_202607.xlsx",), ("EstadisticasRNDC_202607 (1).xlsx",),
         ("estadisticasrndc_202607.xlsx",), ("EstadisticasRNDC_2026-07.xlsx",), ("leame.txt",)],
        "file_name string")
    got = {r.file_name: (r.accepted, r.month) for r in WB.discover_files(files).collect()}
    assert got == {"EstadisticasRNDC_202607.xlsx": (True, 202607),
                   "EstadisticasRNDC_202607 (1).xlsx": (False, None),
                   "estadisticasrndc_202607.xlsx": (False, None),
                   "EstadisticasRNDC_2026-07.xlsx": (False, None)}


def test_invalid_month_fails_the_load(spark):
    good = with_period(facts_df(spark, [fact(month=202412)])).first()
    assert good.period == date(2024, 12, 1)
    with pytest.raises(Exception):
        with_period(facts_df(spark, [fact(month=202413)])).collect()


# ---------------------------------------------------------------- bulletin

def document(spark, name, factor, corridors, month="2026-07"):
    """An invented index document as archived JSON text."""
    import json
    body = json.dumps({"mes_analizado": month, "meses_disponibles": 26,
                       "corredores_excluidos_por_volatilidad": [], "factor_comun_pct": factor,
                       "detección": "nota", "corredores": corridors}, ensure_ascii=False, indent=2)
    return (name, body)


def docs_df(spark, docs):
    return spark.createDataFrame(docs, "file_name string, body string")


def entry_fields(rate, change, residual, trips, density=None):
    d = {"flete_ton_km": rate, "variacion_pct": change, "residuo_pct": residual, "viajes": trips,
         "z_sombra": None}
    if density is not None:
        d["densidad"] = density
    return d


def test_headline_verb_follows_residual(spark):
    docs = docs_df(spark, [document(spark, "indice_202607.json", -12.0, {
        "CARTAGENA BOLIVAR → PASTO NARIÑO": entry_fields(412.3, -2.0, 10.0, 640, 29.4)})])
    snap = D.index_snapshots(docs)
    h = B.headline(D.document_heads(docs), B.pick_headline(snap)).first().headline
    assert h == "Cartagena–Pasto subió 2% mientras el mercado se movió bajó 12%"


def test_stable_market_without_supported_movers_has_a_calm_headline(spark):
    # Made-up rows: every strong mover is one trip short of support, or just under the load bound.
    corr = {
        "PUERTO NUEVO X → VILLA ALTA Y": entry_fields(150.0, 31.0, 31.0, 2000, 11.99),
        "A2 X → B2 Y": entry_fields(151.0, -27.0, -27.0, 499, 18.0),
        "A3 X → B3 Y": entry_fields(152.0, 2.0, 2.0, 1000, 18.0),
    }
    docs = docs_df(spark, [document(spark, "indice_203101.json", 0.2, corr, "2031-01")])
    snap, heads = D.index_snapshots(docs), D.document_heads(docs)
    assert B.headline(heads, B.pick_headline(snap)).first().headline == \
        "El costo de transportar carga se mantuvo estable este mes"
    assert B.count_highlights(snap, heads).first().highlights == 0
    assert B.month_summary(heads, B.count_highlights(snap, heads)).first().summary.endswith(
        ", y ningún corredor importante se salió de ese patrón.")


@pytest.mark.parametrize("last", [entry_fields(90.0, 40.0, 39.0, 800, 11.0),
                                  entry_fields(90.0, 7.0, 7.9, 800, 16.0)])
def test_largest_supported_mover_leads_and_highlights_are_counted(spark, last):
    corr = {
        "PUERTO NUEVO COSTA → VILLA ALTA SIERRA D. C.": entry_fields(1033.0, -41.0, -44.0, 7777, 16.0),
        "C1 X → D1 Y": entry_fields(88.0, 35.0, 32.0, 555, 12.0),
        "C2 X → D2 Y": entry_fields(89.0, 11.0, 8.0, 500, 16.0),
        "C3 X → D3 Y": last,
    }
    docs = docs_df(spark, [document(spark, "indice_203102.json", 3.0, corr, "2031-02")])
    snap, heads = D.index_snapshots(docs), D.document_heads(docs)
    assert B.pick_headline(snap).first().corridor == "PUERTO NUEVO COSTA → VILLA ALTA SIERRA D. C."
    assert B.count_highlights(snap, heads).first().highlights == 3
    table = B.bulletin_table(snap).where("rank = 1").first()
    assert (table.route, table.cost, table.change, table.vs_market, table.trips) == \
        ("Puerto Nuevo → Villa Alta Sierra D.", "$1,033", "bajó 41%", "44% menos que el promedio", "7,777")


def test_nan_and_absent_density_and_fallback(spark):
    docs = docs_df(spark, [("indice_202601.json", """{
      "mes_analizado": "2026-01", "meses_disponibles": 18, "corredores_excluidos_por_volatilidad": [],
      "factor_comun_pct": 5.0, "detección": "x",
      "corredores": {"A X → B Y": {"flete_ton_km": 10.0, "variacion_pct": NaN, "residuo_pct": NaN,
                                   "viajes": 900, "z_sombra": null},
                     "C X → D Y": {"flete_ton_km": 10.0, "variacion_pct": 1.0, "residuo_pct": 9.0,
                                   "viajes": 100, "z_sombra": null}}}""")])
    snap = D.index_snapshots(docs)
    rows = {r.corridor: r for r in snap.collect()}
    assert rows["A X → B Y"].change_pct is None and rows["A X → B Y"].density is None
    flags = {r.corridor: r.eligible for r in B.headline_eligible(snap).collect()}
    assert flags == {"A X → B Y": True, "C X → D Y": False}
    # The only eligible corridor has no residual, so there is no headline corridor.
    assert B.pick_headline(snap).count() == 0
    ranks = {r.corridor: r.rank for r in B.rank_movers(snap).collect()}
    assert ranks == {"C X → D Y": 1, "A X → B Y": 2}


def test_bulletin_text_layout(spark):
    docs = docs_df(spark, [document(spark, "indice_202607.json", 1.2, {
        "A X → B Y": entry_fields(1234.0, 4.0, 3.0, 4063, 25.0)})])
    from tonkm.plans.bulletin import bulletins
    text = bulletins(docs, date(2026, 8, 8), BulletinConfig()).first().text
    lines = text.split("\n")
    assert lines[2] == "*Generado el 2026-08-08. Fuente: RNDC (Ministerio de Transporte), 26 meses de datos.*"
    assert lines[3] == "" and lines[5] == ""
    assert lines[-1] == "| A → B | $1,234 | subió 4% | 3% más que el promedio | 4,063 |"
    assert lines[6].startswith("| Corredor |") and lines[7] == "|---|---:|---:|---:|---:|"
