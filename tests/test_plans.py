"""Physical-plan properties: pushdown, pruning, one fact scan, no Python evaluation."""

from __future__ import annotations

from datetime import date

from tonkm.catalog import bulletin as B
from tonkm.catalog import index as Q
from tonkm.catalog import ingest as I
from tonkm.config import IndexConfig
from tonkm.operators import facts as FX
from tonkm.operators import panel as P
from tonkm.operators.cells import aggregate_cells
from tonkm.plans.cycle import cells_by_cut, top_by_cut
from tonkm.sources.tables import freight_extract


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    cells = aggregate_cells(FX.corridor_rows(freight_extract(spark, sf001), IndexConfig()))
    plan = plan_text(cells)
    assert plan.count("FileScan parquet") == 1
    for pushed in ("GreaterThan(paid,0.0)", "EqualTo(zero_value_trips,0)", "EqualTo(liquid_trips,0)",
                   "GreaterThanOrEqual(km,200.0)", "IsNotNull(origin_name)"):
        assert pushed in plan, pushed
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    for unused in ("cargo_name", "gallons", "return_km", "return_kg", "cargo_code"):
        assert unused not in read


def test_no_python_in_query_plans(spark, sf001):
    frames = [Q.latest_snapshot(spark, sf001), Q.corridor_status(spark, sf001),
              Q.index_backfill(spark, sf001), I.quality_report(spark, sf001),
              B.bulletin_text(spark, sf001, date(2026, 1, 1)), Q.density_quartiles(spark, sf001)]
    for df in frames:
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_top_corridors_keep_only_the_first_per_task(spark, sf001):
    ix = Q.corridor_index(spark, sf001)
    # The checkpointed membership plan reads the checkpoint, not the facts.
    assert "FileScan parquet" not in plan_text(ix.members)
    # One scope: each task keeps its own top_n before the single-partition merge.
    assert f"TakeOrderedAndProject(limit={ix.cfg.top_n}" in plan_text(P.top_members(ix.cells, ix.cfg))
    # Many scopes: a partial per-scope limit runs before the exchange on the scope key.
    scoped = plan_text(top_by_cut(ix.cells, ix.cfg))
    partial = scoped.index(f"row_number(), {ix.cfg.top_n}, Partial")
    exchange = scoped.index("Exchange hashpartitioning(as_of")
    assert exchange < partial


def test_backfill_expands_only_top_corridors(spark, sf001):
    cells = Q.corridor_index(spark, sf001).cells
    cfg = IndexConfig(top_n=5)
    expanded = cells_by_cut(cells, top_by_cut(cells, cfg))
    months = cells.select("month").distinct().count()
    assert 0 < expanded.count() <= cfg.top_n * months * (months + 1) / 2


def test_quality_checks_are_one_aggregation(spark, sf001):
    plan = plan_text(I.quality_report(spark, sf001))
    assert plan.count("workbook_rows.parquet") == 1
