"""Market queries over a table folder holding ``freight_extract``: prices like for like, costs, empty runs, precision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IndexConfig
from tonkm.operators import breaks, costs, effects, influence, precision, returns
from tonkm.operators import facts as FX
from tonkm.operators.cells import aggregate_cells
from tonkm.plans import cycle as CY
from tonkm.plans import index as IX
from tonkm.plans import loads as LD
from tonkm.sources.tables import freight_extract
from tonkm.sources.workspace import materialize, new_run_dir


def like_for_like_index(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Monthly price index over all corridors and goods, each good on each corridor compared with itself."""
    rows = FX.corridor_rows(freight_extract(spark, tables_dir), cfg).where("cargo_code is not null")
    cells = aggregate_cells(rows, ("cargo_code",)).where("rate > 0 and trips <> 0")
    return effects.like_for_like_index(materialize(cells.select("month", "corridor", "cargo_code", "rate", F.col("trips").alias("weight"))),
                                       ("corridor", "cargo_code"))


def alert_backtest(spark: SparkSession, tables_dir: str, one_in: tuple[int, ...] = (10, 20, 100),
                   cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Alerts replayed month by month with what was known at the time."""
    return CY.alert_backtest(freight_extract(spark, tables_dir), one_in, cfg)


def reference_cost_gap(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """What each route paid per trip, beside the reference cost in force that month."""
    return costs.reference_gap(FX.eligible_rows(freight_extract(spark, tables_dir), cfg))


def move_precision(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Each corridor's monthly change with its standard error."""
    rows = FX.corridor_rows(freight_extract(spark, tables_dir), cfg)
    history = materialize(IX.build_index(rows, cfg).history())
    return precision.move_errors(history, precision.cell_errors(rows, history))


def empty_returns(spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Loaded trips and km of each month, and the least km that trucks must run empty.

    Every place's surplus of trucks goes to ``out_dir/balances``, the empty runs behind
    the totals to ``out_dir/runs``.
    """
    out_dir = out_dir or new_run_dir(spark, "returns")
    articulated = freight_extract(spark, tables_dir).where(FX.vehicle_condition(cfg))
    legs = materialize(returns.loaded_legs(articulated))
    returns.truck_balances(legs).write.parquet(f"{out_dir}/balances")
    runs = returns.empty_runs(legs)
    runs.write.parquet(f"{out_dir}/runs")
    empty = spark.read.schema(runs.schema).parquet(f"{out_dir}/runs").groupBy("month").agg(F.sum(F.col("trips") * F.col("km")).alias("empty_km"))
    loaded = legs.groupBy("month").agg(F.sum("trips").alias("loaded_trips"), F.sum("trip_km").alias("loaded_km"))
    return loaded.join(empty, "month", "left").select("month", "loaded_trips", "loaded_km", F.coalesce("empty_km", F.lit(0.0)).alias("empty_km"))


def corridor_influence(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The market factor of each month beside what it would be without each corridor."""
    return influence.factor_influence(IX.build_index(FX.corridor_rows(freight_extract(spark, tables_dir), cfg), cfg).scores)


def price_breaks(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig(),
                 break_cfg: breaks.BreakConfig = breaks.BreakConfig()) -> DataFrame:
    """Months in which a corridor's price shifted for good against the market, for every corridor.

    The market is the like-for-like index over all corridors; months it can't link are left out.
    """
    cells = aggregate_cells(FX.corridor_rows(freight_extract(spark, tables_dir), cfg)).where("rate > 0 and trips <> 0")
    cells = materialize(cells.select("month", "corridor", "rate", F.col("trips").alias("weight")))
    market = effects.like_for_like_index(cells, ("corridor",)).where("index is not null").select("month", "index")
    against = cells.join(F.broadcast(market), "month").select("month", "corridor", F.ln(F.col("rate") / F.col("index")).alias("value"))
    return breaks.level_breaks(against, "corridor", break_cfg)


def stored_load_quantiles(spark: SparkSession, tables_dir: str, store: str | None = None, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Quartiles of tonnes per trip of every corridor and year, from a store of monthly sketches.

    Months that ``store`` lacks are added first; run it again with the same folder and only new months are read.
    """
    store = store or new_run_dir(spark, "loads")
    LD.add_new_months(freight_extract(spark, tables_dir), store, cfg)
    return LD.load_quartiles(LD.read_load_sketches(spark, store), F.floor(F.col("month") / 100).cast("int")).withColumnRenamed("span", "year")
