"""Index queries over a table folder holding ``freight_extract``.

Each function takes ``(spark, tables_dir)`` plus optional parameters and
returns a lazy DataFrame. Only lists bounded by a parameter (at most ``top_n``
corridor names) are ever brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IndexConfig
from tonkm.functions.numbers import round_exact
from tonkm.operators import facts as FX
from tonkm.operators.cells import aggregate_cells
from tonkm.operators.panel import market_factor
from tonkm.operators.panel import market_index_level as index_level
from tonkm.operators.panel import rate_matrix as wide_rates
from tonkm.operators import profile as PR
from tonkm.plans import cycle as CY
from tonkm.plans import index as IX
from tonkm.sources.tables import freight_extract


def _rows(spark: SparkSession, tables_dir: str, cfg: IndexConfig) -> DataFrame:
    return FX.corridor_rows(freight_extract(spark, tables_dir), cfg)


def corridor_index(spark: SparkSession, tables_dir: str,
                   cfg: IndexConfig = IndexConfig()) -> IX.CorridorIndex:
    """The whole-history corridor index of the folder's extracts."""
    return IX.build_index(_rows(spark, tables_dir, cfg), cfg)


def eligible_rows(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Extract rows the index measures: articulated trucks, declared value, no
    liquids, long distance, different origin and destination."""
    return FX.eligible_rows(freight_extract(spark, tables_dir), cfg)


def corridor_labels(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Each corridor of the eligible rows with its names, rows and trips."""
    return FX.corridor_labels(_rows(spark, tables_dir, cfg))


def match_corridors(spark: SparkSession, tables_dir: str, pattern: str = "SERENA.*SANTA FE",
                    cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Corridors whose label matches ``pattern``, ignoring letter case."""
    return FX.match_corridors(FX.corridor_labels(_rows(spark, tables_dir, cfg)), pattern)


def cell_rates(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Cost per tonne-kilometre of every month and corridor, before any selection."""
    return aggregate_cells(_rows(spark, tables_dir, cfg)).select("month", "corridor", "rate")


def cell_support(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Trips, kilograms and tonnes per trip of every month and corridor."""
    return aggregate_cells(_rows(spark, tables_dir, cfg)) \
        .select("month", "corridor", "trips", "kg", "density")


def rounded_densities(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Monthly tonnes per trip per corridor, rounded as published (1 and 0 places)."""
    return aggregate_cells(_rows(spark, tables_dir, cfg)).where(F.col("density").isNotNull()) \
        .select("month", "corridor", round_exact("density", 1).alias("density_1"),
                round_exact("density", 0).alias("density_0"))


def top_corridors(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The busiest corridors by whole-history eligible trips, which the index follows."""
    ix = corridor_index(spark, tables_dir, cfg)
    return ix.top.select(F.col("rank").cast("int").alias("rank"), "corridor", "trips")


def top_corridor_cells(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Rate and support cells of the busiest corridors."""
    ix = corridor_index(spark, tables_dir, cfg)
    return ix.top_cells.select("month", "corridor", "rate", "trips", "kg", "density")


def light_corridors(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Top corridors carrying under ``min_density`` tonnes per trip over their history."""
    return corridor_index(spark, tables_dir, cfg).light.select("corridor", "density")


def log_changes(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Log change of each dense top corridor's rate between consecutive panel periods."""
    return corridor_index(spark, tables_dir, cfg).changes.select("month", "corridor", "log_change")


def volatile_corridors(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Dense top corridors whose changes vary more than ``max_volatility``."""
    return corridor_index(spark, tables_dir, cfg).volatile.select("corridor", "volatility")


def kept_panel(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Monthly cells of top corridors left after both exclusions."""
    return corridor_index(spark, tables_dir, cfg).kept_panel \
        .select("month", "corridor", "rate", "trips", "kg")


def rate_matrix(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Wide month × corridor matrix of index rates, one column per kept corridor.

    The kept list (at most ``top_n`` names) is collected first to name the columns.
    """
    ix = corridor_index(spark, tables_dir, cfg)
    names = [r.corridor for r in ix.kept.select("corridor").orderBy("corridor").collect()]
    return wide_rates(ix.kept_panel, names)


def market_factor_query(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The market-wide move per period: median log change across kept corridors."""
    return market_factor(corridor_index(spark, tables_dir, cfg).panel).select("month", "factor")


def residuals(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Each kept corridor's change minus the market factor, per period."""
    return corridor_index(spark, tables_dir, cfg).scores \
        .select("month", "corridor", "log_change", "factor", "residual")


def expanding_median(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Median of each corridor's earlier residuals once enough history exists."""
    return corridor_index(spark, tables_dir, cfg).scores.select("month", "corridor", "median_before")


def expanding_mad(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Median absolute deviation of each corridor's earlier residuals around their median."""
    return corridor_index(spark, tables_dir, cfg).scores.select("month", "corridor", "mad_before")


def robust_z(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Shadow-mode robust score; a missing earlier residual voids later scores."""
    return corridor_index(spark, tables_dir, cfg).scores \
        .select("month", "corridor", "residual", F.col("z").alias("z"))


def robust_z_skip(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Robust score that skips missing earlier residuals instead."""
    return corridor_index(spark, tables_dir, cfg).scores \
        .select("month", "corridor", "residual", F.col("z_skip").alias("z"))


def corridor_index_history(spark: SparkSession, tables_dir: str,
                           cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Every kept cell with rate, support, change, factor, residual and score."""
    return corridor_index(spark, tables_dir, cfg).history() \
        .select("month", "corridor", "rate", "trips", "kg", "log_change", "factor", "residual", "z")


def latest_snapshot(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """One row per indexed corridor for the last panel period, rounded as published."""
    return IX.latest_snapshot(corridor_index(spark, tables_dir, cfg))


def corridor_status(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Which top corridors the index keeps, and which it excludes as light or volatile."""
    return IX.corridor_status(corridor_index(spark, tables_dir, cfg))


def index_document(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The index document of the last panel period: month and JSON text."""
    docs = IX.index_document(corridor_index(spark, tables_dir, cfg))
    return docs.select("month", IX.document_json("document").alias("body"))


def route_series(spark: SparkSession, tables_dir: str, pattern: str = "SERENA.*SANTA FE",
                 cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Monthly rate and trips of one route chosen by pattern, pooled over matching rows."""
    return PR.route_series(_rows(spark, tables_dir, cfg), pattern)


def route_distance_check(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Whether each corridor's route distance is constant, as the rate formula assumes."""
    return PR.route_distance_check(_rows(spark, tables_dir, cfg))


def density_quartiles(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Approximate quartiles of per-line tonnes per trip of each top corridor."""
    rows = _rows(spark, tables_dir, cfg)
    ix = IX.build_index(rows, cfg)
    return PR.density_quartiles(rows, ix.top)


def index_backfill(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The index snapshot restated at every month, from extracts up to that month."""
    return CY.index_backfill(freight_extract(spark, tables_dir), cfg)


def membership_changes(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Corridors entering or leaving the published index between restated months."""
    return CY.membership_changes(CY.index_backfill(freight_extract(spark, tables_dir), cfg))


def place_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes registered under more than one name spelling in the extracts."""
    return PR.place_spellings(freight_extract(spark, tables_dir))


def corridor_distance_modes(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Each corridor's usual route distance and how many eligible rows depart from it."""
    return PR.corridor_distance_modes(_rows(spark, tables_dir, cfg))


def market_index_level(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The market-wide move chained into an index level, 100 before the first change."""
    return index_level(market_factor(corridor_index(spark, tables_dir, cfg).panel))
