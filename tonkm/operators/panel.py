"""The index panel: top membership, log changes, volatility, market factor, residuals.

All inputs are cells of at most ``top_n`` corridors per scope, so every frame
here is bounded by ``top_n × months`` rows per scope whatever the size of the
fact table.

Log changes are taken between consecutive *panel periods* (months in which any
dense corridor has a cell). A month absent for every corridor is bridged; a
month missing for one corridor voids that corridor's change then and at the
next period. To get exactly that, the cells are laid out as the wide panel
(one row per period, one column per top-corridor rank) and unpivoted back, so
every dense corridor has a row in every panel period, present or not, and a
plain ``lag`` over the corridor's rows looks at the previous panel period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonkm.config import IndexConfig


def top_members(cells: DataFrame, cfg: IndexConfig = IndexConfig(),
                by: Sequence[str] = ()) -> DataFrame:
    """The top corridors of each scope with their rank, trips, density and light flag.

    One aggregation of the cells gives each corridor's whole-history trips and
    kilograms. Output: that of ``rank_members``.
    """
    return rank_members(cells.groupBy(*by, "corridor").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("kg").alias("kg")), cfg, by)


def rank_members(totals: DataFrame, cfg: IndexConfig = IndexConfig(),
                 by: Sequence[str] = ()) -> DataFrame:
    """The first ``top_n`` corridors of each scope by total trips.

    ``totals`` has one row (by…, corridor, trips, kg) per corridor. Ties go by
    label, ascending by code point. The row-number filter lets Spark keep only
    ``top_n`` per task before the final exchange. A corridor with zero trips has
    no density and is never light. Output: by…, rank, corridor, trips, density, light.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("trips"), F.asc("corridor"))
    density = F.try_divide(F.col("kg") / 1000, F.col("trips"))
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= cfg.top_n)
        .select(*by, F.col("rank").cast("int").alias("rank"), "corridor", "trips",
                density.alias("density"),
                F.coalesce(density < cfg.min_density, F.lit(False)).alias("light"))
    )


def scored_changes(grid: DataFrame, cfg: IndexConfig = IndexConfig(),
                   by: Sequence[str] = ()) -> DataFrame:
    """Log changes of the grid with each corridor's volatility, the factor and residuals.

    Output: by…, month, corridor, log_change, volatility, volatile, factor,
    residual. Volatile corridors keep their changes but take no part in the
    factor and have no residual.

    Two passes: one partitioned by corridor (the change and the volatility,
    which ignores the all-null periods dropped next) and one partitioned by
    period (dropping periods without any change, and the factor).
    """
    corridor = Window.partitionBy(*by, "corridor")
    period = Window.partitionBy(*by, "month")
    log_rate = F.when(F.col("rate") > 0, F.ln("rate"))
    change = log_rate - F.lag(log_rate).over(corridor.orderBy("month"))
    volatile = F.coalesce(F.col("volatility") > cfg.max_volatility, F.lit(False))
    kept_change = F.when(~F.col("volatile"), F.col("log_change"))
    cols = [*by, "month", "corridor", "log_change", "volatility", "volatile"]
    return (
        grid.select(*by, "month", "corridor", change.alias("log_change"))
        .select("*", F.stddev_samp("log_change").over(corridor).alias("volatility"))
        .select("*", volatile.alias("volatile"), F.count("log_change").over(period).alias("_n"))
        .select("*", F.median(kept_change).over(period).alias("factor"))
        .where(F.col("_n") > 0)
        .select(*cols, "factor", (kept_change - F.col("factor")).alias("residual"))
    )


def panel_grid(dense_cells: DataFrame, dense: DataFrame, top_n: int,
               by: Sequence[str] = ()) -> DataFrame:
    """One row per panel period and dense corridor, with the cell's rate or null.

    ``dense_cells`` carries each corridor's ``rank`` in the top list, used as the
    wide panel's column; ``dense`` lists (by…, rank, corridor) of the dense
    corridors and names the columns back.
    """
    slots = list(range(1, top_n + 1))
    wide = dense_cells.groupBy(*by, "month").pivot("rank", slots).agg(F.max("rate"))
    long = wide.unpivot([*by, "month"], [str(s) for s in slots], "slot", "rate") \
        .withColumn("rank", F.col("slot").cast("int")).drop("slot")
    return long.join(F.broadcast(dense.select(*by, "rank", "corridor")), [*by, "rank"], "inner")


def market_factor(resid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per period: the market-wide move (the same on every row of a period)."""
    return resid.groupBy(*by, "month").agg(F.max("factor").alias("factor"))


def rate_matrix(kept_panel: DataFrame, corridors: Sequence[str]) -> DataFrame:
    """Wide month × corridor matrix of rates; empty where a corridor lacks a month.

    ``corridors`` is the kept list (at most ``top_n`` names), given so the pivot
    needs no extra pass to find its columns.
    """
    return (
        kept_panel.groupBy("month").pivot("corridor", list(corridors)).agg(F.max("rate"))
        .orderBy("month")
    )


def market_index_level(factor: DataFrame, by: Sequence[str] = (), base: float = 100.0) -> DataFrame:
    """The market factor chained into an index level: ``base`` before the first change.

    level(p) = base × exp(Σ factors up to p); a period without a factor keeps
    the previous level. Output: by…, month, factor, level. The running sum is a
    window over the periods of a scope, which number the months of history.
    """
    running = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return factor.select(*by, "month", "factor",
                         (F.lit(base) * F.exp(F.sum(F.coalesce("factor", F.lit(0.0))).over(running))).alias("level"))
