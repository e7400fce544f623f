"""Monthly corridor cells: the one aggregation over fact rows.

A cell is a (month, corridor) pair, optionally inside a scope such as a
restatement cut. Its cost per tonne-kilometre is

    rate = Σpaid / (Σkg / 1000 × mean(km))

with the mean unweighted over the cell's rows; this is not Σpaid / Σ(t·km).
Rows with missing or zero kg still add their paid to the numerator.

Every later step of the index works on cells, whose number is bounded by
months × corridors and does not grow with the number of fact rows. The
aggregation is fully decomposable (sums and counts), so Spark combines rows
map-side before the shuffle and a corridor holding a large share of all rows
ships one partial row per task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_cells(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sums per (scope…, month, corridor) with the cell's rate and support.

    Output: by…, month, corridor, rate, trips, kg, density, rows, paid, km_mean.
    """
    return finish_cells(cell_sums(rows, by), by)


def cell_sums(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What a cell's figures are made of: paid_sum, kg_sum, km_mean, trips_sum and rows."""
    return rows.groupBy(*by, "month", "corridor").agg(
        F.sum("paid").alias("paid_sum"),
        F.sum("kg").alias("kg_sum"),
        F.avg("km").alias("km_mean"),
        F.sum("trips").alias("trips_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def finish_cells(sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rate, trips, kg and density from a cell's partial sums."""
    paid = F.coalesce(F.col("paid_sum"), F.lit(0.0))
    kg = F.coalesce(F.col("kg_sum"), F.lit(0.0))
    trips = F.coalesce(F.col("trips_sum"), F.lit(0)).cast("long")
    return sums.select(
        *by, "month", "corridor",
        F.try_divide(paid, kg / 1000 * F.col("km_mean")).alias("rate"),
        trips.alias("trips"),
        kg.alias("kg"),
        F.try_divide(kg / 1000, trips).alias("density"),
        F.col("rows"),
        paid.alias("paid"),
        F.col("km_mean"),
    )


def keep_corridors(cells: DataFrame, corridors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells of the listed corridors, with the list's columns (such as rank) added.

    The list is at most ``top_n`` corridors per scope, a bound set by a
    parameter, so it is broadcast.
    """
    return cells.join(F.broadcast(corridors), [*by, "corridor"], "inner")


def drop_corridors(df: DataFrame, corridors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows whose corridor is not listed (the list is bounded by ``top_n`` per scope)."""
    return df.join(F.broadcast(corridors.select(*by, "corridor")), [*by, "corridor"], "left_anti")
