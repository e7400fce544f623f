"""How precise a corridor's monthly change is, judged by leaving out one registry line at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cell_errors(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """month, corridor, rows, variance: the jackknife variance of each cell's log rate.

    ``rows`` are corridor rows, ``cells`` the (month, corridor) cells of interest: at
    most top corridors times months, so they are broadcast. A cell's sums less those of
    one row give the rate without it, so one pass over the rows is enough. The variance
    is null for a single row, or when some rate without a row is missing or not positive.
    """
    names = ("month", "corridor")
    own = rows.join(F.broadcast(cells.select(*names)), list(names), "left_semi").select(
        *names, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("paid", "kg", "km")], F.col("km").isNotNull().cast("int").alias("has_km"))
    sums = own.groupBy(*names).agg(*[F.sum(c).alias(f"_{c}") for c in ("paid", "kg", "km", "has_km")])
    without = lambda c: F.col(f"_{c}") - F.col(c)
    rate = F.try_divide(without("paid"), without("kg") / 1000 * F.try_divide(without("km"), without("has_km")))
    left_out = own.join(F.broadcast(sums), list(names)).select(*names, F.when(rate > 0, F.ln(rate)).alias("v"))
    n = F.count(F.lit(1))
    return left_out.groupBy(*names).agg(
        n.alias("rows"), F.when((n > 1) & (F.count("v") == n), (n - 1) * F.var_pop("v")).alias("variance"))


def move_errors(history: DataFrame, errors: DataFrame) -> DataFrame:
    """Each move of the index history with the rows behind its two cells and its standard error.

    A move compares a cell with the corridor's cell before, which is that of the panel
    period before: otherwise there is no change.
    """
    before = Window.partitionBy("corridor").orderBy("month")
    return history.join(F.broadcast(errors), ["month", "corridor"]).select(
        "month", "corridor", "log_change", "residual", "rows", F.lag("rows").over(before).alias("rows_before"),
        F.sqrt(F.col("variance") + F.lag("variance").over(before)).alias("std_error")).where("log_change is not null")
