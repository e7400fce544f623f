"""What routes paid per trip, against the reference cost in force.

A route is a directed pair of municipality codes. Its reference cost is set per
half-year from what it paid, and comes into force when the next half-year begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonkm.operators.order import group_medians

ROUTE = ("origin_code", "dest_code")


def paid_trips(rows: DataFrame) -> DataFrame:
    """Rows with trips and both codes, with ``per_trip`` and the half-year's number ``half``."""
    half = F.expr("month div 100 * 2 + if(month % 100 > 6, 1, 0)")
    return rows.where("trips > 0 and origin_code is not null and dest_code is not null").select(
        "month", *ROUTE, "trips", "paid", (F.col("paid") / F.col("trips")).alias("per_trip"), half.alias("half"))


def costs_in_force(priced: DataFrame) -> DataFrame:
    """The reference cost in force in each half-year in which a route has rows; null in its first.

    Each such half-year sets a cost itself, so the one in force is that of the route's
    previous half-year with rows.
    """
    set_costs = group_medians(priced, [*ROUTE, "half"], "per_trip")
    before = F.lag("median").over(Window.partitionBy(*ROUTE).orderBy("half"))
    return set_costs.select(*ROUTE, "half", before.alias("reference_cost"))


def reference_gap(rows: DataFrame) -> DataFrame:
    """Per month and route: trips, paid_per_trip, reference_cost, their ratio, and trips paid below it."""
    priced = paid_trips(rows)
    below = F.sum(F.when(F.col("per_trip") < F.col("reference_cost"), F.col("trips")).otherwise(0))
    return (priced.join(costs_in_force(priced), [*ROUTE, "half"])
            .groupBy("month", *ROUTE)
            .agg(F.sum("trips").alias("trips"), (F.sum("paid") / F.sum("trips")).alias("paid_per_trip"),
                 F.max("reference_cost").alias("reference_cost"), below.alias("_below"))
            .select("month", *ROUTE, "trips", "paid_per_trip", "reference_cost",
                    F.try_divide("paid_per_trip", "reference_cost").alias("ratio"),
                    F.when(F.col("reference_cost").isNotNull(), F.col("_below")).alias("trips_below")))
