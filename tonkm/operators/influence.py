"""How much a single corridor moves the market factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def factor_influence(changes: DataFrame) -> DataFrame:
    """Each change with the market factor and what the factor would be without its corridor.

    ``changes`` has rows (month, corridor, log_change, factor) of the kept corridors, so
    a month holds at most as many as the index follows. The factor is the month's median:
    without one of its sorted values, those behind it move up by one place. A corridor
    that is alone in its month leaves no factor. Missing changes take no part.
    """
    month = Window.partitionBy("month")
    place = F.row_number().over(month.orderBy("log_change", "corridor"))
    ranked = changes.where("log_change is not null").select(
        "month", "corridor", "log_change", "factor", place.alias("_place"), F.array_sort(F.collect_list("log_change").over(month)).alias("_all"))
    others = F.size("_all") - 1

    def other(n):
        return F.get("_all", F.when(n < F.col("_place"), n - 1).otherwise(n).cast("int"))

    without = F.when(others > 0, (other(F.floor((others + 1) / 2)) + other(F.floor(others / 2) + 1)) / 2)
    return ranked.select("month", "corridor", "log_change", "factor", without.alias("factor_without")) \
        .withColumn("influence", F.col("factor") - F.col("factor_without"))
