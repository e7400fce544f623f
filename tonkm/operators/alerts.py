"""Alert thresholds from accumulated shadow scores.

The threshold for ``one_in`` is the smallest score with at most one score in so many
strictly above it. Rises and falls count alike, and equal scores count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def alert_thresholds(scores: DataFrame, one_in: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Per scope and ``one_in``: scores (their number), threshold and alerts (scores above it).

    ``scores`` has a score ``z`` per row, null where there is none. A scope without
    scores has no row. Scores of a scope number top corridors times months at most.
    """
    sizes = scores.where("z is not null").groupBy(*by, F.abs("z").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    scope = Window.partitionBy(*by)
    ranked = sizes.select(*by, "t", F.sum("n").over(scope).alias("scores"),
                          (F.sum("n").over(scope) - F.sum("n").over(scope.orderBy("t"))).alias("above"))
    limits = F.explode(F.array(*[F.lit(n).cast("int") for n in one_in])).alias("one_in")
    return (ranked.select("*", limits).where(F.col("above") * F.col("one_in") <= F.col("scores"))
            .groupBy(*by, "one_in")
            .agg(F.max("scores").alias("scores"), F.min("t").alias("threshold"), F.max("above").alias("alerts")))
