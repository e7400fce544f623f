"""Shadow-mode robust score of each corridor's residual against its own past.

For corridor c and period t the history is c's residuals at all earlier
periods (t excluded). With at least ``min_history`` non-null values:

    median_before = median(history)
    mad_before    = median(|h − median(history)|)      recomputed for every t
    z             = z_scale × (residual − median_before) / max(mad_before, mad_floor)

Under the ``propagate`` gap policy one missing residual in the history voids
the MAD (and the score) from the next period on; ``skip`` ignores missing
values. The floor never fills a missing MAD. The frame only looks backwards,
so a later period never changes an earlier score.

The history is a window frame over the corridor's rows, so its size is the
number of periods (hundreds at most) and corridors are scored in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonkm.config import IndexConfig
from tonkm.functions.numbers import sorted_median


def robust_scores(resid: DataFrame, cfg: IndexConfig = IndexConfig(),
                  by: Sequence[str] = ()) -> DataFrame:
    """Add median_before, mad_before, mad_skip, z (propagate) and z_skip to residual rows."""
    history = Window.partitionBy(*by, "corridor").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, -1)
    enough = F.size("_hist") >= cfg.min_history
    complete = F.col("_n_all") == F.size("_hist")
    floor = F.lit(cfg.mad_floor)

    def score(mad: Column) -> Column:
        return F.when(
            F.col("residual").isNotNull() & F.col("median_before").isNotNull() & mad.isNotNull(),
            cfg.z_scale * (F.col("residual") - F.col("median_before")) / F.greatest(mad, floor),
        )

    # A few projections instead of one per column: each DataFrame step is
    # analysed on the driver, and the optimizer collapses them anyway. The
    # history is sorted once and its deviations once, so each median is two
    # element lookups.
    history_cols = resid.select(
        "*",
        F.collect_list("residual").over(history).alias("_hist"),
        F.count(F.lit(1)).over(history).alias("_n_all"),
    )
    sorted_hist = F.array_sort(F.filter("_hist", lambda v: v.isNotNull()))
    with_median = history_cols.select("*", sorted_hist.alias("_sorted")) \
        .select("*", F.when(enough, sorted_median(F.col("_sorted"))).alias("median_before"))
    deviations = F.array_sort(F.transform("_sorted", lambda h: F.abs(h - F.col("median_before"))))
    with_mad = with_median.select("*", F.when(enough, sorted_median(deviations)).alias("mad_skip"))
    mad_before = F.when(complete, F.col("mad_skip"))
    return with_mad.select(
        *resid.columns, "median_before", "mad_skip", mad_before.alias("mad_before"),
        score(mad_before).alias("z"), score(F.col("mad_skip")).alias("z_skip"),
    )


def index_score(scores: DataFrame, cfg: IndexConfig) -> DataFrame:
    """Pick the score of the configured gap policy as ``z``."""
    if cfg.gap_policy == "skip":
        return scores.withColumn("z", F.col("z_skip"))
    return scores
