"""Exact order statistics of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonkm.sources.workspace import materialize


def group_medians(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """keys…, median: the exact median of ``value`` per group; an even count averages the middle two.

    Equal values are counted first. Then the values are dealt to tasks by range, so a
    group with a large share of all rows lies in many ranges. The ranges' counts tell
    which of them hold the middle, and only their values are ranked. Keys and values
    must not be null.
    """
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    dealt = materialize(counted.repartitionByRange(*keys, value).select("*", F.spark_partition_id().alias("_range")))
    group = Window.partitionBy(*keys)
    spans = dealt.groupBy(*keys, "_range").agg(F.sum("_n").alias("_in")).select(
        *keys, "_range", F.sum("_in").over(group).alias("_all"), F.sum("_in").over(group.orderBy("_range")).alias("_to"), "_in")
    low, high = F.expr("(_all + 1) div 2"), F.expr("_all div 2 + 1")
    middle = spans.where((F.col("_to") >= low) & (F.col("_to") - F.col("_in") < high))
    rank = F.col("_to") - F.col("_in") + F.sum("_n").over(Window.partitionBy(*keys, "_range").orderBy(value))
    ranked = dealt.join(middle, [*keys, "_range"]).select(*keys, value, "_all", rank.alias("_rank"))
    return ranked.groupBy(*keys).agg(
        ((F.min(F.when(F.col("_rank") >= low, F.col(value))) + F.min(F.when(F.col("_rank") >= high, F.col(value)))) / 2).alias("median"))
