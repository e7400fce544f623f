"""Row-level operators on extract facts: eligibility and corridor labels.

Everything here is a narrow transformation (filter or projection), so it runs
inside the Parquet scan's stage. The numeric tests reach the scan as pushed
filters; the vehicle regex and the code comparison run right after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonkm.config import IndexConfig
from tonkm.functions.text import corridor_label


def vehicle_condition(cfg: IndexConfig) -> Column:
    """An articulated truck; a null vehicle is none."""
    return F.coalesce(F.col("vehicle_config").rlike("(?iu)" + cfg.vehicle_pattern), F.lit(False))


def eligible_condition(cfg: IndexConfig) -> Column:
    """Articulated truck, declared value, no zero-value or liquid trip, long route,
    and different origin and destination codes (a missing code keeps the row).

    A null in paid, zero_value_trips, liquid_trips or km fails its test; so does a
    null vehicle. There is no condition on kg or trips.
    """
    return (
        vehicle_condition(cfg)
        & (F.col("paid") > 0)
        & (F.col("zero_value_trips") == 0)
        & (F.col("liquid_trips") == 0)
        & (F.col("km") >= cfg.min_km)
        & F.coalesce(F.col("origin_code") != F.col("dest_code"), F.lit(True))
    )


def eligible_rows(facts: DataFrame, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Extract rows the index measures, repeated rows kept, columns unchanged."""
    return facts.where(eligible_condition(cfg))


def with_corridor(facts: DataFrame, name: str = "corridor") -> DataFrame:
    """Add the corridor label ``origin_name → dest_name`` (null if a name is null)."""
    return facts.withColumn(name, corridor_label("origin_name", "dest_name"))


def corridor_rows(facts: DataFrame, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Eligible rows that have a corridor, with the label added.

    Rows with either name null have no corridor and drop out of every grouping
    by corridor; filtering them here lets the scan skip them early.
    """
    named = facts.where(F.col("origin_name").isNotNull() & F.col("dest_name").isNotNull())
    return with_corridor(eligible_rows(named, cfg))


def corridor_labels(rows: DataFrame) -> DataFrame:
    """One row per corridor: its names, eligible row count and trip total.

    Names that hold an arrow themselves can make the same label in two ways. The
    label is the corridor, and it shows the first such pair by code point.
    """
    return (
        rows.groupBy("corridor")
        .agg(F.min(F.struct("origin_name", "dest_name")).alias("pair"),
             F.count(F.lit(1)).alias("rows"), F.sum("trips").alias("trips"))
        .select("corridor", "pair.origin_name", "pair.dest_name", "rows",
                F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"))
    )


def match_corridors(labels: DataFrame, pattern: str) -> DataFrame:
    """Corridors whose label matches a regular expression anywhere, ignoring case."""
    return labels.where(F.col("corridor").rlike("(?iu)" + pattern)) \
        .select("corridor", "rows", "trips")
