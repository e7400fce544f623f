"""A store of truck loads: one mergeable quantile sketch per month and corridor.

Quartiles of averages are not quartiles of lines, so figures of a longer span can't be
had from stored monthly ones. Sketches can be merged: the history is read once, a new
month adds its own sketches, and any span of months is answered from the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IndexConfig
from tonkm.functions.text import corridor_label
from tonkm.operators import facts as FX
from tonkm.sources.extracts import extract_months
from tonkm.sources.workspace import path_exists

SKETCH_SIZE = 800  # a quantile's rank is off by less than one per cent; smaller groups than this are exact


def write_load_sketches(facts: DataFrame, path: str, cfg: IndexConfig = IndexConfig()) -> None:
    """Store the sketches of the months in ``facts``; other months stay as they are.

    A line's load is its tonnes per trip. Lines that the index doesn't measure or that have
    no load share a null corridor, so every month has a partition, also one without loads.
    """
    load = F.when(F.col("trips") > 0, F.col("kg") / 1000 / F.col("trips"))
    corridor = F.when(FX.eligible_condition(cfg) & load.isNotNull(), corridor_label("origin_name", "dest_name"))
    lines = facts.where("month is not null").select("month", corridor.alias("corridor"), load.alias("load"))
    lines.groupBy("month", "corridor").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double(F.when(F.col("corridor").isNotNull(), F.col("load")), SKETCH_SIZE).alias("sketch")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_load_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("corridor string, lines long, sketch binary, month int").parquet(path)


def add_new_months(facts: DataFrame, path: str, cfg: IndexConfig = IndexConfig()) -> list[int]:
    """Store the months of ``facts`` that the store lacks, reading only their rows; returns them."""
    spark = facts.sparkSession
    months = extract_months(facts)
    if path_exists(spark, path):
        months = months.join(F.broadcast(extract_months(read_load_sketches(spark, path))), "month", "left_anti")
    new = sorted(r.month for r in months.collect())
    if new:
        write_load_sketches(facts.where(F.col("month").isin(new)), path, cfg)
    return new


def load_quartiles(sketches: DataFrame, span: Column) -> DataFrame:
    """span, corridor, lines, p25, p50, p75 from stored sketches; ``span`` says which months belong together."""
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    merged = sketches.where("corridor is not null").groupBy(span.alias("span"), "corridor").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("span", "corridor", "lines", q.alias("q")).select(
        "span", "corridor", "lines", *[F.col("q")[i].alias(f"p{p}") for i, p in enumerate((25, 50, 75))])
