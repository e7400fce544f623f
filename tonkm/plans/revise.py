"""Bring stored months up to date with their revised workbooks, and keep the corridor cells beside them.

The cell store holds each month's sums per corridor as a table partitioned by month,
so the index never has to read the history again: only replaced months are summed up
anew. Rows the index does not measure keep a null corridor there, hence every month
of the extracts has a partition, which a replaced month always overwrites.

A month's cells are renewed before its extract is replaced. A run that stops in
between leaves the old extract, so the next run finds the month changed and does both.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IndexConfig, IngestConfig
from tonkm.functions.text import corridor_label
from tonkm.operators import facts as FX
from tonkm.operators import quality as Q
from tonkm.operators.cells import cell_sums, finish_cells
from tonkm.plans import index as IX
from tonkm.schema import EXTRACT_COLUMNS
from tonkm.sources import workbooks as W
from tonkm.sources.extracts import extract_months, read_extracts, write_extracts
from tonkm.sources.workspace import path_exists

log = logging.getLogger(__name__)

REPORT_SCHEMA = "month int, file_name string, status string, failed_check string"


def source_revisions(files: DataFrame, workbook_rows: DataFrame, stored: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Stored months and how many rows their workbook and their extract do not share.

    Equal rows are counted on each side before the sides meet, so repeats count.
    """
    accepted = W.accepted_files(files, cfg)
    names = accepted.select(F.col("file_month").alias("of"), "file_name")
    source = W.typed_rows(W.decode_rows(workbook_rows, W.header_positions(accepted)))
    sides = stored.select(F.col("month").alias("of"), *EXTRACT_COLUMNS, F.lit(1).alias("s"), F.lit(0).alias("w")).unionByName(
        source.select(F.col("file_month").alias("of"), *EXTRACT_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("w")))
    rows = sides.join(F.broadcast(names), "of", "left_semi").groupBy("of", *EXTRACT_COLUMNS).agg(F.sum("s").alias("s"), F.sum("w").alias("w"))
    months = rows.groupBy("of").agg(
        F.sum("s").alias("stored_rows"), F.sum("w").alias("source_rows"),
        F.sum(F.greatest(F.col("s") - F.col("w"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("w") - F.col("s"), F.lit(0))).alias("added")).where("stored_rows > 0")
    return months.join(F.broadcast(names), "of").select(
        F.col("of").alias("month"), "file_name", "stored_rows", "source_rows", "removed", "added",
        (F.col("removed") + F.col("added") > 0).alias("changed"))


def with_replaced_months(stored: DataFrame, extract_path: str) -> DataFrame:
    """The stored rows, with whole months taken from ``extract_path`` where it has them."""
    spark = stored.sparkSession
    if not path_exists(spark, extract_path):
        return stored
    new = read_extracts(spark, extract_path)
    return stored.join(F.broadcast(extract_months(new)), "month", "left_anti").select(*stored.columns).unionByName(new)


def write_cells(facts: DataFrame, path: str, cfg: IndexConfig = IndexConfig()) -> None:
    """Store the corridor sums of the months in ``facts``; other months stay as they are."""
    label = F.when(FX.eligible_condition(cfg), corridor_label("origin_name", "dest_name"))
    cell_sums(facts.withColumn("corridor", label)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """The stored cells of all corridors, as the index takes them."""
    return finish_cells(spark.read.parquet(path).where("corridor is not null"))


def replace_revised(files: DataFrame, workbook_rows: DataFrame, stored: DataFrame, extract_path: str, cell_path: str,
                    ingest_cfg: IngestConfig = IngestConfig(), cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Replace each revised month whose workbook passes the ingest checks, in extracts and cells.

    ``stored`` is the history; months replaced earlier under ``extract_path`` come before
    it. Without a cell store one is made of the whole history first. Returns a row per
    revised month: month, file_name, status ('replaced' or 'failed') and failed_check,
    the first that failed. There are at most as many as files in the listing.
    """
    spark = files.sparkSession
    current = with_replaced_months(stored, extract_path)
    if not path_exists(spark, cell_path):
        write_cells(current, cell_path, cfg)
    changed = source_revisions(files, workbook_rows, current, ingest_cfg).where("changed").select("month", "file_name").collect()
    revised = W.accepted_files(files, ingest_cfg).where(F.col("file_month").isin([r.month for r in changed]))
    decoded = W.decode_rows(workbook_rows, W.header_positions(revised))
    outcome = Q.ingest_status(Q.file_stats(decoded, revised), ingest_cfg).collect() if changed else []
    passed = [r.month for r in outcome if r.status == "written"]
    if passed:
        rows = W.typed_rows(decoded.where(F.col("file_month").isin(passed))).select(*EXTRACT_COLUMNS)
        write_cells(rows, cell_path, cfg)
        write_extracts(rows, extract_path)
    for r in outcome:
        log.warning("revised month %s: %s", r.month, f"failed {r.failed_check}" if r.failed_check else "replaced")
    return spark.createDataFrame([(r.month, r.file_name, "failed" if r.failed_check else "replaced", r.failed_check) for r in outcome], REPORT_SCHEMA)


def index_of_cells(spark: SparkSession, cell_path: str, cfg: IndexConfig = IndexConfig()) -> IX.CorridorIndex:
    """The corridor index from the cell store alone."""
    return IX.index_from_cells(read_cells(spark, cell_path), cfg)
