"""Ingest and audit queries over a table folder holding the raw workbook listing
(``workbook_files``), the decoded sheet rows (``workbook_rows``) and the stored
extracts (``freight_extract``).

Jobs that write take an output folder; when none is given they write under a
fresh folder inside the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.operators import profile as PR
from tonkm.operators import quality as Q
from tonkm.plans import ingest as PI
from tonkm.plans.ingest import IngestFailed
from tonkm.sources import extracts as E
from tonkm.sources import tables as T
from tonkm.sources import workbooks as W
from tonkm.sources.workspace import is_folder, new_run_dir
from tonkm.sources.xlsx import decode_files
from tonkm.streaming import ingest as SI

log = logging.getLogger(__name__)


def discover_files(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Workbooks of the raw folder, each month taken from an accepted name."""
    return W.discover_files(T.workbook_files(spark, tables_dir), cfg)


def pending_months(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Accepted workbooks whose month has no extract yet."""
    pending = PI.pending_files(T.workbook_files(spark, tables_dir), T.freight_extract(spark, tables_dir), cfg)
    return pending.select(F.col("file_month").alias("month"), "file_name")


def _accepted_positions(spark: SparkSession, tables_dir: str, cfg: IngestConfig) -> DataFrame:
    return W.header_positions(W.accepted_files(T.workbook_files(spark, tables_dir), cfg))


def decode_xlsx(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Sheet rows of the raw workbooks (``workbook_binaries``), with each file's headers.

    The rows are decoded once, into the shared folder. Files that cannot be read
    are logged as warnings, with the reason.
    """
    path = new_run_dir(spark, "sheets")
    decoded = decode_files(T.workbook_binaries(spark, tables_dir), cfg)
    decoded.write.parquet(path)
    rows = spark.read.schema(decoded.schema).parquet(path)
    for r in rows.where(F.col("problem").isNotNull()).select("file_id", "month", "problem").toLocalIterator():
        log.warning("could not read the workbook of %s (file %s): %s", r.month, r.file_id, r.problem)
    return rows.where(F.col("problem").isNull()).drop("problem")


def decode_workbooks(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Sheet rows of accepted workbooks as named text cells, tagged with the file's month."""
    decoded = W.decode_rows(T.workbook_rows(spark, tables_dir), _accepted_positions(spark, tables_dir, cfg))
    return decoded.drop("file_name")


def project_contract(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Every accepted workbook row typed to the 17 contract columns, valid month or not."""
    decoded = W.decode_rows(T.workbook_rows(spark, tables_dir), _accepted_positions(spark, tables_dir, cfg))
    return W.typed_rows(decoded)


def _stats(spark: SparkSession, tables_dir: str, cfg: IngestConfig, pending_only: bool) -> DataFrame:
    files = T.workbook_files(spark, tables_dir)
    done = T.freight_extract(spark, tables_dir) if pending_only else None
    stats, _ = PI.pending_stats(files, T.workbook_rows(spark, tables_dir), done, cfg)
    return stats


def check_required_columns(spark: SparkSession, tables_dir: str,
                           cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Contract headers missing from each accepted workbook, from the folder listing alone."""
    return Q.check_required_columns(Q.missing_headers(W.accepted_files(T.workbook_files(spark, tables_dir), cfg)))


def check_min_rows(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Accepted workbooks with fewer rows than ``min_rows`` (a truncated download)."""
    return Q.check_min_rows(_stats(spark, tables_dir, cfg, False), cfg)


def check_numeric(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Non-blank measure cells that are not numbers, per workbook and measure."""
    return Q.check_numeric(_stats(spark, tables_dir, cfg, False))


def check_non_negative(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Negative measure cells, per workbook and measure."""
    return Q.check_non_negative(_stats(spark, tables_dir, cfg, False))


def check_single_month(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Rows whose MES is not the month in the workbook's name."""
    return Q.check_single_month(_stats(spark, tables_dir, cfg, False))


def check_label_share(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Share of blank cargo labels, with a warning over ``max_unlabelled_share``."""
    return Q.check_label_share(_stats(spark, tables_dir, cfg, False), cfg)


def quality_report(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """All six checks on every pending month, in one pass."""
    return Q.quality_report(_stats(spark, tables_dir, cfg, True), cfg)


def monthly_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Run the monthly ingest into ``out_dir`` and return its report.

    The job raises :class:`IngestFailed` after writing the valid months when
    some month fails; this query returns the report it carries.
    """
    out_dir = out_dir or new_run_dir(spark, "ingest")
    try:
        return PI.monthly_ingest(T.workbook_files(spark, tables_dir), T.workbook_rows(spark, tables_dir),
                                 T.freight_extract(spark, tables_dir), f"{out_dir}/extracts", cfg)
    except IngestFailed as failure:
        return failure.report


def rows_of_a_whole_month(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> IngestConfig:
    """``cfg`` with the row minimum at half the rows of the folder's largest accepted workbook, at least 1."""
    accepted = W.accepted_files(T.workbook_files(spark, tables_dir), cfg)
    counts = W.sheet_row_counts(T.workbook_rows(spark, tables_dir)).join(accepted, "file_name", "left_semi")
    largest = counts.agg(F.max("rows")).first()[0] or 0
    return replace(cfg, min_rows=max(1, -(-largest // 2)))


def streaming_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     cfg: IngestConfig | None = None) -> DataFrame:
    """Ingest the folder's workbook rows as a stream; the rows of valid pending months.

    Without ``cfg`` a workbook counts as whole from half the rows of the largest one.
    """
    cfg = cfg or rows_of_a_whole_month(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "stream")
    # A stream reads folders; a table that is one file is picked out of the folder around it.
    table = T.table_path(tables_dir, "workbook_rows")
    source, glob = (table, None) if is_folder(spark, table) else (tables_dir, "workbook_rows.parquet")
    return SI.streaming_ingest(spark, source, T.workbook_files(spark, tables_dir),
                               T.freight_extract(spark, tables_dir), out_dir, cfg, source_glob=glob)


def union_months(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 cfg: IngestConfig | None = None) -> DataFrame:
    """The stored extract history plus the months the streaming ingest publishes."""
    new_rows = streaming_ingest(spark, tables_dir, out_dir, cfg).drop("row_id")
    return T.freight_extract(spark, tables_dir).unionByName(T.conform_extract(new_rows))


def write_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored extract row as a month-partitioned table; rows written per month."""
    path = f"{out_dir or new_run_dir(spark, 'extracts')}/extracts"
    E.write_extracts(T.freight_extract(spark, tables_dir), path)
    return E.read_extracts(spark, path).groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


def load_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored extract row with the period date its month stands for."""
    return E.load_extracts(T.freight_extract(spark, tables_dir))


def workbook_audit(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Rows, header count and header differences of each raw workbook."""
    counts = W.sheet_row_counts(T.workbook_rows(spark, tables_dir))
    return PR.workbook_audit(T.workbook_files(spark, tables_dir), counts, cfg).drop("file_name")


def schema_drift(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Workbooks whose header set differs from the first workbook's."""
    counts = W.sheet_row_counts(T.workbook_rows(spark, tables_dir))
    return PR.schema_drift(PR.workbook_audit(T.workbook_files(spark, tables_dir), counts, cfg))


def row_count_profile(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Smallest, largest and median workbook size by rows."""
    counts = W.sheet_row_counts(T.workbook_rows(spark, tables_dir))
    return PR.row_count_profile(PR.workbook_audit(T.workbook_files(spark, tables_dir), counts, cfg))


def extract_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct months, first and last month of the extract history."""
    return PR.extract_coverage(T.freight_extract(spark, tables_dir))
