"""Monthly ingest: raw workbook rows → validated, typed, month-partitioned extracts.

The job

1. lists the raw workbooks and keeps names matching the expected pattern
   (others are reported as skipped);
2. skips months that already have extract rows, even if their file changed;
3. checks every pending month in one aggregation;
4. writes every valid month's typed rows, replacing only those months, even
   when other months fail;
5. raises :class:`IngestFailed` carrying the full report when any month failed.

A rerun after a stop writes only months still missing: written months are done
and skipped, and a month is written by one job commit, so it is never half
written. The report has one row per pending file, a size bounded by the folder
listing, so it is brought to the driver to choose the months to write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.operators import quality as Q
from tonkm.sources import workbooks as W
from tonkm.sources.extracts import extract_months, read_extracts, write_extracts
from tonkm.sources.workspace import path_exists

log = logging.getLogger(__name__)

REPORT_SCHEMA = "month int, file_name string, rows bigint, status string, failed_check string, warning boolean"


class IngestFailed(RuntimeError):
    """Some pending months failed their checks; valid months were written."""

    def __init__(self, report: DataFrame, failed: list[tuple[int, str]]):
        self.report = report
        self.failed = failed
        detail = ", ".join(f"{m}: {c}" for m, c in failed)
        super().__init__(f"{len(failed)} month(s) failed their checks ({detail})")


def pending_files(files: DataFrame, done_facts: DataFrame | None,
                  cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Accepted workbooks whose month has no extract rows yet.

    Output: file_name, file_month, headers.
    """
    accepted = W.accepted_files(files, cfg)
    if done_facts is None:
        return accepted
    done = extract_months(done_facts).withColumnRenamed("month", "file_month")
    return accepted.join(done, "file_month", "left_anti").select("file_name", "file_month", "headers")


def with_written_months(done_facts: DataFrame | None, spark: SparkSession, extract_path: str) -> DataFrame | None:
    """The months of the stored extracts and of those already written under ``extract_path``."""
    if not path_exists(spark, extract_path):
        return done_facts
    written = extract_months(read_extracts(spark, extract_path))
    return written if done_facts is None else extract_months(done_facts).unionByName(written)


def pending_stats(files: DataFrame, rows: DataFrame, done_facts: DataFrame | None,
                  cfg: IngestConfig = IngestConfig()) -> tuple[DataFrame, DataFrame]:
    """Check counts of every pending file, and the pending files' decoded rows."""
    pending = pending_files(files, done_facts, cfg)
    decoded = W.decode_rows(rows, W.header_positions(pending))
    return Q.file_stats(decoded, pending), decoded


def skipped_names(files: DataFrame, cfg: IngestConfig = IngestConfig()) -> list[str]:
    """Workbook names off the expected pattern (a folder listing, bounded by its files)."""
    return [r.file_name for r in W.discover_files(files, cfg).where(~F.col("accepted"))
            .select("file_name").collect()]


def monthly_ingest(files: DataFrame, rows: DataFrame, done_facts: DataFrame | None,
                   extract_path: str, cfg: IngestConfig = IngestConfig(),
                   raise_on_failure: bool = True) -> DataFrame:
    """Run the ingest and return its report.

    ``done_facts`` are the extracts already stored. Their months are skipped, and
    so are those that an earlier run wrote under ``extract_path``, where new months
    go. The report has one row per
    pending accepted file: month, file_name, rows, status ('written' or
    'failed'), failed_check (first failing check) and warning.
    """
    spark = files.sparkSession
    done_facts = with_written_months(done_facts, spark, extract_path)
    for name in skipped_names(files, cfg):
        log.warning("skipped %s: the name does not match %s", name, cfg.file_pattern)
    stats, decoded = pending_stats(files, rows, done_facts, cfg)
    report_rows = Q.ingest_status(stats, cfg).collect()
    report = spark.createDataFrame(report_rows, REPORT_SCHEMA)
    valid = sorted(r.month for r in report_rows if r.status == "written")
    if valid:
        typed = W.typed_rows(decoded.where(F.col("file_month").isin(valid)))
        write_extracts(typed.drop("row_id", "file_month"), extract_path)
    failed = sorted((r.month, r.failed_check) for r in report_rows if r.status == "failed")
    for r in report_rows:
        if r.warning:
            log.warning("%s: more than %.0f%% of cargo labels are blank",
                        r.month, 100 * cfg.max_unlabelled_share)
    if failed and raise_on_failure:
        raise IngestFailed(report, failed)
    return report
