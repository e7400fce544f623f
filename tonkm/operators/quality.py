"""Data-quality checks of raw monthly workbooks, all from one aggregation.

Every check is computed from one ``groupBy(file_name)`` over the decoded rows:
the row count, per measure the non-numeric and negative cells, the ``MES``
cells that do not equal the file's month, and the blank cargo labels. The
aggregation is made of counts only, so Spark combines it map-side and a large
file costs one partial row per task. The per-check outputs are projections of
that one small frame, joined from the file list so an empty workbook still has
its row.

Checks, in the order an ingest applies them:

1. required_columns — all 17 contract headers present (extras allowed);
2. min_rows — at least ``min_rows`` sheet rows;
3. numeric — every non-blank measure cell is a decimal number;
4. non_negative — no measure cell below zero;
5. single_month — every ``MES`` equals the file's month (a null fails, and so
   does a workbook without rows);
6. label_share — a warning only, when over ``max_unlabelled_share`` of the
   cargo labels are blank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.functions.cells import is_bad_number, is_blank, is_negative
from tonkm.schema import LABEL_HEADER, MEASURE_HEADERS, MONTH_HEADER, REQUIRED_HEADERS

CHECK_ORDER = ("required_columns", "min_rows", "numeric", "non_negative", "single_month")


def _key(h: str) -> str:
    return h.lower()


COUNT_COLUMNS = ("rows", *[f"{p}_{m}" for m in MEASURE_HEADERS for p in ("bad", "neg")],
                 "mismatched", "blank_labels")


def cell_counts(decoded: DataFrame) -> DataFrame:
    """Per file, every count the checks need: file_name, file_month, then COUNT_COLUMNS.

    All counts are additive, so counts of disjoint row sets (such as the
    micro-batches of a stream) add up to the counts of their union.
    """
    month_text = F.lpad(F.col("file_month").cast("string"), 6, "0")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURE_HEADERS:
        aggs.append(F.count_if(is_bad_number(_key(m))).alias(f"bad_{m}"))
        aggs.append(F.count_if(is_negative(_key(m))).alias(f"neg_{m}"))
    aggs.append(F.count_if(~F.coalesce(F.trim(_key(MONTH_HEADER)) == month_text, F.lit(False)))
                .alias("mismatched"))
    aggs.append(F.count_if(is_blank(_key(LABEL_HEADER))).alias("blank_labels"))
    return decoded.groupBy("file_name", "file_month").agg(*aggs).select("file_name", "file_month", *COUNT_COLUMNS)


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts of the same file."""
    return counts.groupBy("file_name", "file_month").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def missing_headers(accepted: DataFrame) -> DataFrame:
    """Accepted files (file_name, file_month, headers) with the contract headers they lack."""
    missing = F.array_sort(F.array_except(F.array(*[F.lit(h) for h in REQUIRED_HEADERS]), F.col("headers")))
    return accepted.select("file_name", "file_month", "headers", missing.alias("missing"))


def stats_from_counts(counts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Join per-file counts to the accepted files (a file without rows counts zeros).

    Output: file_name, file_month, headers, missing, then COUNT_COLUMNS.
    """
    return missing_headers(accepted).join(counts.drop("file_month"), "file_name", "left").select(
            "file_name", "file_month", "headers", "missing",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLUMNS])


def file_stats(decoded: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per accepted file with every count the checks need.

    ``decoded`` comes from :func:`tonkm.sources.workbooks.decode_rows`;
    ``accepted`` lists file_name, file_month, headers. Output: file_name,
    file_month, headers, missing, rows, bad_<m>, neg_<m>, mismatched, blank_labels.
    """
    return stats_from_counts(cell_counts(decoded), accepted)


def _has(header: str) -> Column:
    return F.array_contains("headers", header)


def check_required_columns(stats: DataFrame) -> DataFrame:
    return stats.select(F.col("file_month").alias("month"), "missing",
                        (F.size("missing") == 0).alias("passed"))


def check_min_rows(stats: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    return stats.select(F.col("file_month").alias("month"), "rows",
                        (F.col("rows") >= cfg.min_rows).alias("passed"))


def _per_measure(stats: DataFrame, prefix: str, name: str) -> DataFrame:
    items = F.array(*[F.struct(F.lit(m).alias("column"), F.col(f"{prefix}_{m}").alias("n"),
                               _has(m).alias("has")) for m in MEASURE_HEADERS])
    return stats.select(F.col("file_month").alias("month"), F.explode(items).alias("m")) \
        .where("m.has").select("month", F.col("m.column").alias("column"), F.col("m.n").alias(name),
                               (F.col("m.n") == 0).alias("passed"))


def check_numeric(stats: DataFrame) -> DataFrame:
    return _per_measure(stats, "bad", "bad")


def check_non_negative(stats: DataFrame) -> DataFrame:
    return _per_measure(stats, "neg", "negatives")


def _single_month_passed() -> Column:
    return (F.col("rows") >= 1) & (F.col("mismatched") == 0)


def check_single_month(stats: DataFrame) -> DataFrame:
    return stats.where(_has(MONTH_HEADER)).select(
        F.col("file_month").alias("month"), "mismatched", _single_month_passed().alias("passed"))


def _blank_share() -> Column:
    return F.try_divide(F.col("blank_labels").cast("double"), F.col("rows"))


def check_label_share(stats: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    share = _blank_share()
    return stats.where(_has(LABEL_HEADER)).select(
        F.col("file_month").alias("month"), share.alias("blank_share"),
        F.coalesce(share > cfg.max_unlabelled_share, F.lit(False)).alias("warning"))


def quality_report(stats: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """All checks of every listed file as rows: month, check, column, severity, observed, passed."""
    def row(check, column, observed, passed, severity="error"):
        return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                        F.lit(severity).alias("severity"), observed.cast("double").alias("observed"),
                        passed.alias("passed"))

    def if_has(header, c):
        return F.when(_has(header), c)

    items = [row("required_columns", None, F.size("missing"), F.size("missing") == 0),
             row("min_rows", None, F.col("rows"), F.col("rows") >= cfg.min_rows)]
    for m in MEASURE_HEADERS:
        items.append(row("numeric", m, if_has(m, F.col(f"bad_{m}")), if_has(m, F.col(f"bad_{m}") == 0)))
    for m in MEASURE_HEADERS:
        items.append(row("non_negative", m, if_has(m, F.col(f"neg_{m}")), if_has(m, F.col(f"neg_{m}") == 0)))
    items.append(row("single_month", MONTH_HEADER, if_has(MONTH_HEADER, F.col("mismatched")),
                     if_has(MONTH_HEADER, _single_month_passed())))
    share = if_has(LABEL_HEADER, _blank_share())
    no_warning = if_has(LABEL_HEADER, ~F.coalesce(_blank_share() > cfg.max_unlabelled_share, F.lit(False)))
    items.append(row("label_share", LABEL_HEADER, share, no_warning, "warning"))
    return stats.select(F.col("file_month").alias("month"), F.explode(F.array(*items)).alias("r")) \
        .select("month", "r.check", "r.column", "r.severity", "r.observed", "r.passed")


def ingest_status(stats: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Outcome per file: month, file_name, rows, status, failed_check, warning."""
    ok = {
        "required_columns": F.size("missing") == 0,
        "min_rows": F.col("rows") >= cfg.min_rows,
        "numeric": _all_zero("bad"),
        "non_negative": _all_zero("neg"),
        "single_month": _single_month_passed(),
    }
    first_failed = F.lit(None).cast("string")
    for name in reversed(CHECK_ORDER):
        first_failed = F.when(~ok[name], F.lit(name)).otherwise(first_failed)
    warning = F.coalesce(_blank_share() > cfg.max_unlabelled_share, F.lit(False))
    return stats.select(
        F.col("file_month").alias("month"), "file_name", "rows",
        F.when(first_failed.isNull(), F.lit("written")).otherwise(F.lit("failed")).alias("status"),
        first_failed.alias("failed_check"),
        warning.alias("warning"))


def _all_zero(prefix: str) -> Column:
    cond = F.lit(True)
    for m in MEASURE_HEADERS:
        cond = cond & (F.col(f"{prefix}_{m}") == 0)
    return cond
