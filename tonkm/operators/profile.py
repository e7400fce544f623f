"""Exploration and audit operators: workbook sizes and schemas, extract coverage,
one route's series, route-distance and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.functions.numbers import month_text, round_exact
from tonkm.operators.cells import aggregate_cells


def workbook_audit(files: DataFrame, row_counts: DataFrame,
                   cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Every workbook matching the audit pattern that has headers, compared with the first.

    The first workbook is the one whose file name sorts first. Output: label,
    rows, columns, missing, extra (header sets compared exactly, order ignored;
    both lists sorted by code point), plus file_name for ordering.
    """
    books = files.where(F.col("file_name").rlike(cfg.audit_pattern) & F.col("headers").isNotNull())
    first = books.agg(F.min_by("headers", "file_name").alias("first_headers"))
    label = F.regexp_replace(F.regexp_replace("file_name", r"^EstadisticasRNDC_", ""), r"\.xlsx$", "")
    with_first = books.select("*", first.select("first_headers").scalar().alias("first_headers"))
    return with_first.join(row_counts, "file_name", "left").select(
        label.alias("label"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.size("headers").cast("int").alias("columns"),
        F.array_sort(F.array_except("first_headers", "headers")).alias("missing"),
        F.array_sort(F.array_except("headers", "first_headers")).alias("extra"),
        "file_name",
    )


def schema_drift(audit: DataFrame) -> DataFrame:
    """Workbooks whose header set differs from the first workbook's."""
    return audit.where((F.size("missing") > 0) | (F.size("extra") > 0)).select("label", "missing", "extra")


def row_count_profile(audit: DataFrame) -> DataFrame:
    """Smallest and largest workbook by rows (ties: first by file name) and the median."""
    return audit.agg(
        F.min("rows").alias("min_rows"),
        F.min_by("label", F.struct("rows", "file_name")).alias("min_label"),
        F.max("rows").alias("max_rows"),
        F.min_by("label", F.struct((-F.col("rows")).alias("r"), "file_name")).alias("max_label"),
        F.floor(F.median("rows")).cast("long").alias("median_rows"),
    )


def extract_coverage(facts: DataFrame) -> DataFrame:
    """Total rows, distinct months and the first and last month as yyyy-MM."""
    return facts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("month").alias("months"),
        F.min("month").alias("first"), F.max("month").alias("last"),
    ).select("rows", "months", month_text("first").alias("first_month"),
             month_text("last").alias("last_month"))


def route_series(rows: DataFrame, pattern: str) -> DataFrame:
    """Monthly rate and trips of all eligible rows whose corridor matches ``pattern``.

    Rows are pooled over every matching corridor, with no top-N or exclusion.
    """
    matched = rows.where(F.col("corridor").rlike("(?iu)" + pattern)).withColumn("corridor", F.lit("route"))
    return aggregate_cells(matched).select(
        "month", "rate", round_exact("rate", 0).alias("rate_rounded"), "trips")


def route_distance_check(rows: DataFrame) -> DataFrame:
    """Whether each corridor's route distance is constant, with its range.

    ``count_distinct`` is planned as an aggregation on (corridor, km) first, so a
    corridor with many rows but few distances ships few rows.
    """
    return rows.groupBy("corridor").agg(
        F.count_distinct("km").alias("distinct_km"), F.min("km").alias("min_km"), F.max("km").alias("max_km"),
    ).select("corridor", "distinct_km", "min_km", "max_km", (F.col("distinct_km") <= 1).alias("constant"))


def density_quartiles(rows: DataFrame, top: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of per-line tonnes per trip of each top corridor.

    ``percentile_approx`` keeps a mergeable summary of bounded size per corridor,
    so a corridor holding a large share of all rows never gathers its values in
    one task; its rank error is at most 1/``accuracy`` of the corridor's lines.
    ``n`` is exact.
    """
    values = rows.join(F.broadcast(top.select("corridor")), "corridor", "left_semi") \
        .where(F.col("kg").isNotNull() & (F.col("trips") > 0)) \
        .select("corridor", (F.col("kg") / 1000 / F.col("trips")).alias("t"))
    q = F.percentile_approx("t", [0.25, 0.5, 0.75], accuracy)
    return values.groupBy("corridor").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "corridor", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def place_spellings(facts: DataFrame) -> DataFrame:
    """Municipality codes registered under more than one name spelling.

    Corridors are keyed by names, so every extra spelling splits a corridor.
    Both ends of every row count. Output: code, spellings, names (sorted by
    code point), mentions (row ends naming the code).
    """
    both = F.array(*[F.struct(F.col(f"{e}_code").alias("code"), F.col(f"{e}_name").alias("name")) for e in ("origin", "dest")])
    ends = facts.select(F.inline(both)).where(F.col("code").isNotNull() & F.col("name").isNotNull())
    per_name = ends.groupBy("code", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("code").agg(
        F.count(F.lit(1)).alias("spellings"), F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("n").alias("mentions"),
    ).where(F.col("spellings") > 1)


def corridor_distance_modes(rows: DataFrame) -> DataFrame:
    """Each corridor's usual route distance and the rows that depart from it.

    The usual distance is the km value on most of the corridor's rows (ties:
    the shorter). Counting rows per (corridor, km) first keeps a busy corridor
    to a handful of partial rows per task. Output: corridor, usual_km, rows,
    off_rows.
    """
    counts = rows.where(F.col("km").isNotNull()).groupBy("corridor", "km").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("corridor").orderBy(F.desc("n"), F.asc("km"))
    total = Window.partitionBy("corridor")
    return (
        counts.withColumn("_rank", F.row_number().over(order))
        .withColumn("rows", F.sum("n").over(total))
        .where(F.col("_rank") == 1)
        .select("corridor", F.col("km").alias("usual_km"), "rows", (F.col("rows") - F.col("n")).alias("off_rows"))
    )
