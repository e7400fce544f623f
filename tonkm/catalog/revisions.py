"""What changed after the fact: revised names, sources and published figures, and what is behind a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonkm.catalog import index as X
from tonkm.config import IndexConfig, IngestConfig
from tonkm.operators.alerts import alert_thresholds
from tonkm.plans import revise as RV
from tonkm.schema import EXTRACT_COLUMNS
from tonkm.sources import extracts as E
from tonkm.sources import index_docs as D
from tonkm.sources import tables as T
from tonkm.sources.workspace import new_run_dir


def standard_places(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The extract history with one name per municipality code, also written by month.

    A code's name is the one on most row ends; ties take the first by code point.
    """
    facts = T.freight_extract(spark, tables_dir)
    both = F.array(*[F.struct(F.col(f"{e}_code").alias("code"), F.col(f"{e}_name").alias("name")) for e in ("origin", "dest")])
    counts = (facts.select(F.inline(both)).where("code is not null and name is not null")
              .groupBy("code", "name").agg(F.count("*").alias("n")))
    names = counts.groupBy("code").agg(F.min(F.struct((-F.col("n")).alias("rank"), "name")).alias("best"))
    out = facts
    for end in ("origin", "dest"):
        own = names.select(F.col("code").alias(f"{end}_code"), F.col("best.name").alias("_name"))
        out = out.join(own, f"{end}_code", "left").withColumn(f"{end}_name", F.coalesce("_name", f"{end}_name")).drop("_name")
    path = f"{out_dir or new_run_dir(spark, 'places')}/extracts"
    E.write_extracts(out.select(*EXTRACT_COLUMNS), path)
    return E.read_extracts(spark, path)


def source_revisions(spark: SparkSession, tables_dir: str, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Stored months and how many rows their workbook and their extract do not share."""
    return RV.source_revisions(T.workbook_files(spark, tables_dir), T.workbook_rows(spark, tables_dir), T.freight_extract(spark, tables_dir), cfg)


def revise_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None, ingest_cfg: IngestConfig = IngestConfig(),
                   cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The corridor index after revised months were replaced, with ``replaced`` for the months of this run.

    Replaced months go to ``out_dir/extracts``, corridor sums to ``out_dir/cells`` and
    what became of each revised month to ``out_dir/reports``. Run again with the same
    folder, it replaces only what was revised since.
    """
    out_dir = out_dir or new_run_dir(spark, "revision")
    report = RV.replace_revised(T.workbook_files(spark, tables_dir), T.workbook_rows(spark, tables_dir), T.freight_extract(spark, tables_dir),
                                f"{out_dir}/extracts", f"{out_dir}/cells", ingest_cfg, cfg)
    report.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(f"{out_dir}/reports")
    replaced = [r.month for r in report.where("status = 'replaced'").collect()]
    return RV.index_of_cells(spark, f"{out_dir}/cells", cfg).history().select(
        "month", "corridor", "rate", "trips", "kg", "log_change", "factor", "residual", "z", F.col("month").isin(replaced).alias("replaced"))


def index_revisions(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Every published corridor figure beside today's figure for the same month."""
    figures = ("rate", "change_pct", "residual_pct")
    published = D.index_snapshots(T.index_documents(spark, tables_dir)).select(
        "file_name", F.regexp_replace("month", "-", "").cast("int").alias("month"), "corridor",
        *[F.col(c).alias(f"published_{c}") for c in figures], F.lit(True).alias("_published"))
    files = published.select("file_name", "month").distinct()
    current = X.corridor_index_history(spark, tables_dir, cfg).select(
        "month", "corridor", F.col("rate").alias("current_rate"), (100 * F.col("log_change")).alias("current_change_pct"),
        (100 * F.col("residual")).alias("current_residual_pct"), F.lit(True).alias("_current")).join(files, "month")
    status = F.when(F.col("_published") & F.col("_current"), "both").when(F.col("_published"), "dropped").otherwise("added")
    return published.join(current, ["file_name", "month", "corridor"], "full").select(
        "file_name", "month", "corridor", status.alias("status"), *[f"{side}_{c}" for c in figures for side in ("published", "current")],
        (F.col("current_residual_pct") - F.col("published_residual_pct")).alias("residual_revision"))


def change_breakdown(spark: SparkSession, tables_dir: str, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """Each monthly change as a price part and a part that comes from lighter or heavier loads."""
    density = F.try_divide(F.col("kg"), 1000 * F.col("trips"))
    log_density = F.when(density > 0, F.ln(density))
    before = F.lag("_density").over(Window.partitionBy("corridor").orderBy("month"))
    return (X.corridor_index_history(spark, tables_dir, cfg).withColumn("_density", log_density)
            .withColumn("load_effect", before - F.col("_density")).where("log_change is not null")
            .select("month", "corridor", "log_change", "load_effect", (F.col("log_change") - F.col("load_effect")).alias("price_effect")))


def alert_calibration(spark: SparkSession, tables_dir: str, one_in: tuple[int, ...] = (10, 20, 100),
                      cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The smallest shadow score above which at most one score in so many lies.

    Scores number at most top corridors times months, whatever the size of the facts.
    """
    scores = X.robust_z(spark, tables_dir, cfg).where("z is not null")
    months = scores.agg(F.countDistinct("month").alias("months"))
    limits = spark.createDataFrame([(n,) for n in one_in], "one_in int")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return limits.join(alert_thresholds(scores, one_in), "one_in", "left").select(
        "one_in", none("scores"), months.scalar().alias("months"), "threshold", none("alerts"))
