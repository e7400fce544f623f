"""Monthly bulletin from published index figures.

The bulletin only sees a document's rounded figures, so every threshold here
applies to rounded numbers. Everything is keyed by document (``file_name``)
and partitioned by it, so any number of archived documents is handled in the
same jobs.

Rules:

* a corridor is *eligible* to lead or be highlighted when it has at least
  ``headline_min_trips`` trips and a density of at least
  ``headline_min_density`` (a document without densities counts as dense);
* movers rank by the absolute residual, largest first, ties by label, missing
  residuals last;
* the headline names the biggest eligible mover when it moved at least
  ``highlight_pct`` apart from the market, with the verb from the residual's
  sign and the number from the corridor's own change; otherwise it describes
  the market.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonkm.config import BulletinConfig
from tonkm.functions.describe import describe_move, describe_vs_market
from tonkm.functions.numbers import format_count, format_money, month_code, whole_text
from tonkm.functions.text import corridor_dest, corridor_origin, short_place, table_place


def headline_eligible(snap: DataFrame, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Add ``eligible``: enough trips and load to lead the bulletin; never null."""
    density = F.coalesce(F.col("density"), F.lit(cfg.absent_density))
    eligible = (F.col("trips") >= cfg.headline_min_trips) & (density >= cfg.headline_min_density)
    return snap.withColumn("eligible", F.coalesce(eligible, F.lit(False)))


def rank_movers(snap: DataFrame) -> DataFrame:
    """Add ``rank`` (1, 2, … per document) by |residual_pct| descending, then label."""
    order = Window.partitionBy("file_name").orderBy(
        F.abs("residual_pct").desc_nulls_last(), F.col("corridor").asc())
    return snap.withColumn("rank", F.row_number().over(order))


def count_highlights(snap: DataFrame, heads: DataFrame,
                     cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Per document: the eligible corridors at least ``highlight_pct`` from the market."""
    flagged = headline_eligible(snap, cfg)
    hit = F.col("eligible") & (F.abs("residual_pct") >= cfg.highlight_pct)
    counts = flagged.groupBy("file_name").agg(F.count_if(F.coalesce(hit, F.lit(False))).alias("highlights"))
    return heads.select("file_name", "month").join(counts, "file_name", "left") \
        .select("file_name", "month", F.coalesce(F.col("highlights"), F.lit(0)).cast("long").alias("highlights"))


def pick_headline(snap: DataFrame, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Per document, the headline corridor: the first mover among eligible corridors,
    or among all corridors when none is eligible; only non-null residuals qualify.

    Output: file_name, corridor, change_pct, residual_pct, from_eligible.
    """
    ranked = rank_movers(headline_eligible(snap, cfg))
    doc = Window.partitionBy("file_name")
    with_any = ranked.withColumn("from_eligible", F.max(F.col("eligible").cast("int")).over(doc) == 1)
    candidates = with_any.where(
        (F.col("eligible") | ~F.col("from_eligible")) & F.col("residual_pct").isNotNull())
    first = Window.partitionBy("file_name").orderBy("rank")
    return (
        candidates.withColumn("_pick", F.row_number().over(first))
        .where(F.col("_pick") == 1)
        .select("file_name", "corridor", "change_pct", "residual_pct", "from_eligible")
    )


def headline(heads: DataFrame, picks: DataFrame, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Per document, the one-line headline. Output: file_name, month, headline."""
    factor = F.col("factor_pct")
    market = describe_move(factor, cfg.stable_pct)
    calm = F.when(F.abs(factor) < cfg.stable_pct,
                  F.lit("El costo de transportar carga se mantuvo estable este mes")) \
        .otherwise(F.concat(F.lit("El costo de transportar carga "), market,
                            F.lit(" en promedio, sin corredores fuera del patrón")))
    lab = F.col("corridor")
    named = F.concat(
        short_place(corridor_origin(lab)), F.lit("–"), short_place(corridor_dest(lab)), F.lit(" "),
        F.when(F.col("residual_pct") > 0, F.lit("subió")).otherwise(F.lit("bajó")), F.lit(" "),
        whole_text(F.abs("change_pct")), F.lit("% mientras el mercado se movió "), market,
    )
    quiet = F.col("corridor").isNull() | (F.abs("residual_pct") < cfg.highlight_pct)
    return heads.join(picks, "file_name", "left").select(
        "file_name", "month", F.when(quiet, calm).otherwise(named).alias("headline"))


def month_summary(heads: DataFrame, highlights: DataFrame,
                  cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Per document, the bolded summary sentence. Output: file_name, month, summary."""
    n = F.col("highlights")
    base = F.concat(F.lit("El costo de transportar carga se movió "),
                    describe_move("factor_pct", cfg.stable_pct), F.lit(" en promedio este mes"))
    text = F.when(n == 0, F.concat(base, F.lit(", y ningún corredor importante se salió de ese patrón."))) \
        .otherwise(F.concat(base, F.lit(". "), n.cast("string"),
                            F.lit(" corredor(es) se movieron con dinámica propia; ver la tabla.")))
    return heads.join(highlights.select("file_name", "highlights"), "file_name", "left") \
        .select("file_name", "month", text.alias("summary"))


def display_formats(snap: DataFrame) -> DataFrame:
    """Display texts of each row: cost, trips, period text and code."""
    return snap.select(
        "file_name", "corridor",
        format_money("rate").alias("cost_text"),
        format_count("trips").alias("trips_text"),
        F.col("month").alias("period_text"),
        month_code("month").alias("period_code"),
    )


def bulletin_table(snap: DataFrame, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """The ranked display rows of each bulletin."""
    lab = F.col("corridor")
    return rank_movers(snap).select(
        "file_name", "month", F.col("rank").cast("int").alias("rank"),
        F.concat(table_place(corridor_origin(lab)), F.lit(" → "), table_place(corridor_dest(lab))).alias("route"),
        format_money("rate").alias("cost"),
        describe_move("change_pct", cfg.stable_pct).alias("change"),
        describe_vs_market("residual_pct", cfg.stable_pct).alias("vs_market"),
        format_count("trips").alias("trips"),
    )


TABLE_HEADER = "| Corredor | Costo por tonelada movida 1 km | Cambio del mes | Comparado con el promedio | Viajes |"
TABLE_RULE = "|---|---:|---:|---:|---:|"


def bulletin_text(heads: DataFrame, heads_lines: DataFrame, table: DataFrame,
                  generated_on: date) -> DataFrame:
    """Assemble each document's Markdown bulletin.

    ``heads`` holds file_name, month, months_available; ``heads_lines`` holds
    file_name, headline, summary; ``table`` the ranked rows. A null field prints
    as an empty string; nothing follows the last table line.
    """
    def txt(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    line = F.concat(F.lit("| "), txt("route"), F.lit(" | "), txt("cost"), F.lit(" | "), txt("change"),
                    F.lit(" | "), txt("vs_market"), F.lit(" | "), txt("trips"), F.lit(" |"))
    rows = table.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("rank"), line.alias("line")))).alias("_rows"))
    day = generated_on.isoformat()
    head_lines = F.array(
        F.concat(F.lit("# "), txt("headline")),
        F.concat(F.lit("### Costo del transporte de carga por corredor — "), txt("month")),
        F.concat(F.lit(f"*Generado el {day}. Fuente: RNDC (Ministerio de Transporte), "),
                 txt("months_available"), F.lit(" meses de datos.*")),
        F.lit(""),
        F.concat(F.lit("**"), txt("summary"), F.lit("**")),
        F.lit(""),
        F.lit(TABLE_HEADER),
        F.lit(TABLE_RULE),
    )
    table_lines = F.coalesce(F.transform("_rows", lambda r: r["line"]), F.array().cast("array<string>"))
    return (
        heads.select("file_name", "month", "months_available")
        .join(heads_lines, "file_name", "left")
        .join(rows, "file_name", "left")
        .select("file_name", "month", F.array_join(F.concat(head_lines, table_lines), "\n").alias("text"))
    )
