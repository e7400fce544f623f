"""End-to-end monthly run and index restatement.

``monthly_cycle`` ingests pending workbooks, recomputes the index over old and
new extracts, writes the index document and publishes that month's bulletin.

``index_backfill`` restates the index as of every month A using only extracts
up to A. The facts are read once, into monthly cells. Running totals give each
cut's top corridors, only those corridors' cells are given to the cuts at or
after their month, and the whole index then runs once, keyed by the cut. The
expansion is at most ``top_n`` × months² / 2 small rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonkm.config import BulletinConfig, IndexConfig, IngestConfig
from tonkm.functions.text import corridor_label
from tonkm.operators import facts as FX
from tonkm.operators import panel as P
from tonkm.operators.alerts import alert_thresholds
from tonkm.operators.cells import aggregate_cells
from tonkm.plans import bulletin as PB
from tonkm.plans import index as IX
from tonkm.plans.ingest import monthly_ingest
from tonkm.sources import index_docs as D
from tonkm.sources.extracts import extract_months, read_extracts
from tonkm.sources.workspace import path_exists

CUT = "as_of"


def top_by_cut(cells: DataFrame, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The top corridors as of every month of the cells, from running totals.

    A corridor's totals hold from one of its months until its next, so it has one
    row per cut. A cell without a corridor only makes its month a cut.
    """
    months = cells.agg(F.array_sort(F.collect_set("month")).alias("m")).select("m").scalar()
    history = Window.partitionBy("corridor").orderBy("month")
    totals = cells.where(F.col("corridor").isNotNull()).select(
        "corridor", "month", F.lead("month").over(history).alias("_next"), months.alias("_cuts"),
        F.sum("trips").over(history).alias("trips"), F.sum("kg").over(history).alias("kg"))
    holds = lambda cut: (cut >= F.col("month")) & (F.col("_next").isNull() | (cut < F.col("_next")))
    return P.rank_members(totals.select(F.explode(F.filter("_cuts", holds)).alias(CUT), "corridor", "trips", "kg"),
                          cfg, (CUT,))


def cells_by_cut(cells: DataFrame, members: DataFrame) -> DataFrame:
    """The cells of each cut's top corridors, up to the cut.

    ``members`` has at most ``top_n`` corridors per month of history, so it is broadcast.
    """
    return cells.join(F.broadcast(members.select(CUT, "corridor")), "corridor") \
        .where(F.col("month") <= F.col(CUT)).select(CUT, *cells.columns)


def restated_index(facts: DataFrame, cfg: IndexConfig = IndexConfig()) -> IX.CorridorIndex:
    """The index as of every month of the facts, from the rows up to it, keyed by the cut ``as_of``."""
    # Rows that do not count keep a null corridor: their month is still a cut.
    label = F.when(FX.eligible_condition(cfg), corridor_label("origin_name", "dest_name"))
    cells = IX.materialize(aggregate_cells(facts.withColumn("corridor", label)))
    members = IX.materialize(top_by_cut(cells, cfg))
    return IX.index_from_cells(cells_by_cut(cells, members), cfg, (CUT,), members)


def index_backfill(facts: DataFrame, cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The latest snapshot restated at every month of the facts.

    Output: as_of, period, corridor, rate, change_pct, residual_pct, trips, z,
    density. Cuts are the months present in the facts; a cut without a panel
    period gives no rows.
    """
    return IX.latest_snapshot(restated_index(facts, cfg))


def alert_backtest(facts: DataFrame, one_in: Sequence[int], cfg: IndexConfig = IndexConfig()) -> DataFrame:
    """The alerts each month would have raised with the rows and the threshold known then.

    Output: month, corridor, one_in, residual, z, threshold, alert. The threshold comes
    from the scores of earlier months as they stood at that month; without any it is
    null and nothing is raised.
    """
    scores = restated_index(facts, cfg).scores.where("z is not null").select(CUT, "month", "corridor", "residual", "z")
    earlier = alert_thresholds(scores.where(F.col("month") < F.col(CUT)), one_in, (CUT,)).select(CUT, "one_in", "threshold")
    limits = F.explode(F.array(*[F.lit(n).cast("int") for n in one_in])).alias("one_in")
    return scores.where(F.col("month") == F.col(CUT)).select("*", limits).join(earlier, [CUT, "one_in"], "left").select(
        "month", "corridor", "one_in", "residual", "z", "threshold",
        F.coalesce(F.abs("z") > F.col("threshold"), F.lit(False)).alias("alert"))


def membership_changes(backfill: DataFrame) -> DataFrame:
    """Corridors entering or leaving the published set between consecutive cuts.

    Output: as_of, corridor, change ('entered' or 'left'). The first cut with
    rows gives none.
    """
    published = backfill.select(CUT, "corridor")
    cuts = published.select(CUT).distinct()
    # One row per cut: a window over all cuts is bounded by the months of history.
    ordered = cuts.withColumn("prev", F.lag(CUT).over(Window.orderBy(CUT)))
    pairs = ordered.where(F.col("prev").isNotNull())
    current = published.join(F.broadcast(pairs), CUT, "inner")
    previous = published.withColumnRenamed(CUT, "prev").join(F.broadcast(pairs), "prev", "inner")
    entered = current.join(previous.select(CUT, "corridor"), [CUT, "corridor"], "left_anti") \
        .select(CUT, "corridor", F.lit("entered").alias("change"))
    left = previous.join(current.select(CUT, "corridor"), [CUT, "corridor"], "left_anti") \
        .select(CUT, "corridor", F.lit("left").alias("change"))
    return entered.unionByName(left)


def monthly_cycle(spark: SparkSession, files: DataFrame, rows: DataFrame, stored: DataFrame,
                  out_dir: str, generated_on: date | None = None,
                  index_cfg: IndexConfig = IndexConfig(), ingest_cfg: IngestConfig = IngestConfig(),
                  bulletin_cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Ingest, index and bulletin for the newest month; returns (month, text).

    ``stored`` is the extract history; new months go to ``out_dir/extracts``,
    the index document to ``out_dir/index`` and the bulletin to
    ``out_dir/bulletins``. Months already extracted are skipped, and failing
    months are reported in the log without stopping the cycle. Without a panel
    period there is no row.
    """
    extracts = f"{out_dir}/extracts"
    monthly_ingest(files, rows, stored, extracts, ingest_cfg, raise_on_failure=False)
    facts = stored
    if path_exists(spark, extracts):
        # What was written here may have been stored since; a month counts once.
        facts = stored.unionByName(
            read_extracts(spark, extracts).join(F.broadcast(extract_months(stored)), "month", "left_anti").select(*stored.columns))
    ix = IX.build_index(FX.corridor_rows(facts, index_cfg), index_cfg)
    docs = IX.index_document(ix).select("month", IX.document_json("document").alias("body"))
    made = [r.month for r in docs.select("month").collect()]  # one document, or none without a panel period
    if not made:
        return PB.no_bulletins(spark)
    D.write_index_documents(docs, f"{out_dir}/index")
    written = D.read_index_documents(spark, f"{out_dir}/index")
    own = written.where(F.col("file_name") == f"indice_{str(made[0]).replace('-', '')}.json")
    return PB.bulletin_job(own, f"{out_dir}/bulletins", generated_on, bulletin_cfg)
