"""Bulletin queries over a table folder holding ``index_documents``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import BulletinConfig
from tonkm.functions import describe as W
from tonkm.functions.text import corridor_dest, corridor_origin
from tonkm.functions.text import short_place as short_form
from tonkm.functions.text import table_place as table_form
from tonkm.operators import bulletin as B
from tonkm.plans import bulletin as PB
from tonkm.sources import index_docs as D
from tonkm.sources.tables import index_documents
from tonkm.sources.workspace import new_run_dir


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_documents(spark, tables_dir)


def index_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived document as one row per month and corridor with the published fields."""
    return D.index_snapshots(_docs(spark, tables_dir))


def latest_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest document (file name sorting last) as one row per corridor."""
    return D.index_snapshots(D.newest_document(_docs(spark, tables_dir)))


def headline_eligible(spark: SparkSession, tables_dir: str,
                      cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Which corridors of each document may lead the bulletin or count as highlights."""
    return B.headline_eligible(index_snapshots(spark, tables_dir), cfg) \
        .select("file_name", "corridor", "eligible")


def count_highlights(spark: SparkSession, tables_dir: str,
                     cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Per document, the supported corridors at least eight points from the market."""
    docs = _docs(spark, tables_dir)
    return B.count_highlights(D.index_snapshots(docs), D.document_heads(docs), cfg)


def rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's corridors ranked by their own move relative to the market."""
    return B.rank_movers(index_snapshots(spark, tables_dir)) \
        .select("file_name", "corridor", F.col("rank").cast("int").alias("rank"))


def top_five_movers(spark: SparkSession, tables_dir: str,
                    cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """The ``top_k`` largest movers of the newest document, as in the run summary."""
    return B.rank_movers(latest_index(spark, tables_dir)).where(F.col("rank") <= cfg.top_k) \
        .select(F.col("rank").cast("int").alias("rank"), "corridor", "rate", "change_pct", "residual_pct")


def pick_headline(spark: SparkSession, tables_dir: str,
                  cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Each document's headline corridor."""
    return B.pick_headline(index_snapshots(spark, tables_dir), cfg)


def headline(spark: SparkSession, tables_dir: str, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Each document's one-line headline."""
    docs = _docs(spark, tables_dir)
    return B.headline(D.document_heads(docs), B.pick_headline(D.index_snapshots(docs), cfg), cfg)


def month_summary(spark: SparkSession, tables_dir: str,
                  cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Each document's summary sentence."""
    docs = _docs(spark, tables_dir)
    heads = D.document_heads(docs)
    return B.month_summary(heads, B.count_highlights(D.index_snapshots(docs), heads, cfg), cfg)


def bulletin_table(spark: SparkSession, tables_dir: str,
                   cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """The ranked display rows of each bulletin."""
    return B.bulletin_table(index_snapshots(spark, tables_dir), cfg)


def bulletin_text(spark: SparkSession, tables_dir: str, generated_on: date | None = None,
                  cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Each document's full Markdown bulletin, dated ``generated_on`` (default: today)."""
    return PB.bulletins(_docs(spark, tables_dir), generated_on, cfg)


def bulletin_job(spark: SparkSession, tables_dir: str, generated_on: date | None = None,
                 out_dir: str | None = None, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Publish the newest document's bulletin per month and as the latest copy."""
    out_dir = out_dir or new_run_dir(spark, "bulletins")
    return PB.bulletin_job(_docs(spark, tables_dir), out_dir, generated_on, cfg)


def describe_move(spark: SparkSession, tables_dir: str, cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Each published change and factor in words."""
    return index_snapshots(spark, tables_dir).select(
        "file_name", "corridor",
        W.describe_move("change_pct", cfg.stable_pct).alias("change_text"),
        W.describe_move("factor_pct", cfg.stable_pct).alias("factor_text"))


def describe_vs_market(spark: SparkSession, tables_dir: str,
                       cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Each corridor's residual in words."""
    return index_snapshots(spark, tables_dir).select(
        "file_name", "corridor", W.describe_vs_market("residual_pct", cfg.stable_pct).alias("vs_text"))


def _places(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = index_snapshots(spark, tables_dir)
    ends = snap.select(F.explode(F.array(corridor_origin("corridor"), corridor_dest("corridor"))).alias("place"))
    return ends.where(F.col("place").isNotNull()).distinct()


def short_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline form of every place named in the documents."""
    return _places(spark, tables_dir).select("place", short_form("place").alias("short"))


def table_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table form of every place named in the documents."""
    return _places(spark, tables_dir).select("place", table_form("place").alias("table"))


def display_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money, count and period texts of every published row."""
    return B.display_formats(index_snapshots(spark, tables_dir))
