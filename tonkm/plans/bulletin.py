"""Bulletins from index documents: the composed steps and the publishing job."""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import BulletinConfig
from tonkm.operators import bulletin as B
from tonkm.sources import index_docs as D


def today(cfg: BulletinConfig = BulletinConfig()) -> date:
    """The bulletin's date: today in the bulletin's time zone."""
    return datetime.now(ZoneInfo(cfg.timezone)).date()


def bulletins(docs: DataFrame, generated_on: date | None = None,
              cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Markdown bulletin of every document. Output: file_name, month, text."""
    generated_on = generated_on or today(cfg)
    snap = D.index_snapshots(docs)
    heads = D.document_heads(docs)
    heads_lines = B.headline(heads, B.pick_headline(snap, cfg), cfg) \
        .join(B.month_summary(heads, B.count_highlights(snap, heads, cfg), cfg).drop("month"),
              "file_name", "left").drop("month")
    return B.bulletin_text(heads, heads_lines, B.bulletin_table(snap, cfg), generated_on)


def write_bulletins(texts: DataFrame, path: str) -> None:
    """Write one bulletin file per month (``month=yyyy-MM`` folders) and the newest again
    under ``latest/``. ``texts`` holds month and text."""
    (
        texts.select("month", "text")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .text(f"{path}/by_month")
    )
    newest = texts.agg(F.max("month").alias("month"))
    texts.join(F.broadcast(newest), "month", "inner").select("text") \
        .coalesce(1).write.mode("overwrite").text(f"{path}/latest")


def read_bulletins(spark, path: str) -> DataFrame:
    """Bulletins written by :func:`write_bulletins`, as (month, text)."""
    return (
        spark.read.schema("value string, month string")
        .text(f"{path}/by_month", wholetext=True)
        .select("month", F.regexp_replace("value", "\n$", "").alias("text"))
    )


def no_bulletins(spark: SparkSession) -> DataFrame:
    """The empty result of a job that had nothing to publish."""
    return spark.createDataFrame([], "month string, text string")


def bulletin_job(docs: DataFrame, out_dir: str, generated_on: date | None = None,
                 cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Publish the bulletin of the newest document, per month and as the latest copy.

    Returns (month, text) as written; no row when there is no document.
    """
    texts = bulletins(D.newest_document(docs), generated_on, cfg).select("month", "text")
    months = [r.month for r in texts.select("month").collect()]  # one document's, or none
    if not months:
        return no_bulletins(docs.sparkSession)
    write_bulletins(texts, out_dir)
    return read_bulletins(docs.sparkSession, out_dir).where(F.col("month").isin(months))
