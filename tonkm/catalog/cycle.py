"""The end-to-end monthly run over a table folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tonkm.config import BulletinConfig, IndexConfig, IngestConfig
from tonkm.plans import cycle as CY
from tonkm.sources import tables as T
from tonkm.sources.workspace import new_run_dir


def monthly_cycle(spark: SparkSession, tables_dir: str, generated_on: date | None = None,
                  out_dir: str | None = None, index_cfg: IndexConfig = IndexConfig(),
                  ingest_cfg: IngestConfig = IngestConfig(),
                  bulletin_cfg: BulletinConfig = BulletinConfig()) -> DataFrame:
    """Ingest pending workbooks, recompute the index and publish that month's bulletin."""
    out_dir = out_dir or new_run_dir(spark, "cycle")
    return CY.monthly_cycle(spark, T.workbook_files(spark, tables_dir), T.workbook_rows(spark, tables_dir),
                            T.freight_extract(spark, tables_dir), out_dir, generated_on,
                            index_cfg, ingest_cfg, bulletin_cfg)
