"""Archived index documents: JSON text in, one row per document and corridor out.

A document is indented JSON holding the analysed month, the number of panel
months, the volatile corridors, the market factor, a detection note and a map
from corridor label to its published figures. The bare literal ``NaN`` stands
for a missing number and is read as null. Documents written before densities
were published lack ``densidad``; it reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.schema import INDEX_DOCUMENT_SCHEMA

DOCUMENT_NAME_PATTERN = r"^indice_.*\.json$"

SNAPSHOT_COLUMNS = ("file_name", "month", "months_available", "factor_pct", "corridor", "rate",
                    "change_pct", "residual_pct", "trips", "z", "density")


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per document named ``indice_*.json``: file_name and its parsed fields.

    Output: file_name, month, months_available, factor_pct, volatile,
    corredores (map of corridor → figures).
    """
    named = docs.where(F.col("file_name").rlike(DOCUMENT_NAME_PATTERN))
    doc = F.from_json(F.col("body"), INDEX_DOCUMENT_SCHEMA, {"allowNonNumericNumbers": "true"})
    return named.select("file_name", doc.alias("d")).select(
        "file_name",
        F.col("d.mes_analizado").alias("month"),
        F.col("d.meses_disponibles").alias("months_available"),
        _no_nan(F.col("d.factor_comun_pct")).alias("factor_pct"),
        F.col("d.corredores_excluidos_por_volatilidad").alias("volatile"),
        F.col("d.corredores").alias("corredores"),
    )


def index_snapshots(docs: DataFrame) -> DataFrame:
    """One row per document and corridor entry with the published, already rounded fields."""
    parsed = parse_documents(docs)
    return parsed.select(
        "file_name", "month", "months_available", "factor_pct",
        F.explode("corredores").alias("corridor", "f"),
    ).select(
        "file_name", "month", "months_available", "factor_pct", "corridor",
        _no_nan(F.col("f.flete_ton_km")).alias("rate"),
        _no_nan(F.col("f.variacion_pct")).alias("change_pct"),
        _no_nan(F.col("f.residuo_pct")).alias("residual_pct"),
        F.col("f.viajes").alias("trips"),
        _no_nan(F.col("f.z_sombra")).alias("z"),
        _no_nan(F.col("f.densidad")).alias("density"),
    )


def document_heads(docs: DataFrame) -> DataFrame:
    """One row per document: file_name, month, months_available, factor_pct.

    Kept apart from :func:`index_snapshots` so a document with an empty corridor
    map still has its bulletin.
    """
    return parse_documents(docs).select("file_name", "month", "months_available", "factor_pct")


def newest_document(docs: DataFrame) -> DataFrame:
    """The document whose file name sorts last by code point, among ``indice_*.json``.

    The name is found by one global ``max`` over the (small) name column and
    applied as a filter, so only that document is parsed downstream.
    """
    named = docs.where(F.col("file_name").rlike(DOCUMENT_NAME_PATTERN))
    last = named.agg(F.max("file_name").alias("file_name"))
    return named.join(F.broadcast(last), "file_name", "inner")


def read_index_documents(spark: SparkSession, path: str) -> DataFrame:
    """Index documents written by the index job, as (file_name, written_at, body)."""
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.concat(F.lit("indice_"), F.regexp_replace(F.regexp_extract(
                F.input_file_name(), r"month=(\d+)", 1), "-", ""), F.lit(".json")).alias("file_name"),
            F.current_timestamp().alias("written_at"),
            F.col("value").alias("body"),
        )
    )


def write_index_documents(docs: DataFrame, path: str) -> None:
    """Write one JSON document per month (``month=yyyyMM`` folders), replacing those months.

    ``docs`` holds month and body (JSON text keeping non-ASCII text and nulls).
    """
    (
        docs.select("month", "body")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .text(path)
    )
