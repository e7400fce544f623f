"""Read the input tables of a table folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.schema import EXTRACT_COLUMNS, EXTRACT_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def freight_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored extract history with the 17 contract columns in order and type."""
    df = read_table(spark, tables_dir, "freight_extract")
    return conform_extract(df)


def conform_extract(df: DataFrame) -> DataFrame:
    """Select the 17 extract columns in contract order and type; absent ones are null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in EXTRACT_SCHEMA.fields
    ])


def workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_rows")


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_files")


def workbook_binaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "workbook_binaries")


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "index_documents")


__all__ = [
    "EXTRACT_COLUMNS", "conform_extract", "freight_extract", "index_documents", "read_table",
    "table_path", "workbook_binaries", "workbook_files", "workbook_rows",
]
