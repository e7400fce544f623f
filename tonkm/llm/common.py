"""What several text operators share: tables, words, and cutting lineage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.sources.workspace import new_run_dir

#: What separates words: the space and U+0009 to U+000D. Java's ``\s`` is exactly this set.
SPACES = r"\s+"


def text_or_empty(column: str | Column) -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text as an array; an empty or null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark deletes a query's shuffle files when the query ends; its result must be kept elsewhere."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, job: str, *by: str) -> DataFrame:
    """Write a frame to the session's shared folder, with a folder per value of the columns ``by``, and read it back.

    Later stages then depend on files every executor can reach, so a lost
    executor never makes Spark repeat what came before.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    with shuffles_dropped(spark):
        df.write.partitionBy(*by).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
