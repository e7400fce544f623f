"""The extract table: typed monthly facts stored as Parquet partitioned by month.

Writing replaces only the months being written (dynamic partition overwrite),
so a rerun of a month rewrites it whole and other months stay untouched. The
commit protocol stages files and publishes them at job commit, so a failed or
lost job leaves no part of a month behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.schema import EXTRACT_SCHEMA, HEADER_TO_COLUMN
from tonkm.sources.tables import conform_extract


def write_extracts(facts: DataFrame, path: str) -> None:
    """Write extract rows partitioned by month, replacing only the months present.

    Rows are rebalanced by month first, so a month gets few files however many
    tasks held its rows; adaptive execution still splits a large month over
    several tasks.
    """
    (
        conform_extract(facts).hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Every stored extract as one fact table in contract column order.

    Accepts both a month-partitioned folder written by :func:`write_extracts`
    and a flat Parquet file or folder holding ``month`` as a column.
    """
    df = spark.read.schema(EXTRACT_SCHEMA).parquet(path)
    return conform_extract(df)


def by_raw_headers(df: DataFrame) -> DataFrame:
    """An extract stored under the registry's own headers, in contract names and types.

    Absent headers give null and others are ignored; a file with none of the
    registry's headers is an error.
    """
    known = [c for c in df.columns if c in HEADER_TO_COLUMN]
    if not known:
        raise ValueError(f"no header of the registry among {df.columns[:10]}")
    return conform_extract(df.select(*[F.col(f"`{c}`").alias(HEADER_TO_COLUMN[c]) for c in known]))


def import_extract_files(spark: SparkSession, paths: list[str], extract_path: str) -> DataFrame:
    """Import an archive stored under the registry's headers into the extract table; returns the imported rows."""
    write_extracts(read_extract_files(spark, paths, by_raw_headers), extract_path)
    return read_extracts(spark, extract_path)


def read_extract_files(spark: SparkSession, paths: list[str],
                       to_contract: Callable[[DataFrame], DataFrame] = conform_extract) -> DataFrame:
    """Extract files written by other tools, whose inferred types may differ by month.

    A Parquet column stored as integers cannot be read as double, so files are
    grouped by their own schema (read from the footers only), each group is read
    with its schema and brought to the contract by ``to_contract``, and the groups
    are unioned by name; a column a file lacks is null. Repeated rows are kept.
    """
    if not paths:
        raise RuntimeError("there are no extract files to read")
    groups: dict[str, list[str]] = {}
    for p in paths:
        groups.setdefault(spark.read.parquet(p).schema.json(), []).append(p)
    frames = [to_contract(spark.read.parquet(*group)) for group in groups.values()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def extract_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Files and bytes stored per month of a month-partitioned extract table.

    Read from the file listing (``binaryFile`` without its content column), so
    no data is read. Output: month, files, bytes.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path) \
        .select(F.col("month").cast("int").alias("month"), "length")
    return listing.groupBy("month").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def extract_months(facts: DataFrame) -> DataFrame:
    """Distinct months that already have extract rows."""
    return facts.select("month").where(F.col("month").isNotNull()).distinct()


def with_period(facts: DataFrame) -> DataFrame:
    """Add ``period``, the first day of the month a ``yyyyMM`` month names.

    A month that is not a valid ``yyyyMM`` (or is null) fails the job instead of
    yielding null.
    """
    m = F.col("month")
    valid = m.isNotNull() & (m >= 100) & ((m % 100) >= 1) & ((m % 100) <= 12)
    period = F.when(valid, F.make_date((m / 100).cast("int"), (m % 100).cast("int"), F.lit(1))) \
        .otherwise(F.raise_error(F.concat(F.lit("invalid extract month: "),
                                          F.coalesce(m.cast("string"), F.lit("null")))).cast("date"))
    return facts.withColumn("period", period)


def load_extracts(facts: DataFrame) -> DataFrame:
    """The fact table with its period date; an empty history is an error."""
    if facts.isEmpty():
        raise RuntimeError("there are no extract rows to load")
    return with_period(facts)
