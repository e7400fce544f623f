"""Raw monthly workbooks: the folder listing and the decoded sheet rows.

A workbook's first sheet arrives as one row per data row with its cell texts in
header order (``cells``), plus the folder listing with each file's header row.
Cells are named by looking up each contract header's position in that file's
header row, so reordered or renamed headers are handled per file. The lookup
table holds one row per accepted workbook, at most one a month, so it is
broadcast to the tasks that read the sheet rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonkm.config import IngestConfig
from tonkm.functions.cells import parse_double, parse_long
from tonkm.schema import CONTRACT_HEADERS, EXTRACT_SCHEMA, HEADER_TO_COLUMN
from tonkm.types_util import is_integral

# Text column of each contract header in decoded rows: the header, lower-cased.
TEXT_COLUMNS = tuple(h.lower() for h, _ in CONTRACT_HEADERS)


def discover_files(files: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Workbooks (``*.xlsx``, case-sensitive) with their month when the name is accepted.

    Output: file_name, accepted, month (null when not accepted).
    """
    name = F.col("file_name")
    accepted = F.coalesce(name.rlike(cfg.file_pattern), F.lit(False))
    return files.where(name.endswith(".xlsx")).select(
        "file_name", accepted.alias("accepted"),
        F.when(accepted, F.regexp_extract(name, cfg.file_pattern, 1).cast("int")).alias("month"))


def accepted_files(files: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Accepted workbooks with their file month and headers.

    Output: file_name, file_month, headers (empty when the listing has none).
    """
    return files.where(F.col("file_name").rlike(cfg.file_pattern)).select(
        "file_name", F.regexp_extract("file_name", cfg.file_pattern, 1).cast("int").alias("file_month"),
        F.coalesce(F.col("headers"), F.array().cast("array<string>")).alias("headers"))


def header_positions(accepted: DataFrame) -> DataFrame:
    """Each accepted file with the 1-based position of every contract header (null if absent)."""
    return accepted.select(
        "file_name", "file_month", "headers",
        *[F.nullif(F.array_position("headers", h), F.lit(0)).cast("int").alias(f"_pos_{h}")
          for h, _ in CONTRACT_HEADERS])


def decode_rows(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Sheet rows of the listed files as named text cells, unchanged.

    Output: row_id, file_name, file_month, then one text column per contract
    header (``mes``, ``config_vehiculo``, …); a header the file lacks gives null.
    The accepted-name pattern admits at most one workbook per month, so the
    position table is bounded by the months of history and is broadcast: sheet
    rows are never shuffled by file, however large one workbook is.
    """
    joined = rows.select("row_id", "file_name", "cells").join(F.broadcast(positions), "file_name", "inner")
    return joined.select(
        "row_id", "file_name", "file_month",
        *[F.try_element_at("cells", F.col(f"_pos_{h}")).alias(h.lower()) for h, _ in CONTRACT_HEADERS])


def typed_rows(decoded: DataFrame) -> DataFrame:
    """Decoded rows typed to the contract: row_id, file_month, then the 17 columns.

    Integer columns take whole decimal numbers, double columns any decimal
    number; blanks, markers and other text give null. Text columns are kept
    unchanged.
    """
    out = []
    for header, column in CONTRACT_HEADERS:
        dtype = EXTRACT_SCHEMA[column].dataType
        text = F.col(header.lower())
        if dtype.typeName() == "string":
            value = text
        elif is_integral(dtype):
            value = parse_long(text).cast(dtype)
        else:
            value = parse_double(text)
        out.append(value.alias(HEADER_TO_COLUMN[header]))
    return decoded.select("row_id", "file_month", *out)


def sheet_row_counts(rows: DataFrame) -> DataFrame:
    """Rows per workbook file: file_name, rows."""
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
