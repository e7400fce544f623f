"""Raw workbooks, in a folder or a table of file contents, decoded on executors.

Spark has no Excel source, so a folder is read with the ``binaryFile``
source and every workbook is decoded inside the task that reads it: the file
is a zip archive whose first sheet is an XML document, cells refer to a table
of shared strings, and blank cells are simply absent, so each cell is placed
by its reference (``C7`` is the third column). The output has the shapes of
the ``workbook_files`` listing and the ``workbook_rows`` sheet rows, so every
check and the ingest run unchanged on a real raw folder.

A workbook is the unit of work: one file is decoded by one task, and files
are spread over tasks by Spark's file source. A sheet is parsed as a stream and
its rows leave the task in batches, so a task holds a workbook's bytes and shared
strings but never all its rows.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from xml.etree.ElementTree import ParseError, iterparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonkm.config import IngestConfig

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_REF = re.compile(r"([A-Z]+)(\d+)")

#: What parsing a damaged or foreign file raises.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ParseError, EOFError, LookupError, ValueError, AttributeError,
              StopIteration, RuntimeError)
BATCH_ROWS = 5_000

SHEET_SCHEMA = "path string, sheet_name string, sheet_row long, cells array<string>, is_header boolean"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    """An item's text, formatted in parts or not; phonetic hints are no part of it."""
    return "".join(t.text or "" for path in (f"{_NS}t", f"{_NS}r/{_NS}t") for t in el.iterfind(path))


def _first_sheet(book: zipfile.ZipFile) -> tuple[str, str]:
    """Name and archive path of the workbook's first sheet."""
    from xml.etree.ElementTree import fromstring
    wb = fromstring(book.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == rid)
    target = target.lstrip("/")
    path = target if target.startswith("xl/") else f"xl/{target}"
    return sheet.get("name"), path


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    for _, el in iterparse(io.BytesIO(book.read("xl/sharedStrings.xml"))):
        if el.tag == f"{_NS}si":
            out.append(_text(el))
            el.clear()
    return out


Rows = Iterator[tuple[int, list[str | None]]]


def decode_sheet(content: bytes) -> tuple[str, Callable[[], Rows]]:
    """The first sheet's name, and a function that reads its rows as (row number, cell texts by column).

    Rows and cells without a reference follow the one before them.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    name, path = _first_sheet(book)
    strings = _shared_strings(book)

    def rows() -> Rows:
        number = 0
        for _, el in iterparse(book.open(path)):
            if el.tag != f"{_NS}row":
                continue
            number = int(el.get("r", number + 1))
            cells: dict[int, str | None] = {}
            col = -1
            for c in el.iter(f"{_NS}c"):
                ref = c.get("r")
                col = _column_index(_REF.match(ref).group(1)) if ref else col + 1
                kind = c.get("t")
                v = c.find(f"{_NS}v")
                if kind == "s" and v is not None:
                    value = strings[int(v.text)]
                elif kind == "inlineStr":
                    inline = c.find(f"{_NS}is")
                    value = _text(inline) if inline is not None else None
                else:
                    value = v.text if v is not None else None
                cells[col] = value if value != "" else None
            width = max(cells) + 1 if cells else 0
            yield number, [cells.get(i) for i in range(width)]
            el.clear()

    return name, rows


def data_rows(rows: Callable[[], Rows]) -> tuple[list[str], Rows]:
    """The texts of row 1, and every later row up to the last with a value.

    A row has one cell per header, from the header's column; blank rows between
    are included. The sheet is parsed once to its end before any row is given, so
    a damaged sheet raises here and never gives a part of its rows.
    """
    last, header = 0, []
    for number, cells in rows():
        if number == 1:
            header = cells
        if any(c is not None for c in cells):
            last = number
    columns = [i for i, text in enumerate(header) if text is not None]

    def data() -> Rows:
        following = 2
        for number, cells in rows():
            if number > last:
                break
            if number > 1:
                for blank in range(following, number):
                    yield blank, [None] * len(columns)
                yield number, [cells[i] if i < len(cells) else None for i in columns]
                following = number + 1

    return [header[i] for i in columns], data()


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                name, rows = decode_sheet(content)
                for _ in rows():
                    pass  # a damaged sheet gives no rows, not some
            except UNREADABLE:
                continue
            numbered = ((path, name, r, cells, i == 0) for i, (r, cells) in enumerate(rows()))
            while out := list(islice(numbered, BATCH_ROWS)):
                yield pd.DataFrame(out, columns=["path", "sheet_name", "sheet_row", "cells", "is_header"])


def decode_files(files: DataFrame, cfg: IngestConfig = IngestConfig()) -> DataFrame:
    """Sheet rows of the accepted workbooks of a table (file_id, path, content).

    Output: file_id, month (the file name's), sheet_row, headers, cells, problem. A
    workbook with only headers gives no rows. One that cannot be read gives a single
    row that says why in ``problem``, null in all others.
    """
    name = F.element_at(F.split("path", "/"), -1)
    columns = ["file_id", "month", "sheet_row", "headers", "cells", "problem"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, month, content in zip(batch["file_id"], batch["month"], batch["content"]):
                try:
                    headers, rows = data_rows(decode_sheet(content)[1])
                except UNREADABLE as e:
                    yield pd.DataFrame([(file_id, month, None, None, None, f"{type(e).__name__}: {e}")], columns=columns)
                    continue
                decoded = ((file_id, month, number, headers, cells, None) for number, cells in rows)
                while out := list(islice(decoded, BATCH_ROWS)):
                    yield pd.DataFrame(out, columns=columns)

    return files.where(name.rlike(cfg.file_pattern)).select(
        "file_id", F.regexp_extract(name, cfg.file_pattern, 1).cast("int").alias("month"),
        F.coalesce("content", F.lit(b"")).alias("content"),
    ).mapInPandas(decode, "file_id long, month int, sheet_row long, headers array<string>, cells array<string>, problem string")


def read_sheets(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """Every row of every workbook's first sheet: path, sheet_name, sheet_row, cells, is_header.

    The first row of a sheet is its header row.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return raw.select("path", "content").mapInPandas(_decode_batches, SHEET_SCHEMA)


def read_workbook_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The folder listing and the sheet rows, shaped like ``workbook_files`` and ``workbook_rows``.

    The header is the first row of each sheet; data rows follow. Files that
    are not workbooks are listed with null sheet name and headers. The workbooks
    are decoded here, once, into the session's checkpoint folder; both frames read from there.
    """
    listing = spark.read.format("binaryFile").load(folder).select(
        "path", F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.regexp_extract("path", r"([^/]+/)[^/]+$", 1).alias("folder"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    sheets = read_sheets(spark, folder).checkpoint()
    headers = sheets.where("is_header").select("path", "sheet_name", F.col("cells").alias("headers"))
    files = listing.join(headers, "path", "left").select(
        "file_name", "folder", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        "sheet_name", "headers")
    data = sheets.where(~F.col("is_header")).join(listing.select("path", "file_name"), "path")
    rows = data.select(
        F.xxhash64("file_name", "sheet_row").alias("row_id"), "file_name", "sheet_row", "cells")
    return files, rows
