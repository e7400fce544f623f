"""WARC archives: a Spark data source that reads them, and a writer for pages.

Files are read in parallel, one partition each. Predicates on record type, id and
target are pushed down: each record's header is parsed first, and the payload of
a record that is not wanted is never decoded. Every record is a gzip member of
its own. Members written here carry their length, so the reader jumps over
unwanted ones; other archives are inflated through to the next record.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition

MANIFEST = "_files.json"
SCHEMA = ("record_id string, type string, target_uri string, refers_to string, payload_digest string, "
          "payload_length long, payload binary")
#: Columns that predicates may select records by, with their header fields.
FIELDS = {"record_id": "warc-record-id", "type": "warc-type", "target_uri": "warc-target-uri", "refers_to": "warc-refers-to"}
BATCH_BYTES = 8 << 20
CHUNK = 1 << 16


def _member(record: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its own length in bytes."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    length = 10 + 2 + 8 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + struct.pack("<H2sHI", 8, b"sl", 4, length)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def record_bytes(record_id: str, target_uri: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """A response record, or a revisit record (without the payload) of the record it refers to.

    As in crawled archives, both hold the HTTP header, whose Content-Length is the
    full payload's.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if target_uri is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), target_uri))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(records: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> str:
    """Write rows (record_id, target_uri, payload, refers_to) as one WARC file per partition.

    A null payload is empty. ``path`` must be a folder that all executors reach. The
    list of complete files is written last; what a lost task left behind is not in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    key, uri, payload, refers_to = (x.as_py() for x in row)
                    out.write(_member(record_bytes(key, uri, payload or b"", date, refers_to)))
        yield pa.record_batch({"name": [name]})

    rows = records.select("record_id", "target_uri", F.col("payload").cast("binary"), "refers_to")
    names = sorted(r.name for r in rows.mapInArrow(run, "name string").collect())  # one per task
    store, folder = fs.FileSystem.from_uri(path)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/{MANIFEST}", compression=None) as out:
        out.write(json.dumps(names).encode())
    return path


class _Stream:
    """Bytes of an archive, plain or gzipped, with a way to jump over a gzip member of known length."""

    def __init__(self, file) -> None:
        self.file, self.base = file, 0
        start = file.read(2)
        file.seek(0)
        self.gzip, self.held, self.raw, self.unpacker, self.next_member = start == b"\x1f\x8b", b"", b"", None, None

    def _fill(self) -> bool:
        if not self.gzip:
            more = self.file.read(CHUNK)
            self.held += more
            return bool(more)
        while True:
            if not self.raw:
                self.base, self.raw = self.file.tell(), self.file.read(CHUNK)
                if not self.raw:
                    return False
            if self.unpacker is None:
                while len(self.raw) < 20 and (more := self.file.read(CHUNK)):
                    self.raw += more
                at = self.base
                known = self.raw[3:4] == b"\x04" and self.raw[12:16] == b"sl\x04\x00"
                self.next_member = at + struct.unpack("<I", self.raw[16:20])[0] if known else None
                self.unpacker = zlib.decompressobj(31)
            more = self.unpacker.decompress(self.raw, CHUNK)
            rest = self.unpacker.unused_data if self.unpacker.eof else self.unpacker.unconsumed_tail
            self.base += len(self.raw) - len(rest)
            self.raw = rest
            if self.unpacker.eof:
                self.unpacker = None
            if more:
                self.held += more
                return True

    def header(self) -> bytes | None:
        """Up to the next empty line; None at the end."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self._fill():
                if self.held.strip():
                    raise ValueError("the archive ends inside a record's header")
                return None
        head, self.held = self.held[:end], self.held[end + 4:]
        return head

    def take(self, n: int) -> bytes:
        parts, have = [self.held], len(self.held)
        while have < n:
            self.held = b""
            if not self._fill():
                raise ValueError("the archive ends inside a record")
            parts.append(self.held)
            have += len(self.held)
        data = b"".join(parts)
        self.held = data[n:]
        return data[:n]

    def skip(self, n: int) -> None:
        if self.gzip and self.unpacker is not None and self.next_member is not None:
            self.file.seek(self.next_member)
            self.held, self.raw, self.unpacker = b"", b"", None
            return
        while n > len(self.held):
            n -= len(self.held)
            self.held = b""
            if not self._fill():
                raise ValueError("the archive ends inside a record")
        self.held = self.held[n:]


def read_records(file, wanted: dict[str, set[str]]) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` of the records whose header fields have wanted values.

    A payload that does not match its digest is an error.
    """
    stream, bare = _Stream(file), lambda v: v[1:-1] if v and v[0] == "<" else v
    while (head := stream.header()) is not None:
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).lstrip("\r\n").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:60]!r}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        length = int(fields["content-length"])
        values = {c: bare(fields.get(f)) for c, f in FIELDS.items()}
        if any(values[c] not in ok for c, ok in wanted.items()):
            stream.skip(length + 4)
            continue
        block = stream.take(length + 4)[:length]
        payload, payload_length = block, length
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            full = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            payload_length = int(full[1]) if full else len(payload)
        digest = fields.get("warc-payload-digest", "")
        if digest.startswith("sha1:"):
            digest = base64.b32decode(digest[5:]).hex()
            if values["type"] != "revisit" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"{values['record_id']}: the payload does not match its digest")
        yield (values["record_id"], values["type"], values["target_uri"], values["refers_to"], digest or None,
               payload_length, None if values["type"] == "revisit" else payload)


class FilePartition(InputPartition):
    def __init__(self, path: str) -> None:
        super().__init__(path)
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, schema, options: dict) -> None:
        self.schema, self.path, self.wanted = pa.schema(_arrow(schema)), options["path"], {}

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = self.wanted.get(f.attribute[0], values) & values
            else:
                yield f

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        manifest = store.get_file_info(f"{folder}/{MANIFEST}")
        if manifest.type == fs.FileType.File:
            names = [f"{folder}/{n}" for n in json.loads(store.open_input_stream(manifest.path, compression=None).read())]
        else:
            names = sorted(i.path for i in store.get_file_info(fs.FileSelector(folder, recursive=True)) if re.search(r"\.warc(\.gz)?$", i.path))
        return [FilePartition(n) for n in names] or [FilePartition("")]

    def read(self, partition):
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        with store.open_input_file(partition.path) as file:
            for row in read_records(file, self.wanted):
                rows.append(row)
                held += 500 + len(row[-1] or b"")
                if held >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), self.schema)], schema=self.schema)


def _arrow(schema) -> list[tuple[str, pa.DataType]]:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return [(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields]


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; files are *.warc and *.warc.gz at any depth."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(schema, self.options)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive folder. Turns on filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)


def page_records(pages: DataFrame, least_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Rows for ``write_archive``: of equal payloads of ``least_bytes`` or more, one is kept whole.

    That is the page with the largest id; the others become revisits of it. Null
    html is an empty payload. Only digests are grouped, and pages meet their revisit
    by id, so many copies of one page do not meet in one task.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    small = pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n")).where(F.col("n") >= least_bytes)
    copied = small.groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("least")).where("first > least").drop("least")
    revisits = small.join(copied, "digest").where("id < first").select("id", "digest", "first").distinct()
    uri = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    return rows.join(revisits, ["id", "digest"], "left").select(
        uri("id").alias("record_id"), "target_uri", "payload", uri("first").alias("refers_to"))
