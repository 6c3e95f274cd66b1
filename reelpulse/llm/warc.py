"""WARC archives as a Spark data source, and archives of pages without repeated payloads.

Reading plans one task per group of archive files. Filters on the record type
and on other headers are applied while headers are parsed; the body of a record
that is not wanted is skipped over, and payloads are only read if the requested
schema has them. Writing lists the files of finished tasks in a manifest, so
those of failed attempts are never read.

Defined results for odd rows: a null payload is an empty one; a null or blank
address leaves its header out; line breaks within headers become spaces;
repeated rows give repeated records; an empty table gives archives without a
record.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from reelpulse.llm.common import durable

MANIFEST = "_archives-"
FILES_PER_TASK_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path or path.startswith("file:"):
        return fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "file://", 1))
    return fs.LocalFileSystem(), path


@dataclass
class Archives(InputPartition):
    files: tuple[str, ...]


@dataclass
class Written(WriterCommitMessage):
    file: str
    size: int


def _header(name: str, value: object) -> bytes:
    text = " ".join(str(value or "").split())
    return f"{name}: {text}\r\n".encode() if text else b""


def _digest(hexadecimal: str | None) -> str:
    """A SHA-1 digest in the form that archives use."""
    return "sha1:" + base64.b32encode(bytes.fromhex(hexadecimal)).decode() if hexadecimal else ""


def record_bytes(row: Row | dict) -> bytes:
    """One record: a response with its payload, or a revisit with the headers alone."""
    payload = bytes(row["payload"] or b"")
    size = row["payload_bytes"] if row["record_type"] == "revisit" else len(payload)
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n" + _header("Content-Length", str(size)) + b"\r\n"
    body = http if row["record_type"] == "revisit" else http + payload
    head = b"WARC/1.1\r\n" + b"".join(
        _header(name, _digest(row[c]) if c == "payload_digest" else row[c]) for c, name in HEADERS.items()
    )
    if row["record_type"] == "revisit":
        head += _header("WARC-Profile", REVISIT_PROFILE)
    head += _header("Content-Type", "application/http;msgtype=response") + _header("Content-Length", str(len(body)))
    return head + b"\r\n" + body + b"\r\n\r\n"


def _read_headers(source: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    out: dict[str, str] = {}
    while (line := source.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _skip(source: io.BufferedIOBase, size: int) -> None:
    if size and source.seekable() and not isinstance(source, gzip.GzipFile):
        source.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (got := len(source.read(min(size, 1 << 20)))):
        size -= got


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict) -> None:
        self.path, self.columns = options["path"], [f.name for f in schema]
        self.tests: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else ""
            if column in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                kind = "starts" if isinstance(f, StringStartsWith) else "in"
                self.tests.append((column, kind, tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Archives]:
        system, folder = _open_folder(self.path)
        found = system.get_file_info(fs.FileSelector(folder, recursive=True))
        files = [(f.path, f.size) for f in found if f.path.endswith((".warc", ".warc.gz"))]
        manifests = [f.path for f in found if f.base_name.startswith(MANIFEST)]
        if manifests:  # files of a write that was not finished are in none of them
            files = []
            for manifest in manifests:
                with system.open_input_stream(manifest) as f:
                    files += [(f"{folder}/{name}", size) for name, size in json.loads(f.read())]
        groups: list[list[str]] = []
        room = 0
        for name, size in sorted(files):
            if size > room or not groups:
                groups.append([])
                room = FILES_PER_TASK_BYTES
            groups[-1].append(name)
            room -= size
        return [Archives(tuple(g)) for g in groups] or [Archives(())]

    def _wanted(self, row: dict) -> bool:
        for column, kind, values in self.tests:
            value = row[column]
            if value is None or not (value.startswith(values) if kind == "starts" else value in values):
                return False
        return True

    def _records(self, source: io.BufferedIOBase) -> Iterator[dict]:
        while line := source.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _read_headers(source)
            left = int(head.get("content-length", 0))
            row = {c: head.get(name.lower()) for c, name in HEADERS.items()}
            if self._wanted(row):
                if {"payload", "payload_bytes"} & set(self.columns):
                    before = left
                    if head.get("content-type", "").startswith("application/http"):
                        start = source.tell()
                        status = source.readline()
                        http = _read_headers(source) if status else {}
                        left -= source.tell() - start
                        before = int(http.get("content-length", left))
                    row["payload_bytes"] = before
                    if "payload" in self.columns:
                        row["payload"], left = source.read(left), 0
                yield row
            _skip(source, left)

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        system, _ = _open_folder(self.path)
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(c, kinds.get(c, pa.string())) for c in self.columns])
        rows, held = [], 0
        for name in partition.files:
            raw = io.BufferedReader(system.open_input_file(name), 1 << 18)
            with gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw as source:
                for row in self._records(source):
                    rows.append(row)
                    held += 500 + len(row.get("payload") or b"")
                    if held > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict) -> None:
        self.path, self.packed = options["path"], options.get("compression", "gzip") == "gzip"

    def write(self, iterator: Iterator[Row]) -> Written:
        system, folder = _open_folder(self.path)
        system.create_dir(folder, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc" + ".gz" * self.packed
        with system.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for row in iterator:
                data = record_bytes(row)
                # Every record is a member of its own, as archive tools expect.
                out.write(gzip.compress(data, 1, mtime=0) if self.packed else data)
            size = out.tell()
        return Written(name, size)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open_folder(self.path)
        system.create_dir(folder, recursive=True)
        with system.open_output_stream(f"{folder}/{MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([(m.file, m.size) for m in messages if m]).encode())


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options))


def use_warc(spark: SparkSession) -> None:
    """Makes the format known to the session and lets filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(
    pages: DataFrame, date: str = "2000-01-01T00:00:00Z", revisit_from_bytes: int = 0, key: str = "page_id"
) -> DataFrame:
    """Records of pages (key, url, html): of equal payloads the one with the smallest key is kept in full."""
    rows = pages.select(
        F.col(key).alias("page"), F.col("url").alias("target_uri"), F.coalesce("html", F.lit("")).alias("html")
    )
    digests = durable(rows.select("page", F.sha1("html").alias("digest"), F.octet_length("html").cast("long").alias("payload_bytes")))
    firsts = digests.where(F.col("payload_bytes") >= revisit_from_bytes).groupBy("digest").agg(
        F.min("page").alias("first"), F.count("*").alias("n")
    )
    # Only payloads that repeat are looked up, and only their digests meet: pages are dealt out by their own key.
    repeated = firsts.where("n > 1").drop("n")
    revisits = digests.join(repeated, "digest").where("page != first").groupBy("page", "digest").agg(F.first("first").alias("first"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    again = F.col("first").isNotNull()
    return rows.withColumn("digest", F.sha1("html")).join(revisits, ["page", "digest"], "left").select(
        urn(F.col("page")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.lit(date).alias("date"),
        F.col("digest").alias("payload_digest"),
        urn(F.col("first")).alias("refers_to"),
        F.octet_length("html").cast("long").alias("payload_bytes"),
        F.when(~again, F.encode("html", "UTF-8")).alias("payload"),
    )


def _located(spark: SparkSession, folder: str) -> str:
    """The folder with its file system: a path without one belongs to the cluster's default, as everywhere in Spark."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def write_archives(records: DataFrame, folder: str) -> None:
    """Add records to a folder of archives; those written before stay."""
    use_warc(records.sparkSession)
    records.write.format("warc").mode("append").save(_located(records.sparkSession, folder))


def read_archives(spark: SparkSession, folder: str, schema: str = SCHEMA) -> DataFrame:
    """Records of a folder of archives; a schema without ``payload`` leaves the payloads unread."""
    use_warc(spark)
    return spark.read.format("warc").schema(schema).load(_located(spark, folder))
