"""WARC archives of web pages as a Spark data source, and pages stored once per payload.

``spark.read.format("warc").load(folder)`` gives one row per record: ``record_type``,
``record_id``, ``target_uri``, ``refers_to``, ``payload_digest`` (SHA-256, hex),
``payload_bytes`` and ``payload`` (null in revisits, which store no body). Each
archive file is one partition. Equality and IN filters on header columns are
applied as soon as a record's headers are parsed, and a body is decoded only
when the record is wanted and the option ``payload`` isn't ``false``.

Archives are gzip files with one member per record. A write adds files under new
names and lists them in a manifest when all tasks have finished; readers see
only listed files, so an attempt that died half-way leaves no rows.
"""

from __future__ import annotations

import gzip
import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from panel_analytics.llm.tables import read_corpus
from panel_analytics.session import fresh_path

SCHEMA = (
    "record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload string"
)
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DIGEST = "sha256:"
MANIFEST = "_files-"
READ_BYTES = 1 << 20
LEAST_REVISIT_BYTES = 100


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _one_line(value: str) -> str:
    return " ".join(value.split())


def record_bytes(row: dict) -> bytes:
    """One WARC record of an HTTP response, or of a revisit to one, as a gzip member."""
    body = b"" if row["record_type"] == "revisit" else (row["payload"] or "").encode()
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    ).encode() + body
    headers = [
        "WARC/1.1",
        f"WARC-Type: {row['record_type']}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Payload-Digest: {DIGEST}{row['payload_digest']}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if row["target_uri"] is not None:
        headers.append(f"WARC-Target-URI: {_one_line(row['target_uri'])}")
    if row["record_type"] == "revisit":
        headers += [f"WARC-Refers-To: <{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode().split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


class _Records:
    """Steps through the records of an archive without holding more than one body."""

    def __init__(self, stream):
        self.stream = gzip.GzipFile(fileobj=stream)
        self.held = b""

    def headers(self) -> dict[str, str] | None:
        """The next record's headers, or None at the end."""
        lines = []
        while line := self.stream.readline():
            if line == b"\r\n":
                if lines:
                    return _headers(b"".join(lines))
            else:
                lines.append(line)
        if lines:
            raise ValueError("the archive ends within a record's headers")
        return None

    def http_headers(self, length: int) -> tuple[dict[str, str], int]:
        """The HTTP headers that a block of ``length`` bytes starts with, and their size."""
        lines, size = [], 0
        while size < length:
            line = self.stream.readline(length - size)
            size += len(line)
            if line in (b"\r\n", b""):
                break
            lines.append(line)
        return _headers(b"".join(lines)), size

    def body(self, length: int) -> bytes:
        data = self.stream.read(length)
        if len(data) != length:
            raise ValueError("the archive ends within a record's body")
        return data

    def skip(self, length: int) -> None:
        while length > 0:
            got = len(self.stream.read(min(length, READ_BYTES)))
            if not got:
                raise ValueError("the archive ends within a record's body")
            length -= got


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.with_payload = str(options.get("payload", "true")).lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters):
        for item in filters:
            column = item.attribute[0] if isinstance(item, (EqualTo, In)) else None
            if column in HEADER_FIELDS:
                values = set(item.value) if isinstance(item, In) else {item.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield item

    def partitions(self):
        store, root = _open(self.path)
        listed = store.get_file_info(pafs.FileSelector(root, allow_not_found=True))
        names: list[str] = []
        for info in listed:
            if info.base_name.startswith(MANIFEST):
                with store.open_input_stream(info.path) as stream:
                    names += json.loads(stream.read())
        return [ArchiveFile(posixpath.join(self.path, name)) for name in sorted(names)] or [ArchiveFile("")]

    def read(self, partition: ArchiveFile):
        if not partition.path:
            return
        store, path = _open(partition.path)
        with store.open_input_stream(path, compression=None, buffer_size=READ_BYTES) as stream:
            records = _Records(stream)
            while (headers := records.headers()) is not None:
                length = int(headers["content-length"])
                row = {name: headers.get(field) for name, field in HEADER_FIELDS.items()}
                for name in ("record_id", "refers_to"):
                    row[name] = row[name] and row[name].strip("<>")
                row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix(DIGEST)
                if any(row[name] not in values for name, values in self.wanted.items()):
                    records.skip(length)
                    continue
                size, http = 0, {}
                if headers.get("content-type", "").startswith("application/http"):
                    http, size = records.http_headers(length)
                payload_bytes = int(http.get("content-length", length - size))
                payload = None
                if row["record_type"] == "revisit" or not self.with_payload:
                    records.skip(length - size)
                else:
                    payload = records.body(length - size).decode()
                yield (*row.values(), payload_bytes, payload)


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        store, root = _open(self.path)
        name, stream = f"pages-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for i in range(batch.num_rows):
                if stream is None:
                    store.create_dir(root, recursive=True)
                    stream = store.open_output_stream(posixpath.join(root, name), compression=None)
                stream.write(record_bytes(batch.slice(i, 1).to_pylist()[0]))
        if stream is None:
            return WrittenFile(None)
        stream.close()
        return WrittenFile(name)

    def commit(self, messages) -> None:
        store, root = _open(self.path)
        store.create_dir(root, recursive=True)
        names = [m.name for m in messages if m is not None and m.name]
        with store.open_output_stream(posixpath.join(root, f"{MANIFEST}{uuid.uuid4().hex}")) as stream:
            stream.write(json.dumps(names).encode())

    def abort(self, messages) -> None:
        """Leaves unlisted files behind; readers don't see them."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only appended to")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to a session, with filter push-down to Python sources on."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records of ``pages`` (``page_id``, ``url``, ``html``), each payload stored once.

    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with
    the smallest page_id is the response and the others revisit it. Repeated rows
    of that page are responses too. A null html is an empty payload; a page
    without an id revisits a payload that a page with an id has.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.select(
        "page_id",
        F.col("url").alias("target_uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    shared = (
        hashed.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("stored_id"), F.count("*").alias("n"))
        .where("n > 1 and stored_id is not null")
        .drop("n")
    )
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("stored_id")) & F.col("stored_id").isNotNull(), F.lit(False))
    urn = lambda column: F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return hashed.join(shared, "payload_digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        urn("page_id").alias("record_id"),
        "target_uri",
        F.when(revisit, urn("stored_id")).alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` as WARC archives into ``folder`` and returns the archives' records."""
    register(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(folder)
    return pages.sparkSession.read.format("warc").load(folder)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives all pages and tells from the archives how each was stored.

    Sizes and digests of responses are taken from the payloads that come back,
    those of revisits from their headers.
    """
    records = archive_pages(read_corpus(spark, base_dir, "pages"), fresh_path(spark, "llm", "warc"))
    page_id = lambda column: F.regexp_extract(column, "([0-9-]+)$", 1).try_cast("long")
    return records.select(
        page_id("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )
