"""Web archives (WARC 1.1) as a Spark data source, read and written.

``spark.read.format("warc").load(folder)`` gives one row per record.  Files are
the partitions.  Filters on columns that come from a record's header (type, URI,
digest, ids) are applied while reading: the header is parsed first, and the
payload of a record that fails them is skipped without being decoded.  With
``option("payload", "false")`` no payload is decoded at all.

``df.write.format("warc").mode("append").save(folder)`` writes gzip members, one
per record, in files of about ``FILE_BYTES``.  A manifest, written when all tasks
have finished, names the files of the job; files of lost or repeated attempts
aren't in it and are never read.  Folders from elsewhere, without a manifest,
are read whole.

Any file system that pyarrow knows can hold the archives.
"""

from __future__ import annotations

import gzip
import io
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.window import Window

FILE_BYTES = 512 << 20
BATCH_BYTES = 8 << 20
#: Payloads shorter than this are stored again rather than referred to.
REVISIT_BYTES = 1000

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_bytes long, "
          "refers_to string, source_id long, refers_to_source_id long, payload binary")

#: The header field that holds each column.  Source ids are fields of our own.
FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length", "refers_to": "WARC-Refers-To",
    "source_id": "X-Source-ID", "refers_to_source_id": "X-Refers-To-Source-ID",
}
_NUMBERS = {"payload_bytes", "source_id", "refers_to_source_id"}
_MANIFEST = "manifest-"
#: Says that a revisit has the same payload as the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


def encode_record(row: dict, date: str) -> bytes:
    """One record, made at ``date``, as a gzip member of its own.

    Line breaks in a value are percent-encoded, as addresses need; all else stays."""
    payload = row["payload"] or b""
    lines = ["WARC/1.1", "Content-Type: application/octet-stream", f"WARC-Date: {date}"]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    for column, field in FIELDS.items():
        if row.get(column) is not None:
            value = str(row[column]).replace("\r", "%0D").replace("\n", "%0A")
            lines.append(f"{field}: {value}")
    head = "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode()
    return gzip.compress(head + payload + b"\r\n\r\n", compresslevel=4, mtime=0)


def _header(stream: io.BufferedIOBase) -> dict[str, str] | None:
    """The next record's header fields by lower-case name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("a WARC header ends early")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _value(column: str, fields: dict[str, str]) -> str | int | None:
    text = fields.get(FIELDS[column].lower())
    return int(text) if text is not None and column in _NUMBERS else text


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload, self.wanted = path.rstrip("/"), with_payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNotNull, StringStartsWith)) and len(f.attribute) == 1 and f.attribute[0] in FIELDS:
                self.wanted.append(f)
            else:
                yield f

    def partitions(self) -> list[WarcFile]:
        system, root = _open(self.path)
        found = system.get_file_info(fs.FileSelector(root))
        manifests = [x.path for x in found if x.base_name.startswith(_MANIFEST)]
        if manifests:
            names = []
            for path in manifests:
                with system.open_input_stream(path) as f:
                    names += json.loads(f.read())
        else:
            names = [x.base_name for x in found if x.base_name.endswith((".warc", ".warc.gz"))]
        return [WarcFile(f"{self.path}/{name}") for name in sorted(names)]

    def _passes(self, fields: dict[str, str]) -> bool:
        for f in self.wanted:
            value = _value(f.attribute[0], fields)
            if value is None:
                return False
            if isinstance(f, EqualTo) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
            if isinstance(f, StringStartsWith) and not value.startswith(f.value):
                return False
        return True

    def read(self, partition: WarcFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        system, path = _open(partition.path)
        columns: dict[str, list] = {name: [] for name in [*FIELDS, "payload"]}
        kinds = [pa.int64() if name in _NUMBERS else pa.string() for name in FIELDS] + [pa.binary()]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), kinds)], names=[*columns])

        held = 0
        with system.open_input_stream(path, compression=None) as raw:
            packed = path.endswith(".gz")
            stream = gzip.GzipFile(fileobj=io.BufferedReader(raw, 1 << 20)) if packed else io.BufferedReader(raw, 1 << 20)
            while (fields := _header(stream)) is not None:
                length = int(fields["content-length"])
                keep = self._passes(fields)
                payload = stream.read(length) if keep and self.with_payload else None
                if payload is None:
                    left = length
                    while left and (skipped := len(stream.read(min(left, 1 << 20)))):
                        left -= skipped
                if not keep:
                    continue
                for name in FIELDS:
                    columns[name].append(_value(name, fields))
                columns["payload"].append(payload)
                held += 200 + len(payload or b"")
                if held >= BATCH_BYTES:
                    yield batch()
                    held = 0
                    for values in columns.values():
                        values.clear()
        if columns["payload"]:
            yield batch()


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for i in range(batch.num_rows):
                if out is None:
                    files.append(f"records-{uuid.uuid4().hex}.warc.gz")
                    out, size = system.open_output_stream(f"{root}/{files[-1]}", compression=None), 0
                record = encode_record({n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns)}, self.date)
                out.write(record)
                size += len(record)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{_MANIFEST}{uuid.uuid4().hex}.json", compression=None) as f:
            f.write(json.dumps([name for m in messages if m for name in m.files]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, root = _open(self.path)
        for name in (name for m in messages if m for name in m.files):
            system.delete_file(f"{root}/{name}")


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode('append')")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with filters pushed to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """WARC records for ``pages`` (page_id, url, html).

    Of equal payloads of at least ``REVISIT_BYTES``, the page with the largest id
    is stored and the others become revisit records that refer to it.  Among
    repeated rows of that page one is stored.  A NULL html is an empty payload.
    Payloads move once, dealt by digest and page, so copies don't pile up."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    # A key that is never NULL, so that numbering and join need the same dealing of the rows.
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("digest", F.sha1("payload")).withColumn("page", page))
    keys = rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest", "page", "page_id").count()
    stored_at = keys.groupBy("digest").agg(F.max("page_id").alias("_holder"), F.sum("count").alias("_copies"))
    known = (keys.join(stored_at.where("_copies > 1"), "digest")
             .select(F.col("digest").alias("_digest"), F.col("page").alias("_page"), "_holder"))
    turn = F.row_number().over(Window.partitionBy("digest", "page").orderBy("url"))
    joined = rows.withColumn("_turn", turn).join(
        known, (F.col("digest") == F.col("_digest")) & (F.col("page") == F.col("_page")), "left")
    again = F.col("_digest").isNotNull() & ~(F.col("page_id").eqNullSafe(F.col("_holder")) & (F.col("_turn") == 1))

    def urn(page: str, row: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("none")), F.lit(":"),
                        F.col("digest"), F.lit(":"), row.cast("string"), F.lit(">"))

    return joined.select(
        urn("page_id", F.col("_turn")).alias("record_id"),
        F.when(again, "revisit").otherwise("response").alias("record_type"), F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(again, urn("_holder", F.lit(1))).alias("refers_to"), F.col("page_id").cast("long").alias("source_id"),
        F.when(again, F.col("_holder")).cast("long").alias("refers_to_source_id"),
        F.when(~again, F.col("payload")).alias("payload"))
