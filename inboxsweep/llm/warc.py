"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Every record is a gzip member of its own whose header holds the member's length (the ``sl`` field
of the WARC standard).  A read plans one partition per file, reads only a record's headers, tests
the pushed filters on them and steps over the rest of a record that fails them or whose payload
isn't asked for (option ``payloads``), without decompressing it.

A write makes one file per task.  The files count once the job has written their names to
``_files-...``; what a failed or repeated task leaves is never read, and an aborted job removes the
files that it made.  Null payloads are written as empty, null header values are left out, and
white space in header values is percent-encoded.  A folder without archives gives no rows.
"""

from __future__ import annotations

import os
import re
import struct
import sys
import uuid
import zlib
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, WriterCommitMessage

from inboxsweep.session import work_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Columns that are record headers, with the header of each.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long"

#: The profile of a record whose payload an earlier record holds.
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Bytes read of a record at first, then at a time, and payload bytes handed on together.
HEAD, CHUNK, BLOCK = 1 << 11, 1 << 16, 1 << 24


def pack(record: bytes) -> bytes:
    """``record`` as a gzip member that tells its own length."""
    squeeze = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    lengths = (24 + len(body) + 8, len(record))
    extra = b"sl" + struct.pack("<HII", 8, *(lengths if max(lengths) < 1 << 32 else (0, 0)))
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) % 2**32)


def _record(row: dict) -> bytes:
    """The bytes of a record; a revisit has the response's headers and no payload."""
    payload = row.get("payload") or b""
    revisit = row.get("record_type") == "revisit"
    size = row.get("payload_bytes")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload) if size is None else size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    values = {header: row.get(column) for column, header in HEADERS.items()}
    values |= {"WARC-Profile": REVISIT if revisit else None, "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    encoded = (f"{k}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', str(v)) if k in HEADERS.values() else v}\r\n" for k, v in values.items() if v is not None)
    return b"WARC/1.1\r\n" + "".join(encoded).encode() + b"\r\n" + block + b"\r\n\r\n"


class _Member:
    """One gzip member of an open file, decompressed as far as asked."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        self.raw = file.read(HEAD)
        self.taken = len(self.raw)
        self.length = 0
        if self.raw[3:4] and self.raw[3] & 4 and self.raw[12:14] == b"sl":
            self.length = struct.unpack("<I", self.raw[16:20])[0]
        self.inflate, self.data = zlib.decompressobj(31), b""

    def more(self, limit: int = 0) -> bool:
        """Decompress on; false at the member's end."""
        if self.inflate.eof:
            return False
        raw = self.inflate.unconsumed_tail or self.raw or self.file.read(CHUNK)
        if not self.inflate.unconsumed_tail and not self.raw:
            self.taken += len(raw)
        self.raw = b""
        found = self.inflate.decompress(raw, limit)
        if not raw and not found and not self.inflate.eof:
            raise EOFError(f"the archive ends within the record at byte {self.start}")
        self.data += found
        return True

    def until(self, mark: bytes, start: int = 0) -> int:
        """Where ``mark`` ends in the data."""
        while (at := self.data.find(mark, start)) < 0:
            if not self.more(CHUNK):
                raise ValueError(f"the record at byte {self.start} has no end of headers")
        return at + len(mark)

    def rest(self) -> bytes:
        parts = [self.data]
        self.data = b""
        while self.more():
            parts.append(self.data)
            self.data = b""
        return b"".join(parts)

    def end(self) -> int:
        """The first byte after the member, without decompressing it if it tells its length."""
        if not self.length:
            while self.more(CHUNK):
                self.data = b""
            self.length = self.taken - len(self.inflate.unused_data)
        return self.start + self.length


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def records(file, size: int, wanted: dict[str, set], payloads: bool):
    """Rows of the records of an open archive whose headers have one of the ``wanted`` values each."""
    at = 0
    while at < size:
        member = _Member(file, at)
        first = member.until(b"\r\n\r\n")
        head = _fields(member.data[:first])
        row = {column: head.get(header.lower()) for column, header in HEADERS.items()}
        if all(row[column] in values for column, values in wanted.items()):
            second = member.until(b"\r\n\r\n", first)
            row["payload_bytes"] = int(_fields(member.data[first:second]).get("content-length", 0))
            if payloads:
                whole = member.rest()
                row["payload"] = whole[second : first + int(head["content-length"])]
            yield row
        at = member.end()


@dataclass
class _File(InputPartition):
    path: str


@dataclass
class _Written(WriterCommitMessage):
    path: str


class _Reader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.wanted = path, payloads, {}

    def pushFilters(self, filters):
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[f.attribute[0]] = values & self.wanted.get(f.attribute[0], values)
            else:
                yield f

    def partitions(self):
        fs, folder = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pafs.FileSelector(folder, allow_not_found=True))
        names = []
        for info in found:
            if info.base_name.startswith("_files-"):
                with fs.open_input_stream(info.path) as f:
                    names += f.read().decode().split()
        return [_File(n) for n in sorted(names)] or [_File("")]

    def read(self, partition):
        if not partition.path:
            return
        fs, folder = pafs.FileSystem.from_uri(self.path)
        types = [(c, pa.string()) for c in HEADERS] + [("payload_bytes", pa.int64())] + [("payload", pa.binary())] * self.payloads
        rows, held = [], 0
        with fs.open_input_file(f"{folder}/{partition.path}") as file:
            for row in records(file, file.size(), self.wanted, self.payloads):
                rows.append(row)
                held += len(row.get("payload", b"")) + 500
                if held >= BLOCK:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(types))
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, iterator):
        fs, folder = pafs.FileSystem.from_uri(self.path)
        name = f"{uuid.uuid4().hex}.warc.gz"
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for k in range(len(batch)):
                    out.write(pack(_record(batch.slice(k, 1).to_pylist()[0])))
        return _Written(name)

    def commit(self, messages):
        fs, folder = pafs.FileSystem.from_uri(self.path)
        fs.create_dir(folder, recursive=True)
        with fs.open_output_stream(f"{folder}/_files-{uuid.uuid4().hex}", compression=None) as out:
            out.write("\n".join(m.path for m in messages if m).encode())

    def abort(self, messages):
        fs, folder = pafs.FileSystem.from_uri(self.path)
        for m in messages:
            if m:
                fs.delete_file(f"{folder}/{m.path}")


class WarcSource(DataSource):
    """Options: ``path``, a folder of archives; ``payloads`` (true), whether reads have the column ``payload``."""

    @classmethod
    def name(cls):
        return "warc"

    def _payloads(self) -> bool:
        return self.options.get("payloads", "true").lower() == "true"

    def schema(self):
        return SCHEMA + ", payload binary" * self._payloads()

    def reader(self, schema):
        return _Reader(self.options["path"], self._payloads())

    def writer(self, schema, overwrite):
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to ``spark``, filters on headers included."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def with_revisits(payloads: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``payloads`` (number, payload) with their digest and what each refers to.

    Of equal payloads of ``least_bytes`` or more, the one of the smallest number is a response; the
    others are revisits that refer to it, without a payload.  Smaller ones are all responses.
    """
    sized = payloads.withColumns({"payload_bytes": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    key = F.when(F.col("payload_bytes") >= least_bytes, F.col("digest"))
    firsts = sized.groupBy(key.alias("shared")).agg(F.min("number").alias("first"), F.count("*").alias("n")).where("shared is not null and n > 1").drop("n")
    joined = sized.withColumn("key", F.coalesce(key, F.col("number").cast("string"))).join(firsts, F.col("key") == F.col("shared"), "left").drop("key", "shared")
    again = F.col("first") < F.col("number")
    return joined.withColumns({"refers_to": F.when(again, F.col("first")), "payload": F.when(again, None).otherwise(F.col("payload"))}).drop("first")


def archive_pages(pages: DataFrame, path: str) -> None:
    """Write each of ``pages`` (page_id, url, html) as a record of the archives in ``path``."""
    register(pages.sparkSession)
    rows = with_revisits(pages.select(F.col("page_id").alias("number"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")))
    rows.select(
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.format_string("<urn:page:%d>", "number").alias("record_id"), F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(F.col("refers_to").isNotNull(), F.format_string("<urn:page:%d>", "refers_to")).alias("refers_to"), "payload_bytes", "payload",
    ).write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Archive all of ``pages`` and report each record as read back from the archives.

    Payloads of responses are decompressed and digested anew; of revisits only the headers are read.
    """
    path = path or os.path.join(work_dir(spark, "archives"), "")
    archive_pages(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    responses = spark.read.format("warc").load(path).where("record_type = 'response'").withColumn("digest", F.sha2("payload", 256)).drop("payload")
    revisits = spark.read.format("warc").option("payloads", "false").load(path).where("record_type = 'revisit'")
    found = responses.unionByName(revisits.withColumn("digest", F.substring_index("payload_digest", ":", -1)))

    def number(column: str):
        return F.regexp_extract(column, r"(-?[0-9]+)>$", 1).cast("long")

    return found.select(number("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), "record_type",
                        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))
