"""Web archives (WARC) compressed with a Zstandard dictionary, written and read by Spark.

Each archive, `*.warc.zst`, begins with a skippable frame that holds a dictionary trained on its own
first records. Every record is a frame of its own, so a reader that knows an offset needs no other
record. Payloads that are there twice are stored once; later records refer to the first.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.store import shared_folder, stored

_MAGIC = 0x184D2A5D .to_bytes(4, "little")
_SAMPLE_BYTES, _DICTIONARY_BYTES = 2 << 20, 1 << 16
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record, which has the HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, "", ""]).encode() + body + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, [x[: 1 << 14] for x in records], k=256, d=8)
    except zstandard.ZstdError:  # too few records to train on
        return zstandard.ZstdCompressionDict(b"".join(records)[:_DICTIONARY_BYTES].ljust(8, b"\n"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class _Archives:
    """Writes the records of one task, in archives of about `size` bytes of records each."""

    def __init__(self, folder: str, size: int):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.size, self.records, self.bytes, self.number = size, [], 0, 0
        self.run = uuid.uuid4().hex[:12]

    def add(self, record: bytes) -> Iterator[tuple[str, int]]:
        self.records.append(record)
        self.bytes += len(record)
        if self.bytes >= self.size:
            yield self.close()

    def close(self) -> tuple[str, int]:
        """A file gets its name once it is whole, so a lost task leaves no half archive. A second run of the task has other names."""
        sample, have = [], 0
        for record in self.records:
            if have < _SAMPLE_BYTES:
                sample.append(record)
                have += len(record)
        words = _dictionary(sample)
        words.precompute_compress(level=3)
        pack = zstandard.ZstdCompressor(level=3, dict_data=words).compress
        name = f"part-{TaskContext.get().partitionId():05d}-{self.number:04d}-{self.run}.warc.zst"
        part = f"{self.folder}/{uuid.uuid4()}.part"
        with self.files.open_output_stream(part) as out:
            content = words.as_bytes()
            out.write(_MAGIC + len(content).to_bytes(4, "little") + content)
            for record in self.records:
                out.write(pack(record))
        self.files.move(part, f"{self.folder}/{name}")
        done = name, len(self.records)
        self.records, self.bytes, self.number = [], 0, self.number + 1
        return done


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 100, archive_bytes: int = 64 << 20) -> DataFrame:
    """Writes a record for every row to archives in `folder`, a URI that all executors reach. Returns name and records of each archive.

    The payload is the page in UTF-8, empty for a null. Of rows with equal payloads of `least_bytes`
    bytes or more, that with the smallest id is a response and the others revisit it; repeated rows
    of the smallest id are responses too. A null url has no target header. All records have the date
    of this call. A lost task may leave archives that its second run writes again: read those returned.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, done = _Archives(folder, archive_bytes), []
        for batch in batches:
            columns = (batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))
            for values in zip(*(c.to_pylist() for c in columns), strict=True):
                done += archives.add(_record(*values, date))
        if archives.records:
            done.append(archives.close())
        yield pa.RecordBatch.from_pylist([{"name": n, "records": k} for n, k in done], pa.schema([("name", pa.string()), ("records", pa.int64())]))

    return stored(rows.mapInArrow(write, "name string, records bigint"))


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The header, HTTP header and payload of each record."""
    size = int.from_bytes(archive[4:8], "little")
    words = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    unpack = zstandard.ZstdDecompressor(dict_data=words)
    with io.BufferedReader(unpack.stream_reader(memoryview(archive)[8 + size :], read_across_frames=True), 1 << 17) as stream:
        while stream.readline():
            head = {}
            while (line := stream.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                head[name] = value
            body = stream.read(int(head["Content-Length"]))
            stream.read(4)
            http, _, payload = body.partition(b"\r\n\r\n")
            yield head, http, payload


def read_archives(spark: SparkSession, folder: str, archives: DataFrame | None = None) -> DataFrame:
    """A row for every record: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload (null for a revisit).

    The digest of a response is that of the payload as read. `archives` (name) tells which archives of
    the folder to read, as `write_archives` returns them; by default all.
    """
    if archives is None:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
        archives = files.select(F.url_decode(F.regexp_extract("path", "[^/]+$", 0)).alias("name"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as file:
                    content = file.read()
                for head, http, payload in _records(content):
                    kind, url = head["WARC-Type"], head.get("WARC-Target-URI")
                    rows.append(
                        {
                            "page_id": _number(head["WARC-Record-ID"]),
                            "url": url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
                            "record_type": kind,
                            "refers_to": _number(head.get("WARC-Refers-To")),
                            "payload_digest": hashlib.sha256(payload).hexdigest() if kind == "response" else head["WARC-Payload-Digest"].removeprefix("sha256:"),
                            "payload_bytes": int(http.rpartition(b": ")[2]),
                            "payload": payload if kind == "response" else None,
                        }
                    )
                    size += len(payload)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _schema())
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _schema())

    names = archives.select("name").repartitionByRange(max(1, archives.count()), "name")
    return names.mapInArrow(read, f"{_RECORD}, payload binary")


def _schema() -> pa.Schema:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in _RECORD.split(", "))] + [("payload", pa.binary())])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages, reads the archives back and lists their records."""
    archives = f"{shared_folder(spark)}/warc-{uuid.uuid4()}"
    written = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return read_archives(spark, archives, written).drop("payload")
