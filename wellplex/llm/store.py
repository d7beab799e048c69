"""Intermediate tables in the folder that driver and executors share, and packed texts for shuffles."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir or setCheckpointDir. Only a local session gets one of its own where neither is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wellplex-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder; a lost executor costs no more than a new read of them."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/wellplex-{uuid.uuid4()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parts(df: DataFrame, bytes_each: int, total_bytes: int) -> int:
    """In how many parts rows of this many bytes go, so that each fits in a task's memory; at least the session's shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total_bytes // bytes_each))


def _pack(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(x.as_buffer() if x.is_valid else b"") for x in texts.cast(pa.large_binary())], pa.binary())


def packed(text: Column | str) -> Column:
    """Texts as Zstandard frames, which take half the room in a shuffle; null as an empty text."""
    return F.arrow_udf(_pack, "binary")(text)


def texts_of(docs: DataFrame, members: DataFrame, bits: int = 23) -> DataFrame:
    """The packed texts (doc, tag, text) that `members` (doc, tag) may join with, and few others.

    A bitmap of fixed size holds the hashes of all members and goes to all tasks, so most other texts
    stay out of the shuffle. With more members than it can tell apart, more texts pass.
    """
    place = F.pmod(F.xxhash64("doc", "tag"), F.lit(1 << bits))
    number, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    maps = members.groupBy(number.alias("number")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = F.getbit(byte, F.pmod(position, F.lit(8)).cast("int")) == 1
    return docs.join(F.broadcast(maps), number == F.col("number")).filter(there).select("doc", "tag", packed("text").alias("text"))


def unpacked(frames: pa.Array) -> pa.Array:
    """The bytes of packed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(x.as_buffer()) for x in frames], pa.large_binary())


def text_tag(text: Column) -> Column:
    """Tells texts apart that share an id."""
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


class Records:
    """Rows of a numpy record type, dealt into buckets as a few large values for a shuffle instead of many small rows."""

    schema = "bucket int, n int, records binary"

    def __init__(self, kind: list[tuple[str, str]], buckets: int, at_once: int = 1 << 18):
        self.kind, self.buckets, self.at_once = np.dtype(kind), buckets, at_once
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Takes rows that go to buckets by these 64-bit keys; gives out what it holds once that is much."""
        rows = np.empty(len(keys), self.kind)
        for name, values in columns.items():
            rows[name] = values
        self.held.append(((keys >> np.uint64(20)) % np.uint64(self.buckets), rows))
        if sum(len(x) for x, _ in self.held) >= self.at_once:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """What is left."""
        if not self.held:
            return
        buckets, rows = (np.concatenate(x) for x in zip(*self.held, strict=True))
        self.held = []
        order = np.argsort(buckets, kind="stable")
        buckets, rows = buckets[order], rows[order]
        cuts = np.flatnonzero(np.diff(buckets, prepend=np.uint64(1 << 63)))
        pieces = np.split(rows, cuts[1:]) if len(cuts) else []
        for k in range(0, len(pieces), 512):
            some = pieces[k : k + 512]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(buckets[cuts[k : k + 512]].astype(np.int32)),
                    pa.array([len(x) for x in some], pa.int32()),
                    pa.array([b"".join(x[c].tobytes() for c in self.kind.names) for x in some], pa.binary()),
                ],
                ["bucket", "n", "records"],
            )

    @staticmethod
    def table(batches: list[pa.RecordBatch]) -> pa.Table:
        """All that was given out, as one table, also if that is nothing."""
        return pa.Table.from_batches(batches, pa.schema([("bucket", pa.int32()), ("n", pa.int32()), ("records", pa.binary())]))

    @staticmethod
    def read(kind: list[tuple[str, str]], table: pa.Table) -> dict[str, np.ndarray]:
        """The columns of all records in these rows."""
        found: dict[str, list[np.ndarray]] = {name: [] for name, _ in kind}
        for n, value in zip(table.column("n").to_pylist(), table.column("records"), strict=True):
            at, data = 0, value.as_buffer()
            for name, of in kind:
                found[name].append(np.frombuffer(data, of, n, at))
                at += n * np.dtype(of).itemsize
        return {name: np.concatenate(x) if x else np.empty(0, dict(kind)[name]) for name, x in found.items()}
