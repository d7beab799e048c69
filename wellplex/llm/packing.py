"""Packs documents into as few token sequences as it can: best-fit decreasing, repacked until bounds certify it.

Each partition packs its own pieces, the longest first, each where it leaves the least room. Lower
bounds from dual feasible functions tell how few sequences any packing of the partition needs. A
partition that has more hands the pieces of its emptiest sequences on; they meet those of other
partitions, and are packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import slices
from wellplex.llm.store import stored
from wellplex.llm.tokens import Encoder

_PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"
_PACKED = "id bigint, length bigint, sequence_id bigint, offset bigint, settled boolean"
_encoders: dict[str, Encoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048, end: int = 0) -> DataFrame:
    """Documents as token ids with `end` after the last, cut from behind into pieces of `length`, so the first may be shorter.

    Returns the id, piece (from 0), start (ids before it), length and ids_crc32 (of the ids as
    little-endian 32-bit numbers). `tokenizer` is the path of a byte-level BPE file, the same on all
    machines. Null texts are empty, and hold just the end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        for batch in slices(batches, "text", 1 << 19):
            ids, bounds = encoder.encode(batch.column("text"))
            rows: list[list[int]] = [[], [], [], [], []]
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                cuts = [0, *range((len(own) - 1) % length + 1, len(own) + 1, length)]
                for piece, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    for column, value in zip(rows, (k, piece, x, y - x, zlib.crc32(own[x:y].tobytes())), strict=True):
                        column.append(value)
            at, piece, *rest = rows
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(at)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in rest)], [doc_id, *(x.split()[0] for x in _PIECE.split(", "))])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).mapInArrow(cut, f"`{doc_id}` {kind}, {_PIECE}")


def least_bins(sizes: np.ndarray, room: int) -> int:
    """How many bins any packing needs at least: for each threshold, what is over room - t counts as a whole bin and what is under t as nothing."""
    sizes = np.sort(sizes)
    total = np.concatenate([[0], np.cumsum(sizes)])
    t = np.arange(room // 2 + 1)
    small, large = np.searchsorted(sizes, t, "left"), np.searchsorted(sizes, room - t, "right")
    large = np.maximum(small, large)
    bins = len(sizes) - large + -(-(total[large] - total[small]) // room)
    half = np.searchsorted(sizes, room // 2, "right")
    return int(max(bins.max(), len(sizes) - half, 0))


def best_fit(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each size, and how full each bin is."""
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(room + 1)]
    full: list[int] = []
    some = 0  # bit s is set if a bin has space s
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        fits = some >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                some &= ~(1 << space)
        else:
            space, at = room, len(full)
            full.append(0)
        bins[k], offsets[k] = at, full[at]
        full[at] += size
        by_space[space - size].append(at)
        if space > size:
            some |= 1 << (space - size)
    return bins, offsets, np.array(full, np.int64)


def _packer(room: int, last: bool):
    def pack(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        bins, offsets, full = best_fit(sizes, room)
        gap = len(full) - least_bins(sizes, room)
        settled = np.ones(len(full), bool)
        if gap and not last:  # enough of the emptiest to save the sequences that may be too many
            order = np.argsort(full, kind="stable")
            spare = np.cumsum(room - full[order])
            settled[order[: max(64, 8 * int(np.searchsorted(spare, (gap + 1) * room)))]] = False
        ids = table.column("id").to_numpy()
        names = np.full(len(full), -1)
        names[bins[offsets == 0]] = ids[offsets == 0]  # a sequence is named for its first piece
        return pa.table({"id": ids, "length": sizes, "sequence_id": names[bins], "offset": offsets, "settled": settled[bins]})

    return pack


def pack_sequences(pieces: DataFrame, length: int = 2048, group: int = 1 << 17) -> DataFrame:
    """Adds sequence_id and offset to rows with a `length` of 1 to `length`: where each lies, without gaps, in sequences of at most `length`.

    Partitions hold about `group` pieces. Rounds end when all partitions meet their lower bound, when
    what is left over fits in one partition, or when a round has saved no sequence.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces = stored(pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("id")))
    left, done = pieces.filter(F.col("length") < length).select("id", "length"), []
    count, sequences = left.count(), None
    while count:
        parts = -(-count // group)
        dealt = left.withColumn("part", F.pmod(F.xxhash64("id", F.lit(len(done))), F.lit(parts)))
        packed = stored(dealt.groupBy("part").applyInArrow(_packer(length, parts == 1), _PACKED))
        begins = F.col("offset") == 0
        now, count, open_ = packed.agg(F.count_if(begins), F.count_if(~F.col("settled")), F.count_if(begins & ~F.col("settled"))).first()
        if sequences is not None and now >= sequences:  # no more to gain: all keep their place
            done.append(packed)
            break
        done.append(packed.filter("settled"))
        left, sequences = packed.filter("not settled").select("id", "length"), open_
    whole = pieces.filter(F.col("length") >= length).select("row.*", F.col("id").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    for packed in done:
        whole = whole.unionByName(pieces.join(packed.select("id", "sequence_id", "offset"), "id").select("row.*", "sequence_id", "offset"))
    return whole


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens. `tokenizers` is a folder, by default that of TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_sequences(token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path))
