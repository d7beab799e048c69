"""Removes passages that a corpus has had before, by prefix doubling over byte positions.

A suffix array ranks each position by the string that starts there; doubling gets these ranks by
sorting pairs of ranks at growing offsets. Only strings of `min_bytes` matter here, so positions
leave as soon as their string is unique:

1. Of the positions in every window of `min_bytes`, the one whose short string (`_SEED` bytes) has
   the least hash stands for the window; equal windows choose equal positions. Spark sorts these by
   the rank of the short string. Unique ones leave.
2. Ranks grow to all that the windows of a position cover. Where this string came earlier, all its
   windows are repeats.
3. Where only part of it did, ranks grow from the positions of a few windows each, and then of every
   single window: pairs of the rank of what these windows share and of what they cover are sorted
   once more. Those whose shared string is unique leave.

Ranks are 64-bit hashes, and each comparison needs two of them to agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import BYTE_VALUES, Stretches, flat, mix, ranges, slices, sliding_minimum
from wellplex.llm.store import Records, packed, parts, stored, text_tag, texts_of, unpacked

_SEED = 24
#: How many windows are ranked together, from one round to the next.
_STEPS = (8, 1)
_ROW = [("rank", "u8"), ("next_rank", "u8"), ("doc", "i8"), ("tag", "u4"), ("start", "u4"), ("windows", "u2"), ("chosen", "u2"), ("known", "u1")]
_FOUND = "doc bigint, tag bigint, start bigint, windows int, chosen bigint, seen boolean"


def _runs(data: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one position that stands for them: text, first window, how many, hash at the position, and the position."""
    ranks = Stretches(BYTE_VALUES[data]).every(_SEED)
    bits = np.uint64(len(ranks).bit_length())
    least = sliding_minimum(ranks >> bits << bits | np.arange(len(ranks), dtype=np.uint64), length - _SEED + 1)
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    edge = np.ones(len(chosen) + 1, bool)
    np.not_equal(chosen[1:], chosen[:-1], out=edge[1:-1])
    long = np.diff(texts) >= length
    edge[texts[:-1][long]] = edge[texts[1:][long] - length + 1] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    text = np.searchsorted(texts, starts, "right") - 1
    inside = ends + length - 1 <= texts[text + 1]
    starts, ends, text = starts[inside], ends[inside], text[inside]
    return text, starts, ends - starts, ranks[chosen[starts]], chosen[starts]


class _Sorted:
    """Rows in the order of their pair of ranks and then of the corpus, and how each compares with those before it."""

    def __init__(self, rows: dict[str, np.ndarray]):
        self.order = np.lexsort([rows[c] for c in ("start", "tag", "doc", "next_rank", "rank")])
        self.rows = {c: x[self.order] for c, x in rows.items()}
        self.new_rank = self._new("rank")
        self.new_pair = self._new("rank", "next_rank")
        first = np.maximum.accumulate(np.where(self.new_pair, np.arange(len(self.order)), 0))
        place = [self.rows[c] for c in ("doc", "tag", "start")]
        #: The string came earlier; a row of the table that is there twice doesn't count as earlier than itself.
        self.seen = ~np.logical_and.reduce([x == x[first] for x in place])

    def _new(self, *columns: str) -> np.ndarray:
        new = np.ones(len(self.order), bool)
        new[1:] = np.logical_or.reduce([self.rows[c][1:] != self.rows[c][:-1] for c in columns])
        return new


def _compared(table: pa.Table) -> pa.Table:
    """Rows whose pair of ranks came earlier (seen), and the first of each pair whose first rank has other pairs too."""
    rows = Records.read(_ROW, table)
    known = {c: x[rows["known"] == 1] for c, x in rows.items()}
    at = _Sorted({c: x[rows["known"] == 0] for c, x in rows.items()})
    group = np.cumsum(at.new_rank) - 1
    partly = at.new_pair & (np.bincount(group, at.new_pair)[group] > 1) if len(group) else at.new_pair
    keep = at.seen | partly
    out = {c: np.concatenate([known[c], at.rows[c][keep]]) for c in ("doc", "tag", "start", "windows", "chosen")}
    seen = np.concatenate([known["known"] == 1, at.seen[keep]])
    types = {"doc": np.int64, "tag": np.int64, "start": np.int64, "windows": np.int32, "chosen": np.int64}
    return pa.table({c: pa.array(x.astype(types[c])) for c, x in out.items()} | {"seen": pa.array(seen)})


def _exchange(requests: DataFrame) -> DataFrame:
    return requests.groupBy("bucket").applyInArrow(_compared, _FOUND)


def _send(out: Records, rows: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sends rows to where equal ranks meet. Those that came earlier in the same slice need no comparison,

    so a string that fills the corpus takes one row of each slice there, and the rest goes anywhere.
    """
    at = _Sorted(rows)
    seen = np.empty(len(at.order), bool)
    seen[at.order] = at.seen
    spread = mix(rows["start"].astype(np.uint64) + rows["doc"].astype(np.uint64))
    yield from out.add(np.where(seen, spread, mix(rows["rank"])), **rows, known=seen)


def repeated_runs(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Runs of windows of `min_bytes` bytes that start earlier too, in `docs` (doc bigint, tag bigint, text string).

    Earlier: in a smaller (doc, tag), or in the same text from an earlier start. Returns doc, tag,
    start (byte offset of the first window), windows (how many follow each other).
    """
    if min_bytes <= _SEED:
        raise ValueError(f"min_bytes must be over {_SEED}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = parts(docs, 1 << 24, size)  # records take about as much room as the text

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Records(_ROW, buckets)
        for batch in slices(batches, "text"):
            data, texts = flat(batch.column("text"))
            if len(data) < min_bytes:
                continue
            text, starts, windows, rank, chosen = _runs(data, texts, min_bytes)
            covers = Stretches(BYTE_VALUES[data]).of(starts, starts + windows - 1 + min_bytes)
            rows = {
                "rank": rank,
                "next_rank": covers ^ mix((chosen - starts).astype(np.uint64)),
                "doc": batch.column("doc").to_numpy(zero_copy_only=False)[text],
                "tag": batch.column("tag").to_numpy(zero_copy_only=False)[text],
                "start": starts - texts[text],
                "windows": windows,
                "chosen": chosen - starts,
            }
            yield from _send(out, rows)
        yield from out.rest()

    def grown(step: int):
        def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = Records(_ROW, buckets)
            for batch in batches:
                for row in range(len(batch)):
                    data, _ = flat(unpacked(batch.column("text").slice(row, 1)))
                    runs = batch.column("runs").slice(row, 1).flatten()
                    first, many, chosen = (runs.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3))
                    starts, many, chosen = _split(first, many, first + chosen, step)
                    ranks = Stretches(BYTE_VALUES[data])
                    group = (chosen - starts) // step
                    last = chosen - step * group  # the last window that the group could have
                    rows = {
                        "rank": ranks.of(last, last - step + 1 + min_bytes) ^ mix(group.astype(np.uint64)),
                        "next_rank": ranks.of(starts, starts + many - 1 + min_bytes) ^ mix((chosen - starts).astype(np.uint64)),
                        "doc": np.full(len(starts), batch.column("doc")[row].as_py()),
                        "tag": np.full(len(starts), batch.column("tag")[row].as_py()),
                        "start": starts,
                        "windows": many,
                        "chosen": chosen - starts,
                    }
                    yield from out.add(mix(rows["rank"]), **rows, known=0)
            yield from out.rest()

        return windows

    found = stored(_exchange(docs.mapInArrow(positions, Records.schema)))
    seen = found.filter("seen")
    for step in _STEPS:
        runs = F.collect_list(F.struct("start", "windows", "chosen")).alias("runs")
        partly = found.filter("not seen").groupBy("doc", "tag").agg(runs)
        texts = texts_of(docs, found.filter("not seen").select("doc", "tag"))
        rows = texts.join(partly, ["doc", "tag"]).select("doc", "tag", "text", "runs")
        found = stored(_exchange(rows.mapInArrow(grown(step), Records.schema)))
        seen = seen.unionByName(found.filter("seen"))
    return seen.select("doc", "tag", "start", "windows")


def _split(first: np.ndarray, many: np.ndarray, chosen: np.ndarray, step: int) -> tuple[np.ndarray, ...]:
    """Cuts runs of windows where their distance from the chosen position is a multiple of `step`, so that equal strings are cut alike."""
    starts = ranges(first, many)
    run = np.repeat(np.arange(len(first)), many)
    new = np.ones(len(starts), bool)
    new[1:] = (run[1:] != run[:-1]) | ((chosen[run[1:]] - starts[1:]) % step == step - 1)
    at = np.flatnonzero(new)
    return starts[at], np.diff(at, append=len(starts)), chosen[run[at]]


def _without(min_bytes: int, whole_characters: bool):
    @F.arrow_udf("struct<clean: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for k, found in enumerate(runs):
            text = unpacked(texts.slice(k, 1))[0].as_py()
            data = np.frombuffer(text, np.uint8)
            if not found.is_valid:
                out.append((text, len(data), 0, 0))
                continue
            starts, windows = (found.values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            depth = np.zeros(len(data) + 1, np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + windows - 1 + min_bytes, -1)
            gone = np.cumsum(depth[:-1]) > 0
            if whole_characters and len(data):
                character = np.cumsum((data & 0xC0) != 0x80)
                gone = (np.bincount(character, gone) > 0)[character]
            out.append((data[~gone].tobytes(), len(data), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum())))
        clean, *counts = zip(*out, strict=True) if out else ([],) * 4
        return pa.StructArray.from_arrays([pa.array(clean, pa.binary()), *(pa.array(x, pa.int64()) for x in counts)], ["clean", "n_bytes", "n_removed", "n_spans"])

    return cut


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_bytes: int = 100, whole_characters: bool = False) -> DataFrame:
    """Takes out every byte of a text that lies in a string of `min_bytes` bytes which also starts earlier.

    Texts count as UTF-8. Earlier means in a text with a smaller id, or in the same text from an
    earlier start; strings are judged on the input, and never reach over two texts. Returns all
    columns but the text, and: clean (binary, what is left), n_bytes (before), n_removed, n_spans
    (removed runs). Columns of these names are replaced. With `whole_characters`, a character that a
    cut would divide goes too, so that UTF-8 stays valid.

    A null text is empty. A null id comes before all others. Rows alike in id and text are one
    document, so they keep the same bytes; other texts with one id count in the order of their checksum.
    """
    tag = text_tag(F.col(text))
    key = F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-(1 << 63)))
    runs = repeated_runs(docs.select(key.alias("doc"), tag.alias("tag"), F.col(text).alias("text")), min_bytes)
    runs = runs.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    rest = [c for c in docs.columns if c not in (text, "clean", "n_bytes", "n_removed", "n_spans")]
    rows = docs.select(key.alias("doc"), tag.alias("tag"), packed(text).alias("text"), F.struct(*rest).alias("row"))
    cut = rows.join(runs, ["doc", "tag"], "left").select("row", _without(min_bytes, whole_characters)("text", "runs").alias("cut"))
    return cut.select("row.*", "cut.*")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("clean", 256).alias("kept_sha256"))
