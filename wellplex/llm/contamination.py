"""Finds passages of a benchmark in documents by winnowing.

A window is `_WINDOW` words in a row. From every window, the k-gram of words with the least hash is
a fingerprint. Equal windows choose equal k-grams, so joining fingerprints of documents and items
finds every window that both hold. Hits are then extended to whole windows and checked as such.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import Stretches, Words, ranges, slices, sliding_minimum, word_table
from wellplex.llm.store import stored

_WINDOW, _GRAM = 13, 8
#: Words are runs of a-z, 0-9 and all beyond ASCII.
_TABLE = word_table([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOUND = "struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>"


def _fingerprints(words: Words) -> tuple[Stretches, np.ndarray, np.ndarray]:
    """Hashes of any run of words, and which k-grams are fingerprints, with their hashes."""
    runs = Stretches(words.hashes)
    grams = runs.every(_GRAM)
    width = _WINDOW - _GRAM + 1
    if len(grams) < width:
        return runs, np.empty(0, np.int64), np.empty(0, np.uint64)
    bits = np.uint64(len(grams).bit_length())
    least = sliding_minimum(grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), width)
    chosen = np.unique((least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    return runs, chosen, grams[chosen]


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values are in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class Benchmark:
    """What documents are compared with: fingerprints and whole windows of a block of items."""

    def __init__(self, items: list[tuple[str, str]]):
        self.names = [name for name, _ in items]
        words = Words(pa.array([text for _, text in items], pa.string()), _TABLE)
        runs, _, self.fingerprints = _fingerprints(words)
        self.fingerprints = np.unique(self.fingerprints)
        lengths = np.minimum(words.counts, _WINDOW)
        many = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        starts, length, item = ranges(words.bounds[:-1], many), np.repeat(lengths, many), np.repeat(np.arange(len(items)), many)
        #: By window length: sorted hashes of windows, the item of each, and the sorted first words.
        self.windows = {}
        for n in np.unique(length):
            own = length == n
            hashes = runs.of(starts[own], starts[own] + n)
            order = np.argsort(hashes, kind="stable")
            self.windows[int(n)] = hashes[order], item[own][order], np.unique(words.hashes[starts[own]])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and length of each window of an item that occurs in these texts, and the item."""
        runs, chosen, hashes = _fingerprints(words)
        end_of_text = np.repeat(words.bounds[1:], words.counts)
        found = []
        for n, (table, items, first_words) in self.windows.items():
            if n == _WINDOW:
                hits = chosen[_among(hashes, self.fingerprints)]
                starts = np.unique((hits[:, None] - np.arange(_WINDOW - _GRAM + 1)).ravel())
                starts = starts[starts >= 0]
            else:  # a shorter item is looked up by its first word
                starts = np.flatnonzero(_among(words.hashes, first_words))
            starts = starts[starts + n <= len(words.hashes)]
            starts = starts[starts + n <= end_of_text[starts]]
            at = runs.of(starts, starts + n)
            low, high = np.searchsorted(table, at, "left"), np.searchsorted(table, at, "right")
            found.append((np.repeat(starts, high - low), np.full(int((high - low).sum()), n), items[ranges(low, high - low)]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 3


def _blocks(benchmark: DataFrame, item_id: str, text: str, limit: int) -> Iterator[Benchmark]:
    """The items in blocks of about `limit` bytes of text."""
    items, size = [], 0
    for name, body in benchmark.select(F.col(item_id).cast("string"), text).dropna().toLocalIterator():
        items.append((name, body))
        size += len(body)
        if size >= limit:
            yield Benchmark(items)
            items, size = [], 0
    if items:
        yield Benchmark(items)


def _matches(spark: SparkSession, block: Benchmark, text: Column, before: Column) -> Column:
    shared = spark.sparkContext.broadcast(block)

    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, known = [], earlier.to_pylist()
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 20):
            words = Words(batch.column("text"), _TABLE)
            starts, lengths, items = shared.value.find(words)
            of = np.searchsorted(words.bounds, starts, "right") - 1
            order = np.lexsort([starts, of])
            cuts = np.searchsorted(of[order], np.arange(len(batch) + 1))
            for k, n in enumerate(words.counts.tolist()):
                own, old = order[cuts[k] : cuts[k + 1]], known[len(rows)] or {"spans": [], "items": []}
                spans: list[dict[str, int]] = []
                new = zip((starts[own] - words.bounds[k]).tolist(), lengths[own].tolist(), strict=True)
                for begin, end in sorted([*((s, s + m) for s, m in new), *((x["start"], x["end"]) for x in old["spans"])]):
                    if spans and begin <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": begin, "end": end})
                names = {shared.value.names[i] for i in np.unique(items[own])} | {*old["items"]}
                rows.append({"n_words": n, "spans": spans, "items": sorted(names)})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", span), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(match, _FOUND)(text, before)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", block_bytes: int = 32 << 20) -> DataFrame:
    """Adds benchmark_match to each row: n_words, spans (start, end; in words, merged) and items (ids as sorted strings).

    A word is in a span if it lies in 13 consecutive words of an item, or in all words of a shorter
    item. Letters A-Z count as a-z; words are runs of letters, digits and characters beyond ASCII.
    Null texts have no words; items without an id or words match nothing; repeated items count once.

    The benchmark goes to all tasks in blocks of bounded size, so documents aren't shuffled. Each
    block beyond the first takes another pass over the documents.
    """
    docs = docs.drop("benchmark_match").withColumn("benchmark_match", F.lit(None).cast(_FOUND))
    any_block = False
    for block in _blocks(benchmark, item_id, item_text, block_bytes):
        docs = stored(docs) if any_block else docs
        docs = docs.withColumn("benchmark_match", _matches(docs.sparkSession, block, F.col(text), F.col("benchmark_match")))
        any_block = True
    return docs if any_block else docs.withColumn("benchmark_match", _matches(docs.sparkSession, Benchmark([]), F.col(text), F.col("benchmark_match")))


def n_hit(match: Column) -> Column:
    """How many words of a text lie in passages of the benchmark."""
    return F.aggregate(match["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(match: Column) -> Column:
    """At least a twentieth of the words lie in passages of the benchmark."""
    return (n_hit(match) > 0) & (20 * n_hit(match) >= match["n_words"])


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is in the benchmark, and in which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    match = F.col("benchmark_match")
    return find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id", match["n_words"].alias("n_words"), n_hit(match).alias("n_hit"), F.size(match["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(match["items"], ",").cast("binary"), 256).alias("items_sha256"), is_contaminated(match).alias("contaminated"),
    )
