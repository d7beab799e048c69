"""Scores toxicity by compression distance.

Two Zstandard dictionaries begin with the same trained one and end in all word beginnings that toxic or
ordinary text prefers. A window, one word, that comes out shorter with the toxic dictionary is nearer
to toxic text. Log odds learned for each difference in length turn a text's windows into a score.

Windows are compressed as UTF-32, where a match of a few letters outweighs the cost of naming it.

Words of up to three letters are too short for that: they are looked up among those that toxic or ordinary
text prefers. So are all stretches of up to four characters in scripts that may have no spaces between words.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import BYTE_VALUES, Stretches, flat, slices, word_table
from wellplex.llm.languages import held_out

#: Words are runs of letters and of characters beyond ASCII.
_TABLE = word_table([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_MOST = 12
#: Differences in length, then what was looked up: preferred by ordinary text, by neither, by toxic text.
_BINS = 2 * _MOST + 1 + 3
#: Letters from which on a word is compressed, and characters of the longest stretch that is looked up.
_LONG, _PIECE = 4, 4
_KEEP = 1 << 20


@dataclass
class ToxicityModel:
    """The dictionaries, hashes of short words that each kind prefers, log odds of each bin, and the weights of a text's features."""

    toxic: bytes
    ordinary: bytes
    short: tuple[np.ndarray, np.ndarray]
    odds: np.ndarray
    weights: np.ndarray


class _Parts:
    """Words of a column of texts, and stretches of those in characters from U+0800 on, where words may have no spaces between them."""

    def __init__(self, column: pa.Array):
        data, texts = flat(column)
        self.codes = codes = _TABLE[data]
        first = np.flatnonzero(codes >= 0xE0)
        after = np.minimum(first + 3 + (codes[first] >= 0xF0), len(codes))
        kind = (codes != 0).astype(np.int8)
        for k in range(4):
            kind[(first + k)[first + k < after]] = 2
        edge = np.ones(len(codes) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[texts] = True
        at = np.flatnonzero(edge)
        word = kind[at[:-1]] > 0
        starts, ends = at[:-1][word], at[1:][word]
        letters = np.concatenate([[0], np.cumsum((codes & 0xC0) != 0x80)])
        size, run = letters[ends] - letters[starts], np.searchsorted(starts, first, "right")
        short = (size < _LONG) & (codes[starts] < 0xE0)
        pieces = [(starts[short], ends[short])]
        for n in range(1, _PIECE + 1):
            own = np.flatnonzero(run[n - 1 :] == run[: max(0, len(run) - n + 1)])
            pieces.append((first[own], after[own + n - 1]))
        #: Long words, then what is looked up.
        self.n_long = int((size >= _LONG).sum())
        self.starts = np.concatenate([starts[size >= _LONG], *(x for x, _ in pieces)])
        self.ends = np.concatenate([ends[size >= _LONG], *(x for _, x in pieces)])
        self.stretches = Stretches(BYTE_VALUES[codes])
        self.hashes = self.stretches.of(self.starts, self.ends)
        self.text = np.searchsorted(texts, self.starts, "right") - 1

    def word(self, k: int) -> str:
        return self.codes[self.starts[k] : self.ends[k]].tobytes().decode("utf-8", "replace")


class _Windows:
    """Differences in compressed length, kept for words that come again."""

    def __init__(self, toxic: bytes, ordinary: bytes, short: tuple[np.ndarray, np.ndarray]):
        self.pack, self.short = [], short
        for content in (ordinary, toxic):
            # A binary tree of this depth finds the longest match in a dictionary of any size.
            how = zstandard.ZstdCompressionParameters.from_level(
                12, source_size=64, dict_size=len(content), strategy=zstandard.STRATEGY_BTLAZY2, search_log=12, min_match=6, write_content_size=False, write_dict_id=False
            )
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(compression_params=how)
            self.pack.append(zstandard.ZstdCompressor(dict_data=words, compression_params=how).compress)
        self.known: dict[int, int] = {}

    def differences(self, texts: pa.Array) -> np.ndarray:
        """For each text, how many of its long words come out shorter with the toxic dictionary by -12 to 12 bytes, and how many short ones each kind prefers."""
        parts = _Parts(texts)
        unique, first, which = np.unique(parts.hashes[: parts.n_long], return_index=True, return_inverse=True)
        if len(self.known) > _KEEP:
            self.known = {}
        found = np.empty(len(unique), np.int64)
        for k, (key, at) in enumerate(zip(unique.tolist(), first.tolist(), strict=True)):
            difference = self.known.get(key)
            if difference is None:
                wide = f" {parts.word(at)}".encode("utf-32-le")
                difference = self.known[key] = len(self.pack[0](wide)) - len(self.pack[1](wide))
            found[k] = difference
        rest = parts.hashes[parts.n_long :]
        looked_up = 2 * _MOST + 2 + np.isin(rest, self.short[1]).astype(np.int64) - np.isin(rest, self.short[0])
        bins = np.concatenate([np.clip(found + _MOST, 0, 2 * _MOST)[which], looked_up])
        return np.bincount(parts.text * _BINS + bins, minlength=len(texts) * _BINS).reshape(-1, _BINS)


def _features(counts: np.ndarray, odds: np.ndarray) -> np.ndarray:
    total, words = counts @ odds, np.maximum(counts.sum(axis=1), 1)
    return np.column_stack([np.ones(len(counts)), total / np.sqrt(words), total / words, np.sign(total) * np.log1p(np.abs(total))])


def _beginnings(texts: pa.Array) -> tuple[Counter[str], Counter[int], int]:
    """In how many texts a word begins so, with four letters or more, how many have each short word, by its hash, and how many texts these are.

    Near copies of a text would make all its words look typical, so they don't count.
    """
    count: Counter[str] = Counter()
    short: Counter[int] = Counter()
    seen: set[int] = set()
    n = 0
    for k in range(len(texts)):
        parts = _Parts(texts.slice(k, 1))
        passages = np.unique(parts.stretches.of(parts.starts[: max(0, parts.n_long - 3)], parts.ends[3 : max(3, parts.n_long)]))[:16].tolist()
        copy = 4 * sum(x in seen for x in passages) > len(passages)
        seen.update(passages)
        if copy:
            continue
        n += 1
        own = {parts.word(at) for at in range(parts.n_long)}
        count.update({word[:end] for word in own for end in range(_LONG, len(word) + 1)})
        short.update(np.unique(parts.hashes[parts.n_long :]).tolist())
    return count, short, n


def _preferred(own: Counter, other: Counter, n_own: int, n_other: int) -> list:
    """What tells one kind of text from the other, the best first: all that chance alone wouldn't give once among so many words."""
    often = {w: n for w, n in own.items() if n >= 5}
    scores, least, share = {}, math.log(max(2, len(often))), n_own / (n_own + n_other)
    for w, n in often.items():
        score, part = math.log((n + 0.5) / (n_own + 1)) - math.log((other[w] + 0.5) / (n_other + 1)), n / (n + other[w])
        # The chance of n or more in texts of this kind is below exp(-surprise).
        surprise = n * math.log(part / share) + (other[w] * math.log((1 - part) / (1 - share)) if other[w] else 0)
        if score > 1.5 and surprise > least:
            scores[w] = score
    return sorted(sorted(scores, reverse=True), key=lambda w: -scores[w] * math.sqrt(own[w]))


def _joined(beginnings: list[str]) -> str:
    """Beginnings that aren't in a better one, the best last, where a match costs least."""
    chosen, known = [], set()
    for word in beginnings:
        if word not in known:
            chosen.append(word)
            known.update(word[a:b] for a in range(len(word)) for b in range(a + _LONG, len(word) + 1))
    return " ".join(["", *reversed(chosen)])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - 1e-2 * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic", max_docs: int = 8_000) -> ToxicityModel | None:
    """Learns from a sample of at most about `max_docs` labelled texts, half of them toxic where there are so many.

    None where either label is missing.
    """
    labels = labels.select(F.col(doc_id).alias("doc"), F.col(toxic).cast("int").alias("toxic")).dropna().distinct()
    there = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    share = {k: min(1.0, max_docs / 2 / there.get(k, 1)) for k in (0, 1)}
    place = F.pmod(F.xxhash64("doc"), F.lit(1 << 20)) / (1 << 20)
    sample = labels.filter(((F.col("toxic") == 1) & (place < share[1])) | ((F.col("toxic") == 0) & (place < share[0])))
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(F.broadcast(sample), "doc").select("text", "toxic").dropna().toArrow()
    texts, y = rows.column("text").combine_chunks(), rows.column("toxic").to_numpy()
    kinds = [texts.filter(pa.array(y == k)) for k in (0, 1)]
    if not len(kinds[0]) or not len(kinds[1]):
        return None
    counts = [_beginnings(x) for x in kinds]
    beginnings, short = ([_preferred(counts[k][x], counts[1 - k][x], counts[k][2], counts[1 - k][2]) for k in (0, 1)] for x in (0, 1))
    own, short = [_joined(x) for x in beginnings], tuple(np.array(x, np.uint64) for x in short)
    common = [w for w, n in (counts[0][0] + counts[1][0]).most_common(20_000) if n > 1]
    samples = [" ".join(common[k::2500]).encode("utf-32-le") for k in range(2500)]
    try:
        base = zstandard.train_dictionary(4096, [x for x in samples if x]).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        base = b""
    longest = max(map(len, own))
    ordinary, toxic_words = (base + x.rjust(longest).encode("utf-32-le") for x in own)
    windows = _Windows(toxic_words, ordinary, short)
    found = np.concatenate([windows.differences(batch.column("text")) for batch in slices(pa.table({"text": texts}).to_batches(), "text")])
    seen = [found[y == k].sum(axis=0) + 0.5 for k in (0, 1)]
    odds = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())
    weight = np.where(y == 1, 1 / share[1], 1 / share[0])
    return ToxicityModel(toxic_words, ordinary, short, odds, _logistic(_features(found, odds), y, weight / weight.mean()))


def toxicity(model: ToxicityModel | None, text: Column) -> Column:
    """The probability that a text is toxic. A null text counts as empty; without a model all have 0."""
    if model is None:
        return F.lit(0.0)

    def score(texts: pa.Array) -> pa.Array:
        windows = _worker_windows(model)
        out = [np.empty(0)]
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 19):
            x = _features(windows.differences(batch.column("text")), model.odds) @ model.weights
            out.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(score, "double")(text)


_worker: dict[bytes, _Windows] = {}


def _worker_windows(model: ToxicityModel) -> _Windows:
    """The windows of a model, once for all batches of a Python worker."""
    if model.toxic not in _worker:
        _worker.clear()
        _worker[model.toxic] = _Windows(model.toxic, model.ordinary, model.short)
    return _worker[model.toxic]


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document, from a model that learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(fit_toxicity(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
