"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import flat, slices

_BUCKETS = 1 << 15
_ORDERS = (1, 2, 3)


@cache
def _letters() -> np.ndarray:
    """For each code point of the first plane its lower-case letter, or a space."""
    table = np.full(1 << 16, 32, np.uint32)
    for k in range(1 << 16):
        if chr(k).isalpha():
            lower = chr(k).lower()
            table[k] = ord(lower[0])
    return table


def _ngrams(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each text begins in code points, with the end of the last, and for each order the bucket of the n-gram that ends at each.

    An n-gram that ends in no letter has bucket 0.
    """
    data, texts = flat(column)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[texts]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = np.where(points < 1 << 16, _letters()[np.minimum(points, 0xFFFF)], points)
    letter, found, mixed = chars != 32, [], np.zeros(len(chars), np.uint32)
    for order in _ORDERS:
        earlier = np.concatenate([np.full(min(order - 1, len(chars)), 32, np.uint32), chars[: max(0, len(chars) - order + 1)]])
        for k in range(order - 1):  # no n-gram reaches over the edge of a text
            at = begins[:-1] + k
            earlier[at[at < begins[1:]]] = 32
        mixed = (mixed + earlier) * np.uint32(0x9E3779B1) + np.uint32(order)
        found.append(np.where(letter, (mixed ^ mixed >> np.uint32(15)) % np.uint32(_BUCKETS - 1) + np.uint32(1), 0).astype(np.int32))
    return begins, found


@dataclass
class LanguageModel:
    """languages: in the order of the columns of weights; weights: log probability of each order's buckets; prior: of the languages."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", max_docs: int = 20_000) -> LanguageModel:
    """Counts n-grams by language in a sample of about `max_docs` rows, spread evenly by a hash of the text.

    Each language has an equal part of the sample, or all its rows if it has fewer, so rare ones are
    learned too; how likely a language is comes from all rows. Rows without a text or language are
    left out. The counts that reach the driver are bounded by languages times buckets.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    many = dict(sizes.collect())
    share = F.col("n") * len(many) / max_docs
    sample = docs.join(F.broadcast(sizes), "lang").filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) * share < 1 << 20).drop("n").repartition(16)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            begins, found = _ngrams(batch.column("text"))
            for k, name in enumerate(batch.column("lang").to_pylist()):
                have = total.setdefault(name, np.zeros((len(_ORDERS), _BUCKETS), np.int64))
                for order, buckets in enumerate(found):
                    have[order] += np.bincount(buckets[begins[k] : begins[k + 1]], minlength=_BUCKETS)
        for name, have in total.items():
            have[:, 0] = 0  # what is no letter
            cells = np.flatnonzero(have)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(cells)), pa.array(cells), pa.array(have.ravel()[cells])], ["lang", "cell", "n"])

    rows = sample.mapInArrow(counts, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows.column("lang").to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((len(_ORDERS), _BUCKETS, 0), np.float32), np.zeros(0))
    count = np.zeros((len(names), len(_ORDERS) * _BUCKETS))
    row = np.searchsorted(names, rows.column("lang").to_pylist())
    count[row, rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
    count = count.reshape(len(names), len(_ORDERS), _BUCKETS)
    docs_of = np.array([many[x] for x in names], float)
    smooth = count + 0.5
    weights = np.log(smooth / smooth.sum(axis=2, keepdims=True))
    weights[:, :, 0] = 0
    return LanguageModel(names, np.ascontiguousarray(weights.transpose(1, 2, 0), np.float32), np.log(docs_of / docs_of.sum()))


def predict_language(model: LanguageModel, text: Column, unknown: str = "und") -> Column:
    """A struct of lang_pred and score, the probability of that language.

    Texts that are null or have no letter get `unknown` and 0. All texts do where the model has no language.
    """
    from pyspark import SparkContext

    shared = SparkContext.getOrCreate().broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        best, sure = [], []
        for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 18):
            begins, found = _ngrams(batch.column("text"))
            logs = np.tile(m.prior, (len(batch), 1))
            some = np.flatnonzero(np.diff(begins))
            for weights, buckets in zip(m.weights, found, strict=True):
                if len(some):
                    logs[some] += np.add.reduceat(weights[buckets], begins[some], axis=0, dtype=np.float64)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best.append(odds.argmax(axis=1))
            sure.append(1 / odds.sum(axis=1))
        names = pa.array(m.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(sure))], ["lang_pred", "score"])

    none = F.struct(F.lit(unknown).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(known, F.arrow_udf(score, "struct<lang_pred: string, score: double>")(text)).otherwise(none)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents that no classifier learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = held_out(F.col("doc_id"))
    model = fit_languages(docs.filter(~held))
    return docs.select("doc_id", held.alias("held_out"), predict_language(model, F.col("text")).alias("found")).select("doc_id", "held_out", "found.*")
