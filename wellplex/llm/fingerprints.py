"""Order MinHash: document fingerprints that feel the order of a text, and so its edit distance.

A text's k-mers are numbered by occurrence, so a repeated one counts as often as it is there. A
fingerprint has `_PLACES` places. Each numbered k-mer falls to one place by its hash; a place takes
its least k-mers, puts them back in the order of the text, and hashes them together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wellplex.llm.arrays import BYTE_VALUES, Stretches, flat, mix, ranges, slices

_PLACES_BITS = 5
_PLACES = 1 << _PLACES_BITS
_KMER, _TUPLE = 16, 2
_EMPTY = "0" * 8


def _numbered(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes of k-mers with their occurrence numbers in their text. k-mers alike in 32 bits of hash are numbered together."""
    bits = np.uint64(len(hashes).bit_length())
    index = np.arange(len(hashes))
    keys = (text.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32)) << bits | index.astype(np.uint64)
    keys.sort()
    kmers, positions = keys >> bits, (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.where(np.diff(kmers, prepend=~kmers[:1]) != 0, index, 0)
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[positions] = index - np.maximum.accumulate(first)
    return mix(hashes + occurrence * np.uint64(0x9E3779B97F4A7C15))


def _signatures_of(texts: pa.Array) -> np.ndarray:
    """A row of 32-bit places for each text, 0 where nothing fills a place."""
    data, bounds = flat(texts)
    size = np.diff(bounds)
    total = np.zeros(len(texts) * _PLACES, np.uint64)
    if not len(data):
        return total.reshape(-1, _PLACES)
    runs = Stretches(BYTE_VALUES[data])
    many = np.where(size > 0, np.maximum(size - _KMER + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), many)
    if size.min() >= _KMER:
        whole = np.ones(len(data) - _KMER + 1, bool)
        whole[(bounds[1:-1, None] - np.arange(1, _KMER)).ravel()] = False
        hashes = runs.every(_KMER)[whole]
    else:  # a shorter text is one k-mer
        starts = ranges(bounds[:-1], many)
        hashes = runs.of(starts, np.minimum(starts + _KMER, bounds[text + 1]))
    numbered = _numbered(hashes, text)
    place = (numbered >> np.uint64(64 - _PLACES_BITS)).astype(np.int64) + text * _PLACES
    # The least of each place are among the small values, but for a few texts, which keep all.
    share = np.minimum(12 * _PLACES / np.maximum(many, 1), 1)
    limit = np.where(share < 1, share * 2.0**32, 2**32).astype(np.uint64)
    small = (numbered << np.uint64(_PLACES_BITS)) >> np.uint64(32) < limit[text]
    few = np.bincount(place[small], minlength=len(total)).reshape(-1, _PLACES).min(axis=1) < _TUPLE
    at = np.flatnonzero(small | few[text])
    at = at[np.lexsort([numbered[at], place[at]])]
    group = np.searchsorted(place[at], np.arange(len(total)))
    at = at[np.arange(len(at)) - group[place[at]] < _TUPLE]
    at = at[np.lexsort([at, place[at]])]  # back in the order of the text
    group = np.searchsorted(place[at], np.arange(len(total) + 1))
    for k in range(_TUPLE):
        there = np.flatnonzero(np.diff(group) > k)
        total[there] = mix(total[there] + hashes[at[group[there] + k]])
    return np.where(total > 0, total >> np.uint64(32) | np.uint64(1), 0).reshape(-1, _PLACES)


def _signatures(texts: pa.Array) -> pa.Array:
    out: list[str] = []
    for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text", 1 << 16):
        for k in range(0, len(batch), 4096):  # so many texts that their numbers fit in a sort key
            digits = _signatures_of(batch.column("text").slice(k, 4096)).astype(">u4").tobytes().hex()
            out += (digits[i : i + 8 * _PLACES] for i in range(0, len(digits), 8 * _PLACES))
    return pa.array(out, pa.string())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; equal texts have equal ones.

    Null counts as empty, and an empty text has only empty places. A text shorter than a k-mer is one
    k-mer. Places stay empty where a short text has no k-mer for them.
    """
    return F.arrow_udf(_signatures, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """The share of places where two fingerprints agree, of those that either fills; 1 for two empty texts."""
    places = F.sequence(F.lit(0), F.lit(_PLACES - 1))
    at = lambda x, k: F.substring(x, k * 8 + 1, F.lit(8))
    filled = F.size(F.filter(places, lambda k: (at(one, k) != _EMPTY) | (at(other, k) != _EMPTY)))
    same = F.size(F.filter(places, lambda k: (at(one, k) == at(other, k)) & (at(one, k) != _EMPTY)))
    return F.when(filled == 0, F.lit(1.0)).otherwise(same / filled)
