"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes at some offsets. Where both cut, a group of tokens ends. Most
groups hold one token of each, so the search compares long stretches of both lists of ends at once
and goes through single tokens only where they differ.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import BYTE_VALUES, Stretches, flat, ranges, slices
from wellplex.llm.store import stored
from wellplex.llm.tokens import Encoder

_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint"
#: Pairs of ids that a task counts before it passes them on.
_PAIRS = 1 << 20


class PieceEncoder:
    """Encodes words with a SentencePiece model. A word begins with a blank, and lies behind a sign that is none."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in pieces) or self.model.decode(self.model.encode("a  b ")) != "a  b ":
            raise ValueError(f"{path}: words must be encoded apart, with all their blanks")
        self.bytes = [bytes([int(x[3:5], 16)]) if self.model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]
        self.sizes = np.array([len(x) for x in self.bytes], np.int64)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words, where each word begins in them, and whether the ids give back its bytes."""
        data, bounds = flat(words)
        sizes, same = np.diff(bounds), np.ones(len(words), bool)
        # The model writes blanks as U+2581, and a blank at a word's end would join those of the next.
        apart = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
        alone = np.zeros(len(words), bool)
        alone[np.searchsorted(bounds, apart, "right") - 1] = True
        alone |= data[bounds[1:] - 1] == 32
        ends = np.cumsum(sizes[~alone])
        # Many words at once, but not too many, as the model slows down on long texts.
        text, few = data[np.repeat(~alone, sizes)].tobytes(), [0, *ends[63:-1:64].tolist(), int(ends[-1]) if len(ends) else 0]
        found = self.model.encode(["a" + text[a:b].decode() for a, b in zip(few, few[1:], strict=False)], num_threads=1)
        ids = np.array([k for x in found for k in x[1:]], np.int64)
        cuts = np.cumsum(self.sizes[ids])
        last = np.searchsorted(cuts, ends)
        if len(ends) and (cuts[-1] != ends[-1] or (cuts[last] != ends).any()):  # the model changes some sign
            alone[:], ids, last = True, ids[:0], last[:0]
        # A letter before each word keeps the model from adding a blank to the word itself.
        rest = [data[bounds[k] : bounds[k + 1]].tobytes() for k in np.flatnonzero(alone)]
        found = [x[1:] for x in self.model.encode(["a" + x.decode() for x in rest], num_threads=1)] if rest else []
        same[alone] = [b"".join([self.bytes[k] for k in x]) == word for x, word in zip(found, rest, strict=True)]
        many, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        many[~alone], many[alone] = np.diff(last, prepend=-1), [len(x) for x in found]
        first[~alone] = last + 1 - many[~alone]
        first[alone] = len(ids) + np.cumsum(many[alone]) - many[alone]
        ids = np.concatenate([ids, np.array([k for x in found for k in x], np.int64)])
        return ids[ranges(first, many)], np.concatenate([[0], np.cumsum(many)]), same


def words_of(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin: at texts, and at blanks behind a sign that isn't white space. No token of either tokenizer lies across."""
    begin = data == 32
    before, second = np.roll(data, 1), np.roll(data, 2)
    # Bytes before the last one of white space beyond ASCII; some other signs have them too.
    white = (before >= 0x80) & np.isin(second, [0xC2, 0x80, 0x81, 0x9A])
    begin &= (before > 32) & ~white
    begin[texts[:-1][texts[:-1] < texts[1:]]] = True
    return np.flatnonzero(begin)


def uneven_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """The groups that don't hold one token of each side, as (first, end) in `a` and in `b`.

    `a` and `b` are where the tokens of each side end, and have the same last end. While tokens pair
    one to one, both lists agree at the current shift: stretches that double in length are compared
    until they differ, then shorter ones up to the first difference.
    """
    found, i, shift, n = [], 0, 0, len(a)
    while i < n:
        if a[i] == b[i + shift]:
            i, step = i + 1, 2
            while i < n and a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
                step *= 2
            while step := step // 2:
                if a[i : i + step] == b[i + shift : i + shift + step]:
                    i += step
            if i >= n:
                break
        x, y = i, i + shift
        p, q = a[x], b[y]
        while p != q:
            if p < q:
                x += 1
                p = a[x]
            else:
                y += 1
                q = b[y]
        found.append((i, x + 1, i + shift, y + 1))
        i, shift = x + 1, y - x
    return found


class _Encoders:
    """Both tokenizers, with the length of each token in bytes and its id as text."""

    def __init__(self, a: str, b: str):
        self.a, self.b = Encoder(a), PieceEncoder(b)
        tokens = self.a.merge.token_byte_values()
        ids = [self.a.merge.encode_single_token(x) for x in tokens]
        self.a_sizes = np.zeros(max(ids) + 1, np.int64)
        self.a_sizes[ids] = [len(x) for x in tokens]
        most = max(len(self.a_sizes), len(self.b.sizes))
        self.digits = np.array([str(k).encode() for k in range(most)])
        self.digits = self.digits.view(np.uint8).reshape(most, -1)


@cache
def _encoders(a: str, b: str) -> _Encoders:
    return _Encoders(a, b)


class _Aligned:
    """The aligned tokens of a column of texts that begin with a blank, or are null. Each word is aligned once."""

    def __init__(self, texts: pa.Array, both: _Encoders):
        self.n, self.digits = len(texts), both.digits
        data, bounds = flat(texts)
        starts = words_of(data, bounds)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        _, first, word = np.unique(Stretches(BYTE_VALUES[data]).of(starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data[ranges(starts[first], sizes)]))
        (a, a_bounds), (b, b_bounds, same) = both.a.encode(words), both.b.encode(words) if len(words) else (np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, bool))

        a_word, b_word = (np.repeat(np.arange(len(words)), np.diff(x)) for x in (a_bounds, b_bounds))
        use_a, use_b = same[a_word], same[b_word]
        text = np.searchsorted(bounds, starts, "right") - 1
        whole = np.bincount(text, ~same[word], self.n)[text] == 0
        #: The words of texts that the tokens give back: which, and in which text.
        self.word, self.text = word[whole], text[whole]
        #: Ids of each side, and the word that each token belongs to.
        self.a, self.a_word = a[use_a].astype(np.int64), a_word[use_a]
        self.b, self.b_word = b[use_b], b_word[use_b]
        self.words = len(words)
        a_ends, b_ends = np.cumsum(both.a_sizes[self.a]), np.cumsum(both.b.sizes[self.b])

        uneven = np.array(uneven_groups(a_ends.tolist(), b_ends.tolist()), np.int64).reshape(-1, 4)
        in_a, in_b = (ranges(uneven[:, k], uneven[:, k + 1] - uneven[:, k]) for k in (0, 2))
        #: Whether a token is the first of its group.
        self.a_first, self.b_first = np.ones(len(self.a), bool), np.ones(len(self.b), bool)
        self.a_first[in_a], self.b_first[in_b] = False, False
        self.a_first[uneven[:, 0]], self.b_first[uneven[:, 2]] = True, True

        # In an uneven group, each stretch between two ends lies in one token of each side.
        even_a, even_b = np.ones(len(self.a), bool), np.ones(len(self.b), bool)
        even_a[in_a], even_b[in_b] = False, False
        cuts = np.union1d(a_ends[in_a], b_ends[in_b])
        link_a = np.concatenate([np.flatnonzero(even_a), in_a[np.searchsorted(a_ends[in_a], cuts)]])
        link_b = np.concatenate([np.flatnonzero(even_b), in_b[np.searchsorted(b_ends[in_b], cuts)]])
        order = np.argsort(link_a, kind="stable")
        #: For each pair of tokens that overlap: the word, and both ids as one number.
        self.link_word, self.links = self.a_word[link_a[order]], self.a[link_a[order]] << 32 | self.b[link_b[order]]

    def per_text(self, word: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Sums over each text of what its words hold."""
        return np.bincount(self.text, np.bincount(word, weights, self.words)[self.word], self.n).astype(np.int64)

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of ids, and in how many texts each is linked."""
        both = np.unique(self.text * self.words + self.word)
        text, word = both // max(1, self.words), both % max(1, self.words)
        starts = np.searchsorted(self.link_word, np.arange(self.words + 1))
        pairs, pair = np.unique(self.links, return_inverse=True)
        pair = pair[ranges(starts[word], np.diff(starts)[word])]
        found = np.unique(np.repeat(text, np.diff(starts)[word]) * len(pairs) + pair) % max(1, len(pairs))
        n = np.bincount(found, minlength=len(pairs))
        return pairs[n > 0], n[n > 0]

    def groups(self) -> pa.Array:
        """The groups of each text as `a1,a2|b1;a3|b2,b3`."""
        a_group, b_group = np.cumsum(self.a_first) - 1, np.cumsum(self.b_first) - 1
        a_start, b_start = np.flatnonzero(self.a_first), np.flatnonzero(self.b_first)
        a_last, b_last = (np.append(x[1:], True)[: len(x)] for x in (self.a_first, self.b_first))
        a_place = np.arange(len(self.a)) + b_start[a_group]
        b_place = np.arange(len(self.b)) + np.append(a_start[1:], len(self.a))[b_group]
        written = np.zeros((len(self.a) + len(self.b), self.digits.shape[1] + 1), np.uint8)
        written[a_place, :-1], written[b_place, :-1] = self.digits[self.a], self.digits[self.b]
        written[a_place, -1] = np.where(a_last, ord("|"), ord(","))
        written[b_place, -1] = np.where(b_last, ord(";"), ord(","))
        sizes = np.concatenate([[0], np.cumsum(np.count_nonzero(written, axis=1))])
        tokens = np.bincount(self.a_word, minlength=self.words) + np.bincount(self.b_word, minlength=self.words)
        bounds = sizes[np.concatenate([[0], np.cumsum(tokens)])]
        data = written[written != 0]
        many = np.diff(bounds)[self.word]
        data = data[ranges(bounds[self.word], many)]
        own = np.bincount(self.text, many, self.n).astype(np.int64)
        keep = np.ones(len(data), bool)
        keep[np.cumsum(own)[own > 0] - 1] = False  # no sign after the last group
        ends = np.concatenate([[0], np.cumsum(np.maximum(own - 1, 0))]).astype(np.int64)
        return pa.LargeStringArray.from_buffers(self.n, pa.py_buffer(ends), pa.py_buffer(data[keep]))


def _spaced(text: str) -> Column:
    return F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).alias("text")


def linked_ids(docs: DataFrame, a_tokenizer: str, b_tokenizer: str, text: str = "text") -> DataFrame:
    """In how many rows each pair of ids (a, b) is linked: their tokens overlap somewhere in the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, none = _encoders(a_tokenizer, b_tokenizer), (np.empty(0, np.int64), np.empty(0, np.int64))
        held = [none]

        def merged() -> tuple[np.ndarray, np.ndarray]:
            pairs, which = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
            return pairs, np.bincount(which, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)

        for batch in slices(batches, "text"):
            held.append(_Aligned(batch.column("text"), both).documents())
            if sum(len(x) for x, _ in held) > 2 * _PAIRS:
                held = [merged()]
                if len(held[0][0]) > _PAIRS:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], ["pair", "n"])
                    held = [none]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["pair", "n"])

    pairs = docs.select(_spaced(text)).mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    return pairs.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("b"), "n")


def align_tokens(docs: DataFrame, a_tokenizer: str, b_tokenizer: str, doc_id: str = "doc_id", text: str = "text", at_once: int = 1 << 22) -> DataFrame:
    """How the tokens of two tokenizers lie over each text.

    `a_tokenizer` is the path of a byte-level BPE file, which encodes the text with a blank before it;
    `b_tokenizer` that of a SentencePiece model, which adds the blank itself. Both paths are the same on
    all machines. Returns for each row the id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens
    that overlap), n_best (links whose ids are linked in as many rows as any of that A id), count_sum
    (over links, in how many rows their ids are linked) and groups (their ids, as `a1,a2|b1;a3|b2,b3`).
    Texts that are null or empty, or that the tokens don't give back byte by byte, have no tokens.
    Repeated rows count as often as they come.

    Counts of up to `at_once` pairs of ids go to all tasks. With more, texts are read once for each such part.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    counts = stored(linked_ids(docs, a_tokenizer, b_tokenizer, text))
    parts = max(1, -(-counts.count() // at_once))
    docs = docs.select(F.col(doc_id).alias("doc"), _spaced(text))
    if parts > 1:
        docs = stored(docs.withColumn("row", F.monotonically_increasing_id()))

    def align(part: int) -> DataFrame:
        found = counts.filter(F.pmod(F.xxhash64("a"), F.lit(parts)) == part).select((F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b")).alias("pair"), "n")
        table = found.toArrow()
        pairs, n = table.column("pair").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order]
        first = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
        best = n == np.repeat(np.maximum.reduceat(n, first) if len(n) else n, np.diff(first, append=len(n)))
        shared = docs.sparkSession.sparkContext.broadcast((pairs, n, best))

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both, (pairs, n, best) = _encoders(a_tokenizer, b_tokenizer), shared.value
            for batch in slices(batches, "text"):
                found = _Aligned(batch.column("text"), both)
                links, which = np.unique(found.links, return_inverse=True)
                at = np.minimum(np.searchsorted(pairs, links), max(0, len(pairs) - 1))
                known = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
                n_link, best_link = (np.where(known, x[at] if len(pairs) else 0, 0)[which] for x in (n, best))
                columns = [
                    found.per_text(found.a_word), found.per_text(found.b_word), found.per_text(found.a_word[found.a_first]),
                    found.per_text(found.link_word), found.per_text(found.link_word, best_link), found.per_text(found.link_word, n_link),
                ]
                own = [batch.column(k) for k in range(batch.num_columns) if batch.schema.names[k] != "text"]
                names = [x for x in batch.schema.names if x != "text"] + [x.split()[0] for x in _COUNTS.split(", ")] + ["groups"]
                groups = found.groups() if part == 0 else pa.nulls(found.n, pa.large_string())
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(x) for x in columns), groups.cast(pa.string())], names)

        own = f"doc {kind}, " + ("row bigint, " if parts > 1 else "")
        return docs.mapInArrow(rows, own + _COUNTS + ", groups string")

    found = align(0)
    if parts > 1:
        for part in range(1, parts):
            found = found.unionByName(align(part))

        def one(name: str) -> Column:
            return (F.sum(name) if name in ("n_best", "count_sum") else F.max(name)).alias(name)

        found = found.groupBy("row").agg(F.max("doc").alias("doc"), *(one(x) for x in found.columns if x not in ("doc", "row"))).drop("row")
    return found.withColumnRenamed("doc", doc_id)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on each document. `tokenizers` is a folder, by default that of TOKENIZER_DIR."""
    paths = (os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    found = align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *paths)
    return found.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
