"""Byte-level BPE tokens of whole columns of texts.

The tokenizer splits a text into pieces, words in the main, and encodes each by itself. Texts repeat
their pieces, so numpy finds the pieces of many texts at once and the tokenizer sees each new piece
once.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from wellplex.llm.arrays import BYTE_VALUES, Stretches, flat, ranges

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_KEEP = 1 << 18
#: White space to the tokenizer, beyond the space separators of Unicode.
_WHITE = {9, 10, 11, 12, 13, 0x85, 0x2028, 0x2029}


@cache
def _kinds() -> np.ndarray:
    """What each code point counts as when a text is split."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    found = [_SPACE if k in _WHITE else kinds.get((c := unicodedata.category(chr(k)))[0], _SPACE if c == "Zs" else _OTHER) for k in range(0x110000)]
    return np.array(found, np.uint8)


def _kinds_of(data: np.ndarray) -> np.ndarray:
    """What each byte of a UTF-8 text counts as; all bytes of a character count the same."""
    kinds = _kinds()[:256][data]
    beyond = np.flatnonzero(data >= 0x80)
    if len(beyond):
        own = data[beyond]
        points = np.frombuffer(own.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        leads = np.flatnonzero(own >= 0xC0)
        kinds[beyond] = np.repeat(_kinds()[points], np.diff(leads, append=len(own)))
    return kinds


def _pieces(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where pieces begin: runs of letters, numbers or other signs, each with one blank before it, and white space between."""
    kind = _kinds_of(data)
    begin = np.ones(len(data), bool)
    np.not_equal(kind[1:], kind[:-1], out=begin[1:])
    first = np.zeros(len(data) + 1, bool)
    first[texts] = True
    begin |= first[:-1]
    # The last white space of a run stands alone, or goes to the piece after it if it is a blank.
    solid = np.flatnonzero(begin & (kind != _SPACE) & ~first[:-1])
    solid = solid[kind[solid - 1] == _SPACE]
    blank = data[solid - 1] == 32
    begin[solid[blank]] = False
    last = solid - 1
    while (inner := data[last] & 0xC0 == 0x80).any():
        last = last - inner
    begin[last] = True
    # 's 't 'm 'd 're 've 'll are pieces where the apostrophe begins one.
    for at in np.flatnonzero((data == 39) & begin).tolist():
        for n, ends in ((2, (b"s", b"t", b"m", b"d")), (3, (b"re", b"ve", b"ll"))):
            if not first[at + 1 : at + n].any() and data[at + 1 : at + n].tobytes() in ends:
                begin[at + 1 : at + n] = False
                begin[at + n : at + n + 1] = True
                break
    return np.flatnonzero(begin)


def _ranks(path: str) -> dict[bytes, int]:
    """The ids of a tokenizer file by their bytes. They must be in the order of its merges, as is usual for byte-level BPE."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [k for k in range(256) if k not in printable]
    byte = {chr(k): k for k in printable} | {chr(256 + n): k for n, k in enumerate(rest)}
    vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    ranks = {bytes(byte[c] for c in token): k for token, k in vocabulary.items() if all(c in byte for c in token)}
    merges = json.loads(Tokenizer.from_file(path).to_str())["model"]["merges"]
    ids = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in merges]
    if ids != sorted(ids):
        raise ValueError(f"{path}: ids aren't in the order of merges")
    return ranks


class Encoder:
    """Encodes texts with a tokenizer file, and keeps the ids of the pieces it has seen."""

    def __init__(self, path: str):
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=_ranks(path), special_tokens={})
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, keys: list[int], pieces: list[str]) -> None:
        """Adds pieces; piece k has the ids from ends[k] to ends[k + 1]."""
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys)), strict=True))
        found = [self.merge.encode_ordinary(x) for x in pieces]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text begins in them, with the end of the last; a null has none."""
        data, bounds = flat(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = _pieces(data, bounds)
        ends = np.append(starts[1:], len(data))
        hashes = Stretches(BYTE_VALUES[data]).of(starts, ends)
        unique, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > _KEEP:
            self._forget()
        keys = unique.tolist()
        piece = np.array(list(map(self.known.get, keys, repeat(-1))), np.int64)
        new = np.flatnonzero(piece < 0)
        if len(new):
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            piece[new] = len(self.known) + np.arange(len(new))
            whole = data.tobytes()
            self._learn(unique[new].tolist(), [whole[a:b].decode() for a, b in spans])
        piece = piece[which]
        sizes = self.ends[piece + 1] - self.ends[piece]
        total = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[ranges(self.ends[piece], sizes)], total[np.searchsorted(starts, bounds)]
