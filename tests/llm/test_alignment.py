"""Alignment of two tokenizers against plain versions of the same rules. All texts are made up for the tests."""

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wellplex.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    "The unbelievable reorganisation of Tokenizers didn't stop.", "the  two   blanks ", " leading", "naïve café, Straße, 日本語のテキスト 中文",
    "<|endoftext|> and <s> stay text </s>", "tab\tand\nline\r\n\n end", "a▁b isn't given back", None, "", " ", "\x00\x01 control", "x", "🙂🙃 emoji",
    "The unbelievable reorganisation of Tokenizers didn't stop.", "word " * 3000,
]


def plain(texts):
    a_model, b_model = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    signs = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(k): k for k in signs} | {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in signs)}

    def tokens(text):
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text)
        a_bytes = [bytes(byte[c] for c in a_model.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(b_model.id_to_piece(k)[3:5], 16)]) if b_model.is_byte(k) else b_model.id_to_piece(k).replace("▁", " ").encode() for k in b]
        whole = (" " + text).encode()
        return (list(zip(a, a_bytes, strict=True)), list(zip(b, b_bytes, strict=True))) if b"".join(a_bytes) == whole == b"".join(b_bytes) else ([], [])

    found, count = [], Counter()
    for text in texts:
        spans = []
        for side in tokens(text) if text else ([], []):
            at, own = 0, []
            for k, data in side:
                own.append((k, at, at + len(data)))
                at += len(data)
            spans.append(own)
        a, b = spans
        links = [(x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e] if len(a) < 500 else [(x, y) for (x, s, e), (y, s2, e2) in zip(a, b, strict=True) if (s, e) == (s2, e2)]
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(k) for k, s, _ in a if lo <= s < hi) + "|" + ",".join(str(k) for k, s, _ in b if lo <= s < hi) for lo, hi in zip([0, *ends], ends, strict=False)] if len(a) < 500 else None
        found.append((len(a), len(b), len(ends), links, groups))
        count.update(set(links))
    best = defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return [(a, b, g, len(links), sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), None if groups is None else ";".join(groups)) for a, b, g, links, groups in found]


@pytest.mark.parametrize("at_once", [1 << 22, 50])
def test_groups_links_and_counts_are_those_of_every_pair(spark, at_once):
    docs = spark.createDataFrame([(k, x, "extra") for k, x in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    found = {r.doc_id: r for r in alignment.align_tokens(docs, *PATHS, at_once=at_once).collect()}
    for k, (*numbers, groups) in enumerate(plain(TEXTS)):
        r = found[k]
        assert [r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum] == numbers, TEXTS[k]
        assert groups is None or r.groups == groups, TEXTS[k]
    assert found[6].n_a == 0


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert alignment.align_tokens(docs, *PATHS).collect() == []


@given(st.lists(st.integers(1, 60), max_size=40), st.lists(st.integers(1, 60), max_size=40))
def test_uneven_groups_are_those_between_common_ends(a, b):
    a, b = sorted({*a, 61}), sorted({*b, 61})
    expected, last = [], 0
    for end in sorted({*a} & {*b}):
        own = [k for k, x in enumerate(a) if last < x <= end], [k for k, x in enumerate(b) if last < x <= end]
        if len(own[0]) != 1 or len(own[1]) != 1:
            expected.append((own[0][0], own[0][-1] + 1, own[1][0], own[1][-1] + 1))
        last = end
    assert alignment.uneven_groups(a, b) == expected
