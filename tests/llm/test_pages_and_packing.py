"""Pages, archives, URL rules and packing. All pages are made up for the tests."""

import os
import random
import re
import tempfile
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wellplex.llm import main_text, packing, url_rules, warc

ARTICLE = "<article><h1>A title</h1><p>First   text &amp; more<br>of it<p>Second <b>text</b></article>"
PAGES = [
    f"<html><head><title>No</title></head><body><nav><ul><li><a href=x>Home</a></ul></nav>{ARTICLE}<footer>&copy; No</footer></body></html>",
    f"<body><div class='cookie notice'>We use cookies</div><main>{ARTICLE[9:-10]}<section class='comments'><p>A comment</p></section></main><aside>No</aside>",
    "<body><script>var a='<p>';</script><form><p>Name</p></form>",
    "",
    None,
]


def test_main_text_is_the_article(spark):
    pages = spark.createDataFrame([(k, x) for k, x in enumerate(PAGES * 20)], "page_id bigint, html string")
    text = "A title\nFirst text & more of it\nSecond text"
    for model in (main_text.fit_main_text(pages), main_text.fit_main_text(pages.limit(0))):
        found = pages.filter("page_id < 5").orderBy("page_id").select(main_text.main_text(model, F.col("html"))).collect()
        assert [r[0] for r in found] == [text, text, "", "", ""]


def test_deeply_nested_pages_are_read_in_one_pass():
    deep = 100_000  # searching all open elements at each tag would take hours
    page = main_text._Page("<p>Above<table><td><p>Cell" + "<div>" * deep + "Within" + "</b>" * deep)
    assert [parts for _, parts in page.blocks] == [["Above"], ["Cell"], ["Within"]]
    assert len(page.parents) == deep + 5


def test_names_of_furniture_are_only_evidence(spark):
    body = "".join(f"<p>Paragraph {k} has a sentence that is long enough to be read as text of the page.</p>" for k in range(4))
    text = "\n".join(f"Paragraph {k} has a sentence that is long enough to be read as text of the page." for k in range(4))
    menu, notes = "<nav><ul><li><a href=x>Home</a></ul></nav>", f"<div id=comments class=comments-area><ol><li class=comment><article class=comment-body>{body}</article></ol></div>"
    whole = [
        f"<body>{menu}<article class='post category-social'>{body}</article>",
        f"<body>{menu}<article class='post social'>{body}</article><footer>No</footer>",
        f"<body>{menu}<main class='widget'>{body}</main>",
        f"<body>{menu}<div class='no-sidebar'>{body}</div><footer><p>No</p></footer>",
        f"<body>{menu}<div class='sidebar'>{body}</div><footer><p>No</p></footer>",
        f"<body><form id=page>{menu}<div>{body}</div></form>",
        f"<body>{menu}<main><article class=post>{body}</article>{notes}</main>",
        f"<body>{menu}<div><div>{body}</div><div class=comments>{body}</div></div>",
    ]
    plain = [f"<body>{menu}<div class=ad>Buy this now</div><div><article><h1>A title</h1>{body}</article></div><footer>No</footer>"] * 100
    model = main_text.fit_main_text(spark.createDataFrame([(x,) for x in plain], "html string"))
    pages = spark.createDataFrame(list(enumerate(whole)), "page_id int, html string").orderBy("page_id")
    assert [r[0] for r in pages.select(main_text.main_text(model, F.col("html"))).collect()] == [text] * len(whole)


def test_archives_give_back_what_was_written(spark):
    long = "<p>" + "é" * 100
    rows = [(3, "http://a/", long), (1, "http://b/%0A\r\n", long), (2, None, "short"), (4, "", "short"), (5, "u", None), (None, "v", "x" * 100), (6, "w", long)]
    folder = tempfile.mkdtemp()
    made = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder, archive_bytes=600)
    assert made.agg(F.sum("records")).first()[0] == len(rows)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert warc.read_archives(spark, folder, made.limit(1)).count() == made.limit(1).first().records
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", head["WARC-Date"]) for path in Path(folder).glob("*.zst") for head, _, _ in warc._records(path.read_bytes()))
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 6: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)
    }
    assert {k: r.url for k, r in found.items()} == {k: url for k, url, _ in rows}
    assert all(r.payload is None or bytes(r.payload).decode() == next(x or "" for k, _, x in rows if k == r.page_id) for r in found.values())
    assert {found[k].payload_bytes for k in (1, 3, 6)} == {203} and len({found[k].payload_digest for k in (1, 3, 6)}) == 1


def test_url_rules_are_those_of_a_plain_search(spark):
    rng = random.Random(4)
    labels, ends = ["a", "b", "com", "b-a"], ["", "/", "/x", "/x/y?z=/q", "/X#a", "?/x"]
    rules = [(".".join(rng.choices(labels, k=rng.randint(1, 3))), rng.choice(["/", "", "/x", "/x/"]), rng.choice(["allow", "block"])) for _ in range(25)]
    urls = [f"{rng.choice(['http', ''])}://{'.'.join(rng.choices(labels, k=rng.randint(1, 4))).upper()}{rng.choice(ends)}" for _ in range(400)]
    urls += [None, "", "a.com/x", "http://", "a://b://c/x"]
    pages = spark.createDataFrame([(k, x, "old") for k, x in enumerate(urls)], "page_id bigint, url string, host string")
    found = url_rules.judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        fits = [(len(h + p), v, h + p) for h, p, v in rules if (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        size, verdict, rule = max(fits, default=(0, "allow", None))
        assert (r.rule, r.verdict) == (rule, verdict)
    assert {(r.host, r.path) for r in found if r.page_id in (400, 401, 402, 403)} == {("", "")}
    assert next((r.host, r.path) for r in found if r.page_id == 404) == ("b:", "//c/x")


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_have_the_tokens_of_each_text(spark, tokenizer):
    rng = random.Random(6)
    bits = ["'", "s", "re", " ", "  ", "\n", "a", "Bc", "é", "1", "!", "　", "漢字", "😀", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(300))]
    encode = Tokenizer.from_file(tokenizer)
    encode.encode_special_tokens = True
    found = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), tokenizer, length=16).collect()
    for k, text in enumerate(texts):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found if r.doc_id == k)
        assert [x[0] for x in own] == [*range(len(own))] and sum(x[2] for x in own) == len(ids)
        assert all(n == 16 for _, _, n, _ in own[1:])
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in own)


def test_sequences_are_full_and_gapless(spark):
    rng = random.Random(7)
    sizes = [rng.randint(1, 100) for _ in range(3000)]
    found = packing.pack_sequences(spark.createDataFrame([(x,) for x in sizes], "length bigint"), length=100, group=500).toPandas()
    assert sorted(found.length) == sorted(sizes)
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 100
    assert found.sequence_id.nunique() <= 1.02 * packing.least_bins(np.array(sizes), 100)


def test_packing_stops_once_nothing_is_saved(spark):
    """Sizes just over a third and a half: no packing meets the bound in every partition."""
    rng = random.Random(10)
    sizes = [rng.choice([34, 35, 51, 60]) for _ in range(3000)]
    rows = spark.createDataFrame([(x, "own") for x in sizes], "length bigint, id string")
    found = packing.pack_sequences(rows, length=100, group=300).toPandas()
    assert sorted(found.length) == sorted(sizes) and set(found.id) == {"own"}
    assert found.groupby("sequence_id").length.sum().max() <= 100
    assert found.sequence_id.nunique() <= 1.02 * len(packing.best_fit(np.array(sizes), 100)[2])


def test_bounds_never_exceed_what_fits():
    rng = np.random.default_rng(8)
    for _ in range(200):
        sizes = rng.integers(1, 31, rng.integers(0, 12))
        bins = packing.best_fit(sizes, 30)[2]
        assert -(-sizes.sum() // 30) <= packing.least_bins(sizes, 30) <= len(bins)
