"""Operators on texts against plain versions of the same rule, with odd rows. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_passages, identify_language
from wellplex.llm import contamination, fingerprints, languages, repeats, similarity, toxicity
from wellplex.llm.store import Records

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed, n=60):
    """Documents that share passages, repeat themselves, or are empty, null, very short or very long."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "délta", "x", "omega", "zeta", "42", "kappa,", "日本"]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(12)]
    rows = [" ".join(rng.choice(passages) if rng.random() < 0.5 else " ".join(rng.choices(words, k=9)) for _ in range(rng.randint(0, 6))) for _ in range(n)]
    return [*rows, None, "", " ", "a", "aaaa" * 200, rows[1], rows[1] + " end", " ".join(rows)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, x, "extra", k) for k, x in enumerate(texts(5))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, doc string, n_spans int")


def removed(rows, size=100):
    seen, out = set(), {}
    for k, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - size + 1):
            string = data[s : s + size]
            if string in seen:
                gone[s : s + size] = b"\1" * size
            seen.add(string)
        out[k] = bytes(b for b, g in zip(data, gone, strict=True) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone)))
    return out


def test_repeats_are_those_of_every_window(docs):
    rows = [(r.doc_id, r.text) for r in docs.orderBy("doc_id").collect()]
    found = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.clean), r.n_removed, r.n_spans) for r in found} == removed(rows)
    assert {r.doc for r in found} == {"extra"}


def test_repeats_take_repeated_rows_as_one_document(spark):
    text = "".join(chr(97 + k * k % 26) for k in range(300))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text[:150]), (2, None)], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in repeats.remove_repeats(rows).collect())
    again = removed([(0, text[:150]), (1, text)])
    assert found == [(0, 150, again[0][1]), (1, 300, again[1][1]), (1, 300, again[1][1]), (2, 0, 0)]
    assert repeats.remove_repeats(rows.limit(0)).count() == 0


def shingles(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(LOW)) if w]
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("words", "percent", "unit"), [(3, 90, 1 << 21), (5, 80, 1 << 21), (1, 60, 40)])
def test_components_are_those_of_all_pairs(docs, words, percent, unit):
    sets = {r.doc_id: shingles(r.text, words) for r in docs.collect()}
    least = {k: k for k in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    least[a] = min(least[a], least[b])
    found = similarity.similar_documents(docs, words=words, percent=percent, unit_shingles=unit).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(x), least[k]) for k, x in sets.items()}
    kept = similarity.drop_near_copies(docs, words=words, percent=percent)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))
    assert kept.columns == docs.columns


def test_contamination_is_that_of_every_window(spark, docs):
    body = next(r.text for r in docs.collect() if r.text and len(r.text.split()) > 40)
    items = [(1, " ".join(body.split()[3:30])), (2, "alpha beta"), (3, None), (None, "alpha"), (10, body.upper()), (10, body.upper()), (4, " , ")]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").translate(LOW))
    expected = {}
    for r in docs.collect():
        own, hit, ids = split(r.text), set(), set()
        for k, text in items:
            words = split(text)
            n = min(13, len(words))
            windows = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n and k else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= {*range(i, i + n)}
                    ids.add(str(k))
        expected[r.doc_id] = len(own), len(hit), sorted(ids)
    match = F.col("benchmark_match")
    for block in (1, 1 << 25):
        found = contamination.find_contamination(docs, bench, block_bytes=block).select("doc_id", match["n_words"], contamination.n_hit(match), match["items"])
        assert {a: (b, c, d) for a, b, c, d in found.collect()} == expected
    assert contamination.find_contamination(docs, bench.limit(0)).filter(contamination.is_contaminated(match)).count() == 0


def test_fingerprints_feel_order_and_edits(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(400)]
    text = " ".join(words)
    rows = [(text, text), (text, " ".join(words[:300])), (text, " ".join(reversed(words))), ("", None), ("ab", "ab"), ("ab", "cd"), ("", "ab")]
    both = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    found = both.select(fingerprints.likeness(F.col("a"), F.col("b")))
    same, cut, reverse, *rest = (r[0] for r in found.collect())
    assert same == 1 and 0.3 < cut < 0.9 and reverse < 0.1
    assert rest == [1, 1, 0, 0]


def test_languages_of_held_out_rows(spark):
    rng = random.Random(2)
    kinds = {"aa": ["bababa", "lolo", "tata"], "ee": ["bebebe", "lele", "tété"]}
    rows = [(" ".join(rng.choices(kinds[k], k=rng.randint(1, 30))), k) for k in kinds for _ in range(50)]
    model = languages.fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("lolo", None)], "text string, lang string"))
    asked = spark.createDataFrame([("BABA lolo",), ("tété",), (None,), ("",), ("12 !",)], "text string")
    found = asked.select(languages.predict_language(model, F.col("text")).alias("x")).select("x.*").collect()
    assert [r.lang_pred for r in found] == ["aa", "ee", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found)
    nothing = languages.fit_languages(asked.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0].lang_pred for r in asked.select(languages.predict_language(nothing, F.col("text"))).collect()} == {"und"}


def test_languages_do_not_depend_on_other_rows(spark):
    rng = random.Random(12)
    kinds = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "hijklabc"}
    rows = [("".join(rng.choices(letters, k=6)), name) for name, letters in kinds.items() for _ in range(200)]
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    model = languages.fit_languages(docs)
    ask = lambda some: dict(spark.createDataFrame(some, docs.schema).coalesce(1).select("text", languages.predict_language(model, F.col("text"))["score"]).collect())
    assert ask(rows) == pytest.approx(ask(rows[::-1]), rel=1e-9)


def test_rare_languages_are_learned(spark):
    rows = [("lolo tata", "aa")] * 3000 + [(f"bebe {k}", "ee") for k in range(5)]
    model = languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"), max_docs=100)
    assert model.languages[-1] == "ee"
    asked = spark.createDataFrame([("bebe bebe",)], "text string")
    assert asked.select(languages.predict_language(model, F.col("text"))["lang_pred"]).first()[0] == "ee"


def test_zero_bytes_are_part_of_a_word(spark):
    rows = spark.createDataFrame([(1, "a\0b c d"), (2, "a b c d"), (3, "\0"), (4, "a\0b C d")], "doc_id bigint, text string")
    found = similarity.similar_documents(rows, words=3, percent=90).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(1, 1), (2, 2), (1, 3), (1, 1)]


def test_cuts_leave_whole_characters(spark):
    """A replacement character of the text itself stays; one that a cut divides goes."""
    passage = "\u65e5\u672c\u8a9e" * 20
    rows = [(1, "x\ufffd " + passage + "\u00e9"), (2, "\ufffd yy " + passage + "\u00ea \ufffd"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in drop_repeated_passages(spark, docs.withColumn("n_chars", F.length("text").cast("bigint")), "").collect()}
    plain = removed(rows)
    assert len(plain[2][0]) < len(rows[1][1].encode()) - 150
    assert found[2].startswith("\ufffd yy") and found[2].endswith(" \ufffd") and found[2].count("\ufffd") == 2
    assert "\u00ea" not in found[2]  # its first byte is that of the other letter, so the passage ends inside it


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "lolo", None), (2, "tété 1", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    raw = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert sorted(identify_language(spark, raw, "").collect()) == rows[:2]
    some = raw.union(spark.createDataFrame([(6, "lolo", "aa"), (7, "12", "aa")], raw.schema))
    assert {r.doc_id: r.lang for r in identify_language(spark, some, "").collect()} == {1: "aa", 2: "aa", 6: "aa"}


def test_toxicity_of_held_out_rows(spark):
    """The insults stand for toxic words."""
    rng = random.Random(3)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    text = lambda bad: " ".join([*rng.choices(plain, k=60), *(rng.choices(["stupid", "idiot", "moron"], k=5) if bad else [])])
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, 0), (601, "", 1)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 400").select("doc_id", "toxic"))
    found = docs.filter("doc_id >= 400").select("doc_id", "toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in found if r.doc_id < 600) >= 190
    assert toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic").limit(0)) is None


@pytest.mark.parametrize("kind", ["short", "no spaces", "many"])
def test_toxicity_of_any_word(spark, kind):
    """The insults stand for toxic words: short ones, some inside runs without spaces, and more than a few hundred long ones."""
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(300)]
    signs = [chr(0x4E00 + k) for k in range(300)]
    many = ["".join(rng.choices("mnopqrstuvwxyz", k=9)) for _ in range(400)]

    def text(bad):
        if kind == "no spaces":
            run = rng.choices(signs, k=60)
            return "".join([*run[:20], *(["笨蛋"] if bad else []), *run[20:]])
        return " ".join([*rng.choices(plain, k=60), *((["git"] if kind == "short" else rng.sample(many, 24)) if bad else [])])

    docs = spark.createDataFrame([(k, text(k % 2), k % 2) for k in range(1600)], "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.filter("doc_id < 1400"))
    if kind == "many":
        assert all(w.encode("utf-32-le") in model.toxic for w in many)
    found = docs.filter("doc_id >= 1400").select("toxic", toxicity.toxicity(model, F.col("text")).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in found) >= 190


def test_shared_shingles_of_many_texts_are_counted_in_few_rows():
    rows = {"shingle": np.repeat(np.arange(1, 501, dtype=np.uint64), 2), "node": np.arange(1000) % 999, "n": np.zeros(1000)}
    sent = Records(similarity._ROW, 1)
    met = similarity._meet(4)(Records.table([*sent.add(rows["shingle"], **rows), *sent.rest()]))
    found = Records.read(similarity._COUNT, met)
    assert met.num_rows <= 4 and dict(zip(found["node"].tolist(), found["n"].tolist())) == {0: 2} | {k: 1 for k in range(1, 999)}
    assert similarity._meet(4)(Records.table([])).num_rows == 0


def test_texts_go_to_the_language_model_once(spark):
    docs = spark.createDataFrame([(1, "lolo", "aa"), (2, "tata", None), (3, "12", "aa")], "doc_id bigint, text string, lang string")
    named = identify_language(spark, docs, "")
    assert sorted((r.doc_id, r.lang) for r in named.collect()) == [(1, "aa"), (2, "aa")]
    assert named._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
