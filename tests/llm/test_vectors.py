"""Operators on vectors against plain versions of the same rules. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from wellplex.llm import hard_negatives, vector_copies

ODD = [(9001, None, 1), (9002, [math.nan, 1.0], 1), (9003, [None, 1.0], 1), (9004, [1.0], 2), (9005, [], 1), (9006, [0.5] * 8, None), (9007, [math.inf] * 8, 1), (None, [0.5] * 8, 1)]


def mined(rows, positives=5, negatives=10, low=30, high=90):
    rows = {i: ([math.floor(256 * x) for x in v], y) for i, v, y in rows if i is not None and v is not None and y is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (va, ya) in rows.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v, strict=False)), i, y) for i, (v, y) in rows.items() if i != a)
        for p, pos, _ in [r for r in scored if r[2] == ya][:positives]:
            hits = [r for r in scored if r[2] != ya and low * -p <= 100 * -r[0] <= high * -p][:negatives]
            out += [(a, pos, k, i, -p, -s) for k, (s, i, _) in enumerate(hits, 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [4096, 7])
def test_hard_negatives_are_those_of_all_scores(spark, at_once):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, [float(x) for x in np.round(centres[k % 6] + rng.normal(size=8) * (0.5 if k % 3 else 0), 1)], int(rng.integers(4))) for k in range(400)] + ODD
    rows += rows[5:40]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    found = hard_negatives.mine_hard_negatives(data, "vec_id % 10 = 0", at_once=at_once)
    assert sorted(map(tuple, found.collect())) == mined(rows)


def test_hard_negatives_of_an_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(none, "true").collect() == []


def copies(rows, similarity):
    """Links and the least id of each component, by comparing all pairs."""
    use = [(i, np.array(v, float)) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    units = np.stack([np.pad(v / np.linalg.norm(v), (0, 16 - len(v))) for _, v in use])
    near = units @ units.T >= similarity
    root = list(range(len(use)))
    for a, b in np.argwhere(near):
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    least = {}
    for (i, _), x in zip(use, root, strict=True):
        least[x] = min(i, least.get(x, i))
    found = {i: (int(n) - 1, least[x]) for (i, _), n, x in zip(use, near.sum(axis=1), root, strict=True)}
    return {i: found.get(i, (0, i)) for i, *_ in rows}


@pytest.mark.parametrize("most", [8192, 40])
def test_copies_are_those_of_all_pairs(spark, most):
    """Groups of two to hundreds, a cloud whose members link in part, copies at another scale, and vectors apart."""
    rng = np.random.default_rng(5)
    groups = [(2, 0.03), (30, 0.05), (400, 0.04), (60, 0.08), (150, 0.12), (3, 0.0)]
    vectors = [centre + rng.normal(size=16) * spread * 4 for n, spread in groups for centre in [rng.normal(size=16)] for _ in range(n)]
    vectors = [v * 10.0 ** rng.integers(-3, 4) for v in vectors + list(rng.normal(size=(200, 16)))]
    rows = [(int(k), [float(x) for x in v], 0) for k, v in zip(rng.permutation(len(vectors)), vectors, strict=True)]
    rows += [(i, v, y) for i, v, y in ODD if i is not None] + [(9100, [0.0] * 16, 0), (9101, [1.0], 0)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>, ball int").repartition(3)
    found = {r.vec_id: r for r in vector_copies.vector_copies(data, most=most).collect()}
    expected = copies(rows, 0.9)
    assert found.keys() == expected.keys()
    assert all(found[i].n_links <= n for i, (n, _) in expected.items())
    assert sum(r.n_links for r in found.values()) >= 0.97 * sum(n for n, _ in expected.values())
    assert sum(found[i].component_id == least for i, (_, least) in expected.items()) >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_copies_in_an_empty_table_and_of_repeated_rows(spark):
    rows = spark.createDataFrame([("b", [1.0, 2.0]), ("b", [1.0, 2.0]), ("a", [2.0, 4.0]), (None, [1.0, 2.0]), ("c", None)], "vec_id string, embedding array<float>")
    found = sorted((r.vec_id or "", r.n_links, r.component_id, r.kept) for r in vector_copies.vector_copies(rows).collect())
    assert found == [("", 3, "a", False), ("a", 3, "a", True), ("b", 3, "a", False), ("b", 3, "a", False), ("c", 0, "c", True)]
    assert vector_copies.vector_copies(rows.limit(0)).collect() == []


def test_hadamard_keeps_lengths():
    rows = np.random.default_rng(0).normal(size=(5, 32))
    assert np.allclose(np.linalg.norm(vector_copies.hadamard(rows), axis=1), 32**0.5 * np.linalg.norm(rows, axis=1))
