"""Mines hard negatives: rows of other labels that score nearly as high with an anchor as its positives do.

Anchors in the same direction form clusters. For each cluster, the candidates of a batch are sorted once
by the highest score that their angle to the cluster's centre allows with any member. Every member goes
through that list until no later candidate can beat what it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellplex.llm.arrays import mix
from wellplex.llm.store import Records, parts
from wellplex.llm.vectors import matrix, width_of

_FOUND = [("query", "i4"), ("id", "i8"), ("score", "i8")]
_SCHEMA = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _best(query: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first `count` rows of each query, by score and id, with their rank from 1. A row that repeats counts once."""
    order = np.lexsort([ids, -score, query])
    query, score, ids = query[order], score[order], ids[order]
    new = np.ones(len(query), bool)
    new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
    query, score, ids = query[new], score[new], ids[new]
    rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
    keep = rank <= count
    return query[keep], score[keep], ids[keep], rank[keep]


class Anchors:
    """Some anchors, in clusters by direction."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, size: int = 256, steps: int = 5):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = np.linalg.norm(vectors, axis=1)
        units = vectors / np.maximum(self.norms, 1e-300)[:, None]
        self.centres = units[np.random.default_rng(0).permutation(len(ids))[: -(-len(ids) // size)]]
        for step in range(steps + 1):
            self.cluster = np.argmax(units @ self.centres.T, axis=1)
            if step < steps:
                sums = np.zeros_like(self.centres)
                np.add.at(sums, self.cluster, units)
                lengths = np.linalg.norm(sums, axis=1)[:, None]
                self.centres = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), self.centres)
        angles = np.arccos(np.clip((units * self.centres[self.cluster]).sum(axis=1), -1, 1))
        #: The widest angle between a centre and a member.
        self.spread = np.zeros(len(self.centres))
        np.maximum.at(self.spread, self.cluster, angles)


class _Search:
    """What each query has found so far. A query is an anchor with the scores that it accepts."""

    def __init__(self, anchors: Anchors, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        self.anchors, self.anchor, self.high, self.count, self.same = anchors, anchor, high, count, same_label
        self.query, self.score, self.ids = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        #: The least score that a query still takes.
        self.least = low.copy()

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        units = vectors / np.maximum(norms, 1e-300)[:, None]
        for k, (centre, spread) in enumerate(zip(self.anchors.centres, self.anchors.spread, strict=True)):
            apart = np.arccos(np.clip(units @ centre, -1, 1)) - spread
            bound = norms * np.cos(np.maximum(apart, 0))
            self._walk(np.flatnonzero((self.anchors.cluster[self.anchor] == k) & (self.least <= self.high)), np.argsort(-bound), bound, ids, labels, vectors)

    def _walk(self, active: np.ndarray, order: np.ndarray, bound: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        own, at, step = self.anchors, 0, 256
        while at < len(order):
            # Room for rounding: the bound must never end a walk too early.
            most = own.norms[self.anchor[active]] * (bound[order[at]] + 1e-6 * abs(bound[order[at]])) + 1e-6
            active = active[most >= self.least[active]]
            if not len(active):
                return
            now = order[at : at + step]
            anchors, which = np.unique(self.anchor[active], return_inverse=True)
            scores = (own.vectors[anchors] @ vectors[now].T)[which]
            fits = (scores >= self.least[active, None]) & (scores <= self.high[active, None])
            fits &= (labels[now] == own.labels[self.anchor[active], None]) == self.same
            fits &= ids[now] != own.ids[self.anchor[active], None]
            row, column = np.nonzero(fits)
            new = active[row], scores[row, column], ids[now[column]]
            self.query, self.score, self.ids, rank = _best(*(np.concatenate(x) for x in zip((self.query, self.score, self.ids), new, strict=True)), self.count)
            full = rank == self.count
            self.least[self.query[full]] = np.maximum(self.least[self.query[full]], self.score[full])
            at, step = at + step, min(2 * step, 4096)


def _vectors(column: pa.Array, width: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    vectors, whole = matrix(column, width)
    return np.floor(scale * vectors), whole


def _found(rows: DataFrame, search: tuple, width: int, scale: int, buckets: int) -> DataFrame:
    """The best rows of each query: query, id, score, rank."""
    shared, count = rows.sparkSession.sparkContext.broadcast(search), search[4]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, out = _Search(*shared.value), Records(_FOUND, buckets)
        for batch in batches:
            step = max(1, (1 << 21) // width)
            for k in range(0, batch.num_rows, step):
                some = batch.slice(k, step)
                vectors, whole = _vectors(some.column("vector"), width, scale)
                state.add(*(some.column(x).to_numpy(zero_copy_only=False)[whole] for x in ("id", "label")), vectors[whole])
        yield from out.add(mix(state.query.astype(np.uint64)), query=state.query, id=state.ids, score=state.score)
        yield from out.rest()

    def merge(table: pa.Table) -> pa.Table:
        found = Records.read(_FOUND, table)
        return pa.table(dict(zip(("query", "score", "id", "rank"), _best(found["query"].astype(np.int64), found["score"], found["id"], count), strict=True)))

    return rows.mapInArrow(walk, Records.schema).groupBy("bucket").applyInArrow(merge, "query bigint, score bigint, id bigint, rank bigint")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: str, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256, at_once: int = 1 << 12,
) -> DataFrame:
    """For each anchor and positive, the rows of another label that score highest within `low` to `high` percent of the positive's score.

    `is_anchor` is a SQL condition on the rows. Components count as floor(scale * x); a score is the inner
    product with the anchor, exact up to 2 to the 53. An anchor's positives are the other rows of its label that
    score highest. Ties go to the smaller id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows take no part if their id, label or vector is null, or a component is null or not finite. Shorter
    vectors end in zeros. A row that repeats counts once.

    All rows are read for `at_once` anchors at a time, which bounds what goes to all tasks.
    """
    rows = rows.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"), F.expr(is_anchor).alias("anchor")
    ).filter("id is not null and label is not null and vector is not null")
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")
    width, many = width_of(rows, "vector"), anchors.count()
    groups = max(1, -(-many // at_once))
    found = rows.sparkSession.createDataFrame([], _SCHEMA)
    for group in range(groups if many else 0):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        vectors, whole = _vectors(some.column("vector"), width, scale)
        ids, once = np.unique(some.column("id").to_numpy()[whole], return_index=True)
        if not len(ids):
            continue
        own = Anchors(ids, some.column("label").to_numpy()[whole][once], vectors[whole][once])
        every, buckets = np.arange(len(ids)), parts(rows, 1 << 25, len(ids) * 20 * positives * negatives)
        best = _found(rows, (own, every, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), positives, True), width, scale, buckets).toArrow()
        anchor, positive, score = (best.column(x).to_numpy() for x in ("query", "id", "score"))
        limits = [np.array([f(int(x)) for x in score], float) for f in (lambda x: -(-low * x // 100), lambda x: high * x // 100)]
        pairs = rows.sparkSession.sparkContext.broadcast((ids[anchor], positive, score))

        def named(batches: Iterator[pa.RecordBatch], pairs=pairs) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchor, positive, score = (pa.array(x[batch.column("query").to_numpy()]) for x in pairs.value)
                columns = [anchor, positive, batch.column("rank").cast(pa.int32()), batch.column("id"), score, batch.column("score")]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in _SCHEMA.split(", ")])

        hard = _found(rows, (own, anchor, *limits, negatives, False), width, scale, buckets)
        found = found.unionByName(hard.mapInArrow(named, _SCHEMA))
    return found
