"""Finds near copies among vectors: cross-polytope hashing, then comparison of those that meet.

1. Near copies in one slice of the input become a ball: a centre, a radius and a size. All others are
   balls of their own. So a large group of copies is a few rows from here on.
2. A pseudo-random rotation (sign flips and Hadamard transforms) brings close vectors' largest coordinates
   to the same places. Each centre, rounded to a byte a component, goes to the buckets of its likeliest
   places, and meets the others there. How many buckets it takes follows from the similarity and recall asked for.
3. Angles and radii tell for nearly all pairs of balls whether all their members link, or none. Where they don't,
   members are compared by their exact vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellplex.llm.arrays import mix, ranges
from wellplex.llm.components import connected_components
from wellplex.llm.store import Records, parts, stored
from wellplex.llm.vectors import matrix, width_of

_SLACK = 1e-6  # radians, far more than rounding in double precision makes
_LEAST = 8  # members of a ball
_LINKS, _TIE, _OPEN = range(3)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return rows


class Hashing:
    """Cross-polytope buckets: `turns` rotations name a bucket, and each vector lies in its `probes` likeliest ones."""

    def __init__(self, width: int, turns: int, probes: int):
        self.size, self.turns, self.probes = 1 << max(1, (width - 1).bit_length()), turns, probes
        self.signs = np.random.default_rng(7).choice([-1.0, 1.0], (turns, 3, self.size))

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """One row of bucket numbers for each vector, the likeliest first."""
        rows = np.pad(rows, ((0, 0), (0, self.size - rows.shape[1])))
        names, weights = np.zeros((len(rows), 1), np.uint64), np.zeros((len(rows), 1))
        for signs in self.signs:
            turned = rows
            for sign in signs:
                turned = hadamard(turned * sign) / self.size**0.5
            place = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, : self.probes]
            value = np.take_along_axis(turned, place, 1)
            place = (2 * place + (value < 0)).astype(np.uint64)
            names = (names[:, :, None] * np.uint64(2 * self.size) + place[:, None]).reshape(len(rows), -1)
            weights = (weights[:, :, None] + np.abs(value)[:, None]).reshape(len(rows), -1)
            best = np.argsort(-weights, axis=1, kind="stable")[:, : self.probes]
            names, weights = np.take_along_axis(names, best, 1), np.take_along_axis(weights, best, 1)
        return names


@cache
def hashing(width: int, similarity: float, recall: float, turns: int) -> Hashing:
    """With the fewest buckets a vector that let this share of pairs meet whose cosine is just `similarity`, by trial on random pairs."""
    random = np.random.default_rng(11)
    a, b = random.normal(size=(2, 4096, width))
    a /= np.linalg.norm(a, axis=1)[:, None]
    b -= (a * b).sum(axis=1)[:, None] * a
    b = similarity * a + (1 - similarity**2) ** 0.5 * b / np.maximum(np.linalg.norm(b, axis=1), 1e-300)[:, None]
    probes = 1
    while True:
        found = Hashing(width, turns, probes)
        x, y = found.buckets(a), found.buckets(b)
        if (x[:, :, None] == y[:, None]).any(axis=(1, 2)).mean() >= recall or probes >= 64:
            return found
        probes += 1


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _balls(units: np.ndarray, home: np.ndarray, widest: float) -> np.ndarray:
    """For each vector the number of its ball, which is the first member's place. Members are within `widest` / 3 of their centre."""
    ball = np.arange(len(units))
    order = np.argsort(home, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
        if len(some) < _LEAST:
            continue
        near = (units[some].astype(np.float32) @ units[some].T.astype(np.float32)) >= np.cos(widest / 2)
        degree = near.sum(axis=1)
        while degree.max() >= _LEAST:
            x = degree.argmax()
            members = np.flatnonzero(near[x])
            centre = units[some[members]].sum(axis=0)
            members = members[_angle(units[some[members]] @ centre / np.linalg.norm(centre)) <= widest / 3 - _SLACK]
            if len(members) < _LEAST:
                members = np.array([x])
            ball[some[members]] = some[members].min()
            degree -= near[:, members].sum(axis=1)
            near[:, members] = False
            near[members], degree[members] = False, 0
    return ball


def _merge(component: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components, each named for its least member, after links between a and b."""
    while len(a) and (component[a] != component[b]).any():
        low, high = np.minimum(component[a], component[b]), np.maximum(component[a], component[b])
        root = np.arange(len(component))
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        component = root[component]
    return component


def _result(kind: int, a: np.ndarray, b: np.ndarray, n: np.ndarray | int) -> pa.RecordBatch:
    kinds, n = np.full(len(a), kind, np.int32), np.broadcast_to(np.asarray(n, np.int64), len(a))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (kinds, a, b, n)], ["kind", "a", "b", "n"])


def _meetings(width: int, found: Hashing, widest: float):
    def meet(table: pa.Table) -> pa.Table:
        """Links between the balls of each bucket: how many vectors each ball links with, ties between balls, and pairs that stay open."""
        rows = Records.read(_record(width), table)
        order = np.lexsort([rows["unit"], rows["bucket"]])
        rows = {k: v[order] for k, v in rows.items()}
        new = (np.diff(rows["bucket"]) != 0) | (np.diff(rows["unit"]) != 0)
        cuts, out = [0, *(np.flatnonzero(new) + 1), len(order)], [_result(_LINKS, *np.empty((2, 0), np.int64), 0)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            if end - begin < 2:
                continue
            ball, size, block, radius = (rows[k][begin:end] for k in ("ball", "size", "block", "radius"))
            rounded = np.ascontiguousarray(rows["centre"][begin:end]).view(np.int8).reshape(-1, width).astype(float)
            units, names = rounded / np.linalg.norm(rounded, axis=1)[:, None], found.buckets(rounded)
            bucket, unit = rows["bucket"][begin], int(rows["unit"][begin])
            links, component = np.zeros(len(ball), np.int64), np.arange(len(ball))
            least = np.cos(min(np.pi, widest + 2 * radius.max() + _SLACK))
            step = max(1, (1 << 21) // len(ball))
            for k in range(0, len(ball), step):
                cosine = units[k : k + step] @ units[k:].T
                a, b = np.nonzero(cosine >= least)
                a, b, angle = a[b > a] + k, b[b > a] + k, _angle(cosine[a[b > a], b[b > a]])
                # Pairs that meet in several buckets count in the one of least number, and in one unit of it.
                first = np.full(len(a), np.iinfo(np.uint64).max)
                for x in names.T:
                    for y in names.T:
                        first = np.where(x[a] == y[b], np.minimum(first, x[a]), first)
                own = (first == bucket) & ((block[a] != block[b]) | (unit >> 16 == unit & 0xFFFF))
                a, b, angle = a[own], b[own], angle[own]
                both = radius[a] + radius[b] + _SLACK
                sure, unsure = angle + both <= widest, abs(angle - widest) < both
                unsure &= ~sure
                out.append(_result(_OPEN, ball[a[unsure]], ball[b[unsure]], 0))
                a, b = a[sure], b[sure]
                links += np.bincount(a, size[b], len(ball)).astype(np.int64) + np.bincount(b, size[a], len(ball)).astype(np.int64)
                component = _merge(component, a, b)
            some, tied = links > 0, component != np.arange(len(ball))
            out += [_result(_LINKS, ball[some], ball[some], links[some]), _result(_TIE, ball[tied], ball[component[tied]], 0)]
        return pa.Table.from_batches(out)

    return meet


def _record(width: int) -> list[tuple[str, str]]:
    return [("bucket", "u8"), ("unit", "u4"), ("block", "u4"), ("ball", "i8"), ("size", "i4"), ("radius", "f4"), ("centre", f"V{width}")]


def _compare(similarity: float):
    def compare(table: pa.Table) -> pa.Table:
        """Exact comparison of the members of pairs of balls: links of single vectors, and ties."""
        table = table.sort_by([("a", "ascending"), ("b", "ascending"), ("side", "ascending")])
        a, b, side, row = (table.column(x).to_numpy() for x in ("a", "b", "side", "row"))
        vectors, _ = matrix(table.column("vector"), int(table.column("width")[0].as_py()))
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        cuts = np.flatnonzero(np.diff(a, prepend=a[0] - 1) | np.diff(b, prepend=b[0])).tolist()
        found, ties = [], []
        for begin, end in zip(cuts, [*cuts[1:], len(a)], strict=True):
            middle = begin + int(np.searchsorted(side[begin:end], 1))
            linked = vectors[begin:middle] @ vectors[middle:end].T >= similarity
            if linked.any():
                found.append((row[begin:end], np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])))
                ties.append(begin)
        rows, n = (np.concatenate(x) for x in zip(*found, strict=True)) if found else np.empty((2, 0), np.int64)
        return pa.Table.from_batches([_result(_LINKS, rows, rows, n), _result(_TIE, a[ties], b[ties], 0)])

    return compare


def vector_copies(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", similarity: float = 0.9, recall: float = 0.95, most: int = 1 << 13) -> DataFrame:
    """Links vectors whose cosine is `similarity` or more, and their components.

    Returns for each row the id, n_links (other rows that it links with), component_id (the least id
    that links reach, its own included) and kept (whether that is its own). No link is below
    `similarity`; of pairs just there, at least about `recall` are found, and more of closer ones.

    Vectors that are null, all zero, or hold null or non-finite components link with nothing. Shorter vectors end in
    zeros. A row that repeats is a row of its own. Rows without an id link, but are never kept.

    A bucket of more than `most` balls is searched in pairs of blocks, so no task holds more.
    """
    spark, widest = rows.sparkSession, float(np.arccos(similarity))
    rows = rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"))
    kinds = {x.name: x.dataType.simpleString() for x in rows.schema}
    width = width_of(rows, "vector")

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home = Hashing(width, 1, 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                some = batch.slice(at, 4096)
                vectors, whole = matrix(some.column("vector"), width)
                # Dividing by the largest component first keeps very small and very large vectors apart from zero and infinity.
                vectors = vectors / np.maximum(abs(vectors).max(axis=1), 1e-300)[:, None]
                use = np.flatnonzero(whole & (vectors != 0).any(axis=1))
                units = vectors[use] / np.linalg.norm(vectors[use], axis=1)[:, None]
                ball = _balls(units, home.buckets(units)[:, 0], widest)
                heads, ball, size = np.unique(ball, return_inverse=True, return_counts=True)
                centres = np.zeros((len(heads), width))
                np.add.at(centres, ball, units)
                centres = np.rint(127 * centres / np.maximum(abs(centres).max(axis=1), 1e-300)[:, None])
                angles = _angle((units * centres[ball]).sum(axis=1) / np.linalg.norm(centres[ball], axis=1))
                radius = np.zeros(len(heads))
                np.maximum.at(radius, ball, angles)
                row = some.column("row").to_numpy()
                of, n, r = np.full(len(row), -1), np.zeros(len(row), np.int32), np.zeros(len(row), np.float32)
                of[use], n[use[heads]], r[use[heads]] = row[use[heads[ball]]], size, radius + _SLACK
                packed = np.full(len(row), None, object)
                packed[use[heads]] = [x.tobytes() for x in centres.astype(np.int8)]
                columns = [pa.array(of, mask=of < 0), pa.array(n), pa.array(r), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays([*(some.column(x) for x in ("row", "id", "vector")), *columns], ["row", "id", "vector", "ball", "size", "radius", "centre"])

    schema = f"row bigint, id {kinds['id']}, vector {kinds['vector']}, ball bigint, size int, radius float, centre binary"
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(shrink, schema))
    balls = rows.filter("size > 0").select("ball", "size", "radius", "centre")
    count, turns = balls.count(), 1
    while count > 2048 * (2 << max(1, (width - 1).bit_length())) ** turns and turns < 4:
        turns += 1
    found = hashing(width, similarity, recall, turns)

    def centres(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("centre").to_pylist()), np.int8).reshape(-1, width)

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, n = np.unique(found.buckets(centres(batch).astype(float)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n)], ["bucket", "n"])

    # Large buckets are few, at most one for every `most` centres sent, so they go to all tasks.
    large = balls.select("centre").mapInArrow(count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).filter(F.col("n") > most)
    blocks = {r.bucket: -(-r.n // most) * 2 for r in large.collect()}
    groups = parts(rows, 1 << 25, count * found.probes * (width + 40))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Records(_record(width), groups, 1 << 16)
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                some = batch.slice(k, 4096)
                centre = centres(some)
                names = found.buckets(centre.astype(float))
                at, bucket = np.repeat(np.arange(len(names)), names.shape[1]), names.ravel()
                ball, size, radius = (some.column(x).to_numpy() for x in ("ball", "size", "radius"))
                many = np.array([blocks.get(x, 1) for x in bucket.view(np.int64).tolist()], np.int64)
                block = (mix(ball[at].astype(np.uint64)) % many.astype(np.uint64)).astype(np.int64)
                # Each block meets every other one in a unit of their own, and itself.
                other = ranges(np.zeros(len(many), np.int64), many)
                at, bucket, block = (np.repeat(x, many) for x in (at, bucket, block))
                unit = np.minimum(block, other) << 16 | np.maximum(block, other)
                yield from out.add(
                    mix(bucket + (unit.astype(np.uint64) << np.uint64(32))), bucket=bucket, unit=unit, block=block,
                    ball=ball[at], size=size[at], radius=radius[at], centre=np.ascontiguousarray(centre).view(f"V{width}").ravel()[at],
                )
        yield from out.rest()

    result = "kind int, a bigint, b bigint, n bigint"
    met = stored(balls.mapInArrow(send, Records.schema).groupBy("bucket").applyInArrow(_meetings(width, found, widest), result))
    unsure = met.filter(F.col("kind") == _OPEN)
    ties, links = met.filter(F.col("kind") == _TIE), met.filter(F.col("kind") == _LINKS).groupBy(F.col("a").alias("ball")).agg(F.sum("n").alias("of_ball"))
    rows_links = spark.createDataFrame([], "row bigint, of_row bigint")
    if many := unsure.count():
        sides = unsure.select("a", "b", F.explode(F.array(F.struct(F.col("a").alias("ball"), F.lit(0).alias("side")), F.struct(F.col("b").alias("ball"), F.lit(1).alias("side")))).alias("x"))
        members = sides.select("a", "b", "x.*").join(rows.select("ball", "row", "vector"), "ball").withColumn("width", F.lit(width))
        group = F.pmod(F.xxhash64("a", "b"), F.lit(parts(rows, 1 << 25, 2 * many * (8 * width + 40))))
        exact = stored(members.withColumn("group", group).groupBy("group").applyInArrow(_compare(similarity), result))
        ties = ties.unionByName(exact.filter(F.col("kind") == _TIE))
        rows_links = exact.filter(F.col("kind") == _LINKS).groupBy(F.col("a").alias("row")).agg(F.sum("n").alias("of_row"))

    clusters = connected_components(ties.select("a", "b"))
    known = rows.select("row", "id", "ball", F.when(F.col("size") > 0, F.col("size") - 1).alias("inside"))
    least = known.groupBy("ball").agg(F.min("id").alias("least"), F.max("inside").alias("inside")).filter("ball is not null")
    rooted = least.join(clusters.withColumnRenamed("node", "ball"), "ball", "left").withColumn("root", F.coalesce("root", "ball"))
    of_root = rooted.groupBy("root").agg(F.min("least").alias("component"))
    of_ball = rooted.join(of_root, "root").join(links, "ball", "left").select("ball", "component", (F.col("inside") + F.coalesce("of_ball", F.lit(0))).alias("links"))
    found_rows = known.select("row", "id", "ball").join(of_ball, "ball", "left").join(rows_links, "row", "left")
    component = F.coalesce("component", "id")
    return found_rows.select(
        F.col("id").alias(vec_id), (F.coalesce("links", F.lit(0)) + F.coalesce("of_row", F.lit(0))).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings, whatever their labels."""
    return vector_copies(spark.read.parquet(f"{folder}/embeddings.parquet"))
