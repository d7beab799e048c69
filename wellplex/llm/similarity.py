"""Links documents whose sets of word n-grams overlap (Jaccard join), by T-occurrence search.

An inverted index lists the sets that hold each shingle. A set's partners are on at least T of its
lists. Whole corpora can't be searched in one task, so sets first find those they may link with:

1. Most texts have no partner, as too few of their shingles are in other texts. The shingles of least
   hash show that already: linked sets have some of these in common.
2. Of the rest, two sets that link share one of their rarest shingles: more than T - 1 shingles can't
   all come later. Sets that share such a shingle make a cluster. Clusters are small, and links never leave them.
3. In a cluster, DivideSkip merges the short lists, which leaves few candidates, and looks these up in
   the long ones by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellplex.llm.arrays import Stretches, Words, mix, ranges, slices, word_table
from wellplex.llm.components import connected_components
from wellplex.llm.store import Records, parts, stored, text_tag, texts_of, unpacked

#: Words are what white space leaves.
_TABLE = word_table([0x20, *range(0x09, 0x0E)])
_ROW = [("shingle", "u8"), ("node", "i8"), ("n", "u4")]
_COUNT = [("node", "i8"), ("n", "u4")]
#: How many texts a task remembers having sent.
_KEEP = 1 << 17
#: How many places in long lists are looked up at once.
_PROBES = 1 << 20


class Sets:
    """The distinct shingles of a column of texts, sorted in each text."""

    def __init__(self, texts: pa.Array, words: int):
        found = Words(texts, _TABLE)
        many = np.where(found.counts > 0, np.maximum(found.counts - words + 1, 1), 0)
        starts, text = ranges(found.bounds[:-1], many), np.repeat(np.arange(len(texts)), many)
        hashes = Stretches(found.hashes).of(starts, np.minimum(starts + words, found.bounds[text + 1]))
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.shingles, self.text = hashes[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.shingles))])
        #: A number for each set, the same for equal ones.
        self.nodes = mix(total[self.bounds[1:]] - total[self.bounds[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)


def _needed(size, percent: int):
    """T: how many shingles a set of this size shares with each set that it links with, at least."""
    return -(-percent * size // 100)


def _extra(percent: int) -> int:
    """How many of its shingles of least hash a set sends beyond those that a partner may lack, in half percents of its size.

    At least 30 percent go in all. The more of them must be shared, the fewer texts pass that only
    have common phrases.
    """
    return max(100 - percent, 60 - 2 * (100 - percent))


def _meet(buckets: int):
    """Counts for the nodes of a bucket which of their shingles others sent too. A node is in many buckets, so counts go on packed, not as rows."""

    def meet(table: pa.Table) -> pa.Table:
        rows = Records.read(_ROW, table)
        known = rows["shingle"] == 0
        order = np.lexsort([rows["node"], rows["shingle"]])
        shingle, node, n = (x[order][~known[order]] for x in (rows["shingle"], rows["node"], rows["n"]))
        new = np.ones(len(shingle), bool)
        new[1:] = shingle[1:] != shingle[:-1]
        other = new.copy()
        other[1:] |= node[1:] != node[:-1]
        group = np.cumsum(new) - 1
        counts = other & (n == 0) & (np.bincount(group, other)[group] > 1) if len(group) else new
        nodes, which = np.unique(np.concatenate([node[counts], rows["node"][known]]), return_inverse=True)
        many = np.bincount(which, np.concatenate([np.ones(counts.sum()), rows["n"][known]]), len(nodes))
        out = Records(_COUNT, buckets)
        return Records.table([*out.add(mix(nodes.view(np.uint64)), node=nodes, n=many), *out.rest()])

    return meet


def _shared(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """For each node (a set), n: how many of its shingles of least hash other sets sent too, or more."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, sent = Records(_ROW, buckets), set()
        for batch in slices(batches, "text"):
            sets = Sets(batch.column("text"), words)
            use = np.zeros(len(sets.nodes), bool)
            for k in np.unique(sets.nodes, return_index=True)[1].tolist():
                use[k] = int(sets.nodes[k]) not in sent
                sent.add(int(sets.nodes[k]))
            if len(sent) > _KEEP:
                sent.clear()
            many = np.where(use, sets.sizes - _needed(sets.sizes, percent) + np.maximum(1, sets.sizes * _extra(percent) // 200), 0)
            take = np.arange(len(sets.text)) - sets.bounds[sets.text] < many[sets.text]
            shingle, node = sets.shingles[take], sets.nodes[sets.text[take]]
            _, first, which, count = np.unique(shingle, return_index=True, return_inverse=True, return_counts=True)
            # A shingle that comes again in this slice is known to be shared: it goes on once, however common it is.
            here, one = count[which] > 1, first[count > 1]
            yield from out.add(mix(shingle[~here]), shingle=shingle[~here], node=node[~here], n=0)
            yield from out.add(mix(shingle[one]), shingle=shingle[one], node=node[one], n=1)
            known, n = np.unique(node[here], return_counts=True)
            yield from out.add(mix(known.view(np.uint64)), shingle=0, node=known, n=n)
        yield from out.rest()

    def total(table: pa.Table) -> pa.Table:
        rows = Records.read(_COUNT, table)
        nodes, which = np.unique(rows["node"], return_inverse=True)
        return pa.table({"node": nodes, "shared": np.bincount(which, rows["n"], len(nodes)).astype(np.int64)})

    met = docs.mapInArrow(send, Records.schema).groupBy("bucket").applyInArrow(_meet(buckets), Records.schema)
    return met.groupBy("bucket").applyInArrow(total, "node bigint, shared bigint")


def _ties(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of nodes that tie all sets with one of their rarest shingles in common."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(_unpacked(batch.column("text")), "text"):
                sets = Sets(some.column("text"), words)
                columns = sets.nodes[sets.text], sets.shingles.view(np.int64), _needed(sets.sizes, percent)[sets.text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["node", "shingle", "needed"])

    rows = texts.select("text").mapInArrow(shingles, "node bigint, shingle bigint, needed bigint")
    common = rows.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
    own = Window.partitionBy("node")
    place = F.row_number().over(own.orderBy("sets", "shingle"))
    ranked = rows.join(common, "shingle").select("node", "shingle", "needed", place.alias("place"), F.count("*").over(own).alias("many"))
    rare = stored(ranked.filter("place <= many - needed + 1").select("node", "shingle"))
    return rare.join(rare.groupBy("shingle").agg(F.min("node").alias("b")), "shingle").select(F.col("node").alias("a"), "b")


class _Index:
    """Inverted index of some sets, and their components as far as links are known."""

    def __init__(self, shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int):
        self.sizes, self.percent, self.n = sizes, percent, len(sizes)
        _, shingle, df = np.unique(shingles, return_inverse=True, return_counts=True)
        #: Shingle by shingle, the sets that hold it; where each shingle begins; and of how many sets these are.
        self.open = np.sort(shingle * self.n + owner), np.concatenate([[0], np.cumsum(df)]), self.n
        self.apart, self.apart_from = self.open, -1
        shared = df[shingle] > 1
        order = np.lexsort([df[shingle[shared]], owner[shared]])
        self.shingle = shingle[shared][order]
        self.own = np.searchsorted(owner[shared][order], np.arange(self.n + 1))
        self.component = np.arange(self.n)
        self.searched = np.zeros(self.n, bool)

    def _only(self, lists: tuple[np.ndarray, np.ndarray, int], keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        postings, bounds, _ = lists
        postings = postings[keep[postings % self.n]]
        return postings, np.searchsorted(postings, np.arange(len(bounds)) * self.n), np.count_nonzero(keep)

    def _lists(self, x: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Lists of the sets that x may still have to be compared with, and at most about as many others.

        Without this, each of many near copies would meet all others again.
        """
        keep = ~self.searched
        n = np.count_nonzero(keep)
        if 2 * n <= self.open[2]:
            self.open = self._only(self.open, keep)
        keep &= self.component != self.component[x]
        others = np.count_nonzero(keep)
        if 2 * others > n:
            return self.open
        if self.apart_from != self.component[x]:
            self.apart, self.apart_from = self._only(self.open, keep), self.component[x]
        elif 2 * others <= self.apart[2]:
            self.apart = self._only(self.apart, keep)
        return self.apart

    def search(self, x: int) -> Iterator[tuple[int, int]]:
        """Links of x to sets that no earlier link or search covers."""
        lists, size = self.shingle[self.own[x] : self.own[x + 1]], int(self.sizes[x])
        least = _needed(size, self.percent)
        self.searched[x] = True
        if len(lists) < least:
            return
        hits = max(1, least // 4)
        short, long = np.split(lists, [len(lists) - least + hits])
        postings, bounds, _ = self._lists(x)
        if not len(postings):
            return
        sets = postings[ranges(bounds[short], bounds[short + 1] - bounds[short])] % self.n
        count = np.bincount(sets, minlength=self.n)
        found = np.flatnonzero((count >= hits) & ~self.searched)
        found = found[np.argsort(-count[found], kind="stable")]
        step = max(1, min(16, _PROBES // len(lists)))
        while len(found := found[self.component[found] != self.component[x]]):
            now, found, step = found[:step], found[step:], max(1, min(4 * step, _PROBES // len(lists)))
            probes = long[:, None] * self.n + now
            at = np.minimum(np.searchsorted(postings, probes), len(postings) - 1)
            both = count[now] + (postings[at] == probes).sum(axis=0)
            for y in now[100 * both >= self.percent * (size + self.sizes[now] - both)].tolist():
                if self.component[y] != self.component[x]:
                    self.component[self.component == self.component[y]] = self.component[x]
                    yield x, y


def _links(words: int, percent: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("node", "ascending")])
        unit, node = table.column("unit").to_numpy(), table.column("node").to_numpy()
        a, b = [], []
        cuts = [0, *(np.flatnonzero(np.diff(unit)) + 1), len(unit)]
        for begin, end in zip(cuts, cuts[1:], strict=False):
            once = begin + np.unique(node[begin:end], return_index=True)[1]
            if len(once) < 2:
                continue
            frames = table.column("text").take(pa.array(once)).combine_chunks()
            some = [Sets(x.column("text"), words) for x in slices(_unpacked(frames), "text")]
            sizes = np.concatenate([s.sizes for s in some])
            index = _Index(np.concatenate([s.shingles for s in some]), np.repeat(np.arange(len(sizes)), sizes), sizes, percent)
            for x in np.argsort(index.own[1:] - index.own[:-1] - sizes, kind="stable").tolist():  # those with most of their own first
                for x_, y in index.search(x):
                    a.append(node[once[x_]])
                    b.append(node[once[y]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return search


def _unpacked(frames: pa.Array) -> Iterator[pa.RecordBatch]:
    for k in range(0, len(frames), 256):
        yield pa.RecordBatch.from_arrays([unpacked(frames.slice(k, 256))], ["text"])


def _components(docs: DataFrame, doc_id: str, text: str, words: int, percent: int, unit_shingles: int) -> DataFrame:
    """For each row its id (doc), text tag, n_shingles, root (a number for its component, null without words) and the component's least id."""
    docs = docs.select(F.col(doc_id).cast("bigint").alias("doc"), text_tag(F.col(text)).alias("tag"), F.col(text).alias("text"))

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = Sets(batch.column("text"), words)
            node = pa.array(sets.nodes, mask=sets.sizes == 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("tag"), pa.array(sets.sizes), node], ["doc", "tag", "n_shingles", "node"])

    rows = stored(docs.mapInArrow(summary, "doc bigint, tag bigint, n_shingles bigint, node bigint"))
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    nodes = rows.filter("node is not null").groupBy("node").agg(F.min("doc").alias("least"), F.min(F.struct(F.coalesce("doc", F.lit(-(1 << 63))).alias("doc"), "tag")).alias("one"), F.max("n_shingles").alias("n"))

    # A record has 20 bytes.
    shared = _shared(docs, words, percent, parts(docs, 1 << 25, 20 * total * (2 * (101 - percent) + _extra(percent)) // 200))
    needed = F.expr(f"greatest(1, ({percent} * n + 99) div 100 * {_extra(percent)} div 200)")
    candidates = stored(nodes.join(shared, "node").filter(F.col("shared") >= needed).select("node", "one.doc", "one.tag", "n"))
    texts = texts_of(docs.withColumn("doc", F.coalesce("doc", F.lit(-(1 << 63)))), candidates.select("doc", "tag"))
    texts = stored(texts.join(candidates, ["doc", "tag"]).dropDuplicates(["node"]).select("node", "text"))

    clusters = connected_components(_ties(texts, words, percent))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = stored(candidates.join(clusters, "node").select("node", "root", "n"))
    size = members.groupBy("root").agg(F.sum("n").alias("size")).withColumn("blocks", F.ceil(F.col("size") * 2 / unit_shingles)).drop("size")
    block, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    units = stored(members.join(size, "root").withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).select(
        "node", "n", F.xxhash64("root", F.least(block, other), F.greatest(block, other)).alias("unit")
    ))
    groups = parts(docs, 1 << 21, units.agg(F.sum("n")).first()[0] or 0)
    links = texts.join(units, "node").select("node", "unit", "text", F.pmod("unit", F.lit(groups)).alias("group"))
    linked = connected_components(links.groupBy("group").applyInArrow(_links(words, percent), "a bigint, b bigint"))

    root = F.coalesce("root", "node").alias("root")
    rooted = stored(nodes.select("node", "least").join(linked, "node", "left").select("node", root, "least"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    found = rooted.join(least, "root").select("node", "root", "component_id")
    return rows.join(found, "node", "left").drop("node")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, unit_shingles: int = 1 << 21) -> DataFrame:
    """The component of each document under links between texts whose sets of `words` consecutive words have a Jaccard similarity of `percent` or more.

    Returns for each row: the id, n_shingles (size of its set) and component_id (the smallest id that
    links reach, itself included). Letters A-Z count as a-z. A text of fewer words is one shingle. A
    text without words, or null, links with nothing. Equal texts link; copies are compared once. A
    row without an id gets the smallest id that it reaches, if there is one.

    A cluster of more than `unit_shingles` shingles is searched in pairs of blocks, so no task holds more.
    """
    kind = docs.schema[doc_id].dataType
    found = _components(docs, doc_id, text, words, percent, unit_shingles)
    return found.select(F.col("doc").cast(kind).alias(doc_id), "n_shingles", F.coalesce("component_id", "doc").cast(kind).alias("component_id"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80, unit_shingles: int = 1 << 21) -> DataFrame:
    """One document of each component, that with the smallest id. Texts without words all stay; repeated rows stay once."""
    none = F.lit(-(1 << 63))
    found = _components(docs, doc_id, text, words, percent, unit_shingles).withColumn("doc", F.coalesce("doc", none))
    alone = found.filter("root is null").select("doc", "tag")
    kept = found.filter("root is not null").groupBy("root").agg(F.min(F.struct("doc", "tag")).alias("one")).select("one.*").unionByName(alone).distinct()
    rows = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), none).alias("doc"), text_tag(F.col(text)).alias("tag"), F.struct("*").alias("row"))
    return rows.join(kept, ["doc", "tag"]).dropDuplicates(["doc", "tag"]).select("row.*")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents with nearly the same three-word shingles."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
