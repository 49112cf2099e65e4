"""Similarity join on sets of word n-grams, with count vectors in an R-tree.

The n-grams of a text are hashed into groups, and how many fall into each group is a point. Two sets
share at most the sum of the smaller coordinates, which bounds their similarity before any set is
compared; over the boxes of an R-tree the same bound rules out whole leaves. Pairs that survive are
verified on the sets themselves.

To bring possible partners together without comparing everything, some n-grams of a set serve as keys.
All n-grams have one order, and a set gives its first ones: as many as it may lack in a linked set, and
one more. Two linked sets have the first n-gram that they share among those. Any order finds every pair;
this one puts n-grams that many texts have last, so that quoted passages rarely become keys. Equal sets
are one class from the start.
Classes that share a key and have points close enough form clusters, each searched with a tree of its
own. Long texts have points with more coordinates: spread over a few, the counts of any two look alike. A cluster too large for one task is cut into blocks, and every pair of blocks is searched once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.llm.components import connected_components
from tidewright.llm.storage import stored
from tidewright.llm.text import Texts, Words, annotate, mix, slices

DIMENSIONS = 64
LEAF_SETS = 48
LEAF_SHINGLES = 100_000
# A cluster above either size is searched in blocks.
BLOCK_SETS = 2_000
# Classes with one key that are told apart by their points; beyond that all of them form one cluster.
KEY_SETS = 4_000
# Fewest and most coordinates of a point that goes with every key, and n-grams for each coordinate.
COARSE = 64, 512
GROUP_SHINGLES = 16
# Clusters are split once more by finer points, which also tell the longest texts apart.
FINE = 1024, 1 << 20
FINE_SETS = 20_000
BLOCK_SHINGLES = 1_000_000

# N-grams that several texts of a sample have come last in the order of keys: at most this many, the most
# common ones (8 bytes each). The choice affects the work to do, never the pairs found.
COMMON_SHARE = 1 / 32
COMMON_TEXTS = 3
COMMON_SHINGLES = 1_000_000


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct n-gram, sorted by both. A text with fewer words than
    ``length`` has its whole sequence as the only n-gram."""
    owners, hashes = [], []
    for size in range(1, length + 1):
        at, found = words.windows(size)
        owner = words.text[at]
        if size < length:
            short = words.counts[owner] == size
            owner, found = owner[short], found[short]
        owners.append(owner)
        hashes.append(found)
    owner, found = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return owner[new], found[new]


def common_shingles(texts: DataFrame, length: int) -> np.ndarray:
    """Sorted hashes of the n-grams that most texts of a sample of ``texts`` have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes = shingle_sets(Words(Texts(part.column(0))), length)[1]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["shingle"])

    counted = texts.select("text").sample(COMMON_SHARE, seed=1).mapInArrow(run, "shingle long").groupBy("shingle").count()
    top = counted.filter(F.col("count") >= COMMON_TEXTS).orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(top.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def first_shingles(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray) -> list[np.ndarray]:
    """For each text, the n-grams of which any linked text with another set has one among its own."""
    late = np.zeros(len(hashes), bool)
    if len(common):
        late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    order = np.argsort(2 * owner + late, kind="stable")  # by hash within each part already
    cuts = np.cumsum(sizes) - sizes
    # the smallest sets are linked with equal ones only
    most = np.where(can_link(sizes, sizes, sizes + 1, percent), sizes - -(-percent * sizes // 100) + 1, 0)
    chosen = np.arange(len(owner)) - cuts[owner] < most[owner]
    return np.split(hashes[order][chosen].view(np.int64), np.cumsum(most)[:-1])


def _groups(hashes: np.ndarray, dimensions) -> np.ndarray:
    return (mix(hashes ^ np.uint64(0x2545F491)) % np.asarray(dimensions, np.uint64)).astype(np.int64)


def count_vectors(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many n-grams of each of ``n`` sets fall into each group."""
    return np.bincount(owner * DIMENSIONS + _groups(hashes, DIMENSIONS), minlength=n * DIMENSIONS).reshape(n, DIMENSIONS)


def point_widths(sizes: np.ndarray, bounds: tuple[int, int]) -> np.ndarray:
    """Coordinates of the points of sets of these sizes: a power of two within ``bounds``."""
    wanted = np.maximum(-(-sizes // GROUP_SHINGLES), 1)
    return np.clip(1 << np.ceil(np.log2(wanted)).astype(np.int64), *bounds)


def pack_points(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, bounds: tuple[int, int]) -> list[bytes]:
    """The count vector of each set, one byte for a coordinate, or four if a count needs more."""
    widths = point_widths(sizes, bounds)
    ends = np.cumsum(widths)
    counts = np.bincount((ends - widths)[owner] + _groups(hashes, widths[owner]), minlength=int(widths.sum()))
    return [own.astype("u1" if own.max() < 256 else "<i4").tobytes() for own in np.split(counts, ends[:-1])]


def unpack_points(points: list[bytes], widths: np.ndarray, width: int) -> np.ndarray:
    """Packed points as rows of ``width`` coordinates; those of wider ones are added up."""
    if (widths == width).all() and sum(map(len, points)) == width * len(points):
        return np.frombuffer(b"".join(points), "u1").reshape(-1, width)
    rows = [np.frombuffer(p, "u1" if len(p) == own else "<i4").reshape(-1, width).sum(0) for p, own in zip(points, widths.tolist())]
    table = np.stack(rows)
    return table.astype(np.uint16) if table.max() < 1 << 16 else table  # less memory to go through


def can_link(shared, size_a, size_b, percent: int):
    """Whether sets of these sizes can be linked if they share at most so many elements."""
    return (100 + percent) * shared >= percent * (size_a + size_b)


def describe_sets(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``n_shingles``, ``class`` (equal for equal sets), ``point`` (the packed count vector) and ``keys`` of each document. Of equal sets in one task only the first has keys, so
    many copies of a text do not multiply them."""
    common = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, length))

    def make():
        seen: set[int] = set()

        def compute(part: pa.RecordBatch, texts: Texts) -> dict:
            owner, hashes = shingle_sets(Words(texts), length)
            sizes = np.bincount(owner, minlength=len(texts))
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)))))
            cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
            own = mix((total[cuts[1:]] - total[cuts[:-1]]) ^ mix(sizes.astype(np.uint64)))
            keys = first_shingles(owner, hashes, sizes, percent, common.value)
            for k, name in enumerate(own.tolist()):
                if name in seen:
                    keys[k] = keys[k][:0]
                seen.add(name)
            flat = pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)]).astype(np.int32), pa.array(np.concatenate(keys)))
            return {"n_shingles": sizes, "class": own.view(np.int64), "point": pack_points(owner, hashes, sizes, COARSE), "keys": flat}

        return compute

    kinds = {"n_shingles": T.LongType(), "class": T.LongType(), "point": T.BinaryType(), "keys": T.ArrayType(T.LongType())}
    return annotate(texts, "text", ["doc_id"], kinds, make)


def shared_keys(keyed: DataFrame, parts: int) -> DataFrame:
    """The rows ``key``, ``class`` whose key several classes have.

    The rows are sorted by key and class and read in order, so a key that very many classes share
    is spread over tasks, and none of them holds more than one row of it at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before, and whether it has been given out
        for batch in batches:
            if not batch.num_rows:
                continue
            key, own = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            # the first key may go on from the task before
            held, given = (last[:2], last[2]) if last else ((key[0], own[0]), True)
            key, own = np.append(held[0], key), np.append(held[1], own)
            same = (key[1:] == key[:-1]) & (own[1:] != own[:-1])
            keep = np.append(False, same) | np.append(same, False)
            if last is None:
                keep[0] = True
            elif given:
                keep[0] = False
            yield pa.RecordBatch.from_arrays([pa.array(key[keep]), pa.array(own[keep])], ["key", "class"])
            last = (key[-1], own[-1], bool(keep[-1]))
        if last is not None:  # and the last one in the task after
            yield pa.RecordBatch.from_arrays([pa.array([last[0]]), pa.array([last[1]])], ["key", "class"])

    ordered = keyed.select("key", "class").repartitionByRange(parts, "key", "class").sortWithinPartitions("key", "class")
    return ordered.mapInArrow(run, "key long, class long")


def _near(classes: np.ndarray, sizes: np.ndarray, points: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """Sets tied by points that leave room for a link: the members of each group and its first."""
    left = np.arange(len(classes))
    while len(left) > 1:
        root, left, open_ends, members = left[0], left[1:], [left[0]], []
        while open_ends and len(left):
            k = open_ends.pop()
            close = can_link(np.minimum(sizes[left], sizes[k]), sizes[left], sizes[k], percent)
            sized = left[close]
            close[close] = can_link(np.minimum(points[sized], points[k]).sum(1, dtype=np.int64), sizes[sized], sizes[k], percent)
            open_ends += left[close].tolist()
            members.append(left[close])
            left = left[~close]
        yield classes[np.concatenate(members)] if members else classes[:0], classes[root]


def split_keys(keyed: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The rows ``key``, ``class`` of keys with at most so many classes, and edges ``a``, ``b`` that tie
    the classes of every other key to its smallest one.

    Classes are counted before they are brought together, so a key that very many have never fills a task.
    """
    counted = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("first"))
    common = stored(counted.filter(F.col("n") > most).select("key", "first"), "common-keys")
    ties = keyed.join(common, "key").select(F.col("class").alias("a"), F.col("first").alias("b"))
    return keyed.join(common, "key", "left_anti").select("key", "class"), ties


def close_classes(described: DataFrame, parts: int, percent: int, bounds: tuple[int, int]) -> DataFrame:
    """Edges ``a``, ``b`` between classes with a common ``key`` whose ``point`` leaves room for a link,
    directly or through others. Classes that merely quote the same passage stay apart. One task holds
    all classes of a key. Points are compared width by width, each time with those larger sets that
    could be linked with a set of that width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()  # near copies share many keys, each with the same classes

        def tie(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            own, sizes = np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows])
            name = hashlib.blake2b(own, digest_size=16).digest()
            if len(own) < 2 or name in seen:
                return
            if len(seen) > 50_000:
                seen.clear()
            seen.add(name)
            points, widths = [p for r in rows for p in r[2].to_pylist()], point_widths(sizes, bounds)
            for width in np.unique(widths).tolist():
                within = widths == width
                if width < bounds[1]:
                    within |= (widths > width) & (percent * sizes <= 100 * GROUP_SHINGLES * width)
                at = np.flatnonzero(within)
                if len(at) < 2:
                    continue
                table = unpack_points([points[k] for k in at.tolist()], widths[at], width)
                for members, root in _near(own[at], sizes[at], table, percent):
                    if len(members):
                        yield pa.RecordBatch.from_arrays([pa.array(members), pa.array(np.full(len(members), root))], ["a", "b"])

        rows, current = [], None
        for batch in batches:
            key, own, sizes = (batch.column(k).to_numpy() for k in range(3))
            cuts = [0, *(1 + np.flatnonzero(key[1:] != key[:-1])), len(key)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if key[a] != current:
                    if rows:
                        yield from tie(rows)
                    rows, current = [], key[a]
                rows.append((own[a:b], sizes[a:b], batch.column(3).slice(a, b - a)))
        if rows:
            yield from tie(rows)

    ordered = described.select("key", "class", "n_shingles", "point").repartition(parts, "key").sortWithinPartitions("key", "class")
    return ordered.mapInArrow(run, "a long, b long").distinct()


def fine_points(members: DataFrame, length: int) -> DataFrame:
    """Points of the ``FINE`` widths for the texts of clusters."""

    def make():
        def compute(part: pa.RecordBatch, texts: Texts) -> dict:
            owner, hashes = shingle_sets(Words(texts), length)
            return {"point": pack_points(owner, hashes, np.bincount(owner, minlength=len(texts)), FINE)}

        return compute

    return annotate(members, "text", ["key", "class", "n_shingles"], {"point": T.BinaryType()}, make)


def _clusters(near: DataFrame) -> DataFrame:
    """Every class of a component, its smallest one included, with the component as ``cluster``."""
    roots = near.select(F.col("component").alias("node"), "component").distinct()
    return near.union(roots).select(F.col("node").alias("class"), F.col("component").alias("cluster"))


@dataclass
class Node:
    """A box of count vectors: the largest count of each group, and the smallest set size."""

    members: np.ndarray
    high: np.ndarray
    least: int
    children: list[Node] = field(default_factory=list)


class CountTree:
    """An R-tree over the count vectors of some sets, given as (owner, hash) sorted by both."""

    def __init__(self, owner: np.ndarray, hashes: np.ndarray, n: int, percent: int):
        self.percent, self.hashes = percent, hashes
        self.first = np.searchsorted(owner, np.arange(n + 1))
        self.sizes = np.diff(self.first)
        self.counts = count_vectors(owner, hashes, n)

    def build(self, members: np.ndarray) -> Node:
        """Split at the median of the widest coordinate until a leaf is small."""
        own = self.counts[members]
        node = Node(members, own.max(0), int(self.sizes[members].min()))
        if len(members) > LEAF_SETS or len(members) > 1 and self.sizes[members].sum() > LEAF_SHINGLES:
            order = members[np.argsort(own[:, np.argmax(np.ptp(own, 0))], kind="stable")]
            node.children = [self.build(order[: len(order) // 2]), self.build(order[len(order) // 2 :])]
        return node

    def possible(self, shared, size_a, size_b):
        return can_link(shared, size_a, size_b, self.percent)

    def leaves(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """Pairs of leaves whose boxes leave room for a link; with a is b, each pair once."""
        if not self.possible(int(np.minimum(a.high, b.high).sum()), a.least, b.least):
            return
        if a is b and a.children:
            left, right = a.children
            yield from self.leaves(left, left)
            yield from self.leaves(left, right)
            yield from self.leaves(right, right)
        elif a.children and (len(a.members) >= len(b.members) or not b.children):
            for child in a.children:
                yield from self.leaves(child, b)
        elif b.children:
            for child in b.children:
                yield from self.leaves(a, child)
        else:
            yield a, b

    def _incidence(self, members: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
        out = np.zeros((len(members), len(vocabulary)), np.float32)
        for row, m in enumerate(members):
            own = self.hashes[self.first[m] : self.first[m + 1]]
            at = np.minimum(np.searchsorted(vocabulary, own), len(vocabulary) - 1)
            out[row, at[vocabulary[at] == own]] = 1
        return out

    def links(self, a: Node, b: Node) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All linked pairs with one set below each node, each pair once."""
        for one, two in self.leaves(a, b):
            shared = np.minimum(self.counts[one.members][:, None], self.counts[two.members][None]).sum(2)
            sizes = self.sizes[one.members][:, None], self.sizes[two.members][None]
            open_pairs = self.possible(shared, *sizes)
            if one is two:
                open_pairs = np.triu(open_pairs, 1)
            rows, columns = open_pairs.any(1), open_pairs.any(0)
            if not rows.any():
                continue
            left, right = one.members[rows], two.members[columns]
            distinct = [np.unique(np.concatenate([self.hashes[self.first[m] : self.first[m + 1]] for m in side])) for side in (left, right)]
            common = np.intersect1d(*distinct, assume_unique=True)
            if not len(common):
                continue
            exact = (self._incidence(left, common) @ self._incidence(right, common).T).astype(np.int64)
            linked = open_pairs[np.ix_(rows, columns)] & self.possible(exact, self.sizes[left][:, None], self.sizes[right][None])
            i, j = np.nonzero(linked)
            yield left[i], right[j]


def _link_block(classes: np.ndarray, copies: np.ndarray, second: np.ndarray, texts: pa.Array, length: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest class each class is tied to within the block, and the documents it links to.
    If some rows are ``second``, only pairs between the two sides are searched."""
    n = len(classes)
    found, row = [], 0
    for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        owner, hashes = shingle_sets(Words(Texts(part.column(0))), length)
        found.append((owner + row, hashes))
        row += part.num_rows
    owner, hashes = (np.concatenate(x) for x in zip(*found))
    tree = CountTree(owner, hashes, n, percent)
    if second.any():
        pairs = tree.links(tree.build(np.flatnonzero(~second)), tree.build(np.flatnonzero(second))) if not second.all() else ()
    else:
        root = tree.build(np.arange(n))
        pairs = tree.links(root, root)
    parent, documents = np.arange(n), np.zeros(n, np.int64)

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for left, right in pairs:
        np.add.at(documents, left, copies[right])
        np.add.at(documents, right, copies[left])
        for i, j in zip(left.tolist(), right.tolist()):
            a, b = find(i), find(j)
            if a != b:
                parent[max(a, b, key=lambda k: classes[k])] = min(a, b, key=lambda k: classes[k])
    return classes[[find(i) for i in range(n)]], documents


def link_clusters(members: DataFrame, parts: int, length: int, percent: int) -> DataFrame:
    """Search every block: ``class``, ``tied`` (a class linked with it) and ``links``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            classes, copies, second = (table[c].to_numpy() for c in ("class", "copies", "second"))
            text = table["text"].combine_chunks()
            text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
            tied, links = _link_block(classes, copies, second, text, length, percent)
            return pa.RecordBatch.from_arrays([pa.array(classes), pa.array(tied), pa.array(links)], ["class", "tied", "links"])

        rows, current = [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in (0, 1, 2)], 1)
            cuts = [0, *(1 + np.flatnonzero((keys[1:] != keys[:-1]).any(1))), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if rows and tuple(keys[a]) != current:
                    yield finish(rows)
                    rows = []
                current = tuple(keys[a])
                rows.append(batch.slice(a, b - a))
        if rows:
            yield finish(rows)

    keys = ["cluster", "low_block", "high_block"]
    ordered = members.select(*keys, "class", "copies", "second", "text").repartition(parts, *keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(run, "class long, tied long, links long")


def _blocks(clusters: DataFrame, block_sets: int, block_shingles: int) -> DataFrame:
    """Deal the classes of each cluster into blocks and list the pairs of blocks each is needed in."""
    sizes = clusters.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / block_sets), F.ceil(F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks")
    )
    dealt = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        "doc_id", "class", "copies", "cluster",
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        (F.col("block") > F.col("other")).alias("second"),
    )


def similar_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 5,
    percent: int = 80,
    block_sets: int = BLOCK_SETS,
    block_shingles: int = BLOCK_SHINGLES,
    key_sets: int = KEY_SETS,
) -> DataFrame:
    """Link documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

    One row per document: the id, ``n_shingles`` (size of its set), ``component_id`` (the smallest
    id reachable by links, itself included) and ``n_links`` (documents linked with it directly).
    Null and empty texts have an empty set and no links. No link is lost: equal sets are linked by
    their hash, all others are compared exactly. Ids have to be unique; other columns are left out.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    sets = stored(describe_sets(texts, length, percent), "sets")
    full = sets.filter("n_shingles > 0")
    classes = stored(full.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("n_shingles").alias("n_shingles"), F.max("point").alias("point")), "classes")

    shared = stored(shared_keys(full.select("class", F.explode("keys").alias("key")), parts).distinct(), "shared-keys")
    few, ties = split_keys(shared, key_sets)
    described = few.join(classes.select("class", "n_shingles", "point"), "class")
    coarse = _clusters(connected_components(ties.union(close_classes(described, parts, percent, COARSE))))
    few, ties = split_keys(coarse.select(F.col("cluster").alias("key"), "class"), FINE_SETS)
    inside = few.join(classes, "class").select("doc_id", "class", "n_shingles", "key")
    pointed = stored(fine_points(texts.join(inside, "doc_id"), length), "points")
    clusters = _clusters(connected_components(ties.union(close_classes(pointed, parts, percent, FINE))))
    members = _blocks(clusters.join(classes, "class"), block_sets, block_shingles)
    found = stored(link_clusters(texts.join(members, "doc_id"), parts, length, percent), "links")

    tied = connected_components(found, "class", "tied")
    links = found.groupBy("class").agg(F.sum("links").alias("others"))
    grouped = (
        classes.join(links, "class", "left")
        .join(tied.select(F.col("node").alias("class"), "component"), "class", "left")
        .select("class", "doc_id", "copies", F.coalesce("others", F.lit(0)).alias("others"), F.coalesce("component", "class").alias("component"))
    )
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    answer = grouped.join(lowest, "component").select("class", "component_id", (F.col("copies") - 1 + F.col("others")).alias("n_links"))
    has = F.col("n_shingles") > 0
    return (
        sets.select("doc_id", "n_shingles", "class")
        .join(answer, "class", "left")
        .select(
            F.col("doc_id").alias(doc_id),
            "n_shingles",
            F.when(has, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
            F.when(has, F.col("n_links")).otherwise(F.lit(0)).cast("long").alias("n_links"),
        )
    )


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id, with all columns."""
    groups = similar_documents(documents, doc_id, **options)
    return documents.join(groups.filter(F.col(doc_id) == F.col("component_id")).select(doc_id), doc_id, "left_semi")
