"""Remove passages that stand elsewhere too, by longest previous factors.

In suffix order, the suffixes that share their first ``length`` bytes with a position stand next to
it, so the previous and next smaller positions in that order tell whether a passage of that length
occurred before. Sorting all suffixes of a corpus in one place is out of the question, so positions
that can match are brought together first:

1. Of all short byte runs inside a window of ``length`` bytes, the one with the smallest hash is its
   anchor. Equal windows have equal anchors. Neighbouring windows with one anchor form a stretch.
2. Stretches that occur twice or more as a whole are found by counting; all their windows repeat.
3. Of the other stretches, only those whose anchor occurs elsewhere can hold a repeated window. They
   are grouped by anchor, and each group gets a suffix order of its own.
4. An anchor with very many different stretches, such as a notice inside countless pages, is not put
   into one group; its windows are counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.llm.storage import stored
from tidewright.llm.text import Texts, annotate, mix, slices, span_hashes

LENGTH = 400
# Anchors are this share of the window.
ANCHOR_SHARE = 4
# Window starts searched at once in a very long text.
CHUNK = 1 << 23
# Different stretches around one anchor that are sorted together, and bytes sorted at once.
GROUP_STRETCHES = 4_000
BUNDLE_BYTES = 2 << 20


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    padded = np.concatenate((values, np.full(-n % width, np.iinfo(values.dtype).max, values.dtype))).reshape(-1, width)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[: n - width + 1], before[width - 1 : n])


def stretches(data: np.ndarray, fits: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First and last window start, anchor hash and content hash of every stretch. ``fits`` tells
    for each byte whether a window that starts there ends within its text."""
    size = max(1, length // ANCHOR_SHARE)
    found = []
    for at in range(0, max(0, len(data) - length + 1), CHUNK):
        own = data[at : at + CHUNK + length - 1]
        first = np.arange(len(own) - size + 1)
        hashes = span_hashes(own, first, first + size)
        # the position breaks ties towards the left, which depends on the window alone
        least = sliding_least((hashes & ~np.uint64(0xFFFFFF)) | first.astype(np.uint64), length - size + 1)
        anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(fits[at : at + len(anchor)])
        if not len(starts):
            continue
        new = np.ones(len(starts), bool)
        new[1:] = (anchor[starts[1:]] != anchor[starts[:-1]]) | (starts[1:] != starts[:-1] + 1)
        low = starts[new]
        high = starts[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]
        content = mix(span_hashes(own, low, high + length) + (anchor[low] - low).astype(np.uint64))
        found.append((low + at, high + at, hashes[anchor[low]], content))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start, whether its next ``length`` bytes also start earlier, and later, in ``starts``.

    Suffixes are ordered by their first 8, 16, 32 ... bytes, each order built from the one before.
    Suffixes equal up to ``length`` keep the order of their positions, so the previous smaller
    position of a suffix is the one right before it.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    reach = min(8, length)
    key = np.zeros(n, np.uint64)
    for k in range(reach):
        key = (key << np.uint64(8)) | padded[k : k + n]
    while True:
        _, rank = np.unique(key, return_inverse=True)
        if reach == length:
            break
        step = min(reach, length - reach)
        later = np.zeros(n, np.uint64)
        later[: max(0, n - step)] = rank[step:] + 1
        key = rank.astype(np.uint64) * np.uint64(n + 1) + later
        reach += step
    order = np.argsort(rank[starts], kind="stable")
    same = rank[starts[order[1:]]] == rank[starts[order[:-1]]]
    earlier, afterwards = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = same
    afterwards[order[:-1]] = same
    return earlier, afterwards


def _spread(lows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each low on, as many as its count says."""
    return np.repeat(lows - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def find_stretches(texts: DataFrame, length: int) -> DataFrame:
    kind = texts.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own = Texts(part.column(1))
                room = np.repeat(own.offsets[1:], np.diff(own.offsets)) - np.arange(len(own.data))
                low, high, anchor, content = stretches(own.data, room >= length, length)
                text = own.owner(low)
                columns = [part.column(0).take(pa.array(text)), low - own.offsets[text], high - own.offsets[text] + length, anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["doc_id", "start", "end", "anchor", "content"])

    return texts.mapInArrow(run, f"doc_id {kind}, start long, end long, anchor long, content long")


def _sort_groups(length: int, keep_first: bool):
    """Ranges of repeated windows in the stretches of each anchor."""

    def finish(rows: list[tuple]) -> tuple[pa.RecordBatch, tuple]:
        ids, starts, bodies = zip(*rows)
        sizes = np.array([len(b) for b in bodies])
        offsets = np.cumsum(sizes) - sizes
        windows = _spread(offsets, sizes - length + 1)
        earlier, later = previous_factors(np.frombuffer(b"".join(bodies), np.uint8), windows, length)
        hit = windows[earlier] if keep_first else windows[earlier | later]
        owner = np.searchsorted(offsets, hit, side="right") - 1
        new = np.ones(len(hit), bool)
        new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[1:] != owner[:-1])
        last = np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)[: new.sum()]
        shift = np.array(starts)[owner[new]] - offsets[owner[new]]
        return pa.RecordBatch.from_arrays([pa.array(owner[new]), pa.array(hit[new] + shift), pa.array(hit[last] + shift + length)], ["row", "start", "end"]), ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emit(rows):
            found, ids = finish(rows)
            names = pa.array(ids).take(found.column(0))
            return pa.RecordBatch.from_arrays([names, found.column(1), found.column(2)], ["doc_id", "start", "end"])

        rows, size, last = [], 0, None
        for batch in batches:
            for anchor, name, start, body in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if anchor != last and size >= BUNDLE_BYTES:
                    yield emit(rows)
                    rows, size = [], 0
                rows.append((name, start, body))
                size += len(body)
                last = anchor
        if rows:
            yield emit(rows)

    return run


def _count_windows(bodies: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated windows of stretches around very common anchors, by counting."""
    kind = bodies.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(b) for b in batch.column(3).to_pylist()], np.int64)
            offsets = np.cumsum(sizes) - sizes
            windows = _spread(offsets, sizes - length + 1)
            hashes = span_hashes(np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8), windows, windows + length)
            owner = np.repeat(np.arange(len(sizes)), sizes - length + 1)
            start = batch.column(2).to_numpy()[owner] + windows - offsets[owner]
            yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(owner)), pa.array(start), pa.array(hashes.view(np.int64))], ["doc_id", "start", "window"])

    windows = bodies.select("anchor", "doc_id", "start", "body").mapInArrow(run, f"doc_id {kind}, start long, window long")
    many = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first")).filter("n > 1")
    hit = windows.join(many, "window")
    if keep_first:
        hit = hit.filter(F.struct("doc_id", "start") != F.col("first"))
    return hit.select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_ranges(documents: DataFrame, length: int, keep_first: bool, group: int = GROUP_STRETCHES) -> DataFrame:
    """Byte ranges ``doc_id``, ``start``, ``end`` covered by repeated windows; they may overlap."""
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    all_stretches = stored(find_stretches(documents, length), "stretches")
    contents = stored(
        all_stretches.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "end")).alias("first")),
        "contents",
    )
    whole = all_stretches.join(contents.filter("n > 1").select("anchor", "content", "first"), ["anchor", "content"])
    if keep_first:
        whole = whole.filter(F.struct("doc_id", "start", "end") != F.col("first"))

    varied = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
    open_ends = contents.join(varied, "anchor").select("anchor", "variants", "first.*")
    body = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, (F.col("end") - F.col("start")).cast("int"))
    bodies = stored(documents.join(open_ends, "doc_id").select("anchor", "variants", "doc_id", "start", body.alias("body")), "varied")
    order = ["anchor", "doc_id", "start"]
    grouped = bodies.filter(F.col("variants") <= group).select(*order, "body").repartition(parts, "anchor").sortWithinPartitions(*order)
    kind = documents.schema["doc_id"].dataType.simpleString()
    sorted_out = grouped.mapInArrow(_sort_groups(length, keep_first), f"doc_id {kind}, start long, end long")
    counted = _count_windows(bodies.filter(F.col("variants") > group), length, keep_first)
    return whole.select("doc_id", "start", "end").union(sorted_out).union(counted)


def remove_repeats(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = LENGTH,
    keep_first: bool = True,
    group: int = GROUP_STRETCHES,
) -> DataFrame:
    """Cut every passage of at least ``length`` bytes that the corpus holds elsewhere.

    With ``keep_first`` the earliest copy stays, in order of id and position; without it all copies
    go. Matches never cross documents, may overlap, and are judged on the input. One row per
    document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes. Null and empty texts have no bytes. Ids have to be unique; other columns are
    left out.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    ranges = repeated_ranges(texts, length, keep_first, group).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    flat = ranges.select("doc_id", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))

    def make():
        def compute(part: pa.RecordBatch, own: Texts) -> dict:
            removed, spans, kept = [], [], []
            for k, (low, high) in enumerate(zip(part.column("starts").to_pylist(), part.column("ends").to_pylist())):
                data = own.data[own.offsets[k] : own.offsets[k + 1]]
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, low or [], 1)
                np.add.at(edges, high or [], -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                kept.append(data[~gone].tobytes())
            return {"n_bytes": np.diff(own.offsets), "n_removed": removed, "n_spans": spans, "kept": kept}

        return compute

    kinds = {"n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType(), "kept": T.BinaryType()}
    cut = annotate(texts.join(flat, "doc_id", "left"), "text", ["doc_id", "starts", "ends"], kinds, make)
    return cut.select(F.col("doc_id").alias(doc_id), *kinds)
