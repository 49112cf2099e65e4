"""Align the tokens of two vocabularies over the same text and count which ids stand for each other.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, a group ends; within a
group every pair of tokens whose bytes overlap is a link. Most groups hold one token of each side, and
then both tokens have the same bytes: an array from the first vocabulary's ids to the ids with the
same bytes in the second says which. Such groups are counted in a vector as long as the vocabulary.
Only the links of irregular groups are counted pair by pair in a shuffle.

Neither tokenizer joins a letter with a space after it, so a text can be cut before the spaces that
follow words. Of the texts that a task aligns together, every different segment is encoded once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewright.llm.packing import load_encoder, token_ids, tokenizer_path
from tidewright.llm.storage import stored
from tidewright.llm.text import slices

PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces spell a space
SEGMENT = re.compile(r"(?<=\S)(?= )")

# Texts are aligned together up to this many bytes.
SLICE = 1 << 19
# Lists of links are read this many documents at a time.
ROWS = 256
# Counts of the most frequent links, up to this many, are sent to every task; the others are joined.
COMMON_LINKS = 1 << 18


def piece_path() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of every range ``start`` to ``end``, one range after the other."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes)))


class Aligner:
    """Both tokenizers, with the bytes of their tokens, aligning slices of texts."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        self.vocabulary = byte_level
        encoder = load_encoder(byte_level)
        self.first = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        raw = [self.pieces.is_byte(i) for i in range(len(names))]
        self.second = [bytes([int(p[3:5], 16)]) if byte else p.replace(SPACE, " ").encode() for p, byte in zip(names, raw)]
        self.space = self.pieces.piece_to_id(SPACE)
        # Segments are independent as long as no piece goes on with a space after something else.
        self.cuts = not any(SPACE in p.lstrip(SPACE) for p in names)
        # Bytes that are spelled out take the place of their escapes.
        ids = {b: i for i, b in sorted(enumerate(self.second), key=lambda x: not raw[x[0]])}
        self.same = np.array([ids.get(b, -1) for b in self.first])
        self.sizes = [np.array([len(b) for b in side]) for side in (self.first, self.second)]
        # Ids as they are written into groups: within and at the end of either side.
        self.written = [b"%d%c" % (i, end) for side, ends in ((self.first, b",|"), (self.second, b",;")) for end in ends for i in range(len(side))]
        self.written_sizes = np.array([len(w) for w in self.written])

    def segments(self, text: str) -> list[str]:
        return SEGMENT.split(" " + text) if self.cuts else [" " + text]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text that starts with a space; None if either side does not give its bytes back.
        The second tokenizer adds the space by itself."""
        a = token_ids(self.vocabulary, text)
        b = self.pieces.encode(text[1:]) if len(text) > 1 else [self.space]
        if b"".join([self.first[i] for i in a.tolist()]) == text.encode() == b"".join([self.second[i] for i in b]):
            return a.astype(np.int64), np.array(b, np.int64)
        return None

    def encode_all(self, segments: list[str]) -> list[tuple[list[str], tuple | None]]:
        """Encode segments in one go, or by halves where some of them are not given back."""
        found = self.encode("".join(segments)) if segments else None
        if found or len(segments) < 2:
            return [(segments, found)]
        half = len(segments) // 2
        return self.encode_all(segments[:half]) + self.encode_all(segments[half:])

    def align(self, texts: list[str | None]) -> dict[str, np.ndarray | list]:
        """Counts, digests and links of each text; ``same`` and ``odd`` are flat, with their bounds."""
        number: dict[str, int] = {}
        used = [[number.setdefault(s, len(number)) for s in self.segments(t)] if t else [] for t in texts]
        # What follows white space at a text's end would join it, so those ends are encoded alone.
        alone = [s for s in number if SPACE in s or s[-1].isspace()]
        together = [s for s in number if not (SPACE in s or s[-1].isspace())]
        parts = self.encode_all(together) + [(([s]), None if SPACE in s else self.encode(s)) for s in alone]

        place = np.full(len(number), -1)  # of each segment among those with tokens
        a, b, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
        for segments, found in parts:
            if found:
                place[[number[s] for s in segments]] = np.arange(len(sizes), len(sizes) + len(segments))
                sizes += [len(s.encode()) for s in segments]
                a.append(found[0])
                b.append(found[1])
        segment = self._align(np.concatenate(a), np.concatenate(b), np.cumsum(np.array(sizes, np.int64)))

        count = np.array([len(u) for u in used], np.int64)
        at = place[np.array([i for u in used for i in u], np.int64)]
        owner = np.repeat(np.arange(len(texts)), count)
        whole = count > 0
        whole[owner[at < 0]] = False
        at, count = at[whole[owner]], np.where(whole, count, 0)
        edges = bounds(count)
        out = {name: np.diff(bounds(segment[name][at])[edges]) for name in ("n_a", "n_b", "n_groups")}
        for name in ("same", "odd"):
            links, edge = segment[name]
            out[name] = links[ranges(edge[at], edge[at + 1])]
            out[f"{name}_bounds"] = bounds((edge[at + 1] - edge[at]))[edges]
        out["n_links"] = np.diff(out["same_bounds"]) + np.diff(out["odd_bounds"])
        spelled, order = segment["groups"], at.tolist()
        out["groups_sha256"] = [
            hashlib.sha256(b"".join([spelled[i] for i in order[lo:hi]])[:-1]).hexdigest() if hi > lo else "" for lo, hi in zip(edges[:-1].tolist(), edges[1:].tolist())
        ]
        return out

    def _align(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> dict:
        """Align two token streams over the same bytes, cut into segments at the bytes ``ends``."""
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        shared = np.intersect1d(end_a, end_b, assume_unique=True)
        # The bytes between two neighbouring ends, of whichever side, are what one pair of tokens shares.
        link_end = np.union1d(end_a, end_b)
        x, y = np.searchsorted(end_a, link_end), np.searchsorted(end_b, link_end)
        group = np.searchsorted(shared, link_end)
        regular = (np.bincount(group, minlength=len(shared)) == 1)[group] & (self.same[a[x]] == b[y])
        edges = bounds(np.diff(np.searchsorted(link_end, ends, side="right"), prepend=0))

        # Groups in writing: the tokens of the first side, then those of the second.
        group_a, group_b = np.searchsorted(shared, end_a), np.searchsorted(shared, end_b)
        first_b, last_a = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, side="right")
        written = np.empty(len(a) + len(b), np.int64)
        n, m = len(self.first), len(self.second)
        written[np.arange(len(a)) + first_b] = a + n * (shared[group_a] == end_a) if len(a) else a
        written[np.arange(len(b)) + last_a] = 2 * n + b + m * (shared[group_b] == end_b) if len(b) else b
        text = b"".join([self.written[i] for i in written.tolist()])
        n_a = np.diff(np.searchsorted(end_a, ends, side="right"), prepend=0)
        n_b = np.diff(np.searchsorted(end_b, ends, side="right"), prepend=0)
        cut = bounds(self.written_sizes[written])[bounds(n_a + n_b)].tolist()
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(np.searchsorted(shared, ends, side="right"), prepend=0),
            "same": (a[x[regular]], bounds(regular)[edges]),
            "odd": ((a[x] * m + b[y])[~regular], bounds(~regular)[edges]),
            "groups": [text[lo:hi] for lo, hi in zip(cut[:-1], cut[1:])],
        }


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_documents(documents: DataFrame, vocabularies) -> DataFrame:
    """Token and group counts per document, with its regular links in ``same`` and the others in ``odd``."""
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    names = ["row", "doc_id", *counts, "groups_sha256", "same", "odd"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*vocabularies.value)
        for batch in batches:
            for piece in slices(batch, "text", SLICE):
                found = aligner.align(piece.column(2).to_pylist())
                same, odd = (
                    pa.ListArray.from_arrays(pa.array(found[f"{c}_bounds"], pa.int32()), pa.array(found[c], kind)) for c, kind in (("same", pa.int32()), ("odd", pa.int64()))
                )
                columns = [pa.array(found[c], pa.int64()) for c in counts] + [pa.array(found["groups_sha256"]), same, odd]
                yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), *columns], names)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"row long, doc_id {kind}, {', '.join(f'{c} long' for c in counts)}, groups_sha256 string, same array<int>, odd array<long>")


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``ROWS`` at most together."""
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            yield batch.slice(row, ROWS)


def count_links(aligned: DataFrame, same: np.ndarray, width: int) -> DataFrame:
    """How often each pair of ids is linked: ``link`` (first id * width + second id) and ``n``.

    Regular links are counted in one vector per task, and only the others leave it one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regular = np.zeros(len(same), np.int64)
        for batch in chunks(batches):
            regular += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(same))
            links, n = np.unique(batch.column(1).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links, pa.int64()), pa.array(n, pa.int64())], ["link", "n"])
        used = np.flatnonzero(regular)
        yield pa.RecordBatch.from_arrays([pa.array(used * width + same[used], pa.int64()), pa.array(regular[used])], ["link", "n"])

    return aligned.select("same", "odd").mapInArrow(run, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def weigh_links(aligned: DataFrame, common: pa.Table, same: np.ndarray, width: int) -> DataFrame:
    """Sums over each document's links of those in ``common``; the others are listed in ``rest``."""
    order = np.argsort(common["link"].to_numpy())
    table = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy()[order] for c in ("link", "n", "best")])
    kept = [c for c in aligned.columns if c not in ("same", "odd")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = table.value
        for batch in chunks(batches):
            size = batch.num_rows
            columns = dict(zip(batch.schema.names, batch.columns))
            flat = []
            for name in ("same", "odd"):
                values = columns[name].flatten().to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(size), columns[name].value_lengths().to_numpy())
                flat.append((owner, values * width + same[values] if name == "same" else values))
            owner, links = (np.concatenate(x) for x in zip(*flat))
            order = np.argsort(owner, kind="stable")
            owner, links = owner[order], links[order]
            at = np.minimum(np.searchsorted(link, links), max(len(link) - 1, 0))
            found = link[at] == links if len(link) else np.zeros(len(links), bool)
            ends = np.searchsorted(owner, np.arange(size + 1))

            def total(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[ends])

            sums = total(np.where(found, n[at], 0)) if len(link) else np.zeros(size, np.int64)
            bests = total(np.where(found, best[at], False).astype(np.int64)) if len(link) else np.zeros(size, np.int64)
            left = np.concatenate(([0], np.cumsum(~found)))[ends].astype(np.int32)
            rest = pa.ListArray.from_arrays(pa.array(left), pa.array(links[~found]))
            yield pa.RecordBatch.from_arrays([*(columns[c] for c in kept), pa.array(sums), pa.array(bests), rest], [*kept, "sum", "best", "rest"])

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(run, f"{fields}, sum long, best long, rest array<long>")


def align_vocabularies(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
    byte_level: str | None = None, pieces: str | None = None, common: int = COMMON_LINKS,
) -> DataFrame:
    """Align both tokenizations of every whole text, and weigh its links by how common they are.

    One row per input row: ``doc_id``, tokens ``n_a`` and ``n_b`` of the byte-level and the piece
    vocabulary, ``n_groups``, ``n_links``, ``n_best`` (links that are the most frequent of their second
    id, ties included), ``count_sum`` (the links' counts over all documents, summed) and
    ``groups_sha256``, a digest of the groups' ids.

    The first tokenizer reads a space before the text, as the second puts one there by itself. A text
    that is null or empty, or that either tokenizer does not give back byte for byte, has no tokens:
    its numbers are 0 and its digest is empty. Repeated rows are aligned each on its own; an empty
    table gives no rows; other input columns are left out. ``common`` bounds the counts sent to every
    task and does not change the result.
    """
    spark = documents.sparkSession
    with open(byte_level or tokenizer_path(), encoding="utf-8") as f, open(pieces or piece_path(), "rb") as g:
        files = (f.read(), g.read())
    aligner = load_aligner(*files)
    same, width = aligner.same, len(aligner.second)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    aligned = stored(align_documents(rows, spark.sparkContext.broadcast(files)), "aligned")
    counts = stored(count_links(aligned, same, width), "links")
    highest = counts.groupBy((F.col("link") % width).alias("second")).agg(F.max("n").alias("highest"))  # a row per id at most
    links = counts.join(F.broadcast(highest), F.col("link") % width == F.col("second")).select("link", "n", (F.col("n") == F.col("highest")).alias("best"))
    weighed = stored(weigh_links(aligned, links.orderBy(F.desc("n"), "link").limit(common).toArrow(), same, width), "weighed")

    rest = weighed.select("row", F.explode("rest").alias("link")).join(links, "link")
    rare = rest.groupBy("row").agg(F.sum("n").alias("rare_sum"), F.count_if("best").alias("rare_best"))
    n_best = F.col("best") + F.coalesce("rare_best", F.lit(0))
    count_sum = F.col("sum") + F.coalesce("rare_sum", F.lit(0))
    return weighed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", n_best.alias("n_best"), count_sum.alias("count_sum"), "groups_sha256"
    )
