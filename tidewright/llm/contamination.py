"""Benchmark decontamination: find test-set passages in training documents.

Every benchmark text is cut into windows of consecutive words. The windows are broadcast as
sorted hash tables and the word windows of each document are looked up in them; a hit counts
only after its words are compared one by one. Benchmarks are small next to a corpus, but their
size is checked: windows beyond ``BLOCK_WINDOWS`` go into further blocks, each broadcast and
scanned in its own pass, so no table grows beyond that bound and no window is left out.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.llm.text import Texts, Words, annotate, byte_class, slices, window_hashes

# Words are runs of letters and digits; every character outside ASCII counts as a letter.
WORD_BYTES = byte_class(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))
WINDOW_WORDS = 10
# Windows in one broadcast table: about 100 bytes each, so at most some 25 MB.
BLOCK_WINDOWS = 250_000

HIT_COLUMNS = {
    "n_words": T.LongType(),
    "hit_words": T.ArrayType(T.IntegerType()),
    "items": T.ArrayType(T.StringType()),
}


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text", length: int = WINDOW_WORDS) -> DataFrame:
    """One row per window of each item: ``item``, and ``words``, the hashes of its words.

    A text with fewer than ``length`` words, but at least one, is one window as a whole.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(Texts(part.column(1)), WORD_BYTES)
                items, windows = [], []
                for row, name in enumerate(part.column(0).to_pylist()):
                    own = words.hashes[words.first[row] : words.first[row + 1]].view(np.int64)
                    size = min(length, len(own))
                    for k in range(len(own) - size + 1 if size else 0):
                        items.append(name)
                        windows.append(own[k : k + size].tolist())
                yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(windows, pa.list_(pa.int64()))], ["item", "words"])

    named = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).cast("string").alias("text"))
    return named.mapInArrow(run, "item string, words array<long>").distinct()


class WindowTable:
    """Windows of one length, sorted by hash for binary search."""

    def __init__(self, length: int, rows: list):
        words = np.array([r.words for r in rows], np.int64).view(np.uint64).reshape(len(rows), length)
        _, hashes = window_hashes(words.ravel(), np.repeat(np.arange(len(rows)), length), length)
        order = np.argsort(hashes, kind="stable")
        self.length, self.hashes, self.words = length, hashes[order], words[order]
        self.items = np.array([r.item for r in rows], object)[order]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """First word and table row of every occurrence; a window shared by items counts for each."""
        at, hashes = words.windows(self.length)
        low = np.searchsorted(self.hashes, hashes)
        found = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == hashes)
        at, low = at[found], low[found]
        many = np.searchsorted(self.hashes, hashes[found], side="right") - low
        row = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum()) if len(at) else low
        at = np.repeat(at, many)
        same = np.ones(len(at), bool)
        for k in range(self.length):
            same &= words.hashes[at + k] == self.words[row, k]
        return at[same], row[same]


def _scan(tables):
    """The function that marks hit words and items of a slice, adding to those found before."""

    def make():
        def compute(part: pa.RecordBatch, texts: Texts) -> dict:
            words = Words(texts, WORD_BYTES)
            edges = np.zeros(len(words.hashes) + 1, np.int64)
            owners, items = [], []
            for table in tables.value:
                at, row = table.find(words)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + table.length, -1)
                owners.append(words.text[at])
                items.append(table.items[row])
            hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
            cuts = np.searchsorted(hit, words.first)
            hits = [(hit[a:b] - f).tolist() for a, b, f in zip(cuts[:-1], cuts[1:], words.first[:-1])]
            names: list[set] = [set() for _ in range(len(texts))]
            for owner, item in set(zip(np.concatenate(owners).tolist(), np.concatenate(items).tolist())) if owners else ():
                names[owner].add(item)
            if "hit_words" in part.schema.names:
                earlier = part.column("hit_words").to_pylist(), part.column("items").to_pylist()
                hits = [sorted({*a, *b}) for a, b in zip(hits, earlier[0])]
                names = [{*a, *b} for a, b in zip(names, earlier[1])]
            return {"n_words": words.counts, "hit_words": hits, "items": [sorted(x) for x in names]}

        return compute

    return make


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    length: int = WINDOW_WORDS,
    block: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Mark the words of each document that lie in a passage of the benchmark.

    Adds ``n_words``, ``hit_words`` (sorted positions of the words inside any occurrence of a
    window) and ``items`` (sorted ids of the items with a window in the document) to the
    columns named in ``keep``; columns of these three names are replaced. One row per input
    row, repeated rows included. Null and empty texts have no words and no hits, a null item id
    counts as the empty id, and with an empty benchmark nothing is hit.
    """
    spark = documents.sparkSession
    windows = benchmark_windows(benchmark, item, item_text, length).persist()
    blocks = max(1, math.ceil(windows.count() / block))
    named = [c for c in keep if c not in HIT_COLUMNS]
    out, carried = documents.select(*[f"`{c}`" for c in dict.fromkeys([*named, text])]), []
    for k in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).collect()
        by_length: dict[int, list] = {}
        for r in rows:
            by_length.setdefault(len(r.words), []).append(r)
        tables = spark.sparkContext.broadcast([WindowTable(n, group) for n, group in sorted(by_length.items())])
        last = [] if k == blocks - 1 else [text]
        out = annotate(out, text, [*named, *last, *carried], HIT_COLUMNS, _scan(tables))
        carried = ["hit_words", "items"]
    windows.unpersist()
    return out.select(*[f"`{c}`" for c in named], *HIT_COLUMNS)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents without any word in a benchmark passage, with all their columns.

    Columns called like those of ``find_contamination`` keep their own values.
    """
    columns = documents.columns
    boxed = documents.select(F.struct(*[f"`{c}`" for c in columns]).alias("row"), F.col(options.get("text", "text")).alias("text"))
    found = find_contamination(boxed, benchmark, ["row"], **{**options, "text": "text"})
    return found.filter(F.size("hit_words") == 0).select("row.*")
