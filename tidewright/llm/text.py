"""Vectorised text primitives for the document operators.

Texts arrive as Arrow string columns. They are cut into slices of bounded size, and words,
word hashes and run boundaries are found with NumPy over the raw UTF-8 bytes of a slice, so a
task's memory depends on the slice size and its longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts are processed together up to this many bytes; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

# An odd base for polynomial hashes modulo 2^64, and its inverse.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

# Bytes that separate words for most operators: space and the ASCII controls 9 to 13.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is True for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_class(WHITE_SPACE)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a multiply-xorshift finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: np.uint64) -> np.ndarray:
    """``base ** i`` for i below ``n`` modulo 2^64; lengths are rounded up so tables are reused."""
    size = max(SLICE_BYTES, 1 << int(n).bit_length()) + 1
    return _powers(size, int(base))[:n]


class Texts:
    """A slice of texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.

    A null text counts as empty.
    """

    def __init__(self, column: pa.Array):
        filled = column.fill_null("") if column.null_count else column
        large = filled.cast(pa.large_string())
        raw = np.frombuffer(large.buffers()[1], np.int64)[large.offset : large.offset + len(large) + 1]
        self.offsets = raw - raw[0]
        values = large.buffers()[2]
        size = int(self.offsets[-1])
        self.data = np.frombuffer(values, np.uint8)[int(raw[0]) : int(raw[0]) + size] if size else np.zeros(0, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the maximal runs of ``inside`` bytes; no run crosses texts."""
        n = len(inside)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        edges = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        joined = np.empty(n, bool)  # the byte before belongs to the same text and run
        joined[0] = False
        joined[1:] = inside[:-1]
        joined[edges] = False
        starts = np.flatnonzero(inside & ~joined)
        goes_on = np.empty(n, bool)
        goes_on[-1] = False
        goes_on[:-1] = inside[1:]
        goes_on[edges[1:] - 1] = False
        return starts, np.flatnonzero(inside & ~goes_on) + 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, equal for equal bytes wherever they stand."""
    n = len(data)
    if not n:
        return np.zeros(len(starts), np.uint64)
    summed = np.empty(n + 1, np.uint64)
    summed[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n, BASE), out=summed[1:])
    return mix((summed[ends] - summed[starts]) * powers(n + 1, BASE_INVERSE)[starts])


def window_hashes(hashes: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``length`` consecutive words that ``text`` gives to
    one text."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, length):
        out *= BASE
        out += hashes[k : k + n]
    at = np.flatnonzero(text[:n] == text[length - 1 :])
    return at, mix(out[at] + np.uint64(length))


class Words:
    """The words of a slice: byte ranges, hashes, the text of each, and counts per text."""

    def __init__(self, texts: Texts, inside: np.ndarray = NOT_SPACE, lower: bool = True):
        self.texts = texts
        self.data = LOWER[texts.data] if lower else texts.data
        self.starts, self.ends = texts.runs(inside[self.data])
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.text = texts.owner(self.starts)
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.first = np.concatenate(([0], np.cumsum(self.counts)))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` consecutive words of one text."""
        return window_hashes(self.hashes, self.text, length)

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes together."""
    if not batch.num_rows:
        return
    ends = Texts(batch.column(batch.schema.get_field_index(text))).offsets[1:]
    row = 0
    while row < batch.num_rows:
        done = int(ends[row - 1]) if row else 0
        upto = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(row, upto - row)
        row = upto


def annotate(
    df: DataFrame,
    text: str,
    keep: list[str],
    schema: dict[str, T.DataType],
    make: Callable[[], Callable[[pa.RecordBatch, Texts], dict]],
) -> DataFrame:
    """Add columns computed from whole texts: one output row per input row.

    ``make`` runs once per task and returns the function that maps a slice of rows and its texts
    to arrays for the columns of ``schema``. ``keep`` names the input columns that go through; a
    new column replaces an old one of the same name, which the function can still read.
    """
    kept = [c for c in keep if c not in schema]
    fields = [df.schema[c] for c in kept] + [T.StructField(k, t) for k, t in schema.items()]
    needed = list(dict.fromkeys([*kept, *[c for c in df.columns if c in keep or c == text]]))
    arrow = {k: to_arrow_type(t) for k, t in schema.items()}
    names = [*kept, *schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, text):
                new = compute(part, Texts(part.column(part.schema.get_field_index(text))))
                columns = [part.column(part.schema.get_field_index(c)) for c in kept]
                columns += [v if isinstance(v := new[k], pa.Array) else pa.array(v, arrow[k]) for k in schema]
                yield pa.RecordBatch.from_arrays(columns, names)

    return df.select(*[f"`{c}`" for c in needed]).mapInArrow(run, T.StructType(fields))


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as an Arrow binary column."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
    source = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[source])])
