"""Pack tokenised documents into fixed-size training sequences by harmonic classes.

A document is cut into pieces: whole sequences first, then halves, quarters and so on down to
``FINEST``, and what is left. A piece of length l belongs to the class with ``capacity // l`` pieces
to a sequence, the reciprocal share of the capacity it takes, and every sequence of a class holds
that fixed number of pieces of equal length. Where a piece goes is therefore arithmetic on its
number within the class. Workers number their own pieces and only the counts are brought together.
The last, partly filled sequence of each class is packed anew with the others of its kind: a few
thousand pieces at most, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewright.llm.storage import stored
from tidewright.llm.text import slices

CAPACITY = 1024
FINEST = 64
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

# How byte-level vocabularies split a text before merging, and the characters that stand for bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=1)
def load_encoder(vocabulary: str):
    """An encoder for the text of a byte-level BPE tokenizer file.

    Gives the ids that the ``tokenizers`` library gives for the same file, three times faster.
    Names of special tokens inside a text are ordinary text.
    """
    import tiktoken

    others = [b for b in range(256) if b not in PRINTABLE]
    byte_of = {chr(b): b for b in PRINTABLE} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(vocabulary)
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def load_tokenizer(vocabulary: str):
    """The ``tokenizers`` library's own encoder for the same file."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(vocabulary: str, text: str) -> np.ndarray:
    """Ids of a text of any kind. The faster encoder gives up on very long runs of white space."""
    try:
        return load_encoder(vocabulary).encode_to_numpy(text, disallowed_special=())
    except ValueError:
        return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def piece_lengths(tokens: int, capacity: int = CAPACITY, finest: int = FINEST) -> list[int]:
    """Cut ``tokens`` into whole sequences, then falling halves of one, then the rest."""
    out = [capacity] * (tokens // capacity)
    rest, size = tokens % capacity, capacity // 2
    while rest and size >= finest:
        if rest >= size:
            out.append(size)
            rest -= size
        size //= 2
    return out + [rest] if rest else out


def token_pieces(documents: DataFrame, doc_id: str, text: str, tokenizer: str, capacity: int, with_ids: bool) -> DataFrame:
    """Tokenise whole texts, end each with ``END_ID``, and cut them. ``slot`` numbers the pieces of
    one length within a task, and ``part`` names the task."""
    with open(tokenizer, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: a few MB
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "slot", *["ids"] * with_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), {}
        for batch in batches:
            for piece in slices(batch, "text"):
                rows: list[list] = [[] for _ in range(7 + with_ids)]
                source = []
                for row, value in enumerate(piece.column(1).to_pylist()):
                    ids = np.append(token_ids(vocabulary.value, value or ""), END_ID).astype("<u4")
                    start = 0
                    for length in piece_lengths(len(ids), capacity):
                        own = ids[start : start + length]
                        used[length] = used.get(length, -1) + 1
                        source.append(row)
                        for column, v in zip(rows[1:], (start, length, zlib.crc32(own.tobytes()), len(ids), part, used[length], own)):
                            column.append(v)
                        start += length
                columns = [piece.column(0).take(pa.array(source, pa.int64()))]
                columns += [pa.array(c, pa.int64()) for c in rows[1:7]]
                columns += [pa.array(c, pa.list_(pa.int32())) for c in rows[7:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    chosen = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in names[1:7]) + ", ids array<int>" * with_ids
    return chosen.mapInArrow(run, fields)


def _fill(capacity: int):
    """First-fit decreasing over the pieces left over."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "rank"], ascending=[False, True], ignore_index=True)
        used, sequence, offset = [], [], []
        for length in rows["length"]:
            k = next((i for i, n in enumerate(used) if n + length <= capacity), len(used))
            if k == len(used):
                used.append(0)
            sequence.append(k)
            offset.append(used[k])
            used[k] += length
        return rows.assign(left_sequence=sequence, left_offset=offset)[["length", "rank", "left_sequence", "left_offset"]]

    return pack


def pack_documents(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` if asked for. Other input columns are
    left out. A null or empty text is its end id alone; repeated rows are packed each on its own;
    an empty table gives no rows. ``capacity`` must be a power of two.
    """
    pieces = stored(token_pieces(documents, doc_id, text, tokenizer or tokenizer_path(), capacity, with_ids), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))

    # One row per piece length, of which there are at most FINEST + log2(capacity).
    base, classes = 0, []
    for length, n in sorted((r[0], r[1]) for r in counts.groupBy("length").agg(F.sum("n")).collect()):
        full = n // (capacity // length)
        classes.append((length, capacity // length, full, base))
        base += full
    spark = documents.sparkSession
    table = F.broadcast(spark.createDataFrame(classes, "length long, each long, full long, base long"))
    placed = (
        pieces.join(offsets, ["length", "part"])
        .join(table, "length")
        .withColumn("rank", F.col("before") + F.col("slot"))
        .withColumn("bin", F.floor(F.col("rank") / F.col("each")))
    )
    # Fewer than one sequence of each length is left over: at most capacity * (1 + ln capacity) pieces.
    over = placed.filter(F.col("bin") >= F.col("full")).select("length", "rank", F.lit(0).alias("all"))
    packed = over.groupBy("all").applyInPandas(_fill(capacity), "length long, rank long, left_sequence long, left_offset long")
    whole = F.col("left_sequence").isNull()
    return placed.join(F.broadcast(packed), ["length", "rank"], "left").select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        F.when(whole, F.col("base") + F.col("bin")).otherwise(F.lit(base) + F.col("left_sequence")).alias("sequence_id"),
        F.when(whole, (F.col("rank") % F.col("each")) * F.col("length")).otherwise(F.col("left_offset")).alias("offset"),
        *["ids"] * with_ids,
    )
