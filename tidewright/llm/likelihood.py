"""Language-model scores from a subword lattice.

A word can be written with the pieces of a subword vocabulary in many ways. The model sums over all
of them: every piece has a probability of its own, a segmentation has the product of its pieces, and
a forward recursion adds up all segmentations in log space. Piece probabilities come from how often
the vocabulary's own tokenizer uses each piece in the training texts, smoothed by the vocabulary's
order of merit. A text is a run of words and an end; each distinct word of the corpus is scored once.

Word counts are kept as a table that grows with the corpus. Only frequent words are broadcast: no
more than ``FREQUENT`` words can each hold at least that share of all tokens. The rest, each of them
rare, is joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewright.llm.storage import stored
from tidewright.llm.text import Texts, Words, gather, slices, span_hashes

PIECES_FILE = "piece_bpe_32k.model"
FREQUENT = 1 << 19
# Training tokens' worth of belief in the vocabulary's own order.
PRIOR_TOKENS = 1000.0
COUNT_SLICE = 4 << 20
START = "\N{LOWER ONE EIGHTH BLOCK}".encode()  # marks the start of a word in piece vocabularies
SMOOTHING = 0.1


def pieces_path() -> str:
    """The subword vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)


def _load(vocabulary: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=vocabulary)


def word_counts(documents: DataFrame, text: str, training: Column) -> DataFrame:
    """Every distinct word of all texts, and how often it stands in training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", COUNT_SLICE):
                words = Words(Texts(part.column(0)))
                _, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                use = part.column(1).to_numpy(zero_copy_only=False).astype(np.float64)[words.text]
                counts = np.bincount(place, use, len(first)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([gather(words.data, words.starts[first], words.ends[first]), pa.array(counts)], ["word", "n"])

    chosen = documents.select(F.col(text).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    return chosen.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class PieceModel:
    """Natural log probabilities of pieces, found by the hash of their bytes, and of a text's end."""

    hashes: np.ndarray
    scores: np.ndarray
    lengths: tuple[int, ...]
    end: float

    def _lookup(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.scores[at], -np.inf)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word, summed over all of its segmentations."""
        if not words:
            return np.zeros(0)
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))  # longest first
        sizes = np.array([len(START) + len(words[i]) for i in order])
        data = np.frombuffer(b"".join(START + words[i] for i in order), np.uint8)
        starts = np.cumsum(sizes) - sizes
        ends = np.arange(1, len(data) + 1)
        inside = ends - np.repeat(starts, sizes)
        steps = {}  # by length, the score of the piece that ends after each byte
        for length in self.lengths:
            fits = np.flatnonzero(inside >= length)
            steps[length] = np.full(len(data), -np.inf)
            steps[length][fits] = self._lookup(span_hashes(data, ends[fits] - length, ends[fits]))
        longest = self.lengths[-1]
        recent = {0: np.zeros(len(words))}  # forward sums of the last few positions
        out = np.empty(len(words))
        for end in range(1, int(sizes[0]) + 1):
            alive = int(np.searchsorted(-sizes, -end, side="right"))
            total = np.full(alive, -np.inf)
            for length in self.lengths:
                if length > end:
                    break
                total = np.logaddexp(total, recent[end - length][:alive] + steps[length][starts[:alive] + end - 1])
            recent[end] = total
            recent.pop(end - longest, None)
            done = int(np.searchsorted(-sizes, -end, side="left"))
            out[done:alive] = total[done:]
        placed = np.empty(len(words))
        placed[order] = out / np.log(10)
        return placed


def piece_model(vocabulary: bytes, counts: dict[int, float], texts: int) -> PieceModel:
    """Probabilities from how often each piece was used, and from its rank in the vocabulary.

    Each single byte is a piece too, so every word has at least one segmentation.
    """
    pieces = _load(vocabulary)
    usable = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))]
    rank = np.argsort(np.argsort([-pieces.get_score(i) for i in usable], kind="stable"), kind="stable")
    prior = 1.0 / (rank + 2.0)
    weight = np.array([counts.get(i, 0.0) for i in usable]) + PRIOR_TOKENS * prior / prior.sum()
    whole = weight.sum() + texts + SMOOTHING
    by_bytes: dict[bytes, float] = {}
    for i, w in zip(usable, weight):
        name = pieces.id_to_piece(i)
        key = bytes([int(name[1:-1], 16)]) if pieces.is_byte(i) else name.encode()
        by_bytes[key] = by_bytes.get(key, 0.0) + w
    for b in range(256):
        by_bytes.setdefault(bytes([b]), weight.min())
    keys = list(by_bytes)
    sizes = np.array([len(k) for k in keys])
    ends = np.cumsum(sizes)
    hashes = span_hashes(np.frombuffer(b"".join(keys), np.uint8), ends - sizes, ends)
    order = np.argsort(hashes)
    scores = np.log(np.array(list(by_bytes.values())) / whole)
    return PieceModel(hashes[order], scores[order], tuple(sorted({*sizes.tolist()})), float(np.log((texts + SMOOTHING) / whole)))


def train_pieces(words: DataFrame, vocabulary: bytes, texts: int) -> PieceModel:
    """Count the pieces of all training words, as the vocabulary's tokenizer cuts them."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)  # a vocabulary: under a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _load(shared.value)
        totals = np.zeros(pieces.get_piece_size())
        for batch in batches:
            cut = pieces.encode([w.decode(errors="replace") for w in batch.column(0).to_pylist()], num_threads=1)
            totals += np.bincount([i for ids in cut for i in ids], np.repeat(batch.column(1).to_numpy(), [len(ids) for ids in cut]), len(totals))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "n"])

    # one row per piece of the vocabulary at most
    rows = words.filter("n > 0").select("word", "n").mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    return piece_model(vocabulary, {r.piece: r.n for r in rows}, texts)


def score_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Each word as a hash, with its training count and lattice score."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            sizes = np.array([len(w) for w in own], np.int64)
            ends = np.cumsum(sizes)
            hashes = span_hashes(np.frombuffer(b"".join(own), np.uint8), ends - sizes, ends)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column(1), pa.array(shared.value.word_scores(own))], ["hash", "n", "lattice"])

    return words.select("word", "n").mapInArrow(run, "hash long, n long, lattice double")


def score_texts(documents: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", pieces: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probabilities of each whole text under two models learned from the training texts.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, add-0.1 smoothing) and ``score`` (the subword
    lattice). One row per input row; a null or empty text is its end alone. ``training`` decides per
    row what is learned from, and null means no. Other columns are left out.
    """
    spark = documents.sparkSession
    words = stored(word_counts(documents, text, training), "word-counts")
    texts = documents.filter(training).count()
    sums = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("distinct")).first()
    tokens, distinct = (sums.n or 0) + texts, sums.distinct + (texts > 0)
    with open(pieces or pieces_path(), "rb") as f:
        model = train_pieces(words, f.read(), texts)
    floor = np.log10(tokens + SMOOTHING * (distinct + 1))
    base = F.log10(F.col("n") + SMOOTHING) - F.lit(float(floor))
    known = stored(score_words(words, model).select("hash", (F.col("n") > 0).alias("known"), base.alias("base"), "lattice", (F.col("n") * frequent >= max(1, tokens)).alias("frequent")), "word-scores")
    # Their training counts add up to the tokens at most, so there are no more than ``frequent``.
    top = known.filter("frequent").select("hash", "base", "lattice").toArrow()
    order = np.argsort(top["hash"].to_numpy().view(np.uint64))
    table = spark.sparkContext.broadcast(tuple(top[c].to_numpy()[order] for c in ("hash", "base", "lattice")))
    end = texts > 0, float(np.log10(texts + SMOOTHING) - floor), model.end / np.log(10)

    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = f"row long, doc_id {kind}, summed boolean, hash long, n long, n_tokens long, n_known long, base double, lattice double"
    joined = rows.mapInArrow(_look_up(table, end), fields).join(
        known.filter("not frequent").select("hash", F.lit(False).alias("summed"), F.col("known"), F.col("base").alias("word_base"), F.col("lattice").alias("word_lattice")), ["hash", "summed"], "left"
    )

    def total(of_row: str, of_word: Column) -> Column:
        return F.sum(F.when(F.col("summed"), F.col(of_row)).otherwise(F.col("n") * of_word))

    return joined.groupBy("row").agg(
        F.max("doc_id").alias(doc_id),
        F.max("n_tokens").alias("n_tokens"),
        total("n_known", F.col("known").cast("long")).alias("n_known"),
        total("base", F.col("word_base")).alias("base_score"),
        total("lattice", F.col("word_lattice")).alias("score"),
    ).select(doc_id, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _look_up(table, end: tuple[bool, float, float]):
    """Sum the frequent words of each text into one row, and list every other word with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, base, lattice = table.value
        hashes = hashes.view(np.uint64)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for part in slices(batch, "text"):
                words, n = Words(Texts(part.column(1))), part.num_rows
                at = np.minimum(np.searchsorted(hashes, words.hashes), max(0, len(hashes) - 1))
                hit = hashes[at] == words.hashes if len(hashes) else np.zeros(len(at), bool)
                owner, at = words.text[hit], at[hit]
                own = np.arange(row, row + n)
                # the key of a summed row is never looked up; it only spreads these rows over the join
                summed = [own, np.ones(n, bool), own, np.ones(n, np.int64), words.counts + 1]
                summed += [np.bincount(owner, minlength=n) + end[0], np.bincount(owner, base[at], n) + end[1], np.bincount(owner, lattice[at], n) + end[2]]
                yield _rows(part.column(0), *summed)
                rest = np.stack([words.text[~hit].astype(np.uint64), words.hashes[~hit]], 1)
                order = np.lexsort((rest[:, 1], rest[:, 0]))
                rest = rest[order]
                new = np.flatnonzero(np.concatenate(([True], (rest[1:] != rest[:-1]).any(1)))) if len(rest) else np.zeros(0, np.int64)
                counts, none = np.diff(np.append(new, len(rest))), pa.nulls(len(new))
                yield _rows(none.cast(part.column(0).type), row + rest[new, 0].astype(np.int64), np.zeros(len(new), bool), rest[new, 1].view(np.int64), counts, *[None] * 4)
                row += n

    return run


def _rows(doc_id: pa.Array, row, summed, key, n, tokens, known, base, lattice) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    values = [pa.nulls(len(row), k) if v is None else pa.array(v, k) for v, k in zip((row, summed, key, n, tokens, known, base, lattice), kinds)]
    return pa.RecordBatch.from_arrays([values[0], doc_id, *values[1:]], ["row", "doc_id", "summed", "hash", "n", "n_tokens", "n_known", "base", "lattice"])
