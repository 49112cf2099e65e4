"""Mine frequent phrases and score how tightly their words belong together.

Every run of words gets a Rabin-Karp fingerprint: one prefix polynomial over the word hashes of a
slice gives the fingerprint of any run by one subtraction. Only fingerprints, counts and a pointer to
one occurrence are shuffled; the text of a phrase is cut out at its pointer, and hashed again as a
proof, once the phrase has turned out frequent. A checksum of the spelling travels along. Where it
differs among the occurrences of one fingerprint, phrases collide, and those are counted by text.

A phrase cannot be more frequent than its parts. Words are therefore counted first, then pairs of
frequent words, then runs of frequent pairs. The frequent parts reach the tasks as a bit set of at
most ``FILTER_BITS`` bits. It may let a rare run through, which its count then drops, but never
holds back a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewright.llm.storage import stored
from tidewright.llm.text import BASE, BASE_INVERSE, LOWER, Texts, Words, byte_class, mix, powers, slices, span_hashes

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_BYTES = ~byte_class(b" \t" + PIECE_ENDS)
ENDS = byte_class(PIECE_ENDS)

LONGEST = 4
MIN_COUNT = 30
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
UNKNOWN_LANG = "und"

# Random values of bytes, whose sum over a phrase is part of its checksum.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) * WORD_BYTES

FILTER_BITS = 1 << 28
FILTER_HASHES = 3
FINGERPRINT_BITS = 64


class Runs:
    """The words of a slice of texts, with fingerprints and checksums of any run of them."""

    def __init__(self, texts: Texts, langs: np.ndarray, bits: int = FINGERPRINT_BITS):
        self.words = words = Words(texts, WORD_BYTES)
        self.langs, self.shift = langs, np.uint64(64 - bits)
        ended = np.concatenate(([0], np.cumsum(ENDS[words.data])))[words.starts]
        opens = np.ones(len(words.starts), bool)
        opens[1:] = (ended[1:] != ended[:-1]) | (words.text[1:] != words.text[:-1])
        self.piece = np.cumsum(opens)
        self.prefix = np.zeros(len(words.hashes) + 1, np.uint64)
        np.cumsum(words.hashes * powers(len(words.hashes), BASE), out=self.prefix[1:])
        self.values = np.zeros(len(words.data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[words.data], out=self.values[1:])

    def starts(self, length: int) -> np.ndarray:
        """First words of the runs of ``length`` words that lie within one piece of text."""
        n = max(len(self.piece) - length + 1, 0)
        return np.flatnonzero(self.piece[:n] == self.piece[length - 1 : length - 1 + n])

    def fingerprints(self, first: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the runs of ``length`` words from each ``first`` word, by language."""
        h = (self.prefix[first + length] - self.prefix[first]) * powers(len(self.prefix), BASE_INVERSE)[first]
        return mix(mix(h + np.uint64(length)) + self.langs[self.words.text[first]]) >> self.shift

    def checksums(self, first: np.ndarray, length: int) -> np.ndarray:
        """Checksums of the same runs: language, words' hashes by place, and the values of their bytes."""
        total = self.langs[self.words.text[first]]
        if length:
            total += self.values[self.words.ends[first + length - 1]] - self.values[self.words.starts[first]]
        for k in range(length):
            total += mix(self.words.hashes[first + k] + np.uint64(k))
        return total.view(np.int64)


def language_hashes(langs: pa.Array) -> np.ndarray:
    """A hash of each row's language."""
    coded = langs.dictionary_encode()
    names = Texts(coded.dictionary)
    hashes = span_hashes(names.data, names.offsets[:-1], names.offsets[1:])
    return hashes[coded.indices.to_numpy(zero_copy_only=False)]


def _places(fingerprints: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of each fingerprint in a set of ``size`` (a power of two) bits."""
    return [(mix(fingerprints + np.uint64(k)) & np.uint64(size - 1)).astype(np.int64) for k in range(FILTER_HASHES)]


def may_hold(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """False only for fingerprints that are not in the bit set."""
    found = np.ones(len(fingerprints), bool)
    for at in _places(fingerprints, 8 * len(bits)):
        found &= (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return found


def bit_set(fingerprints: DataFrame) -> np.ndarray:
    """A bit set of the column ``fp``, with over 16 bits for each row up to ``FILTER_BITS`` in all."""
    size = min(FILTER_BITS, max(1 << 16, 1 << (16 * fingerprints.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = np.unique(np.concatenate(_places(batch.column(0).to_numpy().view(np.uint64), size)))
            word, first = np.unique(at >> 6, return_index=True)
            masks = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(masks.view(np.int64))], ["word", "mask"])

    marks = fingerprints.select("fp").mapInArrow(mark, "word long, mask long")
    table = marks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()  # at most FILTER_BITS / 64 rows
    out = np.zeros(size // 64, np.int64)
    out[table["word"].to_numpy()] = table["mask"].to_numpy()
    return out.view(np.uint8)


def read_runs(documents: DataFrame, schema: str, bits: int, chosen: np.ndarray | None, rows) -> DataFrame:
    """Apply ``rows(piece, runs, chosen)``, which gives lists of columns, to slices of ``documents``.

    ``chosen`` is a bit set, which every task gets.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chosen)  # at most FILTER_BITS
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                for columns in rows(piece, Runs(Texts(piece.column(2)), language_hashes(piece.column(1)), bits), shared.value):
                    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return documents.mapInArrow(run, schema)


def count_runs(documents: DataFrame, lengths: list[int], parts: np.ndarray | None = None, part: int = 1, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """How often each run of ``lengths`` words occurs: ``fp``, ``length`` and ``n``.

    With ``parts``, only runs whose every ``part`` words are in that bit set are counted. A run of no
    words stands for the language itself and occurs once with every word.
    """

    def rows(_, runs: Runs, chosen: np.ndarray | None) -> Iterator[list]:
        total = len(runs.words.starts)
        rare = np.zeros(total + 1, np.int64)  # rare parts that start before each word
        if chosen is not None and total >= part:
            rare[1 : total - part + 2] = ~may_hold(chosen, runs.fingerprints(np.arange(total - part + 1), part))
            rare = np.cumsum(rare)
        for length in lengths:
            first = runs.starts(max(length, 1))
            if chosen is not None:
                first = first[rare[first + length - part + 1] == rare[first]]
            fps, n = np.unique(runs.fingerprints(first, length), return_counts=True)
            yield [fps.view(np.int64), np.full(len(fps), length), n]

    return read_runs(documents, "fp long, length long, n long", bits, parts, rows).groupBy("fp", "length").agg(F.sum("n").alias("n"))


def locate_runs(documents: DataFrame, lengths: list[int], frequent: np.ndarray, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """A pointer to one occurrence of each run in the bit set: the bytes ``at`` to ``at + size`` of a
    text of ``doc_id``. ``low`` and ``high`` are the extremes of the run's checksum."""

    def rows(piece: pa.RecordBatch, runs: Runs, chosen: np.ndarray) -> Iterator[list]:
        words = runs.words
        for length in lengths:
            first = runs.starts(max(length, 1))
            fps = runs.fingerprints(first, length)
            held = may_hold(chosen, fps)
            first, fps = first[held], fps[held]
            if not len(first):
                continue
            order = np.argsort(fps)
            edges = np.flatnonzero(np.concatenate(([True], np.diff(fps[order]) != 0)))
            check = runs.checksums(first, length)[order]
            one = first[order[edges]]
            text, start = words.text[one], words.starts[one]
            yield [
                piece.column(0).take(pa.array(text)),
                fps[order[edges]].view(np.int64),
                np.full(len(edges), length),
                np.minimum.reduceat(check, edges),
                np.maximum.reduceat(check, edges),
                start - runs.words.texts.offsets[text],
                words.ends[one + max(length, 1) - 1] - start,
            ]

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, fp long, length long, low long, high long, at long, size long"
    pointer = [F.first(c).alias(c) for c in ("doc_id", "at", "size")]  # all three of one row
    found = read_runs(documents, schema, bits, frequent, rows)
    return found.groupBy("fp", "length").agg(F.min("low").alias("low"), F.max("high").alias("high"), *pointer)


def spelled(run: bytes) -> str:
    """A run of words as it is reported: lower case, one space between words."""
    return b" ".join(run.translate(LOWER.tobytes()).split()).decode()


def texts_of(documents: DataFrame, found: DataFrame, bits: int = FINGERPRINT_BITS) -> DataFrame:
    """The language and ``phrase`` of each fingerprint in ``found``, cut out at its pointer.

    Every cut is hashed again and kept only if it gives its fingerprint, so rows that share a
    ``doc_id`` do no harm. A text's pointers are as many as its different phrases at most.
    """
    pointers = found.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("fp", "length", "n", "at", "size")).alias("cuts"))
    named = documents.join(pointers, F.col("doc_id").eqNullSafe(F.col("_doc"))).select("lang", "text", "cuts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = [
                    (lang, text[c["at"] : c["at"] + c["size"]], c["fp"], c["length"], c["n"])
                    for lang, text, cuts in zip(*(c.to_pylist() for c in (piece.column(0), piece.column(1).cast(pa.binary()), piece.column(2))))
                    for c in cuts
                ]
                langs, cuts, fps, lengths, counts = map(list, zip(*rows))
                # A pointer into another text of the same id may cut a character in two.
                texts = pa.array([c.decode(errors="replace") for c in cuts])
                runs = Runs(Texts(texts), language_hashes(pa.array(langs)), bits)
                length = np.array(lengths)
                right = np.zeros(len(rows), bool)
                for n in set(lengths):
                    at = np.flatnonzero((length == n) & (runs.words.counts >= max(n, 1)))
                    right[at] = runs.fingerprints(runs.words.first[at], n) == np.array(fps, np.int64)[at].view(np.uint64)
                phrases = [spelled(c) if ok and n else "" for c, n, ok in zip(cuts, lengths, right)]
                columns = [pa.array(c) for c in (langs, phrases, lengths, counts, fps)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "length", "n", "fp"]).filter(pa.array(right))

    return named.mapInArrow(cut, "lang string, phrase string, length long, n long, fp long").dropDuplicates(["fp", "length"]).drop("fp")


def count_by_text(documents: DataFrame, colliding: DataFrame, lengths: list[int], bits: int = FINGERPRINT_BITS) -> DataFrame:
    """Count the runs whose fingerprints are in ``colliding`` by their texts."""

    def rows(piece: pa.RecordBatch, runs: Runs, chosen: np.ndarray) -> Iterator[list]:
        words, langs = runs.words, piece.column(1)
        for length in lengths:
            first = runs.starts(max(length, 1))
            fps = runs.fingerprints(first, length)
            held = may_hold(chosen, fps)
            first, fps = first[held], fps[held].view(np.int64)
            spans = zip(words.starts[first].tolist(), words.ends[first + max(length, 1) - 1].tolist())
            phrases = [spelled(words.data[a:b].tobytes()) if length else "" for a, b in spans]
            yield [langs.take(pa.array(words.text[first])), pa.array(phrases, pa.string()), np.full(len(first), length), fps]

    found = read_runs(documents, "lang string, phrase string, length long, fp long", bits, bit_set(colliding), rows)
    return found.join(colliding, ["fp", "length"], "left_semi").groupBy("lang", "phrase", "length").agg(F.count(F.lit(1)).alias("n"))


def frequent_phrases(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    longest: int = LONGEST, min_count: int = MIN_COUNT, bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """Every run of up to ``longest`` words that occurs ``min_count`` times or more in a language.

    Columns ``lang``, ``phrase``, ``length`` in words and ``n``. The row of length 0 gives the number
    of words of its language. ``bits`` shortens the fingerprints, which costs time but no phrase.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text).cast("string").alias("text"))
    often = (F.col("n") >= min_count) | (F.col("length") == 0)
    words = stored(count_runs(source, [0, 1], bits=bits).filter(often), "words")
    pairs = stored(count_runs(source, [2], bit_set(words.filter("length = 1")), 1, bits).filter(often), "pairs")
    longer = stored(count_runs(source, list(range(3, longest + 1)), bit_set(pairs), 2, bits).filter(often), "longer")
    counted = words.union(pairs).union(longer)
    lengths = list(range(longest + 1))
    found = stored(locate_runs(source, lengths, bit_set(counted), bits).join(counted, ["fp", "length"]), "found")
    collides = F.col("low") != F.col("high")
    phrases = texts_of(source, found.filter(~collides), bits)
    colliding = found.filter(collides).select("fp", "length")
    if not colliding.isEmpty():
        again = count_by_text(source, colliding, lengths, bits).filter(often)
        phrases = phrases.unionByName(again)
    return stored(phrases, "phrases")


def mine_collocations(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP, bits: int = FINGERPRINT_BITS,
) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more than apart.

    A phrase of ``a`` occurrences is cut in two where that gives the lowest score
    ``2,000,000 * a / (l + r)``, rounded down, for parts that occur ``l`` and ``r`` times; ties go to
    the shortest first part. Phrases inside a longer one with at least 80 percent of their count are
    dropped. One row per phrase: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends, and phrases stay
    within a piece. A null text has no words, and a null language counts as 'und'; repeated rows
    count each time; an empty table gives no rows; other input columns are left out.
    """
    counts = frequent_phrases(documents, doc_id, text, lang, longest, min_count, bits)
    words = F.split("phrase", " ")
    phrases = counts.filter("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), (F.col("length") - 1).cast("int"))).alias("k"))
    halves = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    # Parts are at least as frequent as the phrase, so both joins find every part.
    left = counts.filter("length > 0").select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = left.select("lang", F.col("first").alias("rest"), F.col("l").alias("r"))
    score = F.expr(f"cast({SCALE} as decimal(7, 0)) * cast(a as decimal(19, 0)) div cast(l + r as decimal(20, 0))")
    scored = halves.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.sequence(F.lit(2), (F.col("length") - 1).cast("int"))).alias("size")
    sizes = phrases.filter("length > 2").select("lang", "a", "words", "length", inner)
    places = sizes.select("*", F.explode(F.sequence(F.lit(1), (F.col("length") - F.col("size") + 1).cast("int"))).alias("at"))
    within = places.select("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase"), "a")
    longer = within.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(100 as decimal(3, 0)) * longer >= cast({COVERED_PERCENT} as decimal(3, 0)) * a")
    kept = weakest.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("length = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
