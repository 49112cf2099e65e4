"""Document quality by a factorisation machine.

A text becomes a sparse vector: its hashed words, and one feature for the range that each structure
statistic or metadata value falls into. The model adds a weight per feature and an interaction per
pair of features, the inner product of two short factor vectors. The sum over all pairs costs no more
than one pass over the features, because

    sum over pairs <v_i, v_j> x_i x_j  =  1/2 * sum over factors ((sum v_if x_i)^2 - sum v_if^2 x_i^2).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.llm.text import Texts, Words, annotate, byte_class, mix

# Labelled documents used for training at most; more are sampled by a hash of their id.
TRAINING_ROWS = 20_000
WORD_BUCKETS = 1 << 14
FACTORS = 8
EPOCHS = 6
KEEP_FROM = 0.7

UPPER, DIGIT = byte_class(bytes(range(65, 91))), byte_class(bytes(range(48, 58)))
SYMBOL = byte_class(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-"))
LINE_END, STOP = byte_class(b"\n"), byte_class(b".!?")
SHARES = (0.002, 0.01, 0.03, 0.07, 0.15, 0.3, 0.5, 0.75)
SIZES = tuple(4.0**k for k in range(1, 12))
# Upper bounds of the ranges of each statistic.
STATISTICS = {
    "words": SIZES,
    "word_length": (2.0, 3.0, 4.0, 5.0, 6.0, 8.0, 12.0, 20.0),
    "upper": SHARES,
    "digits": SHARES,
    "symbols": SHARES,
    "stops": SHARES,
    "line_words": SIZES,
    "repeated_words": SHARES,
    "repeated_pairs": SHARES,
}
RANGES = 16


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def features(texts: Texts, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of every non-zero entry, sorted by text.

    The words of a text have unit length together, so long texts weigh no more than short ones.
    """
    n, data = len(texts), texts.data
    words = Words(texts)
    many, size = words.counts, np.diff(texts.offsets)

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, first = np.unique(keys ^ mix(owner.astype(np.uint64)), return_index=True)
        return np.bincount(owner[first], minlength=n)

    at, pairs = words.windows(2)
    statistics = {
        "words": many,
        "word_length": _share(size, many),
        "upper": _share(texts.per_text(UPPER[data]), size),
        "digits": _share(texts.per_text(DIGIT[data]), size),
        "symbols": _share(texts.per_text(SYMBOL[data]), size),
        "stops": _share(texts.per_text(STOP[data]), many),
        "line_words": _share(many, 1 + texts.per_text(LINE_END[data])),
        "repeated_words": 1 - _share(distinct(words.hashes, words.text), many),
        "repeated_pairs": 1 - _share(distinct(pairs, words.text[at]), np.bincount(words.text[at], minlength=n)),
    }
    rows, columns = [], []
    for k, (name, bounds) in enumerate(STATISTICS.items()):
        rows.append(np.arange(n))
        columns.append(WORD_BUCKETS + k * RANGES + np.searchsorted(bounds, statistics[name]))
    for k, values in enumerate(metadata, len(STATISTICS)):
        rows.append(np.arange(n))
        columns.append(WORD_BUCKETS + k * RANGES + np.where(np.isnan(values), RANGES - 1, np.searchsorted(SIZES, values)))
    keys, counts = np.unique(words.text * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    owner = keys // WORD_BUCKETS
    rows, columns = np.concatenate([owner, *rows]), np.concatenate([keys % WORD_BUCKETS, *columns])
    values = np.concatenate([np.sqrt(counts / np.maximum(many, 1)[owner]), np.full(len(rows) - len(owner), 0.5)])
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], values[order].astype(np.float32)


@dataclass
class QualityModel:
    """A bias, a weight per feature, and a factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def _sums(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Linear and pairwise part per text, and the factor sums that the gradient needs."""
        first = np.searchsorted(rows, np.arange(n))
        scaled = self.factors[columns] * values[:, None]
        summed = np.add.reduceat(scaled, first)
        squares = np.add.reduceat((scaled * scaled).sum(1), first)
        linear = np.add.reduceat(self.weights[columns] * values, first)
        return self.bias + linear + 0.5 * ((summed * summed).sum(1) - squares), summed

    def score(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """The probability of a good document for each of ``n`` texts."""
        return 1 / (1 + np.exp(-np.clip(self._sums(rows, columns, values, n)[0], -30, 30)))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], metadata: tuple[str, ...], epochs: int = EPOCHS, batch: int = 256) -> QualityModel:
    """Train on (features, values, label) triples with AdaGrad; the same input gives the same model."""
    size = WORD_BUCKETS + (len(STATISTICS) + len(metadata)) * RANGES
    random = np.random.default_rng(7)
    model = QualityModel(0.0, np.zeros(size), random.normal(0, 0.02, (size, FACTORS)), metadata)
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(len(examples))
        for at in range(0, len(order), batch):
            chosen = [examples[i] for i in order[at : at + batch]]
            rows = np.repeat(np.arange(len(chosen)), [len(c) for c, _, _ in chosen])
            columns, values = np.concatenate([c for c, _, _ in chosen]), np.concatenate([v for _, v, _ in chosen])
            margin, summed = model._sums(rows, columns, values, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - [y for _, _, y in chosen]) / len(chosen)
            used, place = np.unique(columns, return_inverse=True)
            push = error[rows] * values
            pull = push[:, None] * (summed[rows] - model.factors[columns] * values[:, None])
            step_w = np.bincount(place, push, len(used)) + 1e-6 * model.weights[used]
            step_v = np.stack([np.bincount(place, pull[:, f], len(used)) for f in range(FACTORS)], 1) + 1e-5 * model.factors[used]
            seen_w[used] += step_w**2
            seen_v[used] += step_v**2
            seen_b += error.sum() ** 2
            model.weights[used] -= 0.2 * step_w / np.sqrt(seen_w[used])
            model.factors[used] -= 0.03 * step_v / np.sqrt(seen_v[used])
            model.bias -= 0.2 * error.sum() / np.sqrt(seen_b)
    return model


def _metadata(part: pa.RecordBatch, names: tuple[str, ...]) -> list[np.ndarray]:
    return [np.array([np.nan if v is None else float(v) for v in part.column(part.schema.get_field_index(c)).to_pylist()]) for c in names]


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: tuple[str, ...] = (),
    max_rows: int = TRAINING_ROWS,
) -> QualityModel:
    """Fit the model to labelled documents (1 good, 0 bad); rows without a label are ignored.

    At most ``max_rows`` documents are used: if there are more, a hash of the id picks them. Ids and
    labels are not features. ``metadata`` names numeric columns that are. Without any labelled
    document the model scores every text 0.5.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(doc_id), F.col(label).cast("int").alias("__label"))
    share = min(1.0, max_rows / max(1, known.count()))
    key = F.xxhash64(doc_id)
    near = known.filter(F.pmod(key, F.lit(1_000_000)) < share * 1_000_000)
    picked = near.orderBy(key, doc_id, "__label").limit(max_rows)  # ordered, so that every run picks the same rows
    rows = documents.select(doc_id, text, *metadata).join(F.broadcast(picked), doc_id)  # at most max_rows small rows

    def make():
        def compute(part: pa.RecordBatch, texts: Texts) -> dict:
            owner, columns, values = features(texts, _metadata(part, metadata))
            cuts = np.searchsorted(owner, np.arange(1, len(texts)))
            return {
                "columns": [c.astype(np.int32).tobytes() for c in np.split(columns, cuts)],
                "values": [v.tobytes() for v in np.split(values, cuts)],
            }

        return compute

    found = annotate(rows, text, [doc_id, "__label", *metadata], {"columns": T.BinaryType(), "values": T.BinaryType()}, make)
    examples = [(np.frombuffer(r[0], np.int32), np.frombuffer(r[1], np.float32), r[2]) for r in found.select("columns", "values", "__label", doc_id).orderBy(doc_id).collect()]
    return fit(examples, metadata)


def score_quality(documents: DataFrame, model: QualityModel, keep: list[str], text: str = "text", into: str = "score") -> DataFrame:
    """Add the score of each whole text, from 0 to 1, to the columns named in ``keep``.

    Null texts count as empty, and those are scored too; a column called like ``into`` is replaced.
    Missing metadata is a feature of its own.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def make():
        def compute(part: pa.RecordBatch, texts: Texts) -> dict:
            return {into: shared.value.score(*features(texts, _metadata(part, model.metadata)), len(texts))}

        return compute

    needed = list(dict.fromkeys([*keep, *model.metadata]))
    return annotate(documents, text, needed, {into: T.DoubleType()}, make).select(*[f"`{c}`" for c in dict.fromkeys([*keep, into])])
