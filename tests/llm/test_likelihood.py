import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidewright.llm.likelihood import START, piece_model, pieces_path, score_texts
from tidewright.llm.text import span_hashes

TEXTS = [None, "", "the cat and the dog", "The\x0bCAT sat", "é 漢字 🙂", "unseen words here", "the " * 3000, "x" * 3000, "the cat and the dog"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(pieces_path(), "rb") as f:
        return f.read()


def test_forward_recursion_equals_listing_all_segmentations(vocabulary):
    import numpy as np

    model = piece_model(vocabulary, {300: 50.0, 1000: 7.0}, 3)

    def score(piece):
        h = span_hashes(np.frombuffer(piece, np.uint8), np.array([0]), np.array([len(piece)]))
        return model._lookup(h)[0]

    def listed(word):
        if not word:
            return 1.0
        return sum(math.exp(score(word[:k])) * listed(word[k:]) for k in range(1, len(word) + 1) if score(word[:k]) > -math.inf)

    words = ["the", "a", "catdog", "é", "z9"]
    for word, got in zip(words, model.word_scores([w.encode() for w in words])):
        assert got == pytest.approx(math.log10(listed(START + word.encode())))


def test_probabilities_add_up(vocabulary):
    import numpy as np

    model = piece_model(vocabulary, {300: 50.0}, 3)
    assert np.exp(model.scores).sum() + math.exp(model.end) == pytest.approx(1, abs=1e-6)


@pytest.mark.parametrize("frequent", [1 << 19, 3])
def test_scores_match_brute_force(spark, frequent):
    rows = [(i % 8, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    got = score_texts(docs, F.col("doc_id") != 5, frequent=frequent).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    counts = Counter(w for i, t, _ in rows if i != 5 for w in split(t))
    n = counts.total()
    want = []
    for i, t, _ in rows:
        own = split(t)
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (len(counts) + 1))) for w in own)
        want.append((i, len(own), sum(counts[w] > 0 for w in own), n, pytest.approx(base)))
    assert sorted(tuple(r)[:5] for r in got) == sorted(want, key=lambda w: w[:4])
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).count() == 0
