from collections import defaultdict

import numpy as np
import pytest
from tidewright.llm.repeats import previous_factors, remove_repeats

LENGTH = 24


def made_up(seed):
    """Invented texts that share passages at random places, with copies and periodic runs."""
    random = np.random.default_rng(seed)
    some = lambda n: "".join(random.choice(list("abcdé 漢"), n))
    shared = [some(n) for n in (10, 30, 60, 200)]
    texts = [None, "", "short", "ab" * 100, "ab" * 40 + "x", "é" * 60, shared[3], shared[3], shared[3][3:]]
    for _ in range(40):
        texts.append("".join(some(random.integers(0, 40)) + shared[random.integers(0, 4)] for _ in range(random.integers(1, 4))))
    return [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]


def brute(rows, length, keep_first):
    data, places = {i: (t or "").encode() for i, t, _ in rows}, defaultdict(list)
    for i in sorted(data):
        for k in range(len(data[i]) - length + 1):
            places[data[i][k : k + length]].append((i, k))
    gone = {i: np.zeros(len(b), bool) for i, b in data.items()}
    for found in places.values():
        for i, k in found[int(keep_first) :] if len(found) > 1 else ():
            gone[i][k : k + length] = True
    runs = lambda g: int(np.count_nonzero(np.diff(np.concatenate(([0], g.astype(int)))) == 1))
    return sorted((i, len(b), int(gone[i].sum()), runs(gone[i]), bytes(np.frombuffer(b, np.uint8)[~gone[i]])) for i, b in data.items())


@pytest.mark.parametrize("keep_first,group", [(False, 4000), (True, 4000), (False, 2), (True, 2)])
def test_matches_brute_force(spark, keep_first, group):
    rows = made_up(group)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)
    got = remove_repeats(docs, length=LENGTH, keep_first=keep_first, group=group)
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == brute(rows, LENGTH, keep_first)


@pytest.mark.parametrize("length", [1, 5, 8, 9, 40])
def test_previous_factors(length):
    data = np.random.default_rng(3).integers(97, 99, 300).astype(np.uint8)
    starts = np.arange(len(data) - length + 1)
    earlier, later = previous_factors(data, starts, length)
    text = data.tobytes()
    assert earlier.tolist() == [text.find(text[i : i + length]) < i for i in starts]
    assert later.tolist() == [text.rfind(text[i : i + length]) > i for i in starts]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
