import re

import pytest
from tidewright.llm.contamination import drop_contaminated, find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK = [("b", PASSAGE), ("a", "Short item"), ("c", None), ("d", "..."), ("e", PASSAGE + " thirteen"), (None, "nameless thing"), ("b", PASSAGE)]
DOCUMENTS = [
    (1, f"before, {PASSAGE.upper()}! after"),
    (2, "one-two three four five six seven eight nine"),
    (3, None),
    (4, ""),
    (5, "a short ITEM, and again a short item; short"),
    (5, "a short ITEM, and again a short item; short"),
    (6, PASSAGE + " thirteen " + PASSAGE),
    (7, "nameless thing éé"),
    (8, "x " * 5000 + "short item"),
]


def brute(text, items, length=10):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words, hit, found = WORD.findall(lower(text)), set(), set()
    for name, item in items:
        own = WORD.findall(lower(item))
        size = min(length, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[k : k + size]:
                    hit |= set(range(i, i + size))
                    found.add(name or "")
    return len(words), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [1000, 2])
def test_matches_brute_force(spark, block):
    docs = spark.createDataFrame([(i, t, "own") for i, t in DOCUMENTS], "doc_id long, text string, items string")
    bench = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    got = sorted((r.doc_id, r.n_words, list(r.hit_words), list(r["items"])) for r in find_contamination(docs, bench, ["doc_id", "items"], block=block).collect())
    assert got == sorted((i, *brute(t, BENCHMARK)) for i, t in DOCUMENTS)


def test_dropping_keeps_clean_rows_whole(spark):
    docs = spark.createDataFrame([(i, t, "own") for i, t in DOCUMENTS], "doc_id long, text string, n_words string")
    bench = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    assert sorted(tuple(r) for r in drop_contaminated(docs, bench).collect()) == [(2, DOCUMENTS[1][1], "own"), (3, None, "own"), (4, "", "own")]


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    bench = spark.createDataFrame(BENCHMARK, "item_id string, text string")
    assert find_contamination(docs.limit(0), bench, ["doc_id"]).count() == 0
    assert find_contamination(docs, bench.limit(0), ["doc_id"]).filter("size(hit_words) > 0").count() == 0
