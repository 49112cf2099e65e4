import re
from collections import Counter

from tidewright.llm.hosts import apply_host_rules, host_verdicts

LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t", LONG, "a b c a b c", "same line\nsame line\n\n\n same line\nsame line", "tick # * $ % & | < > é漢 #",
    "a b a b a b a b " * 20, LONG + "\n" + LONG, LONG.upper() + " é漢", "x" * 100_000, "\x0b\x0c\r a\x0bb",
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    many = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed


def test_measures_match_brute_force(spark):
    docs = spark.createDataFrame([(i, t, None if i % 2 else "h", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, n_words int")
    got = {r.doc_id: tuple(r)[1:7] for r in apply_host_rules(docs, ["doc_id", "n_words"]).collect()}
    assert got == {i: brute(t) for i, t in enumerate(TEXTS)}


def test_bad_host_loses_its_documents_and_small_hosts_are_shrunk(spark):
    rows = [("bad", "short")] * 95 + [("bad", LONG)] * 5 + [("good", LONG)] * 200 + [("tiny", "short"), ("tiny", LONG)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string")
    kept = {(r.source, r.kept) for r in apply_host_rules(docs, ["doc_id", "source"]).filter("not base_failed").collect()}
    assert kept == {("bad", False), ("good", True), ("tiny", True)}


def verdicts(spark, hosts):
    rows = [(h, i < bad) for h, n, bad in hosts for i in range(n)]
    found = host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean"), "source").collect()
    return {r.host: r.rejected for r in found}, {r.host: r.rate for r in found}


def test_host_clearly_worse_than_the_others_is_rejected_at_any_rate(spark):
    for usual in (0, 20, 100, 400):  # failures among 1,000 documents of every ordinary host
        worse = min(950, max(100, usual * 6))
        plain = [(f"h{i}", 1000, usual + i) for i in range(8)]
        rejected, rate = verdicts(spark, [*plain, ("worse", 1000, worse), ("few", 3, 2)])
        assert [h for h, no in rejected.items() if no] == ["worse"]
        assert abs(rate["worse"] - worse / 1000) < 0.05 and rate["few"] < 0.6


def test_a_host_with_most_documents_is_held_against_the_others(spark):
    assert verdicts(spark, [("hot", 6000, 3000), ("a", 1000, 50), ("b", 1000, 60)])[0] == {"hot": True, "a": False, "b": False}
    assert verdicts(spark, [("hot", 6000, 700), ("a", 1000, 50), ("b", 1000, 60)])[0]["hot"] is False
    assert verdicts(spark, [("only", 100, 90)])[0] == {"only": False}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert apply_host_rules(docs, ["doc_id"]).count() == 0
    measured = spark.createDataFrame([], "source string, base_failed boolean")
    assert host_verdicts(measured, "source").count() == 0
