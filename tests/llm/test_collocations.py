"""Phrase mining against counting every phrase by its text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewright.llm.collocations import mine_collocations


def brute(rows, longest=4, min_count=30, top=2000):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        covered = set()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= 80 * counts[p[i : i + size]]:
                        covered.add(p[i : i + size])
        found = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def sample_rows(n=400, seed=3):
    """Texts made up for the test: few words, so that many phrases are frequent and tie."""
    rng = random.Random(seed)
    words = ["the", "The", "of", "New", "York", "new", "York", "città", "Ünï", "a", "b", "#", "日本", "x-y"]
    gaps = [" "] * 12 + ["  ", "\t", " \t", ", ", ".", "\n", ";", "\x0b", "! "]
    rows = []
    for i in range(n):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "en", "de", None, "und", ""])))
    return rows + [(n, None, "en"), (n + 1, "", "fr"), (n + 2, " .\t.", "fr"), (None, "new york " * 40, "it"), (5, "of the new york city " * 50, "en"), (5, rows[5][1], rows[5][2])]


@pytest.mark.parametrize("bits", [64, 9])
def test_equals_counting_by_text(spark, bits):
    """Fingerprints of 9 bits collide all the time, and the result stays the same."""
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    got = sorted(tuple(r) for r in mine_collocations(docs, bits=bits).collect())
    assert got == brute(rows)
    assert len(got) > 50


def test_top_and_ties_and_other_columns(spark):
    rows = sample_rows(200, seed=4)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n long, phrase string")
    got = sorted(tuple(r) for r in mine_collocations(docs, top=5, min_count=7).collect())
    assert got == brute(rows, min_count=7, top=5)


def test_empty_table_has_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []


def test_matches_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert sorted(tuple(r) for r in mine_collocations(docs).collect()) == brute(rows)
