import re
from itertools import combinations

import numpy as np
import pytest
from tidewright.llm import similar
from tidewright.llm.components import connected_components
from tidewright.llm.similar import keep_one_of_each, similar_documents


def made_up(seed):
    """Invented texts: templates with more and more words replaced, short texts and odd ones."""
    random = np.random.default_rng(seed)
    word = lambda: f"w{random.integers(0, 5000)}"
    texts = [None, "", " \n", "one", "ONE", "one two", "one two", "one  two", "two one", "a b c", "a b c a b c", "x y " * 3000]
    for size in (9, 12, 20, 35, 60, 150, 400, 900):
        template = [word() for _ in range(size)]
        for edits in (0, 0, *random.integers(0, max(2, size // 12), 14)):
            words = list(template)
            for _ in range(edits):
                k = random.integers(0, len(words))
                if random.random() < 0.3:
                    del words[k]
                else:
                    words[k] = word()
            texts.append(" ".join(words))
    return [(i * 37 % 1009, t, "x") for i, t in enumerate(texts)]


def brute(rows, length, percent):
    sets = {}
    for i, t, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + length]) for k in range(len(w) - length + 1)} or ({tuple(w)} if w else set())
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for i, j in combinations(sets, 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            a, b = root[i], root[j]
            root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    return sorted((i, len(sets[i]), root[i], links[i]) for i in sets)


@pytest.mark.parametrize("length,percent,block,key_sets", [(3, 90, 2000, 4000), (5, 80, 2000, 4000), (3, 90, 4, 3), (5, 80, 4, 4000)])
def test_matches_comparing_all_pairs(spark, length, percent, block, key_sets):
    rows = made_up(length + block)
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string").repartition(3)
    got = similar_documents(docs, length=length, percent=percent, block_sets=block, key_sets=key_sets)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, length, percent)


def test_one_document_stays_of_each_group(spark):
    rows = made_up(5)
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, class string"))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[2] for r in brute(rows, 5, 80)})
    assert kept.columns == ["doc_id", "text", "class"]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(200, 200), (300, 301), (301, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{k: 100 for k in range(101, 140)}, 301: 300}


def test_common_shingles_come_last_and_no_link_is_lost(spark, monkeypatch):
    monkeypatch.setattr(similar, "COMMON_SHARE", 1.0)
    rows = made_up(11)
    docs = spark.createDataFrame(rows, "doc_id long, text string, class string")
    common = similar.common_shingles(docs, 5)
    assert 0 < len(common) and (np.diff(common) > 0).all()
    owner, hashes = np.zeros(10, np.int64), np.arange(10, dtype=np.uint64)
    keys = similar.first_shingles(owner, hashes, np.array([10]), 80, np.arange(8, dtype=np.uint64))
    assert keys[0].tolist() == [8, 9, 0]
    assert sorted(tuple(r) for r in similar_documents(docs).collect()) == brute(rows, 5, 80)


def test_large_sets_exactly_at_the_limit_are_linked():
    shared, union = 176_607, 196_230  # exactly 90 percent
    own = (union - shared) // 2
    sizes = [shared + own, union - own]
    hashes = np.concatenate((np.arange(sizes[0]), np.arange(shared), np.arange(sizes[0], union))).astype(np.uint64)
    tree = similar.CountTree(np.repeat([0, 1], sizes), hashes, 2, 90)
    root = tree.build(np.arange(2))
    assert [sorted((*i, *j)) for i, j in tree.links(root, root) if len(i)] == [[0, 1]]


def test_classes_of_very_common_keys_are_never_brought_together(spark, monkeypatch):
    compare, most = similar.close_classes, []

    def watched(described, *rest):
        most.append(max((r["count"] for r in described.groupBy("key").count().collect()), default=0))
        return compare(described, *rest)

    monkeypatch.setattr(similar, "close_classes", watched)
    monkeypatch.setattr(similar, "FINE_SETS", 5)
    rows = made_up(13)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string, class string"), key_sets=3)
    assert sorted(tuple(r) for r in got.collect()) == brute(rows, 5, 80)
    assert 1 < most[0] <= 3 and 1 < most[1] <= 5


def test_long_texts_that_quote_one_passage_form_no_cluster(spark, monkeypatch):
    compare, compared = similar.close_classes, []

    def watched(described, *rest):
        compared.append(described.select("class").distinct().count())
        return compare(described, *rest)

    monkeypatch.setattr(similar, "close_classes", watched)
    random = np.random.default_rng(3)
    quoted = " ".join(f"q{k}" for k in range(60))
    # invented texts of 1,700 to 6,000 words, the last one nearly a copy
    texts = [" ".join([quoted, *(f"w{k}" for k in random.integers(0, 100_000, size))]) for size in range(1_700, 6_000, 150)]
    texts.append(texts[-1] + " more")
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.doc_id for r in got.collect() if r.n_links] == [len(texts) - 2, len(texts) - 1]
    assert compared == [len(texts), 2]


def test_points_count_every_shingle_whatever_their_width():
    sizes = np.array([3, 5_000, 300_000])
    owner, hashes = np.repeat(np.arange(3), sizes), np.arange(sizes.sum(), dtype=np.uint64)
    widths = similar.point_widths(sizes, similar.COARSE)
    table = similar.unpack_points(similar.pack_points(owner, hashes, sizes, similar.COARSE), widths, 64)
    assert widths.tolist() == [64, 512, 512]
    assert (table == similar.count_vectors(owner, hashes, 3)).all()
