"""Token alignment against whole-text tokenization and comparing all pairs of tokens."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewright.llm.alignment import align_vocabularies, piece_path
from tidewright.llm.packing import tokenizer_path

# Made up for the test: odd spacing, control strings, letters without a token of their own.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  b   c", "tab\tnew\n\nline \n x", "<|endoftext|> </s> <s> <unk> <0x41>",
    "été 漢字 🙂 don't  stop now 　 x", "looks like ▁ a space", "fiﬁ ① \u0085 \x1c y", "x" * 500, "unbelievable tokenization " * 30, "a  b   c",
]


def ends(tokens):
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def brute(texts):
    own = Tokenizer.from_file(tokenizer_path())
    own.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=piece_path())
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def piece_bytes(i):
        p = pieces.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()

    linked, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = own.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        ta, tb = [bytes(byte_of[c] for c in own.id_to_token(i)) for i in a], [piece_bytes(i) for i in b]
        if not text or b"".join(ta) != whole or b"".join(tb) != whole:
            linked.append(None)
            continue
        ea, eb = ends(ta), ends(tb)
        links = [(x, y) for x, (p, q) in zip(a, ea) for y, (r, s) in zip(b, eb) if p < s and r < q]
        counts.update(links)
        groups, last = [], 0
        for cut in sorted({q for _, q in ea} & {s for _, s in eb}):
            inside = [[str(i) for i, (p, q) in zip(ids, spans) if last <= p and q <= cut] for ids, spans in ((a, ea), (b, eb))]
            groups.append("|".join(",".join(ids) for ids in inside))
            last = cut
        linked.append((len(a), len(b), groups, links))
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    for found in linked:
        if found is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            a, b, groups, links = found
            best = sum(counts[x] == highest[x[1]] for x in links)
            yield a, b, len(groups), len(links), best, sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest()


@pytest.mark.parametrize("common", [1 << 18, 20, 0])
def test_equals_all_pairs(spark, common):
    """However many counts are sent to the tasks, the rest is joined and nothing changes."""
    rng = random.Random(1)
    alphabet = ["the", "Ther", "ing", "é", "ß", " ", " ", "  ", "\n", " ", ".", "'s", "12", "漢", "\t", "un"]
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    got = {r.doc_id: tuple(r)[1:] for r in align_vocabularies(docs, common=common).collect()}
    assert got == dict(enumerate(brute(texts)))


def test_repeated_rows_and_null_ids_stay(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "three")], "doc_id int, text string")
    rows = align_vocabularies(docs).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in rows) == [(0, True), (1, True), (1, True)]


def test_empty_table(spark):
    assert align_vocabularies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
