import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tidewright.llm.packing import load_encoder, load_tokenizer, pack_documents, piece_lengths, token_ids, tokenizer_path

TEXTS = [None, "", "plain words", "été 漢字 🙂 don't  \n\n x", "<|endoftext|>", *[f"row {i} " * (i * 7 % 400) for i in range(120)], "long " * 60_000, "plain words"]


@pytest.fixture(scope="module")
def packed(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, length string").repartition(5)
    return pack_documents(docs).toPandas()


def test_every_token_lies_in_one_place(packed):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(tokenizer_path())
    own.encode_special_tokens = True
    want = {i: own.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(TEXTS)}
    for doc_id, rows in packed.sort_values("start").groupby("doc_id"):
        assert np.concatenate(list(rows["ids"])).tolist() == want.pop(doc_id)
        assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert set(rows["doc_tokens"]) == {rows["length"].sum()}
    assert not want
    assert all(zlib.crc32(np.asarray(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in packed.itertuples())


def test_sequences_are_gapless_and_full(packed):
    sequences = defaultdict(list)
    for r in packed.itertuples():
        sequences[r.sequence_id].append((r.offset, r.length))
    used = []
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
        used.append(at)
    assert sum(used) > 0.97 * 1024 * len(used)


def test_pieces_add_up():
    for n in range(1, 3000):
        assert sum(piece_lengths(n)) == n


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_encoder_reads_the_vocabulary_file():
    with open(tokenizer_path(), encoding="utf-8") as f:
        assert load_encoder(f.read()).decode([1212, 318]) == "This is"
    assert os.path.exists(tokenizer_path())


def test_both_encoders_agree_on_white_space():
    with open(tokenizer_path(), encoding="utf-8") as f:
        vocabulary = f.read()
    for text in (" " * 5000, "\n" * 3000 + "x", "a" + "\t " * 2000 + " b", "  x   y\u00a0\u3000 z  "):
        assert token_ids(vocabulary, text).tolist() == load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def test_five_million_spaces_are_packed(spark):
    from tokenizers import Tokenizer

    text = "a" + " " * 5_000_000 + "b"
    own = Tokenizer.from_file(tokenizer_path())
    want = own.encode(text, add_special_tokens=False).ids + [0]
    rows = pack_documents(spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")).filter("doc_id = 1").orderBy("start").collect()
    assert [i for r in rows for i in r.ids] == want
