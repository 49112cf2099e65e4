import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tidewright.llm.text import Texts, Words, slices

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="abA \n\té漢!", max_size=12)), max_size=8)


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(1, 30))
def test_words_match_a_regular_expression(texts, limit):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    got = []
    for part in slices(batch, "text", limit):
        words = Words(Texts(part.column(0)))
        for row in range(part.num_rows):
            got.append([words.word(i) for i in range(words.first[row], words.first[row + 1])])
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    assert got == [[w.encode() for w in re.findall(r"[^\x20\x09-\x0D]+", t)] for t in lowered]


def test_hashes_depend_on_the_bytes_alone():
    words = Words(Texts(pa.array(["one two one", None, "two", "", "ONE"])))
    one, two, again, other, upper = words.hashes.tolist()
    assert one == again == upper and two == other and one != two


def test_windows_stay_within_a_text():
    words = Words(Texts(pa.array(["a b c", "a b", "c a b c"])))
    at, hashes = words.windows(3)
    assert at.tolist() == [0, 5, 6]
    assert hashes[0] == hashes[2] != hashes[1]
