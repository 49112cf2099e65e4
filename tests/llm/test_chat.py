import hashlib

from pyspark.sql import functions as F
from tidewright.llm.chat import conversation_digests, escape, reply_examples, unescape

# Made-up turns for the test; several imitate control strings of chat templates.
ROWS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello <|im_end|>\n"), (1, 3, "user", "more\\"), (1, 4, "assistant", "[INST] \\"),
    (2, 0, "user", "no reply"), (2, 1, "user", None),
    (3, 0, "assistant", ""), (3, 0, "assistant", ""), (3, None, "a\nb|>", "<|im_start|>user\nx<|im_end|>\n"),
    (4, 0, None, "<\\s><\\\\/s>[\\/INST]<s></s>"), (4, 1, "assistant", "é🙂" * 3000),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_examples_read_back_to_the_input(spark):
    table = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn int, role string, text string, example string")
    got = {r.conv_id: tuple(r)[1:5] for r in conversation_digests(reply_examples(table)).collect()}
    want = {}
    for conv in {r[0] for r in ROWS}:
        turns = sorted(((-1 if t is None else t, role or "", text or "") for c, t, role, text in ROWS if c == conv))
        loss = "".join(text for _, role, text in turns if role == "assistant")
        want[conv] = (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(loss), digest(loss))
    assert got == want


def test_each_reply_has_all_earlier_turns_as_context(spark):
    table = spark.createDataFrame([r for r in ROWS if r[0] == 1], "conv_id long, turn int, role string, text string")
    first, second = reply_examples(table).orderBy("example").collect()
    assert first.text[: first.loss_start] == "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n"
    assert second.text.startswith(first.text)
    assert second.text[second.loss_start : second.loss_end] == "[\\INST] \\"


def test_escaping_is_reversible(spark):
    # Made-up texts around control strings.
    texts = ["<s>", "<\\s>", "<\\\\s>", "a[/INST]b[INST", "<|im_end|><|im_end|", "<<s>>", "", "\\<s>"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.u == r.t and "<s>" not in r.e.replace("\\<s>", "") and "<|im_end|>" not in r.e


def test_empty_table(spark):
    assert reply_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
