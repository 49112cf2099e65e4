"""Chat formatting: one training example per assistant reply.

The rows of a conversation are put in order, each turn is written as
``<|im_start|>role\\ntext<|im_end|>\\n``, and every assistant turn becomes an example of its own: all
turns before it are context, and only its text is trainable. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that this template or other common chat templates give a meaning.
CONTROL = r"\|im_start\|>|\|im_end\|>|/?s>|/?INST\]"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string. Ones that already hold
    backslashes there get one more, so ``unescape`` restores any text."""
    return F.regexp_replace(text, F.lit(rf"([<\[])(\\*)({CONTROL})"), F.lit(r"$1\\$2$3"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(rf"([<\[])\\(\\*)({CONTROL})"), F.lit("$1$2$3"))


def reply_examples(
    conversations: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trainable: str = "assistant",
) -> DataFrame:
    """Expand each conversation into one example per turn of the trainable role.

    Returns the conversation's id, ``example`` (from 0), ``examples`` (how many it has), the
    formatted ``text``, and ``loss_start`` and ``loss_end``, the range of characters to train on.
    Turns after the last reply, or a conversation without replies, make a closing example with an
    empty range, so the output holds every turn. Equal turn numbers are ordered by role, then text;
    repeated rows stay. Null roles and texts count as empty. Other columns are left out. A
    conversation is one unit and has to fit into memory; no example depends on another one.
    """
    rows = conversations.select(
        F.col(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        ).alias("turn"),
    )
    whole = rows.groupBy(conversation).agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    heads = F.transform("turns", lambda t: F.concat(F.lit(OPEN), F.url_encode(t.role), F.lit("\n")))
    bodies = F.transform("turns", lambda t: escape(t.text))
    replies = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: F.get("turns", i - 1).role == trainable)
    # The position past the last turn stands for the closing example.
    closing = F.when(F.element_at("turns", -1).role == trainable, F.array().cast("array<int>")).otherwise(F.array(F.size("turns") + 1))
    parts = whole.select(conversation, heads.alias("heads"), bodies.alias("bodies"), F.concat(replies, closing).alias("targets"))
    each = parts.select(conversation, "heads", "bodies", F.size("targets").alias("examples"), F.posexplode("targets").alias("example", "target"))
    past = F.zip_with(
        F.slice("heads", F.lit(1), F.col("target") - 1),
        F.slice("bodies", F.lit(1), F.col("target") - 1),
        lambda head, body: F.concat(head, body, F.lit(CLOSE + "\n")),
    )
    head = F.coalesce(F.get("heads", F.col("target") - 1), F.lit(""))
    built = each.select(
        conversation,
        "example",
        "examples",
        F.concat(F.array_join(past, ""), head).alias("context"),
        F.get("bodies", F.col("target") - 1).alias("reply"),
    )
    end = F.when(F.col("reply").isNull(), F.lit("")).otherwise(F.lit(CLOSE + "\n"))
    start = F.length("context")
    return built.select(
        conversation,
        "example",
        "examples",
        F.concat("context", F.coalesce("reply", F.lit("")), end).alias("text"),
        start.alias("loss_start"),
        (start + F.coalesce(F.length("reply"), F.lit(0))).alias("loss_end"),
    )


def trainable_text(text: str = "text", start: str = "loss_start", end: str = "loss_end") -> Column:
    """The original reply behind an example's loss range."""
    return unescape(F.substring(text, F.col(start) + 1, F.col(end) - F.col(start)))


def parse_turns(text: str | Column) -> Column:
    """Read a formatted text back: an array of (role, text), unescaped."""
    segments = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda s: s != "")

    def turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        body = F.substring(segment, F.length(role) + 2, F.length(segment))
        return F.struct(F.url_decode(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))).alias("role"), unescape(body).alias("text"))

    return F.transform(segments, turn)


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Read formatted examples back into one row per conversation, to prove that nothing was lost:
    turns with a digest of their roles and texts, the trained text with its digest, and the
    characters written."""
    last = F.col("example") == F.col("examples") - 1
    read = examples.select(
        conversation,
        F.struct("example", trainable_text().alias("reply")).alias("loss"),
        F.when(last, F.col("text")).alias("whole"),
        F.length("text").cast("long").alias("chars"),
    )
    merged = read.groupBy(conversation).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("loss")), lambda x: x.reply), "").alias("loss"),
        F.max("whole").alias("whole"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = merged.select(conversation, "loss", "formatted_chars", parse_turns(F.col("whole")).alias("turns"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
