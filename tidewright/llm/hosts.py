"""Quality rules at host level.

Each document is measured against fixed rules. Failures are then summed by host, and a host's
failure rate is shrunk towards the rate of all hosts with a beta prior fitted to them, so a host
with three documents is not judged on those three alone. Hosts that are surely much worse than all
the others together lose their remaining documents as well.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.llm.storage import stored
from tidewright.llm.text import NOT_SPACE, Texts, Words, annotate, byte_class, mix, span_hashes

SYMBOLS = byte_class(b"#*$%&|<>")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host is dropped when its odds of failure are surely more than this many times those of the other hosts.
MAX_ODDS_RATIO = 3.0
# How sure: standard deviations between a host's shrunk rate and the lowest rate that it is given credit for.
CERTAINTY = 3.0
# Bounds on the strength of the prior, in documents, for hosts that hardly differ or differ wildly.
PRIOR_STRENGTH = (2.0, 1000.0)

MEASURES = {k: T.LongType() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Positions of all keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    return order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(keys) else order


def _measure(part: pa.RecordBatch, texts: Texts) -> dict:
    data = texts.data
    solid = NOT_SPACE[data]
    words = Words(texts, lower=False)
    salt = mix(np.arange(len(texts), dtype=np.uint64))  # keeps equal runs of different texts apart

    starts, ends = texts.runs(data != 0x0A)
    seen = np.concatenate(([0], np.cumsum(solid)))
    spoken = seen[ends] > seen[starts]
    starts, ends = starts[spoken], ends[spoken]
    line_text = texts.owner(starts)
    _, first = np.unique(span_hashes(data, starts, ends) ^ salt[line_text], return_index=True)

    at, hashes = words.windows(3)
    repeated = np.zeros(len(words.hashes), bool)
    twice = at[_repeats(hashes ^ salt[words.text[at]])]
    for k in range(3):
        repeated[twice + k] = True

    n = len(texts)
    return {
        "n_words": words.counts,
        "word_chars": texts.per_text(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[first], minlength=n),
        "n_repeat_words": np.bincount(words.text[repeated], minlength=n),
    }


def measure_texts(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add the measures of each whole text, and ``base_failed``.

    ``word_chars`` counts the characters in words, ``n_symbols`` those of ``# * $ % & | < >``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside any three-word window that the text holds at least twice. A text fails with fewer than
    50 words or with more than half of its words in repeated windows; null counts as empty.
    """
    measured = annotate(documents, text, [c for c in keep if c != "base_failed"], MEASURES, lambda: _measure)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, host: str, max_odds_ratio: float = MAX_ODDS_RATIO) -> DataFrame:
    """One row per host: documents, failures, shrunk failure ``rate``, and ``rejected``.

    The prior is Beta(m s, (1 - m) s): m is the failure rate of all documents, and the strength s
    follows from how much the hosts' rates spread beyond chance. A host is rejected if even a rate
    three standard deviations below its own has odds over ``max_odds_ratio`` times those of all other
    hosts together; odds judge alike whether few or most documents fail. A single host has no others
    to be worse than and stays. A null host counts as the empty name.
    """
    hosts = measured.groupBy(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")
    )
    prior = _prior(hosts)
    weight = F.col("documents") + prior.strength
    rate = (F.col("failures") + prior.mean * prior.strength) / weight
    low = rate - CERTAINTY * F.sqrt(rate * (1 - rate) / (weight + 1))
    others = prior.documents - F.col("documents")
    # One failure and one success more, so that other hosts without any failure still have odds.
    rest = (prior.failures - F.col("failures") + 1) / (others + 2)
    rejected = (others > 0) & (low * (1 - rest) > max_odds_ratio * rest * (1 - low))
    return hosts.select("host", "documents", "failures", rate.alias("rate"), rejected.alias("rejected"))


class Prior(NamedTuple):
    """Mean and strength of the beta prior, and the totals over all hosts."""

    mean: float
    strength: float
    documents: int
    failures: int


def _prior(hosts: DataFrame) -> Prior:
    """The beta prior, by the method of moments over all hosts."""
    sums = hosts.agg(
        F.count(F.lit(1)).alias("hosts"),
        F.sum("documents").alias("documents"),
        F.sum("failures").alias("failures"),
        F.sum(F.col("failures") * F.col("failures") / F.col("documents")).alias("squares"),
    ).first()
    if not sums.documents:
        return Prior(0.0, PRIOR_STRENGTH[0], 0, 0)
    mean = sums.failures / sums.documents
    noise = mean * (1 - mean)  # the variance of one document's outcome by chance alone
    spread = sums.squares - sums.documents * mean**2 - (sums.hosts - 1) * noise
    excess = spread / max(1, sums.documents - sums.hosts)
    strength = noise / excess - 1 if excess > 0 else PRIOR_STRENGTH[1]
    strength = min(PRIOR_STRENGTH[1], max(PRIOR_STRENGTH[0], strength))
    return Prior(mean, strength, sums.documents, sums.failures)


def apply_host_rules(documents: DataFrame, keep: list[str], host: str = "source", text: str = "text", max_odds_ratio: float = MAX_ODDS_RATIO) -> DataFrame:
    """Measures of each document, ``kept`` (false if its own text fails or its host is rejected) and
    the shrunk failure rate of its host, ``host_rate``.

    One row per input row, with the columns named in ``keep`` (except those it computes). An empty
    table gives an empty result.
    """
    boxed = documents.select(
        F.struct(*[f"`{c}`" for c in keep]).alias("row"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.col(text).cast("string").alias("text"),
    )
    measured = stored(measure_texts(boxed, ["row", "host"]), "host-rules")
    verdicts = host_verdicts(measured, "host", max_odds_ratio).select("host", "rejected", F.col("rate").alias("host_rate"))
    joined = measured.join(verdicts, "host")
    names = [c for c in keep if c not in (*MEASURES, "base_failed", "kept", "host_rate")]
    kept = ~F.col("base_failed") & ~F.col("rejected")
    return joined.select(*[F.col(f"row.`{c}`") for c in names], *MEASURES, "base_failed", kept.alias("kept"), "host_rate")
