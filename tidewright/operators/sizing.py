"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join may broadcast; bigger sides are shuffled.
BROADCAST_ROW_LIMIT = 200_000
# Largest side, in bytes of its rows' JSON text (a close proxy for their size), that a join
# may broadcast; text columns of unbounded length can make few rows large.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows and ``max_bytes``.

    The probe is exact but bounded in cost: it reads at most ``max_rows + 1`` rows. Above
    either limit the DataFrame is returned unmarked and the join shuffles (AQE may still
    switch to a broadcast at run time when it measures the side as small).
    """
    row_bytes = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(row_bytes).alias("b")).first()
    small = probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


# Inputs read in fewer splits than this may be spread; larger ones already run wide enough.
SPREAD_BELOW = 64
# A narrow input is spread over at most this many partitions per split it was read in.
SPREAD_FACTOR = 16


def spread_if_narrow(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` when it arrives in only a few partitions (a table stored in a few
    large files or row groups), so CPU-heavy row expressions (geometry keys, clipping,
    checklist parsing) run on every core instead of a handful.

    Spreads only inputs read in fewer than ``min(parallelism, SPREAD_BELOW)`` splits, to at
    most ``SPREAD_FACTOR`` partitions per split: a table read in many splits, as large tables
    are on a cluster, is returned as it is and costs no shuffle. Filters and column pruning
    still reach the scan.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    try:
        n = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access plan the scan as they read it
        return df
    if n >= min(target, SPREAD_BELOW):
        return df
    return df.repartition(min(target, n * SPREAD_FACTOR))


def clustered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rebalance ``df`` on ``keys`` before a write partitioned by ``keys``: rows of one key
    value go to the same tasks, so each partition folder gets few files, and with adaptive
    execution a key holding a large share of the rows is split over several tasks while small
    ones are merged, so files are neither tiny nor unbounded. Unlike a range repartition it
    needs no sampling pass, so the input is computed once."""
    return df.hint("rebalance", *keys)
