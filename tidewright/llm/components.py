"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewright.llm.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is connected with.

    Nodes that are the smallest of their component, or stand in no edge, are left out. Edges are
    rewired in rounds: first every larger neighbour of a node, then every smaller one, is tied to
    the smallest node next to it, until the table is a set of stars. The number of rounds grows
    with the logarithm of the longest path. A node's neighbours are never gathered in one row.
    """
    start = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u != v").distinct()
    pairs, before = stored(start, "edges"), None
    while True:
        state = tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = pairs.union(pairs.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        pairs = stored(small.distinct(), "edges")
