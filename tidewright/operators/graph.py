"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewright.session import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node ``first`` that the links ``a``, ``b`` connect it with.

    The smallest node of a group and nodes without links are left out. Each round ties every node's
    larger neighbours, then its smaller ones, to its smallest neighbour. The number of rounds grows
    with the logarithm of the longest path, and no node's neighbours are gathered in one row.
    """
    pairs = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("first")).filter("node != first").distinct(), "links")
    mark = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "first"))).first()
        if state == mark:
            return pairs
        mark = state
        both = pairs.union(pairs.select("first", "node"))
        lowest = both.groupBy("node").agg(F.min("first").alias("low"))
        up = both.join(lowest, "node").filter("first > node").select(F.col("first").alias("node"), F.least("node", "low").alias("first")).distinct()
        lowest = up.groupBy("node").agg(F.min("first").alias("low"))
        tied = F.when(F.col("first") == F.col("low"), F.col("node")).otherwise(F.col("first"))
        pairs = stored(up.join(lowest, "node").select(tied.alias("node"), F.col("low").alias("first")).distinct(), "links")
