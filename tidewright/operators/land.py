"""What polygons have in common: overlaps, contacts and the land that several of them cover.

Polygons are cut along the cells of a quadtree and meet there, cell by cell. A cell crowded with
pieces that are small against it is split into its sixteen cells two levels down, and so on. A polygon
over half the country is thus never compared as a whole, and a crowded bay gets as many tasks as it
needs. Pieces that fill their cell are not split: they do overlap, and smaller cells would not help. Polygons with the same outline are compared once, however often they are
filed.

A *piece* is a polygon, or the part of one in a cell, in the binary form of the geometry kernels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewright.operators.repair import ensure_kernels
from tidewright.session import stored

# Levels of the quadtree: cells of 1 degree, and of about 14 metres.
COARSEST, FINEST, STEP = 11, 23, 2
# Most small pieces that a cell may hold before it is split, and most pieces united at once. A piece is
# small if its sides are at most this share of the cell's.
CROWDED, SMALL = 256, 0.25


def kernel(name: str, *arguments: Column | str) -> Column:
    return F.call_function(f"tw_{name}", *[F.col(a) if isinstance(a, str) else a for a in arguments])


def with_pieces(features: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace ``geometry`` by ``piece``, which is NULL unless it is a non-empty Polygon or MultiPolygon
    that is valid under the simple-features rules. Z is ignored."""
    ensure_kernels(features.sparkSession)
    return features.withColumn("piece", kernel("piece", geometry)).drop(geometry)


def deal(pieces: DataFrame, by: list[str], outline: bool = False, crowded: int = CROWDED) -> DataFrame:
    """Cut each ``piece`` into cells; ``cell`` and the bounds ``min_x`` to ``max_y`` are added.

    A cell with more than ``crowded`` small pieces of one group ``by``, and fewer large ones, is split
    unless it is one of the ``FINEST``. All groups use the same cells. With ``outline``, pieces that only touch a cell are dealt to it too.
    """
    kept = [c for c in pieces.columns if c != "piece"]

    def cut(rows: DataFrame, cell: Column, levels: int) -> DataFrame:
        dealt = F.explode(kernel("deal", F.col("piece"), cell, F.lit(levels), F.lit(outline)))
        return rows.select(*kept, dealt.alias("_d")).select(*kept, "_d.*")

    dealt = stored(cut(pieces, F.lit(None).cast("long"), COARSEST), "cells")
    done = None
    for level in range(COARSEST, FINEST, STEP):
        side = SMALL * 2048 / 2**level
        small = F.count_if(F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")) <= side)
        sizes = dealt.groupBy("cell", *by).agg(small.alias("small"), F.count(F.lit(1)).alias("n"))
        full = stored(sizes.filter((F.col("small") > crowded) & (2 * F.col("small") > F.col("n"))).select("cell").distinct(), "crowded")
        if full.isEmpty():
            break
        calm = dealt.join(full, "cell", "left_anti")
        done = calm if done is None else done.unionByName(calm)
        dealt = stored(cut(dealt.join(full, "cell", "left_semi"), F.col("cell"), STEP), "cells")
    return dealt if done is None else done.unionByName(dealt)


def neighbours(dealt: DataFrame, node: str, same: list[str] = []) -> DataFrame:
    """Pairs of pieces in one cell with bounds that meet: ``a``, ``b`` (a < b), ``piece_a``, ``piece_b``."""
    columns = ["cell", *same, node, "piece", "min_x", "min_y", "max_x", "max_y"]
    left = dealt.select(*[F.col(c).alias(c if c in ("cell", *same) else f"{c}_a") for c in columns])
    right = dealt.select(*[F.col(c).alias(c if c in ("cell", *same) else f"{c}_b") for c in columns])
    meet = F.expr("min_x_a <= max_x_b AND min_x_b <= max_x_a AND min_y_a <= max_y_b AND min_y_b <= max_y_a")
    paired = left.join(right, ["cell", *same]).filter((F.col(f"{node}_a") < F.col(f"{node}_b")) & meet)
    return paired.select("cell", *same, F.col(f"{node}_a").alias("a"), F.col(f"{node}_b").alias("b"), "piece_a", "piece_b")


def touching(shapes: DataFrame, node: str, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all shapes which share at least a point: area, edge or corner.

    Shapes with the same piece in a cell are linked to the first of them, and it alone is compared.
    """
    dealt = deal(shapes.select(node, "piece"), [], True, crowded)
    dealt = dealt.withColumn("first", F.min(node).over(Window.partitionBy("cell", "piece")))
    alike = dealt.filter(F.col(node) != F.col("first")).select(F.col("first").alias("a"), F.col(node).alias("b"))
    pairs = neighbours(dealt.filter(F.col(node) == F.col("first")), node)
    return alike.union(pairs.filter(kernel("touch", "piece_a", "piece_b")).select("a", "b")).distinct()


def overlapping(shapes: DataFrame, node: str, same: list[str] = [], crowded: int = CROWDED) -> DataFrame:
    """Pairs ``a``, ``b`` of shapes with land in common, equal in the columns ``same``, and its size as
    ``hectares`` on the sphere and ``square_degrees``."""
    pairs = neighbours(deal(shapes.select(node, *same, "piece"), same, crowded=crowded), node, same)
    common = pairs.select(*same, "a", "b", kernel("common", "piece_a", "piece_b").alias("common")).filter("common IS NOT NULL")
    return common.groupBy(*same, "a", "b").agg(
        F.sum(kernel("hectares", "common")).alias("hectares"), F.sum(kernel("square_degrees", "common")).alias("square_degrees")
    )


def cover(dealt: DataFrame, by: list[str], crowded: int = CROWDED) -> DataFrame:
    """The land in at least one piece, per group ``by`` and cell, as one ``piece``.

    Equal pieces count once. The pieces of a crowded cell are united in shares of at
    most about ``crowded`` pieces before the shares are.
    """
    keys = ["cell", *by]
    different = dealt.select(*keys, "piece").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    shares = different.withColumn("share", F.pmod(F.xxhash64("piece"), F.ceil(size / crowded)))
    united = shares.groupBy(*keys, "share").agg(kernel("union", F.collect_list("piece")).alias("piece"))
    return united.groupBy(*keys).agg(kernel("union", F.collect_list("piece")).alias("piece")).filter("piece IS NOT NULL")


def numbered_shapes(features: DataFrame, same: list[str] = []) -> tuple[DataFrame, DataFrame]:
    """Different outlines, each with a number ``shape``, and the features with the number of theirs.

    ``features`` have a ``piece``; the second table has their other columns. Outlines are told apart
    within the columns ``same``.
    """
    key = F.sha2("piece", 256)
    marked = features.withColumn("outline", key)
    shapes = marked.groupBy("outline", *same).agg(F.any_value("piece").alias("piece"))
    shapes = stored(shapes.withColumn("shape", F.monotonically_increasing_id()), "shapes")
    members = marked.drop("piece").join(shapes.select("outline", "shape", *same), ["outline", *same]).drop("outline")
    return shapes.drop("outline"), stored(members, "members")
