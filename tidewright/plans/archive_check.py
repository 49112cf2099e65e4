"""Proving that a year's map tiles can restore the features they were made from.

Past years live on only as map tiles, so a year's tiles are its backup: they must hold every feature with
all its attributes and its shape.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright import schemas
from tidewright.functions import geometry as G
from tidewright.functions import names
from tidewright.operators import tiles as TL
from tidewright.operators.ids import assign_ids
from tidewright.plans.compile import COMPILED_YEAR, nonempty_year_rows
from tidewright.plans.publish import NATIONAL_ZOOMS, attributes
from tidewright.session import run_dir

REPORTED = ("region", "ogc_fid", "bpdas", "prov", "kab", "remark")


def _outline(geometry: str) -> Column:
    """Length of all rings in degrees."""

    def length(ring: Column) -> Column:
        steps = F.zip_with(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, F.greatest(F.size(ring) - 1, F.lit(0))), lambda p, q: F.hypot(F.get(p, 0) - F.get(q, 0), F.get(p, 1) - F.get(q, 1)))
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)

    return F.aggregate(F.flatten(F.col(geometry)["coords"]), F.lit(0.0), lambda total, ring: total + length(ring))


def verify_tile_archive(features: DataFrame, theme: str, year: int, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the tiles of polygonal ``features`` (with a unique ``feature_id``) and restore them.

    Returns ``(restored, damaged)``. ``restored`` has the columns of ``features`` but their geometry, read
    back from the tiles of the highest zoom alone, and ``area`` in square degrees. ``damaged`` lists the
    features that are missing, have other attributes, or whose area is off by more than vertices moved by
    one grid unit explain; self-crossing shapes may be listed, since their area depends on how it is counted.
    """
    layer = names.national_layer(F.lit(theme), F.lit(year))
    drawn = TL.drawn_when_flat(features)
    TL.write_pyramid(TL.tile_fragments(drawn, layer, F.col("feature_id"), *NATIONAL_ZOOMS, attributes(features)), f"{out}/tiles")
    fragments = features.sparkSession.read.parquet(f"{out}/tiles")
    columns = [f for f in features.schema if f.name != "geometry"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    TL.recovered_areas(fragments, NATIONAL_ZOOMS[1]).write.parquet(f"{out}/recovered")
    found = features.sparkSession.read.parquet(f"{out}/recovered")  # both results share it
    restored = found.select(F.from_json("properties", schema).alias("_a"), "area").select("_a.*", "area")

    source = features.select("feature_id", attributes(features).alias("_source"), G.polygon_area("geometry").alias("_area"), _outline("geometry").alias("_outline"))
    both = source.join(found.drop("layer"), "feature_id", "left")
    fault = (
        F.when(F.col("properties").isNull(), F.lit("missing"))
        .when(F.col("properties") != F.col("_source"), F.lit("attributes"))
        .when(F.abs(F.col("area") - F.col("_area")) > TL.GRID_UNIT * F.col("_outline"), F.lit("shape"))
    )
    damaged = both.select("feature_id", fault.alias("fault"), F.col("_area").alias("area_before"), F.col("area").alias("area_after"))
    return restored, damaged.filter(F.col("fault").isNotNull())


def run_verify_tile_archive(spark: SparkSession, root: str, year: int = COMPILED_YEAR, out: str | None = None) -> DataFrame:
    """Restore both themes of the year from their tiles; damaged features are written under ``out``."""
    out = out or run_dir(spark, "tile-archive")
    found = []
    for theme in schemas.THEMES:
        rows = nonempty_year_rows(spark, root, theme, year).filter(G.is_polygonal("geometry"))
        numbered = assign_ids(rows, ["region", "ogc_fid"], id_col="feature_id")
        restored, damaged = verify_tile_archive(numbered, theme, year, f"{out}/{theme}")
        damaged.write.parquet(f"{out}/damaged/theme={theme}")
        found.append(restored.select(F.lit(theme).alias("theme"), *REPORTED, "area"))
    return reduce(DataFrame.unionByName, found)
