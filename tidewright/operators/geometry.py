"""Row-local geometry operators: dropping, normalising, keying and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewright.functions import geometry as G


class NoFeaturesLeft(RuntimeError):
    """Raised when a step that must keep at least one feature keeps none."""


def drop_missing_geometry(df: DataFrame, drop_empty: bool = False, col: str = "geometry") -> DataFrame:
    """Drop NULL geometry; with ``drop_empty`` also geometry without vertices, and fail when
    nothing is left (checked with a one-row probe, not a full count)."""
    kept = df.filter(F.col(col).isNotNull())
    if drop_empty:
        kept = kept.filter(G.vertex_count(col) > 0)
        if kept.isEmpty():
            raise NoFeaturesLeft("no feature with a non-empty geometry remains")
    return kept


def normalize_geometry(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Make every geometry a 2D Multi geometry (idempotent)."""
    return df.withColumn(col, G.to_multi_2d(col))


def geometry_keys(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Add ``exact_key`` (spelling identity) and ``shape_key`` (2D point-set identity)."""
    return df.withColumn("exact_key", G.exact_key(col)).withColumn("shape_key", G.shape_key(col))


def geometry_profile(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Per geometry type as spelled ('NULL' for NULL geometry): rows, empty rows, polygonal."""
    t = F.coalesce(F.col(col)["type"], F.lit("NULL"))
    return (
        df.select(t.alias("geom_type"), G.is_empty(col).alias("_empty"))
        .groupBy("geom_type")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("_empty").alias("empty"))
        .withColumn("polygonal", F.col("geom_type").isin(*G.POLYGONAL))
    )


def stamp_region(df: DataFrame) -> DataFrame:
    """Overwrite ``bpdas`` with the name of the source region the row came from."""
    return df.withColumn("bpdas", F.col("region"))
