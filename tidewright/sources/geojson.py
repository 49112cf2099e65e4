"""GeoJSON readers: published feature collections and noisy decoder output.

A malformed document or line becomes a reject row instead of failing the job. Collections are cut into
their features first, so a document may be larger than what can be parsed as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.functions import geometry as G
from tidewright.functions.strict_json import parse_json_strictly
from tidewright.operators.repair import ensure_kernels

RECORD_SEPARATOR = "\u001e"


def _is_object(v: Column) -> Column:
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def scan_collections(files: DataFrame, texts: bool = False) -> DataFrame:
    """What each document in ``(path, content)`` holds: ``path, reason, type, count, features``.

    ``reason`` says why it is no JSON object with a ``features`` array, else it is NULL; ``count`` is the
    length of that array and ``features`` the text of each element, empty unless ``texts`` are wanted.
    Documents are read token by token and never held parsed, so their size is bounded only by that of a
    binary value (2 GB).
    """
    ensure_kernels(files.sparkSession)
    # Exploding one value keeps later filters from calling the kernel again.
    scanned = F.explode(F.array(F.call_function("tw_features", F.col("content"), F.lit(texts))))
    return files.select("path", scanned.alias("_s")).select("path", "_s.*")


def read_geojson(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per feature of each ``.geojson`` file in ``(path, content)`` rows.

    Returns ``(features, rejects)``: features carry ``path, idx, geom_type, bpdas`` and the
    feature itself as variant; rejects list files that are not a JSON object with a
    ``features`` array, with a reason. Each feature is parsed by itself.
    """
    collections = files.filter(F.col("path").endswith(".geojson"))
    texts = scan_collections(collections, texts=True).select("path", F.posexplode("features").alias("idx", "text"))
    parsed = texts.withColumn("feature", F.try_parse_json(F.col("text").cast("string")))
    features = parsed.select(
        "path",
        F.col("idx").cast("int").alias("idx"),
        F.try_variant_get("feature", "$.geometry.type", "string").alias("geom_type"),
        F.try_variant_get("feature", "$.properties.bpdas", "string").alias("bpdas"),
        "feature",
    )
    return features, scan_collections(collections).filter(F.col("reason").isNotNull()).select("path", "reason")


def feature_geometry(doc: Column) -> Column:
    """The geometry of a parsed Feature as the library's geometry struct; no coordinates when they
    do not have the nesting of their type, or for a collection of geometries."""

    def coordinates(nesting: str) -> Column:
        return F.try_variant_get(doc, "$.geometry.coordinates", nesting)

    vertex, line, rings = "array<double>", "array<array<double>>", "array<array<array<double>>>"
    kind = F.try_variant_get(doc, "$.geometry.type", "string")
    coords = (
        F.when(kind == "Point", F.array(F.array(F.array(coordinates(vertex)))))
        .when(kind.isin("MultiPoint", "LineString"), F.array(F.array(coordinates(line))))
        .when(kind.isin("MultiLineString", "Polygon"), F.array(coordinates(rings)))
        .when(kind == "MultiPolygon", coordinates(f"array<{rings}>"))
    )
    nothing = F.lit(None).cast("array<string>")
    return F.struct(kind.alias("type"), coords.alias("coords"), nothing.alias("part_types"))


def read_geojson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line-delimited GeoJSON (one Feature per line) as text rows; splits across tasks."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def clean_line(line: Column) -> Column:
    """Strip surrounding white space, a leading record separator and one trailing comma."""
    s = F.regexp_replace(line, r"^[\s\x{1e}]+|[\s\x{1e}]+$", "")
    s = F.regexp_replace(s, r",$", "")
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def salvage_features(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recover Feature lines from decoder output ``(line_id, year, theme, line)``.

    Returns ``(features, rejects)``. A line is a feature when, cleaned, it parses as a JSON
    object of type 'Feature' with a geometry object. Lines mentioning ``"Feature"`` that are
    not such an object are rejects; everything else is noise and dropped.
    """

    def is_feature(doc: Column) -> Column:
        geometry = F.try_variant_get(doc, "$.geometry", "variant")
        named = F.coalesce(F.try_variant_get(doc, "$.type", "string") == "Feature", F.lit(False))
        return _is_object(doc) & named & _is_object(geometry)

    doc = parse_json_strictly(clean_line(F.col("line")))
    # Bound once: the filters below take in the parsing, which would run for every mention of ``doc``.
    marked = lines.withColumn("doc", doc).withColumn("_feature", G._bind(F.col("doc"), is_feature))
    features = marked.filter("_feature").select(
        "line_id",
        "year",
        "theme",
        F.try_variant_get("doc", "$.geometry.type", "string").alias("geom_type"),
        F.try_variant_get("doc", "$.properties.ogc_fid", "bigint").alias("ogc_fid"),
        F.try_variant_get("doc", "$.properties.bpdas", "string").alias("bpdas"),
        "doc",
    )
    rejects = marked.filter(~F.col("_feature") & F.col("line").contains('"Feature"')).select(
        "line_id", "year", "theme", "line"
    )
    return features, rejects
