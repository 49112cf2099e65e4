"""Runners for the publishing side: file inventory, names, slugs and catalog merges.

Each runner takes a Spark session and the folder holding the project's tables and returns a
lazy DataFrame. Merges commit their result as a new snapshot of the merged table in a fresh
run folder and return the snapshot read back, so the plan never overwrites what it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.functions import names
from tidewright.operators import catalog as C
from tidewright.session import run_dir
from tidewright.sinks.store import SnapshotTable
from tidewright.sources import geojson as gj
from tidewright.sources.artifacts import scan_artifacts
from tidewright.tables import read_table, source_table

COMPILED_YEAR = 2025
FIRST_YEAR = 2019

# Where published downloads and tile archives are served from (parameters of a deployment).
DOWNLOAD_HOST = "https://downloads.example.org"
DOWNLOAD_PREFIX = "mangrove"
TILES_HOST = "https://tiles.example.org"

# Deterministic run time for the registered runs; jobs take ``as_of`` as a parameter.
DEFAULT_AS_OF = dt.datetime(2025, 12, 31, 0, 0, 0)


def _themes():
    return F.array(*[F.lit(t) for t in C.THEMES])


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "artifact_files")


def run_scan_artifacts(spark: SparkSession, root: str) -> DataFrame:
    return scan_artifacts(_files(spark, root))


def run_artifact_matrix(spark: SparkSession, root: str, start: int = FIRST_YEAR, end: int = COMPILED_YEAR) -> DataFrame:
    return C.artifact_matrix(_files(spark, root), C.year_range(spark, start, end))


def run_backfill_candidates(
    spark: SparkSession, root: str, start: int = FIRST_YEAR, end: int = COMPILED_YEAR, force: bool = False
) -> DataFrame:
    matrix = run_artifact_matrix(spark, root, start, end)
    return C.backfill_candidates(matrix, COMPILED_YEAR, force)


def run_validate_exports(spark: SparkSession, root: str) -> DataFrame:
    return C.validate_exports(_files(spark, root))


def source_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows with non-NULL geometry per year and theme, over both source tables."""
    frames = [
        source_table(spark, root, t)
        .filter(F.col("geometry").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("theme", F.lit(t))
        for t in C.THEMES
    ]
    return frames[0].unionByName(frames[1])


def run_dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    return C.dataset_manifest(_files(spark, root), source_row_counts(spark, root))


def run_read_geojson(spark: SparkSession, root: str) -> DataFrame:
    features, _ = gj.read_geojson(_files(spark, root))
    return features.select("path", "idx", "geom_type", "bpdas")


def run_read_geojson_rejects(spark: SparkSession, root: str) -> DataFrame:
    _, rejects = gj.read_geojson(_files(spark, root))
    return rejects


def salvage_decoder_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Salvage features from the decoder output; rejected lines are written under ``out``."""
    out = out or run_dir(spark, "salvage")
    features, rejects = gj.salvage_features(read_table(spark, root, "decoder_lines"))
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    return features


def run_salvage_features(spark: SparkSession, root: str) -> DataFrame:
    return salvage_decoder_lines(spark, root).select("line_id", "year", "theme", "geom_type", "ogc_fid", "bpdas")


def run_slug_lookup(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "existing")
    return C.region_slugs(src, read_table(spark, root, "region_slugs"), "bpdas")


def run_slugify_names(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "existing")
    values = src.select(F.col("bpdas").alias("v")).unionByName(src.select(F.col("namobj").alias("v")))
    return C.slugify_names(values, "v")


def run_artifact_names(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    slugs = read_table(spark, root, "region_slugs").select("slug").distinct()
    rows = slugs.select("slug", F.explode(_themes()).alias("theme")).withColumn("year", F.lit(year))
    theme, y, slug = F.col("theme"), F.col("year"), F.col("slug")
    return rows.select(
        "slug",
        "theme",
        names.dataset_title(theme, y).alias("title"),
        names.layer_name(theme, y).alias("layer_name"),
        names.region_layer(theme, slug, y).alias("region_layer"),
        names.shapefile_name(theme, y).alias("shp_name"),
        names.geodatabase_name(theme, y).alias("gdb_name"),
    )


def download_manifest(rows: DataFrame, md5: str | None = None, size: int | None = None) -> DataFrame:
    """Catalog manifest rows ``(title, rows, md5, size, urls)`` from ``(year, theme, rows)``
    and, when known, ``md5`` and ``size`` columns (otherwise the given stand-ins)."""
    theme, year = F.col("theme"), F.col("year")
    shp = names.shapefile_name(theme, year)
    gdb = names.geodatabase_name(theme, year)
    md5_col = F.col("md5") if "md5" in rows.columns else F.lit(md5)
    size_col = F.col("size") if "size" in rows.columns else F.lit(size).cast("long")
    return rows.select(
        names.dataset_title(theme, year).alias("title"),
        F.col("rows").cast("int").alias("rows"),
        md5_col.alias("md5"),
        size_col.alias("size"),
        names.artifact_url(DOWNLOAD_HOST, DOWNLOAD_PREFIX, year, gdb).alias("gdb_url"),
        names.artifact_url(DOWNLOAD_HOST, DOWNLOAD_PREFIX, year, shp).alias("shp_url"),
        names.tiles_url(TILES_HOST, names.national_layer(theme, year)).alias("map_url"),
    )


def commit_snapshot(
    spark: SparkSession, df: DataFrame, name: str, report_cols: tuple[str, ...] = (), out: str | None = None
) -> DataFrame:
    """Write the merge result ``df`` once to a run folder, commit it without ``report_cols``
    (per-row merge outcomes) as a new snapshot of table ``name``, and return the result."""
    folder = out or run_dir(spark, name)
    df.write.mode("errorifexists").parquet(f"{folder}/{name}-merge")
    result = spark.read.parquet(f"{folder}/{name}-merge")
    SnapshotTable(spark, f"{folder}/{name}").commit(result.drop(*report_cols))
    return result


def run_upsert_layers(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024, 2025), as_of=DEFAULT_AS_OF) -> DataFrame:
    layers = C.year_layers(spark, list(years), TILES_HOST)
    merged = C.upsert_layers(read_table(spark, root, "layer_registry"), layers, as_of.date())
    folder = run_dir(spark, "layer_registry")
    result = commit_snapshot(spark, merged, "layer_registry", ("action",), out=folder)
    action_counts(result).write.mode("errorifexists").parquet(f"{folder}/action-counts")
    return result.select("nama", "type", "action", "public")


def action_counts(merged: DataFrame) -> DataFrame:
    """Layers updated, inserted and left unchanged by a registry merge."""
    return merged.groupBy("action").agg(F.count(F.lit(1)).alias("layers"))
