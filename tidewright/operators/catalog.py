"""Published-artifact inventory and the catalog and layer-registry merges.

Catalog and registry tables are small dimension tables; the merges are written as joins that
produce the whole table after the merge, which the caller commits as a new snapshot (a
Parquet table cannot be updated in place, and a plan must not overwrite the path it reads).
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.functions import names
from tidewright.functions.slug import lookup_key, slugify
from tidewright.operators.sizing import broadcast_if_small
from tidewright.sources.artifacts import scan_artifacts
from tidewright.sources.geojson import scan_collections

THEMES = ("existing", "potensi")

# File kinds that count as a published artifact: (flag prefix, folder, required suffix).
ARTIFACT_KINDS = (("pmtiles", "tiles", ".pmtiles"), ("shp", "shp", ".zip"), ("gdb", "gdb", ".gdb.zip"))

# Smallest zipped Shapefile bundle that can hold a feature.
MIN_BUNDLE_BYTES = 1000


def artifact_matrix(files: DataFrame, years: DataFrame) -> DataFrame:
    """Six presence flags per year of ``years`` (a one-column ``year`` DataFrame)."""
    scanned = scan_artifacts(files)
    flags = []
    for prefix, folder, suffix in ARTIFACT_KINDS:
        for theme in THEMES:
            hit = (F.col("theme") == theme) & (F.col("format") == folder) & F.col("path").endswith(suffix)
            flags.append(F.bool_or(hit).alias(f"{prefix}_{theme}"))
    per_year = scanned.groupBy("year").agg(*flags)
    out = years.join(per_year, "year", "left")
    flag_names = [f"{p}_{t}" for p, _, _ in ARTIFACT_KINDS for t in THEMES]
    cols = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flag_names]
    return out.select(F.col("year").cast("int").alias("year"), *cols)


def year_range(spark, start: int, end: int) -> DataFrame:
    return spark.range(start, end + 1).select(F.col("id").cast("int").alias("year"))


def backfill_status(matrix: DataFrame, policy: str, compiled_year: int, force: bool = False) -> Column:
    """Class of a year under ``policy``: 'complete', 'convert', 'no_tiles' or 'skipped'."""
    tiles_e, tiles_p = F.col("pmtiles_existing"), F.col("pmtiles_potensi")
    shp_e, shp_p = F.col("shp_existing"), F.col("shp_potensi")
    gdb_e, gdb_p = F.col("gdb_existing"), F.col("gdb_potensi")
    if policy == "any":
        return (
            F.when(~(tiles_e | tiles_p), F.lit("no_tiles"))
            .when(F.lit(not force) & shp_e & shp_p & gdb_e & gdb_p, F.lit("complete"))
            .otherwise(F.lit("convert"))
        )
    if policy == "both":
        return (
            F.when(F.col("year") == compiled_year, F.lit("skipped"))
            .when(F.lit(not force) & shp_e & shp_p, F.lit("complete"))
            .when(~(tiles_e & tiles_p), F.lit("no_tiles"))
            .otherwise(F.lit("convert"))
        )
    raise ValueError(f"unknown backfill policy {policy!r}")


def backfill_candidates(matrix: DataFrame, compiled_year: int, force: bool = False) -> DataFrame:
    """Both policies' classes for every year of the artifact matrix."""
    return matrix.select(
        "year",
        backfill_status(matrix, "any", compiled_year, force).alias("any_status"),
        backfill_status(matrix, "both", compiled_year, force).alias("both_status"),
    )


_ZIP_CHECK = T.StructType(
    [T.StructField("opens", T.BooleanType()), T.StructField("has_members", T.BooleanType())]
)


@F.pandas_udf(_ZIP_CHECK)
def inspect_zip(content: pd.Series) -> pd.DataFrame:
    """Whether each blob opens as a zip and holds ``.shp``, ``.shx`` and ``.dbf`` members."""
    opens, members = [], []
    for blob in content:
        try:
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                ext = {n.lower().rsplit(".", 1)[-1] for n in zf.namelist() if "." in n}
            opens.append(True)
            members.append({"shp", "shx", "dbf"} <= ext)
        except (zipfile.BadZipFile, ValueError, TypeError, OSError):
            opens.append(False)
            members.append(False)
    return pd.DataFrame({"opens": opens, "has_members": members})


def validate_exports(files: DataFrame) -> DataFrame:
    """One verdict per GeoJSON file and per zipped bundle (geodatabase zips excluded)."""
    geo = scan_collections(files.filter(F.col("path").endswith(".geojson")))
    is_fc = F.col("reason").isNull() & F.coalesce(F.col("type") == "FeatureCollection", F.lit(False))
    n = F.when(is_fc, F.col("count")).otherwise(F.lit(0))
    geo_reason = F.when(~is_fc, F.lit("parse")).when(n == 0, F.lit("empty")).otherwise(F.lit("ok"))
    geo_out = geo.select(
        "path",
        F.lit("geojson").alias("kind"),
        (geo_reason == "ok").alias("valid"),
        n.cast("long").alias("features"),
        geo_reason.alias("reason"),
    )
    zips = files.filter(F.col("path").endswith(".zip") & ~F.col("path").endswith(".gdb.zip"))
    checked = zips.select("path", "length", inspect_zip("content").alias("z"))
    zip_reason = (
        F.when(F.col("length") < MIN_BUNDLE_BYTES, F.lit("small"))
        .when(~F.col("z.opens"), F.lit("not_zip"))
        .when(~F.col("z.has_members"), F.lit("missing_member"))
        .otherwise(F.lit("ok"))
    )
    zip_out = checked.select(
        "path",
        F.lit("zip").alias("kind"),
        (zip_reason == "ok").alias("valid"),
        F.lit(None).cast("long").alias("features"),
        zip_reason.alias("reason"),
    )
    return geo_out.unionByName(zip_out)


def bundle_digest(files: DataFrame) -> DataFrame:
    """Per year and theme: number, total size and digest of the Shapefile zips.

    One file's digest is its MD5; several files hash to the MD5 of their lower-case hex MD5s
    concatenated in path order. Only hashes and paths are collected per group.
    """
    scanned = scan_artifacts(files).filter((F.col("format") == "shp") & F.col("path").endswith(".zip"))
    with_md5 = scanned.join(files.select("path", F.md5("content").alias("md5")), "path")
    grouped = with_md5.groupBy("year", "theme").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("size"),
        F.array_sort(F.collect_list(F.struct("path", "md5"))).alias("_h"),
    )
    joined = F.array_join(F.transform("_h", lambda h: h["md5"]), "")
    digest = F.when(F.col("files") == 1, F.get(F.col("_h"), 0)["md5"]).otherwise(F.md5(joined))
    return grouped.select("year", "theme", "files", F.col("size").cast("long").alias("size"), digest.alias("md5"))


def dataset_manifest(files: DataFrame, row_counts: DataFrame) -> DataFrame:
    """Digest of each theme-year's downloads joined to its row count ``(year, theme, rows)``."""
    digest = bundle_digest(files)
    return digest.join(row_counts, ["year", "theme"], "left").select(
        "year", "theme", "files", "size", "md5", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


CATALOG_UPDATE = ("rows", "md5", "size", "gdb_url", "shp_url", "map_url")


def _one_per_title(manifest: DataFrame) -> DataFrame:
    return manifest.dropDuplicates(["title"])


def update_catalog(catalog: DataFrame, manifest: DataFrame, as_of) -> DataFrame:
    """Update-only merge on exact ``title``; unknown manifest titles are ignored.

    ``manifest`` carries ``title`` and the columns in ``CATALOG_UPDATE``.
    """
    m = _one_per_title(manifest).select("title", *[F.col(c).alias(f"_m_{c}") for c in CATALOG_UPDATE])
    joined = catalog.join(broadcast_if_small(m.withColumn("_matched", F.lit(True))), "title", "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    out = []
    for field in catalog.schema.fields:
        c = field.name
        if c in CATALOG_UPDATE:
            out.append(F.when(hit, F.col(f"_m_{c}").cast(field.dataType)).otherwise(F.col(c)).alias(c))
        elif c == "date_created":
            out.append(F.when(hit, F.lit(as_of).cast(field.dataType)).otherwise(F.col(c)).alias(c))
        elif c == "process":
            out.append(F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def upsert_catalog(catalog: DataFrame, manifest: DataFrame, as_of) -> DataFrame:
    """As :func:`update_catalog`, and insert titles the catalog lacks with fresh ids above
    the current maximum. Adds ``inserted``. A rerun over its own output inserts nothing."""
    updated = update_catalog(catalog, manifest, as_of).withColumn("inserted", F.lit(False))
    m = _one_per_title(manifest)
    new = m.join(catalog.select("title").distinct(), "title", "left_anti")
    top = catalog.agg(F.max("id")).first()[0] or 0
    # The manifest has one row per theme and year, so numbering its unknown titles in one
    # window is bounded work.
    numbered = new.withColumn("id", (F.lit(top) + F.row_number().over(Window.orderBy("title"))).cast("long"))
    cols = []
    for field in catalog.schema.fields:
        c = field.name
        if c == "id" or c == "title" or c in CATALOG_UPDATE:
            cols.append(F.col(c).cast(field.dataType).alias(c))
        elif c == "date_created":
            cols.append(F.lit(as_of).cast(field.dataType).alias(c))
        elif c == "process":
            cols.append(F.lit(False).alias(c))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(c))
    inserted = numbered.select(*cols, F.lit(True).alias("inserted"))
    return updated.unionByName(inserted)


def layer_descriptor(url: Column, name: Column, minzoom: Column, maxzoom: Column) -> Column:
    """The registry's JSON descriptor of a vector-tile layer."""
    return F.to_json(
        F.struct(
            url.alias("url"),
            F.lit("VectorTiles").alias("format"),
            maxzoom.cast("string").alias("maxzoom"),
            minzoom.cast("string").alias("minzoom"),
            name.alias("name"),
        )
    )


def upsert_layers(registry: DataFrame, layers: DataFrame, as_of) -> DataFrame:
    """Register tile layers ``(nama, url, minzoom, maxzoom, description)``.

    A registry row of type 'layers' whose ``nama`` equals a layer name exactly gets a new
    descriptor, date and description; names without such a row are inserted with fresh ids.
    Adds ``action``: 'updated', 'inserted' or 'unchanged'.
    """
    lay = layers.dropDuplicates(["nama"]).select(
        "nama",
        layer_descriptor(F.col("url"), F.col("nama"), F.col("minzoom"), F.col("maxzoom")).alias("_desc"),
        F.col("description").alias("_descr"),
    )
    small = broadcast_if_small(lay.withColumn("_hit", F.lit(True)))
    joined = registry.join(small, "nama", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("type") == "layers")
    out = []
    for field in registry.schema.fields:
        c = field.name
        if c == "layer":
            out.append(F.when(hit, F.col("_desc")).otherwise(F.col(c)).alias(c))
        elif c == "date_created":
            out.append(F.when(hit, F.lit(as_of).cast(field.dataType)).otherwise(F.col(c)).alias(c))
        elif c == "description":
            out.append(F.when(hit, F.col("_descr")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    updated = joined.select(*out, F.when(hit, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"))
    present = registry.filter(F.col("type") == "layers").select("nama").distinct()
    new = lay.join(present, "nama", "left_anti")
    top = registry.agg(F.max("id")).first()[0] or 0
    # One row per layer to register (two themes per year): a bounded window.
    numbered = new.withColumn("id", (F.lit(top) + F.row_number().over(Window.orderBy("nama"))).cast("long"))
    defaults = {
        "layer": F.col("_desc"),
        "style": F.lit("{}"),
        "public": F.lit(True),
        "date_created": F.lit(as_of),
        "description": F.col("_descr"),
        "owner": F.lit(""),
        "nama": F.col("nama"),
        "avatar": F.lit(None),
        "fields": F.lit("{}"),
        "status": F.lit("active"),
        "immortal": F.lit(False),
        "type": F.lit("layers"),
        "id": F.col("id"),
    }
    ins_cols = [
        defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in registry.schema.fields
    ]
    inserted = numbered.select(*ins_cols, F.lit("inserted").alias("action"))
    return updated.unionByName(inserted)


def year_layers(spark, years: list[int], tiles_host: str, minzoom: int = 0, maxzoom: int = 14) -> DataFrame:
    """The national layers of ``years`` for both themes, named and addressed by convention."""
    rows = spark.createDataFrame([(y, t) for y in years for t in THEMES], "year int, theme string")
    layer = names.national_layer(F.col("theme"), F.col("year"))
    name = names.layer_name(F.col("theme"), F.col("year"))
    return rows.select(
        name.alias("nama"),
        names.tiles_url(tiles_host, layer).alias("url"),
        F.lit(minzoom).alias("minzoom"),
        F.lit(maxzoom).alias("maxzoom"),
        name.alias("description"),
    )


def slugify_names(values: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` with their slugs (the fold UDF sees each once)."""
    distinct = values.select(F.col(col).alias("name")).filter(F.col("name").isNotNull()).distinct()
    return distinct.select("name", slugify(F.col("name")).alias("slug"))


def region_slugs(names_df: DataFrame, slug_table: DataFrame, col: str = "bpdas") -> DataFrame:
    """Slug of each distinct non-blank name: the slug table's entry for its lookup key, else
    the computed slug."""
    distinct = (
        names_df.select(F.col(col).alias(col))
        .filter(F.col(col).isNotNull() & (F.trim(F.col(col)) != ""))
        .distinct()
    )
    keyed = distinct.withColumn("_key", lookup_key(F.col(col)))
    table = broadcast_if_small(slug_table.select(F.col("key").alias("_key"), F.col("slug").alias("_slug")))
    joined = keyed.join(table, "_key", "left")
    return joined.select(col, F.coalesce(F.col("_slug"), slugify(F.col(col))).alias("slug"))
