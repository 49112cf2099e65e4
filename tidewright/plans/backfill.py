"""The backfill job: publish downloads of past years that have tile pyramids but no downloads.

1. Class each year from the file listing (the published files plus what earlier runs of this
   job wrote): 'complete' when both themes have Shapefile downloads, else 'no_tiles' unless
   both themes have tile archives, else 'convert'. A rerun therefore skips finished years.
2. For each year to convert, in its own Spark job so that one failing year does not stop
   the others: recover each theme's features from the decoded pyramid at its highest zoom
   (fragments regrouped by feature id), make them valid polygons (the zero-width buffer also
   dissolves the clipped pieces into one shape), write zipped Shapefile bundles into a new folder
   and validate them.
3. Release the year: only when all its bundles are sound and hold every feature does the pointer
   file switch to the new folder. A year that failed half-way leaves what was released before it.
4. Upsert the catalog with the released years.

:func:`rebuild_downloads` publishes in the same way from the lines of a tile decoder, for years
that may have downloads already.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewright.functions import geometry as G
from tidewright.functions import names
from tidewright.operators import catalog as C
from tidewright.operators import export as X
from tidewright.operators import repair as R
from tidewright.operators import tiles as TL
from tidewright.plans import catalog as catalog_plan
from tidewright.plans.catalog import COMPILED_YEAR
from tidewright.plans.publish import write_bundles
from tidewright.session import run_dir
from tidewright.sinks.store import SnapshotTable, read_pointer, switch_pointer
from tidewright.sources.artifacts import scan_artifacts
from tidewright.sources.geojson import feature_geometry, salvage_features
from tidewright.tables import read_table

THEMES = C.THEMES


def year_actions(
    files: DataFrame, spark: SparkSession, start: int, end: int, policy: str = "both", force: bool = False
) -> DataFrame:
    """``(year, action)`` for ``start..end`` under a policy of :func:`~tidewright.operators.catalog.backfill_status`."""
    matrix = C.artifact_matrix(files, C.year_range(spark, start, end))
    return matrix.select("year", C.backfill_status(matrix, policy, COMPILED_YEAR, force).alias("action"))


def recovered_features(fragments: DataFrame, theme: str, year: int) -> DataFrame:
    layer = names.national_layer(F.lit(theme), F.lit(year))
    return TL.features_from_tiles(fragments.filter(F.col("layer") == layer))


ATTRIBUTES = "map<string,string>"


def attribute_fields(features: DataFrame, by: list[str]) -> DataFrame:
    """Every ``attribute`` in the JSON ``properties`` under its exact name, with the ``field`` that holds
    it in a Shapefile and in how many features it is ``filled`` (not null). Names are a table's columns,
    so there are few to a group ``by``."""
    values = features.select(*by, F.explode(F.from_json("properties", ATTRIBUTES)).alias("attribute", "value"))
    filled = values.groupBy(*by, "attribute").agg(F.count("value").alias("filled"))

    def name(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("attribute")
        return group.assign(field=X.shapefile_names(list(group["attribute"]), keep_case=True))

    return filled.groupBy(*by).applyInPandas(name, T.StructType([*filled.schema.fields, T.StructField("field", T.StringType())]))


def stage_polygons(spark: SparkSession, features: DataFrame, staged: str) -> DataFrame:
    """Make recovered features polygonal and write them once; dropped ones stay as a report."""
    R.make_polygonal(features).write.mode("overwrite").parquet(staged)
    return spark.read.parquet(staged)


class BundleFault(Exception):
    """A written bundle is damaged, or features are missing from it."""


def export_theme(spark: SparkSession, staged: DataFrame, theme: str, year: int, out: str) -> None:
    """Write the bundles of one theme and year, with every attribute of its features, and check them."""
    kept = staged.filter(F.col("outcome") != "dropped").withColumn("_values", F.from_json("properties", ATTRIBUTES)).withColumn("all", F.lit(0))
    names = sorted((r.attribute, r.field) for r in attribute_fields(kept, ["all"]).collect())  # a table's columns
    values = [F.coalesce(F.col("_values")[attribute], F.lit("")).alias(f"v{i}") for i, (attribute, _) in enumerate(names)]
    region = F.coalesce(F.col("_values")["region"], F.col("_values")["bpdas"], F.lit("all"))
    rows = kept.select("feature_id", region.alias("region"), "geometry", *values)
    fields = {"feature_id": "feature_id"} if all(f.lower() != "feature_id" for _, f in names) else {}
    fields |= {f"v{i}": field for i, (_, field) in enumerate(names)}
    folder = f"{out}/{year}/{theme}"
    manifest = write_bundles(spark, rows, folder, f"{theme}_{year}", ["feature_id"], fields)
    faults = C.validate_exports(list_bundles(spark, folder)).filter("NOT valid").select("path", "reason").take(3)
    written = manifest.agg(F.sum("rows")).first()[0] or 0
    if faults or written != rows.count():
        raise BundleFault(f"{theme} {year}: {written} features written, faults: {[tuple(f) for f in faults]}")


class Releases:
    """Downloads by year. Each year lies in a folder of its own, and a pointer file names the live ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def live(self) -> dict[str, str]:
        text = read_pointer(self.spark, f"{self.root}/_current.json")
        return json.loads(text) if text else {}

    def publish(self, year: int, staged: dict[str, DataFrame]) -> None:
        """Write all themes of a year, then switch to them; an error leaves the year as it was."""
        folder = f"{self.root}/r{uuid.uuid4().hex[:12]}"
        for theme, rows in staged.items():
            export_theme(self.spark, rows, theme, year, folder)
        switch_pointer(self.spark, f"{self.root}/_current.json", json.dumps(self.live() | {str(year): folder}, sort_keys=True))

    def folders(self) -> list[str]:
        return [f"{folder}/{year}" for year, folder in sorted(self.live().items())]


def list_bundles(spark: SparkSession, *folders: str) -> DataFrame:
    """The files below ``folders``, laid out like the table of published files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(folders))
    return files.withColumnRenamed("modificationTime", "modification_time").select("path", "modification_time", "length", "content")


def each_year(spark: SparkSession, years: list[int], publish: Callable[[int], None], out: str) -> None:
    """Run ``publish`` for every year; a failing year is reported and the others still run."""
    errors = []
    for year in years:
        try:
            publish(year)
        except Exception as exc:
            errors.append((year, f"{type(exc).__name__}: {exc}"))
    spark.createDataFrame(errors, "year int, error string").write.mode("overwrite").parquet(f"{out}/reports/errors")


def backfill_years(
    spark: SparkSession,
    root: str,
    start: int,
    end: int,
    out: str,
    as_of: dt.datetime | None = None,
    policy: str = "both",
    force: bool = False,
) -> DataFrame:
    """Run the backfill of ``start..end`` into ``out``; returns ``(year, theme, action,
    features)`` read back from the job's report.

    Policy 'both' converts years with tiles of both themes, 'any' those with tiles of one;
    ``force`` also converts years that have their downloads.
    """
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    releases = Releases(spark, f"{out}/files")
    files = read_table(spark, root, "artifact_files").select("path", "length")
    if releases.live():
        files = files.unionByName(list_bundles(spark, *releases.folders()).select("path", "length"))
    actions = {r.year: r.action for r in year_actions(files, spark, start, end, policy, force).collect()}
    fragments = read_table(spark, root, "tile_fragments")
    R.ensure_kernels(spark)  # a broken setup fails the job instead of every year
    counts = {(year, theme): 0 for year in sorted(actions) for theme in THEMES}

    def publish(year: int) -> None:
        staged = {t: stage_polygons(spark, recovered_features(fragments, t, year), f"{out}/staging/{t}_{year}") for t in THEMES}
        counts.update({(year, t): rows.count() for t, rows in staged.items()})
        releases.publish(year, {t: rows for t, rows in staged.items() if counts[year, t]})

    each_year(spark, [year for year in sorted(actions) if actions[year] == "convert"], publish, out)
    record_releases(spark, root, out, as_of)
    report = [(year, theme, actions[year], n) for (year, theme), n in counts.items()]
    schema = "year int, theme string, action string, features bigint"
    spark.createDataFrame(report, schema).write.mode("overwrite").parquet(f"{out}/reports/actions")
    return spark.read.parquet(f"{out}/reports/actions")


def rebuild_downloads(
    spark: SparkSession, root: str, start: int, end: int, out: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Rebuild the downloads of ``start..end`` from the tile decoder's output lines.

    Every theme and year with a tile archive is rebuilt, whether or not it has downloads. Returns
    one row per feature with its ``outcome`` and ``area``; lines that cannot be read, features
    that were dropped and years that failed are listed under ``{out}/reports``.
    """
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    archives = scan_artifacts(read_table(spark, root, "artifact_files")).filter(
        (F.col("format") == "tiles") & F.col("path").endswith(".pmtiles") & F.col("year").between(start, end)
    )
    lines = read_table(spark, root, "decoder_lines").join(archives.select("year", "theme"), ["year", "theme"], "left_semi")
    features, rejects = decoded_features(lines)
    rejects.write.mode("overwrite").parquet(f"{out}/reports/unreadable")
    empty = G.vertex_count("geometry") == 0
    staged = stage_polygons(spark, features.withColumn("geometry", F.when(~empty, F.col("geometry"))), f"{out}/staging/decoded")
    staged.filter(F.col("outcome") == "dropped").drop("geometry").write.mode("overwrite").parquet(f"{out}/reports/dropped")

    def publish(year: int) -> None:
        themes = {t: staged.filter((F.col("year") == year) & (F.col("theme") == t)) for t in THEMES}
        kept = {t: rows for t, rows in themes.items() if not rows.filter(F.col("outcome") != "dropped").isEmpty()}
        if kept:
            Releases(spark, f"{out}/files").publish(year, kept)

    each_year(spark, list(range(start, end + 1)), publish, out)
    record_releases(spark, root, out, as_of)
    return staged.filter(F.col("outcome") != "dropped").select(
        F.col("feature_id").alias("line_id"), F.col("year").cast("int").alias("year"), "theme", "ogc_fid", "bpdas", "outcome", "area"
    )


def record_releases(spark: SparkSession, root: str, out: str, as_of: dt.datetime) -> None:
    """Upsert the catalog with the released years."""
    folders = Releases(spark, f"{out}/files").folders()
    if not folders:
        return
    manifests = spark.read.parquet(*[f"{folder}/*/manifest" for folder in folders])
    counted = scan_artifacts(manifests.select("path", F.col("size").alias("length"))).join(manifests.select("path", "rows"), "path")
    row_counts = counted.groupBy("year", "theme").agg(F.sum("rows").alias("rows"))
    digest = C.dataset_manifest(list_bundles(spark, *folders), row_counts)
    merged = C.upsert_catalog(read_table(spark, root, "dataset_catalog"), catalog_plan.download_manifest(digest), as_of)
    SnapshotTable(spark, f"{out}/dataset_catalog").commit(merged.drop("inserted"))


def decoded_features(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features in the lines of a tile decoder with their ``properties``, and the unreadable lines."""
    found, rejects = salvage_features(lines)
    properties = F.to_json(F.try_variant_get("doc", "$.properties", "variant"))
    return found.select(F.col("line_id").alias("feature_id"), "year", "theme", "ogc_fid", "bpdas", properties.alias("properties"), feature_geometry(F.col("doc")).alias("geometry")), rejects


def run_download_fields(spark: SparkSession, root: str) -> DataFrame:
    """Write the downloads of all decoded features with every attribute, and list the attributes with
    their field names and how often they are filled."""
    features = decoded_features(read_table(spark, root, "decoder_lines"))[0]
    out = run_dir(spark, "download-fields")
    staged = stage_polygons(spark, features, f"{out}/staging")
    for r in staged.filter(F.col("outcome") != "dropped").select("year", "theme").distinct().collect():
        export_theme(spark, staged.filter((F.col("year") == r.year) & (F.col("theme") == r.theme)), r.theme, r.year, f"{out}/files")
    fields = attribute_fields(staged.select("year", "theme", "properties"), ["year", "theme"])
    return fields.select(F.col("year").cast("int").alias("year"), "theme", "attribute", "field", "filled")


def run_backfill_years(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "backfill")
    return backfill_years(spark, root, 2019, 2024, out, as_of=catalog_plan.DEFAULT_AS_OF)


def run_rebuild_downloads(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_downloads(spark, root, 2019, 2024, run_dir(spark, "rebuild"), as_of=catalog_plan.DEFAULT_AS_OF)
