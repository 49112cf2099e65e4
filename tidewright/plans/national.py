"""The compile job: build a year's national tables from every regional table and publish them.

Steps, each a Spark job over all regions at once:

1. report which regional tables were loaded, missing, unreachable, inactive or skipped;
2. per theme: conform, drop NULL geometry, QC gate, make geometry 2D Multi, give fresh
   dense ids, and write the year as a new version of the national table, switched to only
   once completely written (a stopped run leaves the previous version live);
3. from the written table: line-delimited GeoJSON, zipped Shapefile bundles per region and
   shard, the national and per-region tile pyramids;
4. the dataset catalog and the layer registry, merged and committed as new snapshots.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright import schemas
from tidewright.operators import catalog as C
from tidewright.operators import conform
from tidewright.operators import export as X
from tidewright.operators import tiles as TL
from tidewright.plans import catalog as catalog_plan
from tidewright.plans import publish
from tidewright.plans.compile import COMPILED_YEAR, compiled_rows, run_scan_regions, with_feature_ids
from tidewright.session import run_dir
from tidewright.sinks.store import SnapshotTable, switch_pointer, YearVersionedTable
from tidewright.sources.artifacts import list_files
from tidewright.tables import read_table


def national_table(spark: SparkSession, out: str, theme: str) -> YearVersionedTable:
    return YearVersionedTable(spark, f"{out}/national/{theme}")


def source_report(spark: SparkSession, root: str, year: int) -> DataFrame:
    """Per theme and region of ``source_regions``: 'inactive', 'unreachable', 'missing' (no
    table listed for the theme and year), 'skipped' (the table lists nothing besides id and
    geometry, so nothing is loaded from it) or 'loaded', with the rows loaded."""
    frames = []
    for theme in schemas.THEMES:
        status = run_scan_regions(spark, root, theme, year)
        mask = conform.column_mask(read_table(spark, root, "source_columns"), theme, year)
        skipped = conform.table_report(mask).filter(F.col("status") == "skipped").select(
            "region", F.lit(True).alias("_skipped")
        )
        is_skipped = F.coalesce(F.col("_skipped"), F.lit(False)) & (F.col("status") == "loaded")
        marked = status.join(skipped, "region", "left").select(
            F.lit(theme).alias("theme"),
            "region",
            F.when(is_skipped, F.lit("skipped")).otherwise(F.col("status")).alias("status"),
            F.when(is_skipped, F.lit(0).cast("long")).otherwise(F.col("rows")).alias("rows"),
        )
        frames.append(marked)
    return frames[0].unionByName(frames[1])


def run_source_report(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    return source_report(spark, root, year)


def load_year(spark: SparkSession, root: str, out: str, theme: str, year: int) -> DataFrame:
    """Replace ``year`` of the national ``theme`` table; return the live year read back."""
    rows = with_feature_ids(compiled_rows(spark, root, theme, year), theme)
    table = national_table(spark, out, theme)
    table.replace_year(rows, year, in_order=True)  # numbered by region, so regions lie together
    return table.read().filter(F.col("year") == year)


def compiled_columns(df: DataFrame, theme: str) -> DataFrame:
    return df.select(*[f.name for f in schemas.compiled_schema(theme).fields])


def publish_year(
    spark: SparkSession, root: str, out: str, year: int, tables: dict[str, DataFrame], as_of: dt.datetime
) -> None:
    """Exports, pyramids, catalog and layer registry for the compiled ``tables``.

    Everything goes into a new release folder, and ``{out}/_release`` names it once it is complete.
    A rerun, also after a stop, therefore never mixes with what an earlier run left.
    """
    release = f"releases/{year}-{uuid.uuid4().hex[:12]}"
    folder = f"{out}/{release}"
    files_root = f"{folder}/files"
    counts = []
    for theme, table in tables.items():
        rows = compiled_columns(table, theme)
        X.write_geojson(rows, f"{files_root}/{year}/{theme}/geojson/{theme}_{year}")
        publish.write_bundles(spark, rows, f"{files_root}/{year}/{theme}", f"{theme}_{year}", ["feature_id"])
        polygons = rows.filter(F.col("geometry")["type"] == "MultiPolygon")
        TL.write_pyramid(publish.national_pyramid(polygons, theme, year), f"{folder}/tiles/national/{theme}_{year}")
        slugs = read_table(spark, root, "region_slugs")
        TL.write_pyramid(publish.regional_pyramids(polygons, slugs, theme, year), f"{folder}/tiles/regional/{theme}_{year}")
        counts.append(table.groupBy(F.lit(year).alias("year"), F.lit(theme).alias("theme")).agg(F.count(F.lit(1)).alias("rows")))
    row_counts = counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
    bundle_folders = [list_files(spark, f"{files_root}/{year}/{t}/shp", with_content=True) for t in tables]
    files = bundle_folders[0] if len(bundle_folders) == 1 else bundle_folders[0].unionByName(bundle_folders[1])
    digest = C.dataset_manifest(files, row_counts)
    manifest = catalog_plan.download_manifest(digest)
    merged = C.update_catalog(read_table(spark, root, "dataset_catalog"), manifest, as_of)
    layers = C.year_layers(spark, [year], catalog_plan.TILES_HOST, *publish.NATIONAL_ZOOMS)
    registry = C.upsert_layers(read_table(spark, root, "layer_registry"), layers, as_of.date())
    merged_registry = catalog_plan.commit_snapshot(spark, registry, "layer_registry", ("action",), out=folder)
    catalog_plan.action_counts(merged_registry).write.mode("errorifexists").parquet(f"{folder}/reports/layer-actions")
    SnapshotTable(spark, f"{folder}/dataset_catalog").commit(merged)
    switch_pointer(spark, f"{out}/_release", release)


def compile_year(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    year: int = COMPILED_YEAR,
    themes: tuple[str, ...] = schemas.THEMES,
    publish_outputs: bool = True,
    as_of: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """Compile ``year`` of each theme into the national tables under ``out`` and publish it.

    Returns the compiled year of each theme, read back from the national table.
    """
    out = out or run_dir(spark, f"compile-{year}")
    as_of = as_of or dt.datetime.now().replace(microsecond=0)
    source_report(spark, root, year).write.mode("overwrite").parquet(f"{out}/reports/sources-{year}")
    tables = {theme: load_year(spark, root, out, theme, year) for theme in themes}
    if publish_outputs:
        publish_year(spark, root, out, year, tables, as_of)
    return tables


def run_compile_year(spark: SparkSession, root: str) -> DataFrame:
    tables = compile_year(spark, root, as_of=catalog_plan.DEFAULT_AS_OF)
    return compiled_columns(tables["existing"], "existing")


def run_compile_potensi_year(spark: SparkSession, root: str) -> DataFrame:
    tables = compile_year(spark, root, themes=("potensi",), publish_outputs=False)
    return compiled_columns(tables["potensi"], "potensi")
