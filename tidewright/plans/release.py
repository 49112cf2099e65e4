"""Release the compiled year's staged downloads: a theme's bundles go out together or not at all."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.operators import catalog as C
from tidewright.plans.catalog import COMPILED_YEAR, DEFAULT_AS_OF, download_manifest, source_row_counts
from tidewright.session import run_dir
from tidewright.sinks.store import SnapshotTable, switch_pointer
from tidewright.tables import read_table


def staged_bundles(files: DataFrame, year: int) -> DataFrame:
    """The year's Shapefile bundles among staged files, with ``theme`` and ``fault`` (NULL if sound)."""
    theme = F.coalesce(*[F.when(F.contains("path", F.lit(f"/{year}/{t}/shp/")), F.lit(t)) for t in C.THEMES])
    bundles = files.filter(F.col("path").endswith(".zip")).withColumn("theme", theme).filter("theme IS NOT NULL")
    checked = bundles.withColumn("_zip", C.inspect_zip("content"))
    fault = (
        F.when(F.col("length") < C.MIN_BUNDLE_BYTES, F.lit("small"))
        .when(~F.col("_zip.opens"), F.lit("not_zip"))
        .when(~F.col("_zip.has_members"), F.lit("missing_member"))
    )
    return checked.withColumn("fault", fault).drop("_zip")


def theme_digests(bundles: DataFrame) -> DataFrame:
    """Per theme whose bundles are all sound: their total ``size`` and ``md5`` (of several bundles, the
    digest of their digests in path order)."""
    # Only paths and digests are gathered, of which a theme has one per bundle.
    totals = bundles.withColumn("_md5", F.md5("content")).groupBy("theme").agg(
        F.bool_and(F.col("fault").isNull()).alias("sound"),
        F.sum("length").cast("long").alias("size"),
        F.array_sort(F.collect_list(F.struct("path", "_md5"))).alias("files"),
    )
    digests = F.transform("files", lambda f: f["_md5"])
    joined = F.array_join(digests, "")
    return totals.filter("sound").select("theme", "size", F.when(F.size("files") == 1, joined).otherwise(F.md5(joined)).alias("md5"))


def copy_bundles(bundles: DataFrame, folder: str) -> DataFrame:
    """Write each bundle to ``{folder}/{theme}/shp`` under its own name; evaluating the result does so."""

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = []
            for theme, path, content in zip(*(c.to_pylist() for c in batch.columns)):
                target = f"{folder}/{theme}/shp/{path.rsplit('/', 1)[-1]}"
                filesystem, name = pafs.FileSystem.from_uri(target if "://" in target else f"file://{target}")
                filesystem.create_dir(name.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(name) as out:
                    out.write(content)
                targets.append(target)
            yield pa.RecordBatch.from_arrays([pa.array(targets, pa.string())], ["path"])

    return bundles.select("theme", "path", "content").mapInArrow(copy, "path string")


def release_downloads(
    spark: SparkSession, files: DataFrame, catalog: DataFrame, row_counts: DataFrame, year: int, out: str, as_of: dt.datetime
) -> DataFrame:
    """Publish the sound themes of ``year`` from staged ``files`` and return the catalog afterwards.

    Bundles are copied to a new folder, and a pointer file switches to it once all are there. Faults
    are written to ``{out}/reports/faults``, and the catalog becomes a new snapshot. Catalog rows are
    matched on the exact title; ``released`` marks those of a released theme. Running it again gives
    the same values.
    """
    bundles = staged_bundles(files, year)
    bundles.filter("fault IS NOT NULL").select("theme", "path", "length", "fault").write.mode("overwrite").parquet(f"{out}/reports/faults")
    digests = theme_digests(bundles)
    folder = f"{out}/downloads/{year}/r{uuid.uuid4().hex[:12]}"
    copied = copy_bundles(bundles.join(F.broadcast(digests.select("theme")), "theme", "left_semi"), folder)
    copied.write.mode("overwrite").parquet(f"{out}/reports/released")
    switch_pointer(spark, f"{out}/downloads/{year}/_current", folder)
    counted = digests.withColumn("year", F.lit(year)).join(row_counts, ["year", "theme"], "left").fillna(0, ["rows"])
    manifest = download_manifest(counted)
    titles = F.broadcast(manifest.select("title", F.lit(True).alias("released")))  # a row per theme
    merged = C.update_catalog(catalog, manifest, as_of).join(titles, "title", "left").fillna(False, ["released"])
    table = SnapshotTable(spark, f"{out}/dataset_catalog")
    table.commit(merged)
    return table.read()


def run_release_downloads(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Check the year's staged downloads, publish them, and record their sizes, digests and row counts."""
    files, catalog = read_table(spark, root, "release_files"), read_table(spark, root, "dataset_catalog")
    after = release_downloads(spark, files, catalog, source_row_counts(spark, root), year, run_dir(spark, "release"), DEFAULT_AS_OF)
    return after.select("id", "title", "rows", "md5", "size", "process", "released")
