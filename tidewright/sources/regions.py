"""Regional feature tables: reading them and reporting which could be loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.operators.sizing import broadcast_if_small


def read_region_tables(
    spark: SparkSession, paths: dict[str, str], year: int, fmt: str = "parquet"
) -> tuple[DataFrame | None, list[tuple[str, str]]]:
    """Read one feature table per region, tagged with ``region`` and ``year``.

    Missing or unreadable paths are skipped and reported as ``(region, reason)``; the other
    tables are unioned by column name, so tables with differing columns combine (absent
    columns become NULL) for :func:`tidewright.operators.conform.conform_schema`.
    """
    frames, problems = [], []
    for region, path in sorted(paths.items()):
        try:
            df = spark.read.format(fmt).load(path)
        except Exception as exc:  # an absent table or unreachable store is reported, not fatal
            problems.append((region, f"missing: {type(exc).__name__}"))
            continue
        frames.append(df.withColumn("region", F.lit(region)).withColumn("year", F.lit(int(year))))
    if not frames:
        return None, problems
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union, problems


def region_status(
    regions: DataFrame, source_columns: DataFrame, features: DataFrame, theme: str, year: int
) -> DataFrame:
    """One row per region of the run: 'inactive', 'unreachable', 'missing' (no table listed
    for the theme and year) or 'loaded', with the rows loaded."""
    listed = (
        source_columns.filter((F.col("theme") == theme) & (F.col("year") == year))
        .select("region")
        .distinct()
        .withColumn("_listed", F.lit(True))
    )
    counts = (
        features.filter(F.col("year") == year)
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    status = (
        F.when(~F.col("active"), F.lit("inactive"))
        .when(~F.col("reachable"), F.lit("unreachable"))
        .when(F.col("_listed").isNull(), F.lit("missing"))
        .otherwise(F.lit("loaded"))
    )
    out = regions.join(broadcast_if_small(listed), "region", "left").join(counts, "region", "left")
    return out.select(
        "region",
        status.alias("status"),
        F.when(status == "loaded", F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows"),
    )


def theme_coverage(regions: DataFrame, source_columns: DataFrame, year: int) -> DataFrame:
    """Per active region: which themes have a listed table for ``year`` (reachable only)."""
    listed = (
        source_columns.filter(F.col("year") == year)
        .groupBy("region")
        .agg(
            F.bool_or(F.col("theme") == "existing").alias("_e"),
            F.bool_or(F.col("theme") == "potensi").alias("_p"),
        )
    )
    active = regions.filter("active")
    joined = active.join(broadcast_if_small(listed), "region", "left")
    has_e = F.coalesce(F.col("reachable") & F.col("_e"), F.lit(False))
    has_p = F.coalesce(F.col("reachable") & F.col("_p"), F.lit(False))
    coverage = (
        F.when(has_e & has_p, F.lit("both"))
        .when(has_e, F.lit("existing_only"))
        .when(has_p, F.lit("potensi_only"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        "region", has_e.alias("has_existing"), has_p.alias("has_potensi"), coverage.alias("coverage")
    )


class NoSourcesForYear(RuntimeError):
    """Raised when no active region has a table of either theme for the year."""


def check_coverage(coverage: DataFrame) -> DataFrame:
    """Fail when every region is 'none' (one-row probe)."""
    if coverage.filter(F.col("coverage") != "none").isEmpty():
        raise NoSourcesForYear("no region has a feature table for the year")
    return coverage
