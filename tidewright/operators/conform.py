"""Bringing regional tables to the national layout (schema conforming and union)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewright import schemas
from tidewright.operators.sizing import broadcast_if_small


def _has(attr: str) -> str:
    return f"_has__{attr}"


def listed_tables(source_columns: DataFrame, theme: str, year: int) -> DataFrame:
    """One row per regional table of ``theme`` and ``year``: ``(region, columns)``."""
    return (
        source_columns.filter((F.col("theme") == theme) & (F.col("year") == year))
        .groupBy("region")
        .agg(F.array_sort(F.collect_set("column_name")).alias("columns"))
    )


def column_mask(source_columns: DataFrame, theme: str, year: int) -> DataFrame:
    """Per regional table: whether it is usable (lists a column besides ``ogc_fid`` and
    ``geometry``) and, per national attribute, whether it lists it under its exact name."""
    tables = listed_tables(source_columns, theme, year)
    key = F.array(*[F.lit(c) for c in schemas.KEY_COLUMNS])
    flags = [
        F.array_contains("columns", name).alias(_has(name))
        for name, _ in schemas.attribute_columns(theme)
    ]
    return tables.select(
        "region",
        (F.size(F.array_except("columns", key)) > 0).alias("usable"),
        *flags,
    )


def conform_schema(features: DataFrame, mask: DataFrame, theme: str) -> DataFrame:
    """Keep the national attributes each source table really has, NULL for the rest.

    ``features`` holds regional rows tagged with ``region`` (any extra columns); ``mask`` comes
    from :func:`column_mask`. Rows of unlisted or unusable tables are dropped. Values are cast
    with ``try_cast`` to the national type; a failed cast gives NULL. Column names are matched
    exactly, so ``KAB`` never stands in for ``kab``.
    """
    usable = broadcast_if_small(mask.filter("usable").drop("usable"))
    joined = features.join(usable, "region", "inner")
    present = set(features.columns)
    cols = [F.col("region"), F.col("ogc_fid"), F.col("year"), F.col("geometry")]
    for name, dtype in schemas.attribute_columns(theme):
        value = F.col(name).try_cast(dtype) if name in present else F.lit(None).cast(dtype)
        cols.append(F.when(F.col(_has(name)), value).otherwise(F.lit(None).cast(dtype)).alias(name))
    return joined.select(*cols)


def table_report(mask: DataFrame) -> DataFrame:
    """Which listed tables were skipped because they share nothing but id and geometry."""
    return mask.select(
        "region", F.when(F.col("usable"), F.lit("loaded")).otherwise(F.lit("skipped")).alias("status")
    )


def union_regions(frames: list[DataFrame]) -> DataFrame:
    """Bag union of conformed regional frames by column name; duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def schema_drift(source_columns: DataFrame) -> DataFrame:
    """Per regional table, how its listed columns differ from its theme's national layout."""
    national = F.create_map(
        *[
            x
            for theme in schemas.THEMES
            for x in (F.lit(theme), F.array(*[F.lit(n) for n, _ in schemas.national_columns(theme)]))
        ]
    )
    tables = source_columns.groupBy("region", "theme", "year").agg(
        F.collect_set("column_name").alias("listed")
    )
    nat = F.element_at(national, F.col("theme"))
    missing = F.array_except(nat, F.col("listed"))
    extra = F.array_except(F.col("listed"), nat)
    lowered_missing = F.transform(missing, lambda c: F.lower(c))
    case_only = F.filter(extra, lambda c: F.array_contains(lowered_missing, F.lower(c)))
    key = F.array(*[F.lit(c) for c in schemas.KEY_COLUMNS])
    return tables.select(
        "region",
        "theme",
        F.col("year").cast("int").alias("year"),
        F.size(missing).cast("int").alias("missing"),
        F.size(extra).cast("int").alias("extra"),
        F.size(case_only).cast("int").alias("case_only"),
        (F.size(F.array_except("listed", key)) > 0).alias("usable"),
    )


def oversized_values(rows: DataFrame, source_columns: DataFrame, theme: str) -> DataFrame:
    """Text values of ``rows`` that are longer than the national table of ``theme`` allows.

    One row per value: ``theme, region, year, ogc_fid, attribute, length, max_length``, in characters
    and without spaces at the end, which the database cuts. An attribute counts where
    ``source_columns`` lists it, by its exact name, for the row's region, theme and year. Rows without
    geometry are never loaded, so they are left out.
    """
    checks = []
    for name, limit in schemas.VARCHAR_LIMITS.items():
        if name in rows.columns and name in dict(schemas.attribute_columns(theme)):
            length = F.char_length(F.rtrim(F.col(name)))
            value = F.struct(F.lit(name).alias("attribute"), length.alias("length"), F.lit(limit).alias("max_length"))
            checks.append(F.when(length > limit, value))
    # Few values are too long, so the join with the listed columns comes after finding them.
    found = (
        rows.filter(F.col("geometry").isNotNull())
        .select("region", "year", "ogc_fid", F.explode(F.array_compact(F.array(*checks))).alias("_v"))
        .select(F.lit(theme).alias("theme"), "region", "year", "ogc_fid", "_v.*")
    )
    listed = source_columns.filter(F.col("theme") == theme).select("region", "year", F.col("column_name").alias("attribute"))
    return found.join(listed, ["region", "year", "attribute"], "left_semi").select(found.columns)
