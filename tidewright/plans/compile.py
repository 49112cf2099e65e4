"""Compiling a year's national tables from the regional tables, and the reports around it.

The runners here take a Spark session and the folder holding the project's tables
(``existing_src``, ``potensi_src``, ``qc_reviews``, ``source_columns``, ``source_regions`` ...),
and return lazy DataFrames. Jobs that write (``compile_year``) take an output folder; without
one they write to a fresh folder under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright import schemas
from tidewright.functions import geometry as G
from tidewright.functions import qc as qc_rules
from tidewright.operators import conform, qc
from tidewright.operators.geometry import (
    drop_missing_geometry,
    geometry_keys,
    geometry_profile,
    normalize_geometry,
    stamp_region,
)
from tidewright.operators.ids import assign_ids
from tidewright.sources import regions as region_src
from tidewright.tables import read_table, source_table

COMPILED_YEAR = 2025


def _themed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Both themes' source rows with a ``theme`` column (common columns only)."""
    cols = ["ogc_fid", "region", "year", "geometry", "bpdas", "created_at"]
    return (
        source_table(spark, root, "existing").select(*cols).withColumn("theme", F.lit("existing"))
    ).unionByName(
        source_table(spark, root, "potensi").select(*cols).withColumn("theme", F.lit("potensi"))
    )


def live_regions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "source_regions").filter("active AND reachable").select("region")


def conformed_sources(spark: SparkSession, root: str, theme: str, year: int, live_only: bool) -> DataFrame:
    """The theme's rows of ``year`` in the national layout, from tables listed for the year."""
    mask = conform.column_mask(read_table(spark, root, "source_columns"), theme, year)
    if live_only:
        mask = mask.join(live_regions(spark, root), "region", "left_semi")
    rows = source_table(spark, root, theme).filter(F.col("year") == year)
    return conform.conform_schema(rows, mask, theme)


def compiled_rows(spark: SparkSession, root: str, theme: str, year: int) -> DataFrame:
    """The national table of ``theme`` for ``year`` before ids: conform, drop NULL geometry,
    QC gate, 2D Multi geometry."""
    rows = drop_missing_geometry(conformed_sources(spark, root, theme, year, live_only=True))
    reviews = read_table(spark, root, "qc_reviews").filter(
        (F.col("theme") == theme) & (F.col("year") == year)
    )
    gated = qc.qc_gate(rows.withColumn("theme", F.lit(theme)), reviews)
    return normalize_geometry(gated)


def with_feature_ids(rows: DataFrame, theme: str, start: int = 1) -> DataFrame:
    """Fresh serial ids in (region, source id) order, in the compiled layout."""
    numbered = assign_ids(rows, ["region", "ogc_fid"], start=start, id_col="feature_id")
    cols = [F.col("feature_id"), F.col("region"), F.col("ogc_fid").alias("source_fid"), F.col("geometry")]
    cols += [F.col(n) for n, _ in schemas.attribute_columns(theme)]
    return numbered.select(*cols)


def conformed_existing(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Existing rows of the year in the national layout (tables listed for the year)."""
    return conformed_sources(spark, root, "existing", year, live_only=False).drop("year")


def run_conform_schema(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    return conformed_existing(spark, root, year).select(
        "region", "ogc_fid", "geometry", "bpdas", "kttj", "lsmgr", "tglskkws", "kawasan", "kab", "prov", "remark"
    )


def run_skipped_tables(spark: SparkSession, root: str, theme: str = "existing", year: int = COMPILED_YEAR) -> DataFrame:
    """Listed regional tables of the year that were skipped (nothing besides id and geometry)."""
    mask = conform.column_mask(read_table(spark, root, "source_columns"), theme, year)
    return conform.table_report(mask).filter(F.col("status") == "skipped")


def run_union_regions(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Bag union of all regions' conformed existing rows."""
    return conformed_existing(spark, root, year).select("region", "ogc_fid", "bpdas", "kab", "lsmgr")


def run_schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return conform.schema_drift(read_table(spark, root, "source_columns"))


def run_oversized_values(spark: SparkSession, root: str) -> DataFrame:
    """Source values of both themes and all years that are too long for the national tables."""
    listed = read_table(spark, root, "source_columns")
    existing, potensi = (conform.oversized_values(source_table(spark, root, t), listed, t) for t in schemas.THEMES)
    return existing.unionByName(potensi)


def run_scan_regions(spark: SparkSession, root: str, theme: str = "existing", year: int = COMPILED_YEAR) -> DataFrame:
    return region_src.region_status(
        read_table(spark, root, "source_regions"),
        read_table(spark, root, "source_columns"),
        source_table(spark, root, theme),
        theme,
        year,
    )


def run_source_coverage(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    coverage = region_src.theme_coverage(
        read_table(spark, root, "source_regions"), read_table(spark, root, "source_columns"), year
    )
    return region_src.check_coverage(coverage)


def _gate_inputs(spark: SparkSession, root: str, year: int | None):
    src = _themed_sources(spark, root).filter(F.col("geometry").isNotNull())
    reviews = read_table(spark, root, "qc_reviews")
    if year is not None:
        src = src.filter(F.col("year") == year)
        reviews = reviews.filter(F.col("year") == year)
    return src, reviews


def run_publish_counts(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Publishable features per region and theme of the compiled year."""
    src, reviews = _gate_inputs(spark, root, year)
    return qc.publish_counts(src, reviews)


def run_qc_gate(spark: SparkSession, root: str, year: int = COMPILED_YEAR, theme: str = "existing") -> DataFrame:
    src, reviews = _gate_inputs(spark, root, year)
    gated = qc.qc_gate(src.filter(F.col("theme") == theme), reviews.filter(F.col("theme") == theme))
    return gated.select("region", "ogc_fid", "reviewed", "bpdas")


def run_qc_progress(spark: SparkSession, root: str) -> DataFrame:
    src, reviews = _gate_inputs(spark, root, None)
    return qc.qc_progress(src, reviews)


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "qc_reviews")


def run_qc_publish_rule(spark: SparkSession, root: str) -> DataFrame:
    r = _reviews(spark, root)
    return r.select("ogc_fid", "region", "theme", "year", "reviewed_at", qc_rules.qc_publish_rule("qcstatus").alias("passed"))


def run_qc_baseline_rule(spark: SparkSession, root: str) -> DataFrame:
    r = _reviews(spark, root)
    return r.select("ogc_fid", "region", "theme", "year", "reviewed_at", qc_rules.qc_baseline_rule("qcstatus").alias("passed"))


def run_qc_rule_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return qc.rule_disagreement(_reviews(spark, root))


def run_failing_checks(spark: SparkSession, root: str) -> DataFrame:
    return qc.failing_checks(_reviews(spark, root))


def run_checklist_sample(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return qc.checklist_sample(_reviews(spark, root), n)


def run_feature_counts(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Rows with geometry per region and theme, plus one total per theme (region NULL)."""
    src = _themed_sources(spark, root).filter((F.col("year") == year) & F.col("geometry").isNotNull())
    return (
        src.rollup("theme", "region")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("theme").isNotNull())
        .select("region", "theme", "n")
    )


def run_distinct_regions(spark: SparkSession, root: str, year: int = COMPILED_YEAR) -> DataFrame:
    """Distinct non-empty ``bpdas`` values of the compiled year, in binary order."""
    src = source_table(spark, root, "existing").filter(
        (F.col("year") == year) & F.col("geometry").isNotNull()
    )
    return (
        src.select("bpdas")
        .filter(F.col("bpdas").isNotNull() & (F.col("bpdas") != ""))
        .distinct()
        .orderBy("bpdas")
    )


def run_yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per theme and year: features, missing geometry, late uploads, regions."""
    src = _themed_sources(spark, root)
    has_geom = F.col("geometry").isNotNull()
    late = has_geom & (F.year("created_at") > F.col("year"))
    return src.groupBy("theme", "year").agg(
        F.count_if(has_geom).alias("features"),
        F.count_if(~has_geom).alias("missing_geometry"),
        F.count_if(late).alias("late"),
        F.countDistinct("region").alias("regions"),
    )


def run_drop_missing_geometry(spark: SparkSession, root: str, drop_empty: bool = True) -> DataFrame:
    src = source_table(spark, root, "existing")
    return drop_missing_geometry(src, drop_empty=drop_empty).select("ogc_fid", "region", "year", "geometry")


def run_normalize_geometry(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "existing").select("region", "ogc_fid", "year", "geometry")
    return normalize_geometry(src)


def run_geometry_keys(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "existing").filter(F.col("geometry").isNotNull())
    return geometry_keys(src.select("region", "ogc_fid", "year", "geometry")).drop("geometry")


def run_geometry_profile(spark: SparkSession, root: str) -> DataFrame:
    return geometry_profile(source_table(spark, root, "potensi"))


def run_stamp_region(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "existing").select("ogc_fid", "region", "year", "bpdas")
    return stamp_region(src)


def run_assign_feature_ids(spark: SparkSession, root: str, year: int = COMPILED_YEAR, start: int = 1) -> DataFrame:
    """Fresh ids 1..n over the year's rows in (region, source id) order."""
    rows = source_table(spark, root, "existing").filter(F.col("year") == year).select("region", "ogc_fid")
    numbered = assign_ids(rows, ["region", "ogc_fid"], start=start, id_col="feature_id")
    return numbered.select("feature_id", "region", F.col("ogc_fid").alias("source_fid"))


def nonempty_year_rows(spark: SparkSession, root: str, theme: str, year: int) -> DataFrame:
    """Rows of ``year`` with a non-NULL geometry that has at least one vertex."""
    return source_table(spark, root, theme).filter(
        (F.col("year") == year) & F.col("geometry").isNotNull() & (G.vertex_count("geometry") > 0)
    )
