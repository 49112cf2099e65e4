"""Runners for making geometries polygonal and repairing invalid polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewright.functions import geometry as G
from tidewright.operators import repair as R
from tidewright.session import run_dir
from tidewright.tables import source_table


def outcome_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("outcome").agg(F.count(F.lit(1)).alias("n"))


def outcome_summary(repaired: DataFrame) -> DataFrame:
    """Per repair outcome: rows, and total area before and after (area lost to the
    zero-width buffer shows as the difference)."""
    return repaired.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("area_before").alias("area_before"),
        F.sum("area_after").alias("area_after"),
    )


def _with_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write the rows once with their outcome counts; return the rows read back."""
    out = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    outcome_counts(rows).write.mode("errorifexists").parquet(f"{out}/outcomes")
    return rows


def run_coerce_to_polygons(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "potensi").filter(F.col("geometry").isNotNull() & (G.vertex_count("geometry") > 0))
    rows = R.coerce_to_polygons(src.select("region", "ogc_fid", "year", "geometry"))
    return _with_report(spark, rows, "coerce").select("region", "ogc_fid", "year", "outcome", "width", "area")


def run_repair_geometries(spark: SparkSession, root: str) -> DataFrame:
    src = source_table(spark, root, "existing").filter(G.is_polygonal("geometry") & (G.vertex_count("geometry") > 0))
    rows = R.repair_geometries(src.select("region", "ogc_fid", "year", "geometry"))
    return _with_report(spark, rows, "repair").select(
        "region", "ogc_fid", "year", "valid_before", "outcome", "area_before", "area_after"
    )


def run_repair_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and area before and after per outcome of repairing the existing polygons."""
    return outcome_summary(run_repair_geometries(spark, root))
