"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewright.operators.sizing import spread_if_narrow

# Tables with one row per feature, review or fragment: they grow with the data and feed
# CPU-heavy row expressions, so a narrow read is spread over the cores first.
FEATURE_TABLES = ("existing_src", "potensi_src", "qc_reviews", "tile_fragments", "baseline_rows", "decoder_lines")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    df = spark.read.parquet(table_path(root, name))
    return spread_if_narrow(df) if name in FEATURE_TABLES else df


def source_table(spark: SparkSession, root: str, theme: str) -> DataFrame:
    """The regional feature rows of one theme (``existing_src`` or ``potensi_src``)."""
    return read_table(spark, root, f"{theme}_src")
