"""Intermediate tables in the shared work folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame

from tidewright.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and return it read back.

    The result no longer depends on the steps before it: a lost executor costs the tasks that
    read the table, not the work that made it, and several readers share one computation. Spark
    deletes the shuffle files of finished steps once their plans are collected as garbage, which a
    driver with little to do puts off; asking for it here keeps long chains of steps small on disk.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return table
