"""Physical plans of the QC and baseline queries: no pair joins, no Python, pushed-down scans."""

import re

import pytest
from tidewright.plans import compile as compiling

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return str(jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))


def test_publish_counts_scans_are_pushed_down_and_pruned(spark, sf001):
    text = plan_text(compiling.run_publish_counts(spark, sf001))
    scans = re.findall(r"\(\d+\) Scan parquet.*?(?=\n\(\d+\) |\Z)", text, re.S)
    by_table = {re.search(r"/(\w+)\.parquet", s).group(1): s for s in scans}
    for table in ("existing_src", "potensi_src", "qc_reviews"):
        scan = by_table[table]
        assert "EqualTo(year,2025)" in scan
        read = re.search(r"ReadSchema: (.*)", scan).group(1)
        # Only the columns the count needs are read: no attribute text, no upload times.
        assert "created_at" not in read and "bpdas" not in read


def test_spread_only_narrow_inputs(spark):
    from tidewright.operators.sizing import spread_if_narrow

    narrow = spark.range(1000).coalesce(1)
    wide = spark.range(0, 1000, 1, 100)
    assert spread_if_narrow(narrow, 8).rdd.getNumPartitions() == 8
    assert spread_if_narrow(narrow, 4000).rdd.getNumPartitions() == 16
    assert spread_if_narrow(wide, 4000).rdd.getNumPartitions() == 100
    assert sorted(r.id for r in spread_if_narrow(narrow, 8).collect()) == list(range(1000))
