"""Each query whose result SQL can state, compared with its reference SQL in DuckDB."""

import pytest
from tidewright.plans import backfill_sql, baseline_sql, catalog_sql, compile_sql, national_sql, publish_sql
from tidewright.plans import compile as compiling

ORACLES = {
    **compile_sql.ORACLES,
    **catalog_sql.ORACLES,
    **national_sql.ORACLES,
    **publish_sql.ORACLES,
    **backfill_sql.ORACLES,
    **baseline_sql.ORACLES,
}


def test_distinct_regions_sorted_in_binary_order(spark, sf001):
    values = [r.bpdas for r in compiling.run_distinct_regions(spark, sf001).collect()]
    assert values == sorted(values, key=lambda s: s.encode("utf-8"))
