"""Restoring features from their tiles: every attribute exactly, every area within the grid's error."""

import math
from collections import Counter

from pyspark.sql import functions as F

from tidewright.plans.archive_check import REPORTED, run_verify_tile_archive, verify_tile_archive
from tidewright.session import run_dir
from tidewright.tables import source_table

SCHEMA = "feature_id long, remark string, geometry struct<type string, coords array<array<array<array<double>>>>, part_types array<string>>"


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def test_holes_parts_small_and_flat_shapes_survive(spark):
    comb = [[100.05, 1.05], *[[100.05 + 0.01 * i, 1.05 + 0.2 * (i % 2)] for i in range(1, 20)], [100.24, 1.0], [100.05, 1.05]]
    shapes = [
        [[square(100.0, 1.0, 0.3), square(100.1, 1.1, 0.1)]],  # cut by many tile edges, with a hole
        [[square(101.0, -1.0, 0.01)], [square(101.1, -1.0, 0.02)]],
        [[square(102.0, 0.0, 1e-7)]],
        [[[[103.0, 0.5], [103.0, 0.5], [103.0, 0.5], [103.0, 0.5]]]],
        [[[[103.0, 0.5], [103.1, 0.5], [103.2, 0.5], [103.0, 0.5]]]],
        [[comb]],
    ]
    notes = [None, "", "  \n\t ", "é漢 \"quoted\" \\", "long " * 5000, " x "]
    rows = [(i, note, ("MultiPolygon", shape, None)) for i, (note, shape) in enumerate(zip(notes, shapes))]
    restored, damaged = verify_tile_archive(spark.createDataFrame(rows, SCHEMA), "existing", 2025, run_dir(spark, "archive-test"))
    got = {r.feature_id: r for r in restored.collect()}
    assert [got[i].remark for i in range(6)] == notes
    for i, area in enumerate([0.09 - 0.01, 0.0005, 0.0, 0.0, 0.0]):
        assert math.isclose(got[i].area, area, abs_tol=6e-6 * (1.6 if i < 2 else 1e-6)), i
    assert damaged.collect() == []


def test_every_source_row_is_restored(spark, odd):
    out = run_dir(spark, "archive-test")
    got = Counter(tuple(r) for r in run_verify_tile_archive(spark, odd, out=out).drop("area").collect())
    want = Counter()
    for theme in ("existing", "potensi"):
        rows = source_table(spark, odd, theme).filter("year = 2025 AND geometry.type IN ('Polygon', 'MultiPolygon')")
        rows = rows.filter(F.size(F.flatten(F.flatten("geometry.coords"))) > 0)
        want += Counter((theme, *r) for r in rows.select(*REPORTED).collect())
    assert got == want
    assert spark.read.parquet(f"{out}/damaged").filter("fault <> 'shape'").isEmpty()
