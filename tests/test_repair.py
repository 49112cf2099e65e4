"""Polygon coercion and repair on hand-built shapes with closed-form answers."""

import math

import pytest

from tidewright import schemas
from tidewright.operators import repair as R

GEOM = schemas.GEOMETRY_TYPE.simpleString()


def frame(spark, geoms):
    return spark.createDataFrame([(i, g) for i, g in enumerate(geoms)], f"i int, geometry {GEOM}")


def by_id(df):
    return {r.i: r for r in df.collect()}


def test_point_line_polygon_coercion(spark):
    square = ("Polygon", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]], None)
    point = ("Point", [[[[1.0, 1.0]]]], None)
    line = ("LineString", [[[[0.0, 0.0], [0.01, 0.0]]]], None)
    rows = by_id(R.coerce_to_polygons(frame(spark, [square, point, line])))
    assert rows[0].outcome == "kept" and rows[0].width is None and rows[0].area == pytest.approx(1.0)
    r = 0.0001
    assert rows[1].outcome == "buffered" and rows[1].width == r
    assert rows[1].area == pytest.approx(64 * r * r * math.sin(math.pi / 32) / 2, rel=1e-6)
    assert len(rows[1].geometry.coords[0][0]) == 65
    assert rows[2].outcome == "buffered" and rows[2].geometry.type == "MultiPolygon"
    assert rows[2].area == pytest.approx(0.01 * 2 * r + 64 * r * r * math.sin(math.pi / 32) / 2, rel=1e-6)


def test_bow_tie_keeps_one_lobe_and_valid_square_is_kept(spark):
    bow_tie = ("Polygon", [[[[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0], [0.0, 0.0]]]], None)
    square = ("Polygon", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]], None)
    open_ring = ("Polygon", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]]]], None)
    rows = by_id(R.repair_geometries(frame(spark, [bow_tie, square, open_ring])))
    assert rows[0].valid_before is False and rows[0].outcome == "repaired"
    assert rows[0].area_after == pytest.approx(1.0)
    assert rows[1].valid_before is True and rows[1].outcome == "valid" and rows[1].area_after == pytest.approx(1.0)
    assert rows[2].valid_before is False and rows[2].outcome == "repaired"
    assert rows[2].area_before == pytest.approx(0.5) and rows[2].area_after == pytest.approx(0.5)


def test_repair_outcomes_sum_to_the_repaired_rows(spark, sf001):
    from tidewright.plans import repair as plan

    rows = plan.run_repair_geometries(spark, sf001).collect()
    summary = {r.outcome: r for r in plan.run_repair_outcomes(spark, sf001).collect()}
    assert sum(r.rows for r in summary.values()) == len(rows)
    for outcome, r in summary.items():
        mine = [x for x in rows if x.outcome == outcome]
        assert r.rows == len(mine)
        assert r.area_before == pytest.approx(sum(x.area_before for x in mine), rel=1e-9, abs=1e-12)
        assert r.area_after == pytest.approx(sum(x.area_after for x in mine), rel=1e-9, abs=1e-12)
    assert summary["dropped"].area_after == 0 if "dropped" in summary else True
    assert summary["valid"].area_after == pytest.approx(summary["valid"].area_before, rel=1e-9)


def test_coercion_widths_are_a_parameter(spark):
    point = ("Point", [[[[1.0, 1.0]]]], None)
    rows = by_id(R.coerce_to_polygons(frame(spark, [point]), widths=(0.5,)))
    assert rows[0].outcome == "buffered" and rows[0].width == 0.5
    assert rows[0].area == pytest.approx(64 * 0.25 * math.sin(math.pi / 32) / 2, rel=1e-6)


def test_coercion_keeps_every_row(spark):
    """Missing shapes and kinds are dropped shapes, not dropped rows; empty polygons stay as they are."""
    line = [[[[0.0, 0.0], [0.01, 0.0]]]]
    geoms = [None, (None, line, None), ("Polygon", [], None), ("MultiPolygon", None, None), ("LineString", [], None), ("LineString", line, None), ("LineString", line, None)]
    rows = by_id(R.coerce_to_polygons(frame(spark, geoms)))
    assert [rows[i].outcome for i in range(7)] == ["dropped", "dropped", "kept", "kept", "dropped", "buffered", "buffered"]
    assert [rows[i].geometry is None for i in range(7)] == [True, True, False, False, True, False, False]
    assert rows[2].geometry.type == "Polygon" and rows[2].area == 0 and rows[3].area is None
