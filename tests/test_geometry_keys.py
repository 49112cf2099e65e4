"""Geometry identity keys and normalisation on hand-built shapes."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewright import schemas
from tidewright.functions import geometry as G

SQUARE = [[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]
HOLE = [[0.25, 0.25], [0.25, 0.5], [0.5, 0.5], [0.5, 0.25], [0.25, 0.25]]


def poly(*rings, t="Polygon"):
    return (t, [list(rings)], None)


def keys(spark, geoms):
    df = spark.createDataFrame([(i, g) for i, g in enumerate(geoms)], schema=f"i int, g {schemas.GEOMETRY_TYPE.simpleString()}")
    rows = df.select("i", G.exact_key("g").alias("e"), G.shape_key("g").alias("s")).orderBy("i").collect()
    return [(r.e, r.s) for r in rows]


def test_respelled_square_same_shape_other_spelling(spark):
    rotated = SQUARE[1:-1] + SQUARE[:2]
    reversed_ = list(reversed(SQUARE))
    with_z = [[x, y, 7.0] for x, y in SQUARE]
    collinear = [SQUARE[0], [0.5, 0.0]] + SQUARE[1:]
    negative_zero = [[-0.0 if v == 0 else v for v in p] for p in SQUARE]
    multi = ("MultiPolygon", [[SQUARE]], None)
    k = keys(spark, [poly(SQUARE), poly(rotated), poly(reversed_), poly(with_z), poly(collinear), poly(negative_zero), multi])
    assert len({s for _, s in k}) == 1
    assert len({e for e, _ in k[:5]}) == 5
    assert k[0][0] == k[5][0]


def test_hole_changes_shape_and_hole_order_does_not(spark):
    hole2 = [[0.6, 0.6], [0.6, 0.7], [0.7, 0.7], [0.7, 0.6], [0.6, 0.6]]
    k = keys(spark, [poly(SQUARE), poly(SQUARE, HOLE), poly(SQUARE, HOLE, hole2), poly(SQUARE, hole2, HOLE)])
    assert k[0][1] != k[1][1]
    assert k[2][1] == k[3][1]


def test_part_order_does_not_matter(spark):
    other = [[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]]
    a = ("MultiPolygon", [[SQUARE], other], None)
    b = ("MultiPolygon", [other, [SQUARE]], None)
    k = keys(spark, [a, b])
    assert k[0][1] == k[1][1]


def test_null_geometry_has_null_keys(spark):
    assert keys(spark, [None]) == [(None, None)]


def test_normalize_is_idempotent_and_2d(spark):
    df = spark.createDataFrame(
        [(poly([[x, y, 3.0] for x, y in SQUARE]),), (("Point", [[[[1.0, 2.0, 3.0]]]], None),)],
        schema=f"g {schemas.GEOMETRY_TYPE.simpleString()}",
    )
    once = df.select(G.to_multi_2d("g").alias("g"))
    twice = once.select(G.to_multi_2d("g").alias("g"))
    assert once.collect() == twice.collect()
    types = [r.g.type for r in once.collect()]
    assert types == ["MultiPolygon", "MultiPoint"]
    assert once.select(F.flatten(F.flatten("g.coords")).alias("v")).collect()[0].v[0] == [0.0, 0.0]


@settings(max_examples=15, deadline=None)
@given(
    start=st.integers(min_value=0, max_value=3),
    flip=st.booleans(),
    dx=st.integers(min_value=-50, max_value=50),
    dy=st.integers(min_value=-50, max_value=50),
)
def test_shape_key_ignores_start_and_direction(spark, start, flip, dx, dy):
    base = [[x / 8 + dx, y / 8 + dy] for x, y in [[0, 0], [3, 0], [3, 2], [1, 3]]]
    ring = base[start:] + base[:start]
    if flip:
        ring = list(reversed(ring))
    k = keys(spark, [poly(base + [base[0]]), poly(ring + [ring[0]])])
    assert k[0][1] == k[1][1]


def test_self_crossing_ring_has_one_key_in_both_directions(spark):
    # A bow-tie: its two halves cancel, so its signed area is zero.
    ring = [[0.0, 0.0], [2.0, 2.0], [2.0, 0.0], [0.0, 2.0]]
    rings = [[*r[k:], *r[:k], r[k]] for r in (ring, ring[::-1]) for k in range(4)]
    schema = "geometry struct<type string, coords array<array<array<array<double>>>>, part_types array<string>>"
    df = spark.createDataFrame([((("Polygon", [[r]], None)),) for r in rings], schema)
    assert df.select(G.shape_key("geometry")).distinct().count() == 1


def test_self_touching_rings_have_one_key(spark):
    """Two and three loops that meet at the smallest vertex, from every start and in both directions."""
    two = [(0, 0), (2, 1), (1, 2), (0, 0), (3, -1), (4, 0)]
    three = [(0, 0), (1, 5), (0, 5), (0, 0), (5, 1), (5, 2), (0, 0), (5, -2), (5, -1)]
    rows = []
    for name, ring in (("two", two), ("three", three)):
        for start in range(len(ring)):
            turned = ring[start:] + ring[:start]
            for way in (turned, turned[::-1]):
                rows.append((name, ("Polygon", [[[[float(x), float(y)] for x, y in [*way, way[0]]]]], None)))
    keyed = spark.createDataFrame(rows, f"name string, geometry {schemas.GEOMETRY_TYPE.simpleString()}").select("name", G.shape_key("geometry").alias("key"))
    assert keyed.distinct().count() == 2
