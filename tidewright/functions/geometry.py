"""Geometry expressions over the nested-array geometry struct.

Everything here is a Catalyst expression (higher-order array functions), so normalising,
keying and bounding geometries never leaves the JVM. Two identities are in use:

* ``exact_key``: equal when type, every coordinate, vertex order and Z match (``-0.0`` equals
  ``0.0``); this is how a geometry's text spelling compares.
* ``shape_key``: equal when two shapes cover the same 2D point set. Z is dropped, repeated and
  collinear vertices removed, every ring turned counter-clockwise and started at its smallest
  vertex, holes and parts sorted; Polygon and one-part MultiPolygon compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGONAL = ("Polygon", "MultiPolygon")
LINEAR = ("LineString", "MultiLineString")
PUNTAL = ("Point", "MultiPoint")

# Relative tolerance of the collinearity test: |sin(angle)| below this counts as straight.
COLLINEAR_EPS = 1e-9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _bind(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once (a let-binding for lambdas)."""
    return F.get(F.transform(F.array(value), body), 0)


def _map_vertices(coords: Column, fn) -> Column:
    return F.transform(
        coords, lambda part: F.transform(part, lambda ring: F.transform(ring, fn))
    )


def _xy(v: Column) -> Column:
    """First two ordinates with negative zero folded to zero."""
    return F.array(F.get(v, 0) + F.lit(0.0), F.get(v, 1) + F.lit(0.0))


def vertex_count(geometry: Column | str) -> Column:
    """Number of vertices; 0 for empty coordinates and for NULL geometry."""
    g = _col(geometry)
    return F.coalesce(F.size(F.flatten(F.flatten(g["coords"]))), F.lit(0))


def is_empty(geometry: Column | str) -> Column:
    """A non-NULL geometry without a single vertex."""
    g = _col(geometry)
    return g.isNotNull() & (vertex_count(g) == 0)


def is_polygonal(geometry: Column | str) -> Column:
    return _col(geometry)["type"].isin(*POLYGONAL)


def multi_type(type_col: Column) -> Column:
    """Polygon, Point and LineString become their Multi types; everything else is kept."""
    return (
        F.when(type_col == "Polygon", F.lit("MultiPolygon"))
        .when(type_col == "Point", F.lit("MultiPoint"))
        .when(type_col == "LineString", F.lit("MultiLineString"))
        .otherwise(type_col)
    )


def to_multi_2d(geometry: Column | str) -> Column:
    """Force 2D and promote to a Multi type; vertex order, parts and rings unchanged."""
    g = _col(geometry)
    coords = _map_vertices(g["coords"], lambda v: F.slice(v, 1, 2))
    return F.when(g.isNull(), F.lit(None)).otherwise(
        F.struct(
            multi_type(g["type"]).alias("type"),
            coords.alias("coords"),
            g["part_types"].alias("part_types"),
        )
    )


def to_2d(geometry: Column | str) -> Column:
    """Drop Z and keep the type."""
    g = _col(geometry)
    coords = _map_vertices(g["coords"], lambda v: F.slice(v, 1, 2))
    return F.when(g.isNull(), F.lit(None)).otherwise(
        F.struct(g["type"].alias("type"), coords.alias("coords"), g["part_types"].alias("part_types"))
    )


def exact_key(geometry: Column | str) -> Column:
    """Identity of the exact spelling: type, all ordinates in order, Z included."""
    g = _col(geometry)
    coords = _map_vertices(g["coords"], lambda v: F.transform(v, lambda x: x + F.lit(0.0)))
    spelled = F.struct(g["type"].alias("t"), coords.alias("c"), g["part_types"].alias("p"))
    return F.when(g.isNull(), F.lit(None)).otherwise(F.sha2(F.to_json(spelled), 256))


def _straight(a: Column, b: Column, c: Column) -> Column:
    """True when ``b`` lies on the straight path from ``a`` to ``c`` (no turn, no spike)."""
    abx = F.get(b, 0) - F.get(a, 0)
    aby = F.get(b, 1) - F.get(a, 1)
    bcx = F.get(c, 0) - F.get(b, 0)
    bcy = F.get(c, 1) - F.get(b, 1)
    cross = abx * bcy - aby * bcx
    dot = abx * bcx + aby * bcy
    scale = F.sqrt(abx * abx + aby * aby) * F.sqrt(bcx * bcx + bcy * bcy)
    return (F.abs(cross) <= F.lit(COLLINEAR_EPS) * scale) & (dot > 0)


def _open_ring(p: Column) -> Column:
    n = F.size(p)
    return F.when((n > 1) & (F.get(p, n - 1) == F.get(p, 0)), F.slice(p, 1, n - 1)).otherwise(p)


def _dedupe_cyclic(p: Column) -> Column:
    n = F.size(p)
    return F.filter(p, lambda v, i: (n <= 1) | (v != F.get(p, (i + n - 1) % n)))


def _drop_straight_cyclic(p: Column) -> Column:
    n = F.size(p)
    keep = F.filter(
        p, lambda v, i: ~_straight(F.get(p, (i + n - 1) % n), v, F.get(p, (i + 1) % n))
    )
    return F.when(n < 3, p).otherwise(keep)


def _signed_area2(p: Column) -> Column:
    """Twice the signed shoelace area of an open ring (positive when counter-clockwise)."""
    n = F.size(p)
    total = F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc
        + F.get(F.get(p, i), 0) * F.get(F.get(p, (i + 1) % n), 1)
        - F.get(F.get(p, (i + 1) % n), 0) * F.get(F.get(p, i), 1),
    )
    return F.when(n < 3, F.lit(0.0)).otherwise(total)


def _start_at_min(p: Column) -> Column:
    """The smallest rotation of a ring. It starts at the smallest vertex, and a ring that touches itself
    there has one candidate for each visit."""
    n = F.size(p)

    def rotations(low: Column) -> Column:
        visits = F.filter(F.sequence(F.lit(1), n), lambda i: F.get(p, i - 1) == low)
        return F.transform(visits, lambda i: F.concat(F.slice(p, i, n - i + 1), F.slice(p, F.lit(1), i - 1)))

    return F.when(n == 0, p).otherwise(F.array_min(_bind(F.array_min(p), rotations)))


def canonical_ring(ring: Column) -> Column:
    """2D ring with closing vertex, repeats and straight vertices removed: the smaller of its two
    directions, each started at the smallest vertex. Unlike the sign of its area, this also
    settles the direction of a self-crossing ring whose areas cancel."""
    r = _bind(F.transform(ring, _xy), _open_ring)
    r = _bind(r, _dedupe_cyclic)
    r = _bind(r, _drop_straight_cyclic)
    return _bind(r, lambda p: F.least(_start_at_min(p), _bind(F.reverse(p), _start_at_min)))


def _canonical_part(part: Column) -> Column:
    rings = F.transform(part, canonical_ring)
    return _bind(
        rings,
        lambda rs: F.concat(F.slice(rs, 1, 1), F.array_sort(F.slice(rs, F.lit(2), F.size(rs) - 1))),
    )


def canonical_line(line: Column) -> Column:
    """2D line without repeated or straight interior vertices, in its smaller direction."""
    p = F.transform(line, _xy)
    p = _bind(p, lambda q: F.filter(q, lambda v, i: (i == 0) | (v != F.get(q, i - 1))))
    p = _bind(
        p,
        lambda q: F.filter(
            q,
            lambda v, i: (i == 0)
            | (i == F.size(q) - 1)
            | ~_straight(F.get(q, i - 1), v, F.get(q, i + 1)),
        ),
    )
    return _bind(p, lambda q: F.least(q, F.reverse(q)))


def shape_family(type_col: Column) -> Column:
    return (
        F.when(type_col.isin(*POLYGONAL), F.lit("polygon"))
        .when(type_col.isin(*LINEAR), F.lit("line"))
        .when(type_col.isin(*PUNTAL), F.lit("point"))
        .otherwise(type_col)
    )


def canonical_coords(geometry: Column | str) -> Column:
    """Coordinates in the canonical form that ``shape_key`` hashes."""
    g = _col(geometry)
    t = g["type"]
    polygons = F.array_sort(F.transform(g["coords"], _canonical_part))
    lines = F.array_sort(
        F.transform(g["coords"], lambda part: F.transform(part, canonical_line))
    )
    points = F.array(
        F.array(F.array_sort(F.array_distinct(F.transform(F.flatten(F.flatten(g["coords"])), _xy))))
    )
    other = _map_vertices(g["coords"], _xy)
    return (
        F.when(t.isin(*POLYGONAL), polygons)
        .when(t.isin(*LINEAR), lines)
        .when(t.isin(*PUNTAL), points)
        .otherwise(other)
    )


def shape_key(geometry: Column | str) -> Column:
    """Identity of the 2D point set (see module docstring)."""
    g = _col(geometry)
    canon = F.struct(shape_family(g["type"]).alias("f"), canonical_coords(g).alias("c"))
    return F.when(g.isNull(), F.lit(None)).otherwise(F.sha2(F.to_json(canon), 256))


def bounds(geometry: Column | str) -> Column:
    """``struct(min_x, min_y, max_x, max_y)`` over all vertices; NULL when empty."""
    g = _col(geometry)
    verts = F.flatten(F.flatten(g["coords"]))
    xs = F.transform(verts, lambda v: F.get(v, 0))
    ys = F.transform(verts, lambda v: F.get(v, 1))
    return F.when(vertex_count(g) == 0, F.lit(None)).otherwise(
        F.struct(
            F.array_min(xs).alias("min_x"),
            F.array_min(ys).alias("min_y"),
            F.array_max(xs).alias("max_x"),
            F.array_max(ys).alias("max_y"),
        )
    )


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring in its coordinate units (2D)."""
    # Bound once: the shoelace sum reads the ring at every index, and an unbound expression
    # would be re-evaluated at each read.
    return _bind(F.transform(ring, _xy), lambda r: _bind(_open_ring(r), lambda p: F.abs(_signed_area2(p)) / 2.0))


def _part_area(part: Column) -> Column:
    signed = F.transform(
        part, lambda ring, j: F.when(j == 0, ring_area(ring)).otherwise(-ring_area(ring))
    )
    return F.aggregate(signed, F.lit(0.0), lambda acc, a: acc + a)


def polygon_area(geometry: Column | str) -> Column:
    """Shoelace area of a polygonal geometry: each part's shell minus its holes."""
    g = _col(geometry)
    total = F.aggregate(F.transform(g["coords"], _part_area), F.lit(0.0), lambda acc, a: acc + a)
    return F.abs(total)


def to_geojson_geometry(geometry: Column | str) -> Column:
    """GeoJSON ``{type, coordinates}`` text with coordinates nested as the type requires."""
    g = _col(geometry)
    t = g["type"]
    c = g["coords"]
    point = F.to_json(F.get(F.get(F.get(c, 0), 0), 0))
    multipoint = F.to_json(F.flatten(F.flatten(c)))
    line = F.to_json(F.get(F.get(c, 0), 0))
    multiline = F.to_json(F.transform(c, lambda part: F.get(part, 0)))
    polygon = F.to_json(F.get(c, 0))
    multipolygon = F.to_json(c)
    coords_text = (
        F.when(t == "Point", point)
        .when(t == "MultiPoint", multipoint)
        .when(t == "LineString", line)
        .when(t == "MultiLineString", multiline)
        .when(t == "Polygon", polygon)
        .otherwise(multipolygon)
    )
    head = F.to_json(F.struct(t.alias("type")))
    text = F.concat(
        F.regexp_replace(head, r"\}$", ""), F.lit(',"coordinates":'), coords_text, F.lit("}")
    )
    return F.when(g.isNull(), F.lit(None)).otherwise(text)
