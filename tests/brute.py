"""Plain-Python versions of the shape identities and QC rules, for brute-force checks.

Shapes compare as sets of undirected boundary edges after dropping Z, repeated vertices and
vertices on a straight line, which is a different route to "same 2D point set" than the
ring rotation the library uses.
"""

from __future__ import annotations

import json
import math

import duckdb

BASELINE_VALUES = {
    "true",
    "sesuai",
    "lengkap",
    "sudah sesuai semua",
    "sudah sesuai Sebagian",
    "tidak terdapat gap/overlap poligon",
}
EPS = 1e-9


def rows(root: str, sql: str) -> list[dict]:
    """Rows of ``sql`` over ``{root}/{table}.parquet`` views, as dicts."""
    con = duckdb.connect()
    for t in ("existing_src", "potensi_src", "qc_reviews", "baseline_rows", "source_regions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _pt(v):
    return (float(v[0]) + 0.0, float(v[1]) + 0.0)


def _straight(a, b, c) -> bool:
    abx, aby = b[0] - a[0], b[1] - a[1]
    bcx, bcy = c[0] - b[0], c[1] - b[1]
    cross = abx * bcy - aby * bcx
    dot = abx * bcx + aby * bcy
    return abs(cross) <= EPS * math.hypot(abx, aby) * math.hypot(bcx, bcy) and dot > 0


def _simplify(points: list, closed: bool) -> list:
    pts = []
    for p in points:
        if not pts or pts[-1] != p:
            pts.append(p)
    if closed and len(pts) > 1 and pts[0] == pts[-1]:
        pts.pop()
    changed = True
    while changed and len(pts) >= 3:
        changed = False
        n = len(pts)
        rng = range(n) if closed else range(1, n - 1)
        for i in rng:
            if _straight(pts[i - 1], pts[i], pts[(i + 1) % n]):
                del pts[i]
                changed = True
                break
    return pts


def _edges(points: list, closed: bool) -> frozenset:
    n = len(points)
    pairs = [(points[i], points[(i + 1) % n]) for i in range(n if closed else n - 1)]
    return frozenset(frozenset(p) for p in pairs)


def shape(geometry) -> tuple | None:
    """A hashable identity of the 2D point set of a geometry dict (None for NULL)."""
    if geometry is None:
        return None
    t = geometry["type"]
    coords = geometry["coords"] or []
    if t in ("Polygon", "MultiPolygon"):
        parts = []
        for part in coords:
            rings = [_edges(_simplify([_pt(v) for v in ring], True), True) for ring in part]
            if rings:
                parts.append((rings[0], frozenset(rings[1:])))
        return ("polygon", frozenset(parts))
    if t in ("LineString", "MultiLineString"):
        lines = frozenset(_edges(_simplify([_pt(v) for v in r], False), False) for p in coords for r in p)
        return ("line", lines)
    return (t, frozenset(_pt(v) for p in coords for r in p for v in r))


def spelling(geometry) -> tuple | None:
    """Identity of the exact spelling: type and every ordinate in order (-0.0 as 0.0)."""
    if geometry is None:
        return None
    coords = tuple(
        tuple(tuple(tuple(float(x) + 0.0 for x in v) for v in ring) for ring in part)
        for part in (geometry["coords"] or [])
    )
    return (geometry["type"], coords, tuple(geometry.get("part_types") or ()))


def vertex_count(geometry) -> int:
    if geometry is None:
        return 0
    return sum(len(r) for p in (geometry["coords"] or []) for r in p)


def baseline_rule(text) -> bool:
    """The baseline QC rule on checklist text."""
    if text is None:
        return False
    try:
        items = json.loads(text)
    except ValueError:
        return False
    if not isinstance(items, list) or not items:
        return False
    for item in items:
        if not isinstance(item, dict):
            continue
        title = item.get("title")
        title = "" if title is None else (title if isinstance(title, str) else json.dumps(title))
        if "remark" in title.lower():
            continue
        value = item.get("value")
        if not (isinstance(value, str) and value in BASELINE_VALUES):
            return False
    return True
