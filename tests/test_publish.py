"""Slugs, export validation, Shapefile bundles and tile pyramids against direct checks."""

import io
import json
import math
import re
import struct
import tracemalloc
import zipfile
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from tests import brute
from tidewright.operators import export as X
from tidewright.plans import catalog
from tidewright.schemas import GEOMETRY_TYPE
from tidewright.tables import read_table


# Names made up for the test, with the slugs that layer and file names need.
SLUGS = {
    "Côte  Nord": "cote_nord",
    "???": "unknown",
    "": "unknown",
    "Citarum-Ciliwung": "citarumciliwung",
    " _a__B\tc_ ": "a_b_c",
    "北 9": "9",
    "Wampu\u00a0Sei Ular": "wampu_sei_ular",
}


def slugs_of(spark, names) -> dict[str, str]:
    df = spark.createDataFrame([(n,) for n in names], "v string")
    return {r.name: r.slug for r in catalog.C.slugify_names(df, "v").collect()}


def test_slug_cases(spark):
    assert slugs_of(spark, SLUGS) == SLUGS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slugs_are_safe_and_stable(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.name: r.slug for r in catalog.run_slugify_names(spark, root).collect()}
    names = brute.rows(root, "SELECT bpdas AS v FROM existing_src UNION SELECT namobj FROM existing_src")
    assert set(got) == {r["v"] for r in names if r["v"] is not None}
    assert all(re.fullmatch("[a-z0-9]+(_[a-z0-9]+)*", slug) for slug in got.values())
    assert slugs_of(spark, set(got.values())) == {slug: slug for slug in got.values()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_slug_lookup_prefers_table(spark, request, folder):
    root = request.getfixturevalue(folder)
    table = {r.key: r.slug for r in read_table(spark, root, "region_slugs").collect()}
    got = {r.bpdas: r.slug for r in catalog.run_slug_lookup(spark, root).collect()}
    names = {r["bpdas"] for r in brute.rows(root, "SELECT DISTINCT bpdas FROM existing_src")}
    want, computed = {}, slugs_of(spark, names - {None})
    for n in names:
        if n is None or n.strip(" ") == "":
            continue
        key = re.sub("[ _-]", "", n.lower())
        want[n] = table.get(key, computed[n])
    assert got == want


def _zip_reason(blob: bytes) -> str:
    if len(blob) < 1000:
        return "small"
    try:
        names = zipfile.ZipFile(io.BytesIO(blob)).namelist()
    except zipfile.BadZipFile:
        return "not_zip"
    ext = {n.lower().rsplit(".", 1)[-1] for n in names}
    return "ok" if {"shp", "shx", "dbf"} <= ext else "missing_member"


def _geojson_reason(blob: bytes) -> tuple[str, int]:
    try:
        doc = json.loads(blob.decode("utf-8"))
    except ValueError:
        return "parse", 0
    if not isinstance(doc, dict) or doc.get("type") != "FeatureCollection" or not isinstance(doc.get("features"), list):
        return "parse", 0
    return ("ok", len(doc["features"])) if doc["features"] else ("empty", 0)


def test_validate_exports(spark, sf001):
    got = {r.path: (r.kind, r.valid, r.features, r.reason) for r in catalog.run_validate_exports(spark, sf001).collect()}
    want = {}
    for r in read_table(spark, sf001, "artifact_files").collect():
        if r.path.endswith(".geojson"):
            reason, n = _geojson_reason(bytes(r.content))
            want[r.path] = ("geojson", reason == "ok", n, reason)
        elif r.path.endswith(".zip") and not r.path.endswith(".gdb.zip"):
            reason = _zip_reason(bytes(r.content))
            want[r.path] = ("zip", reason == "ok", None, reason)
    assert got == want


def test_shapefile_names():
    cols = ["keterangan", "keterangan_a", "keterangan_b", "Created_At", "x"] + [f"longcolumn_{i}" for i in range(101)]
    names = X.shapefile_names(cols)
    assert names[:5] == ["keterangan", "keterang01", "keterang02", "created_at", "x"]
    assert names[5] == "longcolumn"
    assert names[6] == "longcolu01" and names[104] == "longcolu99" and names[105] == "longcol100"
    assert all(len(n) <= 10 for n in names) and len(set(names[5:])) == 101


def test_shapefile_names_are_unique():
    assert X.shapefile_names(["keterangan_a", "keterangan"]) == ["keterang01", "keterangan"]
    assert X.shapefile_names(["KAB", "kab", "kab01"]) == ["kab", "kab02", "kab01"]


def _vertices(shp: bytes, parted: int) -> list[tuple[float, float]]:
    """Vertices of the first record; ``parted`` shapes list where their parts start."""
    counts = struct.unpack_from(f"<{1 + parted}i", shp, 144)
    at = 144 + 4 * len(counts) + (4 * counts[0] if parted else 0)
    return [struct.unpack_from("<2d", shp, at + 16 * i) for i in range(counts[-1])]


def test_memory_of_a_bundle_does_not_grow_with_its_batches(tmp_path):
    ring = [[k / 10, k * k / 100] for k in range(40)]
    rows = [{"region": "r", "_shard": 0, "remark": f"remark {k}", "geometry": {"type": "Polygon", "coords": [[ring]], "part_types": None}} for k in range(4_000)]
    batch = pa.RecordBatch.from_pylist(rows)
    write = X._bundle_writer(str(tmp_path), "b", ["remark"], ["text"], ["remark"], "geometry")
    tracemalloc.start()
    (manifest,) = write(iter([batch, batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert manifest.to_pylist()[0]["rows"] == 8_000
    assert peak < 10_000_000


def _merc(lon, lat):
    lat = max(min(lat, 85.0511), -85.0511)
    return (lon + 180) / 360, (1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2


def _overlaps(rings, z, x, y):
    """Does any ring of the projected polygon reach into tile (z, x, y)? (vertex inside,
    edge crossing, or tile centre inside the shell)."""
    n = 2**z
    x0, x1, y0, y1 = x / n, (x + 1) / n, y / n, (y + 1) / n
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if x0 < ax < x1 and y0 < ay < y1:
                return True
            for t in [i / 64 for i in range(65)]:
                px, py = ax + (bx - ax) * t, ay + (by - ay) * t
                if x0 < px < x1 and y0 < py < y1:
                    return True
    cx, cy = (x0 + x1) / 2, (y0 + y1) / 2
    shell = rings[0]
    inside = False
    for (ax, ay), (bx, by) in zip(shell, shell[1:] + shell[:1]):
        if (ay > cy) != (by > cy) and cx < ax + (cy - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _fan_area(ring):
    if len(ring) < 3:
        return 0.0
    (ox, oy) = ring[0]
    return sum(
        abs((px - ox) * (qy - oy) - (py - oy) * (qx - ox)) for (px, py), (qx, qy) in zip(ring[1:], ring[2:])
    )
