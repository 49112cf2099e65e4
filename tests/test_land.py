"""Overlaps, patches, changes and areas against rectangles counted by hand and all pairs of features."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from tidewright import schemas
from tidewright.operators import land as L
from tidewright.operators.graph import connected_groups
from tidewright.plans import land
from tidewright.tables import source_table

GEOM = schemas.GEOMETRY_TYPE.simpleString()
UNIT = 0.125  # degrees; rectangles lie on this grid, so cells' edges cut and touch them


def polygon(*ring):
    return ("Polygon", [[[list(map(float, p)) for p in (*ring, ring[0])]]], None)


def rectangle(x0, y0, x1, y1):
    return polygon((x0 * UNIT, y0 * UNIT), (x1 * UNIT, y0 * UNIT), (x1 * UNIT, y1 * UNIT), (x0 * UNIT, y1 * UNIT))


def hectares(x0, y0, x1, y1):
    """Area of a rectangle of longitudes and latitudes on the sphere."""
    height = math.sin(math.radians(y1 * UNIT)) - math.sin(math.radians(y0 * UNIT))
    return 6371007**2 * math.radians((x1 - x0) * UNIT) * height / 1e4


def rectangles(n, seed, reach=60, largest=9):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        x, y = 800 + rng.randrange(reach), -30 + rng.randrange(reach)
        out.append((x, y, x + rng.randint(1, largest), y + rng.randint(1, largest)))
    return out + out[:3]  # some are filed twice


def common(a, b):
    x0, y0, x1, y1 = max(a[0], b[0]), max(a[1], b[1]), min(a[2], b[2]), min(a[3], b[3])
    return (x0, y0, x1, y1) if x0 < x1 and y0 < y1 else None


def touch(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def squares(boxes):
    return {(x, y) for x0, y0, x1, y1 in boxes for x in range(x0, x1) for y in range(y0, y1)}


def land_of(cells):
    return sum(hectares(x, y, x + 1, y + 1) for x, y in cells)


def groups_of(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def frame(spark, rows, columns):
    return L.with_pieces(spark.createDataFrame(rows, f"{columns}, geometry {GEOM}"))


@pytest.mark.parametrize("crowded", [256, 2])
def test_operators_find_every_pair_however_cells_are_split(spark, crowded):
    boxes = rectangles(90, seed=crowded)
    shapes = frame(spark, [(i, rectangle(*b)) for i, b in enumerate(boxes)], "i long")
    got = {(r.a, r.b): r.hectares for r in L.overlapping(shapes, "i", crowded=crowded).collect()}
    want = {(i, j): hectares(*c) for (i, a), (j, b) in combinations(enumerate(boxes), 2) if (c := common(a, b))}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)

    groups = groups_of(len(boxes), [(i, j) for (i, a), (j, b) in combinations(enumerate(boxes), 2) if touch(a, b)])
    found = {r.node: r.first for r in connected_groups(L.touching(shapes, "i", crowded)).collect()}
    assert [found.get(i, i) for i in range(len(boxes))] == groups

    united = L.cover(L.deal(shapes.selectExpr("i % 2 AS half", "piece"), ["half"], crowded=crowded), ["half"], crowded)
    sizes = {r.half: r.ha for r in united.groupBy("half").agg({"half": "count"}).join(
        united.select("half", L.kernel("hectares", "piece").alias("ha")).groupBy("half").sum("ha").withColumnRenamed("sum(ha)", "ha"), "half").collect()}
    for half in (0, 1):
        assert sizes[half] == pytest.approx(land_of(squares(boxes[half::2])), rel=1e-9)


def test_contacts_on_slanted_edges_survive_the_cut(spark):
    """A long triangle crosses many cells; squares touch its slope from outside in one point each, and
    one keeps a small distance."""
    slope = polygon((100, 0), (108, 0), (100, 4))
    corner = [(x, 4 - (x - 100) / 2) for x in (101.5, 103.25, 106)]  # exact points of the slope
    touching = [polygon((x, y), (x + 0.25, y), (x + 0.25, y + 0.25), (x, y + 0.25)) for x, y in corner]
    apart = polygon((104, 2 + 1e-9), (104.5, 2.1), (104.5, 2.5), (104, 2.5))
    shapes = frame(spark, list(enumerate([slope, *touching, apart])), "i long")
    for crowded in (256, 1):
        assert {(r.a, r.b) for r in L.touching(shapes, "i", crowded).collect()} == {(0, 1), (0, 2), (0, 3)}


def test_hectares_of_slanted_edges(spark):
    """The area under a slanted edge, summed in a hundred thousand strips."""
    shape = polygon((100, 10), (130, 10), (110, 60))
    n, total = 100_000, 0.0
    for i in range(n):
        y = 10 + 50 * (i + 0.5) / n
        left, right = 100 + (y - 10) / 5, 130 - (y - 10) * 0.4
        total += math.radians(right - left) * math.cos(math.radians(y)) * math.radians(50 / n)
    got = frame(spark, [(1, shape)], "i long").select(L.kernel("hectares", "piece").alias("ha")).first().ha
    assert got == pytest.approx(total * 6371007**2 / 1e4, rel=1e-8)


def test_changes_balance_and_spelling_does_not_matter(spark):
    rows, boxes = [], defaultdict(list)
    for year in (2019, 2021, 2022):
        for b in rectangles(25, seed=year, reach=25):
            boxes[year].append(b)
            rows.append(("r", year, rectangle(*b)))
    # 2023 holds the land of 2022 with other vertices.
    for x0, y0, x1, y1 in boxes[2022]:
        ring = [(x1, y1), ((x0 + x1) / 2, y1), (x0, y1), (x0, y0), (x1, y0)]
        rows.append(("r", 2023, polygon(*[(x * UNIT, y * UNIT) for x, y in ring])))
    rows += [("s", 2020, rectangle(1, 1, 3, 3)), ("t", 2020, None), ("t", 2021, polygon((0, 0), (1, 1), (1, 0), (0, 1)))]
    got = {(r.region, r.year): r for r in land.changes(frame(spark, rows, "region string, year int").filter("piece IS NOT NULL")).collect()}
    assert set(got) == {("r", 2019), ("r", 2021), ("r", 2022), ("r", 2023), ("s", 2020)}
    cells = {y: squares(b) for y, b in boxes.items()}
    for year, since in ((2021, 2019), (2022, 2021)):
        r = got["r", year]
        assert r.since == since and r.area_ha == pytest.approx(land_of(cells[year]), rel=1e-9)
        assert r.gained_ha == pytest.approx(land_of(cells[year] - cells[since]), rel=1e-8)
        assert r.lost_ha == pytest.approx(land_of(cells[since] - cells[year]), rel=1e-8)
        assert r.area_ha == pytest.approx(got["r", since].area_ha + r.gained_ha - r.lost_ha, rel=1e-12)
    assert got["r", 2023].gained_ha < 1e-3 and got["r", 2023].lost_ha < 1e-3
    first = got["s", 2020]
    assert first.since is None and first.gained_ha is None and first.lost_ha is None


def test_restoration_parts(spark):
    potential = [("a", 2020, (0, 0, 8, 8)), ("a", 2020, (4, 4, 12, 12)), ("b", 2021, (0, 0, 2, 2)), ("b", 2022, (40, 0, 44, 2))]
    existing = [(2020, (0, 0, 3, 20)), (2025, (2, 0, 10, 6)), (2025, (3, 1, 9, 9)), (2021, (50, 50, 51, 51))]
    got = land.restoration(
        frame(spark, [(r, y, rectangle(*b)) for r, y, b in potential], "region string, year int"),
        frame(spark, [(y, rectangle(*b)) for y, b in existing], "year int"),
        2025,
    ).collect()
    assert len(got) == 3
    for r in got:
        land_then = squares([b for region, y, b in potential if (region, y) == (r.region, r.year)])
        already = land_then & squares([b for y, b in existing if y == r.year])
        restored = (land_then - already) & squares([b for y, b in existing if y == 2025])
        waiting = land_then - already - restored
        for value, cells in ((r.potential_ha, land_then), (r.already_ha, already), (r.restored_ha, restored), (r.waiting_ha, waiting)):
            assert value == pytest.approx(land_of(cells), rel=1e-9, abs=1e-6)


def test_stands_follow_features_over_the_years(spark):
    boxes = [(0, 0, 10, 10), (0, 0, 10, 8), (0, 0, 10, 6), (0, 0, 10, 5), (0, 6, 10, 16), (100, 0, 101, 1), (0, 0, 10, 10)]
    rows = [("r", 2019 + i, i, rectangle(*b)) for i, b in enumerate(boxes)]
    got = {r.ogc_fid: r.stand_fid for r in land.stands(frame(spark, rows, "region string, year int, ogc_fid long")).collect()}
    # A chain from 10 rows down to 5, of which each keeps over half of its neighbour; the others stand alone.
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 0}


def all_pairs(spark, rows):
    """Areas in common and contacts of all pairs of real features, by the geometry library alone."""
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    shapes = [(r, reader.read(r.piece)) for r in rows]
    for (r, a), (s, b) in combinations(shapes, 2):
        if a.getEnvelopeInternal().intersects(b.getEnvelopeInternal()) and a.intersects(b):
            yield r, s, a.intersection(b).getArea(), a.getArea(), b.getArea()


def test_real_features_like_all_pairs(spark, sf001):
    rows = land.both_themes(spark, sf001).filter("year = 2025").select("theme", "region", "ogc_fid", "geometry")
    pieces = [r for r in L.with_pieces(rows).collect() if r.piece]
    pairs = list(all_pairs(spark, pieces))
    want = {}
    for r, s, shared, a, b in pairs:
        if r.region == s.region and shared > 1e-11:
            one, two = sorted(((r.theme, r.ogc_fid), (s.theme, s.ogc_fid)))
            want[r.region, *one, *two] = shared / min(a, b)
    got = {tuple(r)[:5]: r.share for r in land.run_overlap_check(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-3) for k in want)

    existing = sorted((r for r in pieces if r.theme == "existing"), key=lambda r: (r.region.encode(), r.ogc_fid))
    number = {(r.region, r.ogc_fid): i for i, r in enumerate(existing)}
    links = [(number[r.region, r.ogc_fid], number[s.region, s.ogc_fid]) for r, s, *_ in pairs if r.theme == s.theme == "existing"]
    sizes = defaultdict(int)
    for first in groups_of(len(existing), links):
        sizes[existing[first].region, existing[first].ogc_fid] += 1
    patches = land.run_mangrove_patches(spark, sf001).collect()
    assert {(r.region, r.ogc_fid): r.features for r in patches} == sizes


def test_area_report_subtotals(spark, sf001):
    rows = land.run_area_report(spark, sf001).collect()
    by = defaultdict(list)
    for r in rows:
        by[r.level].append(r)
    assert len(by["country"]) == 1 and len({(r.level, r.province, r.density) for r in rows}) == len(rows)
    for field in ("features", "declared_ha", "undeclared", "measured_ha"):
        assert sum(r[field] for r in by["density"]) == pytest.approx(by["country"][0][field])
        for p in by["province"]:
            assert sum(r[field] for r in by["density"] if r.province == p.province) == pytest.approx(p[field])
    source = source_table(spark, sf001, "existing").filter("year = 2025 AND geometry IS NOT NULL")
    assert by["country"][0].features == source.count()


@pytest.mark.parametrize("name", ["overlap_check", "mangrove_patches", "mangrove_change", "restoration_progress", "stand_history", "area_report"])
def test_dirty_and_empty_tables(spark, odd, name):
    assert getattr(land, f"run_{name}")(spark, odd).count() > 0
