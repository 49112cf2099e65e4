"""Publishing past years again: policies, polygon coercion, reports and bundles."""

import json
import math
import zipfile
from pathlib import Path

import pytest

from tidewright.functions.strict_json import END_MARK
from tidewright.operators import repair as R
from tidewright.plans import backfill
from tidewright.schemas import GEOMETRY_TYPE
from tidewright.tables import read_table


def test_policies_and_force(spark):
    # Paths made up for the test.
    names = [
        "2019/existing/tiles/a.pmtiles", "2019/potensi/tiles/a.pmtiles", "2019/existing/shp/a.zip", "2019/potensi/shp/a.zip",
        "2020/existing/tiles/a.pmtiles", "2020/potensi/tiles/a.pmtiles.tmp",
    ]
    files = spark.createDataFrame([(f"s3a://made-up/{n}", 1) for n in names], "path string, length long")

    def actions(**options):
        return dict(backfill.year_actions(files, spark, 2019, 2021, **options).collect())

    assert actions() == {2019: "complete", 2020: "no_tiles", 2021: "no_tiles"}
    assert actions(force=True) == {2019: "convert", 2020: "no_tiles", 2021: "no_tiles"}
    assert actions(policy="any") == {2019: "convert", 2020: "convert", 2021: "no_tiles"}


def _feature(line: str):
    try:
        doc = json.loads(line.strip().removeprefix("\x1e").removesuffix(","))
    except ValueError:
        return None
    good = isinstance(doc, dict) and doc.get("type") == "Feature" and isinstance(doc.get("geometry"), dict)
    return doc if good else None


def test_rebuilt_downloads_hold_every_decoded_feature(spark, sf001, tmp_path):
    got = {r.line_id: r for r in backfill.rebuild_downloads(spark, sf001, 2019, 2024, str(tmp_path)).collect()}
    paths = [r.path for r in read_table(spark, sf001, "artifact_files").select("path").collect()]
    want = {}
    for r in read_table(spark, sf001, "decoder_lines").collect():
        tiled = any(f"/{r.year}/{r.theme}/tiles/" in p and p.endswith(".pmtiles") for p in paths)
        if tiled and (doc := _feature(r.line)):
            want[r.line_id] = doc
    dropped = {r.feature_id for r in spark.read.parquet(f"{tmp_path}/reports/dropped").collect()}
    assert set(got) | dropped == set(want) and not set(got) & dropped
    circle = 64 * 0.0001**2 * math.sin(math.pi / 32) / 2
    for line_id, r in got.items():
        doc = want[line_id]
        assert (r.ogc_fid, r.bpdas) == (doc["properties"].get("ogc_fid"), doc["properties"].get("bpdas"))
        assert r.area > 0 and (r.outcome == "buffered") == ("Polygon" not in doc["geometry"]["type"])
        if doc["geometry"]["type"] == "Point":
            assert r.area == pytest.approx(circle, rel=1e-6)
    assert spark.read.parquet(f"{tmp_path}/reports/errors").count() == 0
    manifests = spark.read.parquet(f"{tmp_path}/files/*/*/*/manifest").collect()
    assert sum(m.rows for m in manifests) == len(got) and all(Path(m.path).exists() for m in manifests)


def test_a_second_run_finds_its_years_complete(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = {(r.year, r.theme): r for r in backfill.backfill_years(spark, sf001, 2019, 2024, out).collect()}
    converted = {k for k, r in first.items() if r.action == "convert"}
    assert converted and spark.read.parquet(f"{out}/reports/errors").count() == 0
    live = backfill.Releases(spark, f"{out}/files").live()
    again = {(r.year, r.theme): r.action for r in backfill.backfill_years(spark, sf001, 2019, 2024, out).collect()}
    assert {again[k] for k in converted} == {"complete"}
    assert backfill.Releases(spark, f"{out}/files").live() == live


def test_every_attribute_reaches_the_download(spark, tmp_path):
    """Names made up for the test: equal but for case, dotted, blank, long, and used by the table itself."""
    values = {"KAB": "one", "kab": "two", "a.b": "three", "region": "west", "Geometry": "g", "long_attribute_1": "x", "long_attribute_2": None, "a b": ""}
    square = ("Polygon", [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]], None)
    rows = [(7, json.dumps(values), square)]
    features = spark.createDataFrame(rows, f"feature_id long, properties string, geometry {GEOMETRY_TYPE.simpleString()}")
    staged = backfill.stage_polygons(spark, features, f"{tmp_path}/staged")
    backfill.export_theme(spark, staged, "existing", 2020, f"{tmp_path}/files")
    listed = {r.attribute: (r.field, r.filled) for r in backfill.attribute_fields(staged.selectExpr("1 AS year", "properties"), ["year"]).collect()}
    assert set(listed) == set(values) and all(len(f) <= 10 for f, _ in listed.values())
    assert len({f.lower() for f, _ in listed.values()}) == len(values)
    assert listed["a.b"] == ("a.b", 1) and listed["a b"] == ("a b", 1) and listed["long_attribute_2"][1] == 0
    (path,) = Path(f"{tmp_path}/files").rglob("*.zip")
    with zipfile.ZipFile(path) as z:
        data = z.read(next(n for n in z.namelist() if n.endswith(".dbf")))
    names = [data[i : i + 11].split(b"\0")[0].decode() for i in range(32, int.from_bytes(data[8:10], "little") - 1, 32)]
    assert {f for f, _ in listed.values()} <= set(names)
    assert all(v.encode() in data for v in ("one", "two", "three", "west"))


def test_download_fields_of_all_decoder_lines(spark, odd):
    want = {}
    for r in read_table(spark, odd, "decoder_lines").collect():
        if doc := _feature(r.line):
            for name, value in (doc.get("properties") or {}).items():
                want[r.year, r.theme, name] = want.get((r.year, r.theme, name), 0) + (value is not None)
    got = backfill.run_download_fields(spark, odd).collect()
    assert {(r.year, r.theme, r.attribute): r.filled for r in got} == want


def test_decoder_lines_are_parsed_once_to_find_features(spark):
    """Decoder output made up for the test, with a repeated line, a broken one and an empty one."""
    point = '{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]},"properties":{"ogc_fid":3}}'
    texts = [f"\x1e{point},", point, '{"type":"Feature"', '{"type":"Feature","geometry":null}', "", None]
    lines = spark.createDataFrame([(i, 2020, "existing", t) for i, t in enumerate(texts)], "line_id long, year int, theme string, line string")
    features, rejects = backfill.decoded_features(lines)
    shaped = R.make_polygonal(features)
    plan = str(shaped._jdf.queryExecution().optimizedPlan().toString())
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert "Union" not in plan and sum(line.count(f',"{END_MARK}"]') for line in filters) == 1
    assert sorted((r.feature_id, r.ogc_fid, r.outcome) for r in shaped.collect()) == [(0, 3, "buffered"), (1, 3, "buffered")]
    assert sorted(r.line_id for r in rejects.collect()) == [2, 3]
