"""Reading one feature table per region, with drifting columns and missing tables."""

import uuid

from pyspark.sql import functions as F

from tidewright.operators.catalog import validate_exports
from tidewright.session import work_dir
from tidewright.sources.geojson import read_geojson
from tidewright.sources.regions import read_region_tables
from tidewright.tables import read_table


def test_region_tables_union_by_name_and_report_missing(spark, odd):
    base = f"{work_dir(spark)}/regions-{uuid.uuid4().hex[:8]}"
    src = read_table(spark, odd, "existing_src").filter(F.col("year") == 2025)
    a, b = sorted(r.region for r in src.select("region").distinct().collect())[:2]
    src.filter(F.col("region") == a).select("ogc_fid", "geometry", "bpdas", "kab").write.parquet(f"{base}/{a}")
    src.filter(F.col("region") == b).select("ogc_fid", "geometry", F.col("kab").alias("KAB_X")).write.parquet(f"{base}/{b}")
    paths = {a: f"{base}/{a}", b: f"{base}/{b}", "absent": f"{base}/absent"}
    union, problems = read_region_tables(spark, paths, 2025)
    assert [p[0] for p in problems] == ["absent"]
    assert set(union.columns) == {"ogc_fid", "geometry", "bpdas", "kab", "KAB_X", "region", "year"}
    got = {r.region: r.n for r in union.groupBy("region").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {r.region: r.n for r in src.filter(F.col("region").isin(a, b)).groupBy("region").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want
    assert union.filter(F.col("region") == b).filter(F.col("bpdas").isNotNull()).count() == 0


# Documents made up for the test, some deliberately broken: text, reason of the reject, number of features.
DOCUMENTS = {
    "plain": (b'{"type":"FeatureCollection","features":[{"properties":{"bpdas":"a, ]}\\" b"},"geometry":{"type":"Point"}}, {} ,null,7 ,"x\xc3\xa9", [1]]}', None, 6),
    "features first": (b' {"features" : [ {"features":[1,2],"type":"x"} ], "type":"FeatureCollection"}\n', None, 1),
    "none": (b'{"type":"FeatureCollection","features":[]}', None, 0),
    "other type": (b'{"type":"Feature","features":[1]}', None, 1),
    "no array": (b'{"type":"FeatureCollection","features":{"a":1}}', "no features array", 0),
    "array": (b'[{"features":[]}]', "not a JSON object", 0),
    "number": (b"12", "not a JSON object", 0),
    "cut": (b'{"type":"FeatureCollection","features":[{"a":1},', "not JSON", 0),
    "trailing": (b'{"type":"FeatureCollection","features":[]} x', "not JSON", 0),
    "twice": (b'{"features":[],"features":[1]}', "not JSON", 0),
    "bad bytes": (b'{"features":["\xff\xfe"]}', "not JSON", 0),
    "utf-16": ('{"features":[]}'.encode("utf-16-le"), "not JSON", 0),
    "empty": (b"", "not JSON", 0),
    "null": (None, "not JSON", 0),
}


def test_collections_are_cut_into_features(spark):
    rows = [(f"{name}.geojson", content, 0) for name, (content, _, _) in DOCUMENTS.items()]
    files = spark.createDataFrame(rows, "path string, content binary, length long")
    features, rejects = read_geojson(files)
    assert {r.path[:-8]: r.reason for r in rejects.collect()} == {k: why for k, (_, why, _) in DOCUMENTS.items() if why}
    found = features.select("path", "idx", "geom_type", "bpdas", F.to_json("feature").alias("text")).collect()
    assert {k: sorted(r.idx for r in found if r.path[:-8] == k) for k in DOCUMENTS} == {k: list(range(n)) for k, (_, _, n) in DOCUMENTS.items()}
    plain = sorted((r for r in found if r.path == "plain.geojson"), key=lambda r: r.idx)
    assert (plain[0].geom_type, plain[0].bpdas) == ("Point", 'a, ]}" b')
    assert [r.text for r in plain[1:]] == ["{}", "null", "7", '"xé"', "[1]"]
    valid = {r.path[:-8]: (r.reason, r.features) for r in validate_exports(files).collect()}
    assert {k for k, v in valid.items() if v[0] == "ok"} == {"plain", "features first"} and valid["none"] == ("empty", 0)


def test_a_collection_of_200_megabytes(spark, tmp_path):
    feature = b'{"type":"Feature","properties":{"bpdas":"b","note":"%s"},"geometry":{"type":"Point","coordinates":[1,2]}}' % (b"x" * 9_900)
    n = 20_000
    with open(tmp_path / "large.geojson", "wb") as f:
        f.write(b'{"type":"FeatureCollection","features":[')
        f.writelines(feature + b"," for _ in range(n - 1))
        f.write(feature + b"]}")
    files = spark.read.format("binaryFile").load(f"file://{tmp_path}/large.geojson")
    assert files.select("length").first()[0] > 200_000_000
    verdict = validate_exports(files).first()
    assert (verdict.valid, verdict.features) == (True, n)
    features, rejects = read_geojson(files)
    assert features.agg(F.count_if((F.col("geom_type") == "Point") & (F.col("bpdas") == "b"))).first()[0] == n and rejects.isEmpty()
