"""Releasing staged downloads: whole themes only, with true digests."""

import datetime as dt
import hashlib
import io
import zipfile
from pathlib import Path

import pytest

from tests import sqlcheck
from tidewright.operators import catalog as C
from tidewright.plans import release

TITLES = {"existing": "Peta Eksisting Mangrove 2025", "potensi": "Peta Potensi Mangrove 2025"}


def table_rows(root, sql):
    found = sqlcheck.duck_connection(root).execute(sql)
    return [dict(zip([d[0] for d in found.description], r)) for r in found.fetchall()]


def bundle(*suffixes, size=1200):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for s in suffixes:
            z.writestr(f"a{s}", b"x" * size)
    return data.getvalue()


def sound(content):
    try:
        names = [n.lower() for n in zipfile.ZipFile(io.BytesIO(content)).namelist()]
    except zipfile.BadZipFile:
        return False
    return len(content) >= 1000 and all(any(n.endswith(s) for n in names) for s in (".shp", ".shx", ".dbf"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_catalog_after_the_release(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {r.id: r for r in release.run_release_downloads(spark, root).collect()}
    want = {}
    for theme, title in TITLES.items():
        files = sorted((r["path"], r["content"]) for r in table_rows(root, "SELECT path, content FROM release_files") if f"/2025/{theme}/shp/" in r["path"] and r["path"].endswith(".zip"))
        if files and all(sound(c) for _, c in files):
            digests = [hashlib.md5(c).hexdigest() for _, c in files]
            rows = table_rows(root, f"SELECT count(*) AS n FROM {theme}_src WHERE year = 2025 AND geometry IS NOT NULL")[0]["n"]
            md5 = digests[0] if len(digests) == 1 else hashlib.md5("".join(digests).encode()).hexdigest()
            want[title] = (rows, md5, sum(len(c) for _, c in files), False, True)
    for old in table_rows(root, "SELECT * FROM dataset_catalog"):
        r = got.pop(old["id"])
        assert tuple(r)[2:] == want.get(old["title"], (old["rows"], old["md5"], old["size"], old["process"], False))
    assert not got


def test_a_theme_with_a_damaged_bundle_stays_back(spark, tmp_path):
    """Bundles made up for the test."""
    good = bundle(".SHP", ".shx", ".dbf")
    files = [("s/2025/existing/shp/b.zip", good), ("s/2025/existing/shp/a.zip", good + b"1"), ("s/2025/potensi/shp/a.zip", good), ("s/2025/potensi/shp/b.zip", bundle(".shp", ".dbf")), ("s/2025/potensi/shp/c.zip", b"x" * 2000), ("s/2025/potensi/shp/d.zip.tmp", b"")]
    table = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files], "path string, length long, content binary")
    catalog = spark.createDataFrame([(i, t, 1, "m", None, 5, None, None, None, True) for i, t in enumerate([*TITLES.values(), None])], "id long, title string, rows int, md5 string, date_created timestamp, size long, gdb_url string, shp_url string, map_url string, process boolean")
    counts = spark.createDataFrame([(2025, "existing", 9)], "year int, theme string, rows long")
    out = str(tmp_path)
    for _ in range(2):
        after = {r.id: r for r in release.release_downloads(spark, table, catalog, counts, 2025, out, dt.datetime(2026, 1, 1)).collect()}
        assert [after[i].released for i in range(3)] == [True, False, False] and after[0].rows == 9 and after[0].shp_url
    faults = {r.path[-5:]: r.fault for r in spark.read.parquet(f"{out}/reports/faults").collect()}
    assert faults == {"b.zip": "missing_member", "c.zip": "not_zip"}
    live = Path(sorted(Path(out, "downloads/2025").glob("_current.*"))[-1].read_text())
    assert sorted(str(p.relative_to(live)) for p in live.rglob("*.zip")) == ["existing/shp/a.zip", "existing/shp/b.zip"]
    assert C.MIN_BUNDLE_BYTES == 1000
