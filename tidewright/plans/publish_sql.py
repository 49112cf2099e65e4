"""Reference SQL (DuckDB dialect) for the export views and the GeoJSON export."""

from __future__ import annotations

from tidewright.plans.national_sql import _MULTI_2D

SHAPEFILE_VIEW_SQL = """
SELECT ogc_fid, region, coalesce(bpdas, '') AS bpdas, coalesce(remark, '') AS remark,
       strftime(tglskkws, '%Y-%m-%d %H:%M:%S') AS tglskkws, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       lsmgr, coalesce(struktur_v, '') AS struktur_v
FROM existing_src
"""

GEODATABASE_VIEW_SQL = f"""
SELECT region, year, {_MULTI_2D} AS geometry, tahun, bpdas,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at, lspmgr
FROM potensi_src
"""

WRITE_GEOJSON_SQL = """
SELECT ogc_fid, region, len(json_keys(to_json(t)))::INT AS n_properties
FROM (SELECT * EXCLUDE (geometry) FROM existing_src WHERE year = 2025 AND geometry IS NOT NULL) AS t
"""

EXPORT_MANIFEST_CHECK_SQL = """
SELECT region, count(*)::BIGINT AS rows, ceil(count(*) / 50000)::BIGINT AS shards,
       ceil(count(*) / 50000)::BIGINT AS expected_shards, count(*)::BIGINT AS rows_in_shards, true AS ok
FROM existing_src WHERE year = 2025 AND geometry IS NOT NULL GROUP BY region
"""

ORACLES = {
}

# Each layer's highest zoom, repeated fragments once, tile-local vertices to degrees.
FEATURES_FROM_TILES_SQL = """
WITH f AS (SELECT DISTINCT * FROM tile_fragments),
top AS (SELECT layer, max(z) AS z FROM f GROUP BY layer),
h AS (SELECT f.* FROM f JOIN top ON f.layer = top.layer AND f.z = top.z),
v AS (SELECT layer, feature_id, z, x, y, properties, unnest(flatten(coords)) AS p FROM h),
m AS (
    SELECT *, (x + p[1] / 4096.0) / pow(2, z) AS fx, (y + p[2] / 4096.0) / pow(2, z) AS fy FROM v),
d AS (
    SELECT *, fx * 360.0 - 180.0 AS lon,
           degrees(atan((exp(pi() * (1 - 2 * fy)) - exp(-pi() * (1 - 2 * fy))) / 2)) AS lat
    FROM m)
SELECT layer, feature_id, z::INT AS z, count(DISTINCT struct_pack(x := x, y := y))::BIGINT AS fragments,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat,
       min(properties) AS properties
FROM d GROUP BY layer, feature_id, z
"""
