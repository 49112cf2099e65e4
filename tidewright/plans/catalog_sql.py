"""Reference SQL (DuckDB dialect) for the publishing-side queries, over the tables as views.

Each constant states what one query of :mod:`tidewright.plans.catalog` returns, written
independently of the DataFrame code, so the tests can compare the two.
"""

from __future__ import annotations

ARTIFACT_PATTERN_SQL = r"'^.*/(\d{4})/(existing|potensi)/(tiles|shp|gdb|geojson)/([^/]+)$'"

SCAN_ARTIFACTS_SQL = f"""
SELECT path, regexp_extract(path, {ARTIFACT_PATTERN_SQL}, 1)::INT AS year,
       regexp_extract(path, {ARTIFACT_PATTERN_SQL}, 2) AS theme,
       regexp_extract(path, {ARTIFACT_PATTERN_SQL}, 3) AS format, length AS size
FROM artifact_files WHERE regexp_matches(path, {ARTIFACT_PATTERN_SQL})
"""

ARTIFACT_MATRIX_SQL = f"""
WITH a AS ({SCAN_ARTIFACTS_SQL}),
y AS (SELECT range::INT AS year FROM range(2019, 2026))
SELECT y.year,
  coalesce(bool_or(theme = 'existing' AND format = 'tiles' AND path LIKE '%.pmtiles'), false) AS pmtiles_existing,
  coalesce(bool_or(theme = 'potensi' AND format = 'tiles' AND path LIKE '%.pmtiles'), false) AS pmtiles_potensi,
  coalesce(bool_or(theme = 'existing' AND format = 'shp' AND path LIKE '%.zip'), false) AS shp_existing,
  coalesce(bool_or(theme = 'potensi' AND format = 'shp' AND path LIKE '%.zip'), false) AS shp_potensi,
  coalesce(bool_or(theme = 'existing' AND format = 'gdb' AND path LIKE '%.gdb.zip'), false) AS gdb_existing,
  coalesce(bool_or(theme = 'potensi' AND format = 'gdb' AND path LIKE '%.gdb.zip'), false) AS gdb_potensi
FROM y LEFT JOIN a ON y.year = a.year GROUP BY y.year
"""

BACKFILL_CANDIDATES_SQL = f"""
WITH m AS ({ARTIFACT_MATRIX_SQL})
SELECT year,
  CASE WHEN NOT (pmtiles_existing OR pmtiles_potensi) THEN 'no_tiles'
       WHEN shp_existing AND shp_potensi AND gdb_existing AND gdb_potensi THEN 'complete'
       ELSE 'convert' END AS any_status,
  CASE WHEN year = 2025 THEN 'skipped'
       WHEN shp_existing AND shp_potensi THEN 'complete'
       WHEN NOT (pmtiles_existing AND pmtiles_potensi) THEN 'no_tiles'
       ELSE 'convert' END AS both_status
FROM m
"""

DATASET_MANIFEST_SQL = """
WITH z AS (
    SELECT regexp_extract(path, '/(\\d{4})/(existing|potensi)/shp/', 1)::INT AS year,
           regexp_extract(path, '/(\\d{4})/(existing|potensi)/shp/', 2) AS theme,
           path, length, md5(content) AS h
    FROM artifact_files WHERE regexp_matches(path, '/\\d{4}/(existing|potensi)/shp/[^/]+$') AND path LIKE '%.zip'),
g AS (
    SELECT year, theme, count(*)::BIGINT AS files, sum(length)::BIGINT AS size,
           CASE WHEN count(*) = 1 THEN min(h) ELSE md5(string_agg(h, '' ORDER BY path)) END AS md5
    FROM z GROUP BY ALL),
r AS (
    SELECT year, 'existing' AS theme, count(*) AS n FROM existing_src WHERE geometry IS NOT NULL GROUP BY year
    UNION ALL
    SELECT year, 'potensi' AS theme, count(*) AS n FROM potensi_src WHERE geometry IS NOT NULL GROUP BY year)
SELECT g.year, g.theme, g.files, g.size, g.md5, coalesce(r.n, 0)::BIGINT AS rows
FROM g LEFT JOIN r ON g.year = r.year AND g.theme = r.theme
"""

_DOCS = """
    SELECT path, CASE WHEN json_valid(decode(content)) THEN decode(content) END AS doc
    FROM artifact_files WHERE path LIKE '%.geojson'
"""

READ_GEOJSON_SQL = f"""
WITH d AS ({_DOCS}),
f AS (
    SELECT path, doc::JSON->'features' AS features FROM d
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc::JSON->'features') = 'ARRAY'),
e AS (SELECT path, features, unnest(range(json_array_length(features)::BIGINT)) AS idx FROM f)
SELECT path, idx::INT AS idx, features->(idx::INT)->'geometry'->>'type' AS geom_type,
       features->(idx::INT)->'properties'->>'bpdas' AS bpdas
FROM e
"""

SALVAGE_FEATURES_SQL = """
WITH c AS (
    SELECT line_id, year, theme,
      trim(regexp_replace(regexp_replace(line, '^[\\s\\x1e]+|[\\s\\x1e]+$', '', 'g'), ',$', '')) AS t
    FROM decoder_lines),
p AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM c)
SELECT line_id, year, theme, j::JSON->'geometry'->>'type' AS geom_type,
       TRY_CAST(j::JSON->'properties'->>'ogc_fid' AS BIGINT) AS ogc_fid,
       j::JSON->'properties'->>'bpdas' AS bpdas
FROM p
WHERE json_type(j) = 'OBJECT' AND (j::JSON->>'type') = 'Feature' AND json_type(j::JSON->'geometry') = 'OBJECT'
"""

ARTIFACT_NAMES_SQL = """
WITH s AS (SELECT DISTINCT slug FROM region_slugs), t AS (SELECT unnest(['existing', 'potensi']) AS theme)
SELECT slug, theme,
  CASE theme WHEN 'existing' THEN 'Peta Eksisting Mangrove 2025' ELSE 'Peta Potensi Mangrove 2025' END AS title,
  CASE theme WHEN 'existing' THEN 'Existing Mangrove 2025' ELSE 'Potensi Mangrove 2025' END AS layer_name,
  theme || '_' || slug || '_2025' AS region_layer,
  'AR_25K_PETAMANGROVE_' || upper(theme) || '_2025.zip' AS shp_name,
  'AR_25K_PETAMANGROVE_' || upper(theme) || '_2025.gdb.zip' AS gdb_name
FROM s, t
"""

UPSERT_LAYERS_SQL = """
WITH l AS (
    SELECT CASE theme WHEN 'existing' THEN 'Existing Mangrove ' ELSE 'Potensi Mangrove ' END || year AS nama
    FROM (SELECT unnest([2023, 2024, 2025]) AS year), (SELECT unnest(['existing', 'potensi']) AS theme))
SELECT r.nama, r.type,
       CASE WHEN r.type = 'layers' AND r.nama IN (SELECT nama FROM l) THEN 'updated' ELSE 'unchanged' END AS action,
       r.public
FROM layer_registry r
UNION ALL
SELECT nama, 'layers' AS type, 'inserted' AS action, true AS public
FROM l WHERE nama NOT IN (SELECT nama FROM layer_registry WHERE type = 'layers' AND nama IS NOT NULL)
"""

ORACLES = {
    "scan_artifacts": SCAN_ARTIFACTS_SQL,
    "artifact_matrix": ARTIFACT_MATRIX_SQL,
    "backfill_candidates": BACKFILL_CANDIDATES_SQL,
    "dataset_manifest": DATASET_MANIFEST_SQL,
    "read_geojson": READ_GEOJSON_SQL,
    "salvage_features": SALVAGE_FEATURES_SQL,
    "artifact_names": ARTIFACT_NAMES_SQL,
    "upsert_layers": UPSERT_LAYERS_SQL,
}
