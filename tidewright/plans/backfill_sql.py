"""Reference SQL (DuckDB dialect) for the backfill job's per-year actions and counts."""

from __future__ import annotations

BACKFILL_YEARS_SQL = r"""
WITH a AS (
    SELECT regexp_extract(path, '^.*/(\d{4})/(existing|potensi)/(tiles|shp|gdb|geojson)/([^/]+)$', 1)::INT AS year,
           regexp_extract(path, '^.*/(\d{4})/(existing|potensi)/(tiles|shp|gdb|geojson)/([^/]+)$', 2) AS theme,
           regexp_extract(path, '^.*/(\d{4})/(existing|potensi)/(tiles|shp|gdb|geojson)/([^/]+)$', 3) AS format,
           path
    FROM artifact_files WHERE regexp_matches(path, '^.*/(\d{4})/(existing|potensi)/(tiles|shp|gdb|geojson)/([^/]+)$')),
y AS (
    SELECT r.range::INT AS year,
      coalesce(bool_or(theme = 'existing' AND format = 'tiles' AND path LIKE '%.pmtiles'), false) AS te,
      coalesce(bool_or(theme = 'potensi' AND format = 'tiles' AND path LIKE '%.pmtiles'), false) AS tp,
      coalesce(bool_or(theme = 'existing' AND format = 'shp' AND path LIKE '%.zip'), false) AS se,
      coalesce(bool_or(theme = 'potensi' AND format = 'shp' AND path LIKE '%.zip'), false) AS sp
    FROM range(2019, 2025) r LEFT JOIN a ON a.year = r.range GROUP BY r.range),
act AS (
    SELECT year, CASE WHEN se AND sp THEN 'complete' WHEN NOT (te AND tp) THEN 'no_tiles' ELSE 'convert' END AS action
    FROM y),
top AS (SELECT layer, max(z) AS z FROM tile_fragments GROUP BY layer),
n AS (
    SELECT f.layer, count(DISTINCT f.feature_id) AS k FROM tile_fragments f
    JOIN top ON f.layer = top.layer AND f.z = top.z GROUP BY f.layer)
SELECT act.year, t.theme, act.action,
       (CASE WHEN act.action = 'convert' THEN coalesce(n.k, 0) ELSE 0 END)::BIGINT AS features
FROM act CROSS JOIN (SELECT unnest(['existing', 'potensi']) AS theme) t
LEFT JOIN n ON n.layer = t.theme || '_' || act.year
"""

ORACLES = {"backfill_years": BACKFILL_YEARS_SQL}
