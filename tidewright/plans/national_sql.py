"""Reference SQL (DuckDB dialect) for the compiled national tables of one year."""

from __future__ import annotations

from tidewright import schemas
from tidewright.plans.compile_sql import publish_rule_sql

_MULTI_2D = """CASE WHEN geometry IS NULL THEN NULL ELSE struct_pack(
    type := CASE geometry.type WHEN 'Polygon' THEN 'MultiPolygon' WHEN 'Point' THEN 'MultiPoint'
                 WHEN 'LineString' THEN 'MultiLineString' ELSE geometry.type END,
    coords := list_transform(geometry.coords, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: v[1:2]))),
    part_types := geometry.part_types) END"""


def compiled_sql(theme: str, year: int = 2025) -> str:
    """The compiled ``theme`` table of ``year``: listed tables of live regions, attributes the
    table does not list set to NULL, NULL geometry dropped, QC gate, 2D Multi geometry."""
    attrs = ",\n    ".join(
        f"CASE WHEN list_contains(cols, '{name}') THEN {name} END AS {name}"
        for name, _ in schemas.attribute_columns(theme)
    )
    return f"""
WITH t AS (
    SELECT region, list(DISTINCT column_name) AS cols FROM source_columns
    WHERE theme = '{theme}' AND year = {year} GROUP BY region
    HAVING count(DISTINCT column_name) FILTER (WHERE column_name NOT IN ('ogc_fid', 'geometry')) > 0),
src AS (
    SELECT s.*, t.cols FROM {theme}_src s JOIN t ON s.region = t.region
    WHERE s.year = {year} AND s.geometry IS NOT NULL
      AND s.region IN (SELECT region FROM source_regions WHERE active AND reachable)),
per_id AS (
    SELECT region, ogc_fid, count_if({publish_rule_sql()}) AS n_passed
    FROM qc_reviews WHERE theme = '{theme}' AND year = {year} GROUP BY ALL),
gated AS (
    SELECT src.* FROM src LEFT JOIN per_id p ON src.region = p.region AND src.ogc_fid = p.ogc_fid,
         range(coalesce(p.n_passed, 1)::BIGINT) AS copies)
SELECT row_number() OVER (ORDER BY region, ogc_fid)::BIGINT AS feature_id, region, ogc_fid AS source_fid,
    {_MULTI_2D} AS geometry,
    {attrs}
FROM gated
"""


COMPILE_YEAR_SQL = compiled_sql("existing")
COMPILE_POTENSI_YEAR_SQL = compiled_sql("potensi")


def source_report_sql(year: int = 2025) -> str:
    """Per theme and region: why its table was or was not loaded, and the rows loaded."""
    return f"""
WITH themes AS (SELECT unnest(['existing', 'potensi']) AS theme),
listed AS (
    SELECT region, theme,
           count(DISTINCT column_name) FILTER (WHERE column_name NOT IN ('ogc_fid', 'geometry')) > 0 AS usable
    FROM source_columns WHERE year = {year} GROUP BY ALL),
counts AS (
    SELECT region, 'existing' AS theme, count(*) AS n FROM existing_src WHERE year = {year} GROUP BY region
    UNION ALL
    SELECT region, 'potensi' AS theme, count(*) AS n FROM potensi_src WHERE year = {year} GROUP BY region),
status AS (
    SELECT t.theme, r.region,
      CASE WHEN NOT r.active THEN 'inactive' WHEN NOT r.reachable THEN 'unreachable'
           WHEN l.region IS NULL THEN 'missing' WHEN NOT l.usable THEN 'skipped' ELSE 'loaded' END AS status,
      coalesce(c.n, 0) AS n
    FROM source_regions r CROSS JOIN themes t
    LEFT JOIN listed l ON r.region = l.region AND t.theme = l.theme
    LEFT JOIN counts c ON r.region = c.region AND t.theme = c.theme)
SELECT theme, region, status, (CASE WHEN status = 'loaded' THEN n ELSE 0 END)::BIGINT AS rows FROM status
"""


SOURCE_REPORT_SQL = source_report_sql()

ORACLES = {
    "compile_year": COMPILE_YEAR_SQL,
    "compile_potensi_year": COMPILE_POTENSI_YEAR_SQL,
    "source_report": SOURCE_REPORT_SQL,
}
