"""Reference SQL (DuckDB dialect) for the compile-side queries, over the tables as views.

Each constant states what one query of :mod:`tidewright.plans.compile` returns, written
independently of the DataFrame code, so the tests can compare the two.
"""

from __future__ import annotations

# A checklist as a JSON list of elements: '[]' unless the text parses as a JSON array.
_ITEMS = (
    "from_json(CASE WHEN json_valid({q}) AND json_type({q}) = 'ARRAY' THEN {q} ELSE '[]' END, '[\"JSON\"]')"
)


def _is_array(q: str) -> str:
    return f"coalesce(json_valid({q}) AND json_type(CASE WHEN json_valid({q}) THEN {q} ELSE 'null' END) = 'ARRAY', false)"


def publish_rule_sql(q: str = "qcstatus") -> str:
    """The publish verdict of checklist column ``q``."""
    items = _ITEMS.format(q=q)
    return f"""({_is_array(q)} AND NOT EXISTS (
        SELECT 1 FROM (SELECT unnest({items}) AS e) AS _i
        WHERE coalesce(json_type(e) = 'OBJECT', false)
          AND (e->>'title') IS NOT NULL AND lower(e->>'title') <> 'remarks'
          AND ((e->>'value') IS NULL OR lower(e->>'value') NOT IN ('true', 'valid'))))"""


BASELINE_VALUES = "('true', 'sesuai', 'lengkap', 'sudah sesuai semua', 'sudah sesuai Sebagian', 'tidak terdapat gap/overlap poligon')"


def baseline_rule_sql(q: str = "qcstatus") -> str:
    """The baseline verdict of checklist column ``q``."""
    items = _ITEMS.format(q=q)
    return f"""({_is_array(q)} AND json_array_length(CASE WHEN {_is_array(q)} THEN {q} ELSE '[]' END) > 0
      AND NOT EXISTS (
        SELECT 1 FROM (SELECT unnest({items}) AS e) AS _i
        WHERE coalesce(json_type(e) = 'OBJECT', false)
          AND position('remark' IN lower(coalesce(e->>'title', ''))) = 0
          AND NOT coalesce(json_type(e->'value') = 'VARCHAR' AND (e->>'value') IN {BASELINE_VALUES}, false)))"""


QC_PUBLISH_RULE_SQL = f"""
SELECT ogc_fid, region, theme, year, reviewed_at, {publish_rule_sql()} AS passed FROM qc_reviews
"""

QC_BASELINE_RULE_SQL = f"""
SELECT ogc_fid, region, theme, year, reviewed_at, {baseline_rule_sql()} AS passed FROM qc_reviews
"""

_SOURCES_2025 = """
    SELECT region, 'existing' AS theme, year, ogc_fid FROM existing_src WHERE year = 2025 AND geometry IS NOT NULL
    UNION ALL
    SELECT region, 'potensi' AS theme, year, ogc_fid FROM potensi_src WHERE year = 2025 AND geometry IS NOT NULL
"""

PUBLISH_COUNTS_SQL = f"""
WITH src AS ({_SOURCES_2025}),
per_id AS (
    SELECT region, theme, year, ogc_fid, count_if({publish_rule_sql()}) AS n_passed
    FROM qc_reviews WHERE year = 2025 GROUP BY ALL)
SELECT s.region, s.theme, sum(coalesce(p.n_passed, 1))::BIGINT AS n
FROM src s LEFT JOIN per_id p
  ON s.region = p.region AND s.theme = p.theme AND s.year = p.year AND s.ogc_fid = p.ogc_fid
GROUP BY ALL HAVING sum(coalesce(p.n_passed, 1)) > 0
"""

QC_GATE_SQL = f"""
WITH src AS (SELECT region, year, ogc_fid, bpdas FROM existing_src WHERE year = 2025 AND geometry IS NOT NULL),
per_id AS (
    SELECT region, year, ogc_fid, count_if({publish_rule_sql()}) AS n_passed
    FROM qc_reviews WHERE year = 2025 AND theme = 'existing' GROUP BY ALL)
SELECT s.region, s.ogc_fid, p.ogc_fid IS NOT NULL AS reviewed, s.bpdas
FROM src s LEFT JOIN per_id p ON s.region = p.region AND s.year = p.year AND s.ogc_fid = p.ogc_fid,
     range(coalesce(p.n_passed, 1)::BIGINT) AS copies
"""

SCAN_REGIONS_SQL = """
WITH listed AS (SELECT DISTINCT region FROM source_columns WHERE theme = 'existing' AND year = 2025),
counts AS (SELECT region, count(*) AS n FROM existing_src WHERE year = 2025 GROUP BY region),
status AS (
    SELECT r.region,
      CASE WHEN NOT r.active THEN 'inactive' WHEN NOT r.reachable THEN 'unreachable'
           WHEN l.region IS NULL THEN 'missing' ELSE 'loaded' END AS status,
      coalesce(c.n, 0) AS n
    FROM source_regions r LEFT JOIN listed l ON r.region = l.region LEFT JOIN counts c ON r.region = c.region)
SELECT region, status, (CASE WHEN status = 'loaded' THEN n ELSE 0 END)::BIGINT AS rows FROM status
"""

SOURCE_COVERAGE_SQL = """
WITH t AS (
    SELECT region, bool_or(theme = 'existing') AS e, bool_or(theme = 'potensi') AS p
    FROM source_columns WHERE year = 2025 GROUP BY region),
f AS (
    SELECT r.region, coalesce(r.reachable AND t.e, false) AS has_existing,
           coalesce(r.reachable AND t.p, false) AS has_potensi
    FROM source_regions r LEFT JOIN t ON r.region = t.region WHERE r.active)
SELECT region, has_existing, has_potensi,
  CASE WHEN has_existing AND has_potensi THEN 'both' WHEN has_existing THEN 'existing_only'
       WHEN has_potensi THEN 'potensi_only' ELSE 'none' END AS coverage
FROM f
"""


def _conformed_sql(columns: list[str]) -> str:
    picks = ",\n    ".join(
        f"CASE WHEN list_contains(t.cols, '{c}') THEN s.{c} END AS {c}" for c in columns
    )
    return f"""
WITH t AS (
    SELECT region, list(DISTINCT column_name) AS cols FROM source_columns
    WHERE theme = 'existing' AND year = 2025 GROUP BY region
    HAVING count(DISTINCT column_name) FILTER (WHERE column_name NOT IN ('ogc_fid', 'geometry')) > 0)
SELECT s.region, s.ogc_fid,
    {picks}
FROM existing_src s JOIN t ON s.region = t.region
WHERE s.year = 2025
"""


CONFORM_SCHEMA_SQL = _conformed_sql(
    ["geometry", "bpdas", "kttj", "lsmgr", "tglskkws", "kawasan", "kab", "prov", "remark"]
).replace("CASE WHEN list_contains(t.cols, 'geometry') THEN s.geometry END AS geometry", "s.geometry")

UNION_REGIONS_SQL = _conformed_sql(["bpdas", "kab", "lsmgr"])

QC_PROGRESS_SQL = f"""
WITH src AS (
    SELECT region, 'existing' AS theme, year, ogc_fid FROM existing_src WHERE geometry IS NOT NULL
    UNION ALL
    SELECT region, 'potensi' AS theme, year, ogc_fid FROM potensi_src WHERE geometry IS NOT NULL),
per_id AS (
    SELECT region, theme, year, ogc_fid, count(*) AS n_reviews, count_if({publish_rule_sql()}) AS n_passed
    FROM qc_reviews GROUP BY ALL),
ids AS (SELECT DISTINCT region, theme, year, ogc_fid FROM src),
orphans AS (
    SELECT p.region, p.theme, p.year, sum(p.n_reviews) AS orphan_reviews
    FROM per_id p ANTI JOIN ids i
      ON p.region = i.region AND p.theme = i.theme AND p.year = i.year AND p.ogc_fid = i.ogc_fid
    GROUP BY ALL),
agg AS (
    SELECT s.region, s.theme, s.year, count(*) AS features, count(p.ogc_fid) AS reviewed,
           sum(coalesce(p.n_passed, 1)) AS published
    FROM src s LEFT JOIN per_id p
      ON s.region = p.region AND s.theme = p.theme AND s.year = p.year AND s.ogc_fid = p.ogc_fid
    GROUP BY ALL)
SELECT a.region, a.theme, a.year, a.features::BIGINT AS features, a.reviewed::BIGINT AS reviewed,
       a.published::BIGINT AS published, coalesce(o.orphan_reviews, 0)::BIGINT AS orphan_reviews
FROM agg a LEFT JOIN orphans o ON a.region = o.region AND a.theme = o.theme AND a.year = o.year
"""

QC_RULE_DISAGREEMENT_SQL = f"""
WITH v AS (SELECT region, theme, year, {publish_rule_sql()} AS p, {baseline_rule_sql()} AS b FROM qc_reviews)
SELECT region, theme, year, count(*)::BIGINT AS total, count_if(p AND NOT b)::BIGINT AS publish_only,
       count_if(b AND NOT p)::BIGINT AS baseline_only, count_if(p AND b)::BIGINT AS both
FROM v GROUP BY ALL
"""

FEATURE_COUNTS_SQL = """
WITH src AS (
    SELECT region, 'existing' AS theme FROM existing_src WHERE year = 2025 AND geometry IS NOT NULL
    UNION ALL
    SELECT region, 'potensi' AS theme FROM potensi_src WHERE year = 2025 AND geometry IS NOT NULL)
SELECT region, theme, count(*)::BIGINT AS n FROM src GROUP BY region, theme
UNION ALL
SELECT NULL AS region, theme, count(*)::BIGINT AS n FROM src GROUP BY theme
"""

DISTINCT_REGIONS_SQL = """
SELECT DISTINCT bpdas FROM existing_src
WHERE year = 2025 AND geometry IS NOT NULL AND bpdas IS NOT NULL AND bpdas <> ''
ORDER BY bpdas
"""

YEARLY_COUNTS_SQL = """
WITH src AS (
    SELECT 'existing' AS theme, year, region, geometry IS NOT NULL AS g, created_at FROM existing_src
    UNION ALL
    SELECT 'potensi' AS theme, year, region, geometry IS NOT NULL AS g, created_at FROM potensi_src)
SELECT theme, year, count_if(g)::BIGINT AS features, count_if(NOT g)::BIGINT AS missing_geometry,
       count_if(g AND year(created_at) > year)::BIGINT AS late, count(DISTINCT region)::BIGINT AS regions
FROM src GROUP BY ALL
"""

_VERTICES = "len(flatten(flatten(geometry.coords)))"

DROP_MISSING_GEOMETRY_SQL = f"""
SELECT ogc_fid, region, year, geometry FROM existing_src
WHERE geometry IS NOT NULL AND coalesce({_VERTICES}, 0) > 0
"""

NORMALIZE_GEOMETRY_SQL = """
SELECT region, ogc_fid, year,
  CASE WHEN geometry IS NULL THEN NULL ELSE struct_pack(
    type := CASE geometry.type WHEN 'Polygon' THEN 'MultiPolygon' WHEN 'Point' THEN 'MultiPoint'
                 WHEN 'LineString' THEN 'MultiLineString' ELSE geometry.type END,
    coords := list_transform(geometry.coords, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: v[1:2]))),
    part_types := geometry.part_types) END AS geometry
FROM existing_src
"""

GEOMETRY_PROFILE_SQL = f"""
SELECT coalesce(geometry.type, 'NULL') AS geom_type, count(*)::BIGINT AS n,
       count_if(geometry IS NOT NULL AND coalesce({_VERTICES}, 0) = 0)::BIGINT AS empty,
       coalesce(geometry.type, 'NULL') IN ('Polygon', 'MultiPolygon') AS polygonal
FROM potensi_src GROUP BY ALL
"""

STAMP_REGION_SQL = "SELECT ogc_fid, region, year, region AS bpdas FROM existing_src"

ASSIGN_FEATURE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY region, ogc_fid)::BIGINT AS feature_id, region, ogc_fid AS source_fid
FROM existing_src WHERE year = 2025
"""

_NATIONAL = {
    "existing": (
        "ogc_fid geometry bpdas kttj smbdt thnbuat ints remark struktur_v lsmgr shape_leng shape_area namobj "
        "fcode lcode srs_id metadata kode_prov fungsikws noskkws tglskkws lskkws kawasan konservasi kab prov "
        "status_p alasan_p kttj_p catatan_p"
    ),
    "potensi": (
        "ogc_fid geometry tahun objectid bpdas kab prov smbrdt thnbuat ints ktrgn keterangan alasan remark "
        "klshtn kws namobj kawasan lspmgr status_p alasan_p ptrmgr_p catatan_p"
    ),
}


def _national_list(theme: str) -> str:
    return "[" + ", ".join(f"'{c}'" for c in _NATIONAL[theme].split()) + "]"


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH t AS (
    SELECT region, theme, year, list(DISTINCT column_name) AS listed FROM source_columns GROUP BY ALL),
n AS (
    SELECT *, CASE theme WHEN 'existing' THEN {_national_list('existing')} ELSE {_national_list('potensi')} END AS nat
    FROM t),
d AS (
    SELECT *, list_filter(nat, lambda c: NOT list_contains(listed, c)) AS missing,
              list_filter(listed, lambda c: NOT list_contains(nat, c)) AS extra
    FROM n)
SELECT region, theme, year, len(missing)::INT AS missing, len(extra)::INT AS extra,
       len(list_filter(extra, lambda c: list_contains(list_transform(missing, lambda m: lower(m)), lower(c))))::INT AS case_only,
       len(list_filter(listed, lambda c: c NOT IN ('ogc_fid', 'geometry'))) > 0 AS usable
FROM d
"""

FAILING_CHECKS_SQL = f"""
WITH e AS (
    SELECT unnest({_ITEMS.format(q='qcstatus')}) AS e FROM qc_reviews),
c AS (
    SELECT e->>'title' AS title,
           NOT coalesce(json_type(e->'value') = 'VARCHAR' AND (e->>'value') IN {BASELINE_VALUES}, false) AS failed
    FROM e
    WHERE coalesce(json_type(e) = 'OBJECT', false) AND json_type(e->'title') = 'VARCHAR'
      AND position('remark' IN lower(e->>'title')) = 0),
g AS (SELECT title, count(*)::BIGINT AS checked, count_if(failed)::BIGINT AS failed FROM c GROUP BY title)
SELECT title, checked, failed, (row_number() OVER (ORDER BY failed DESC, title ASC))::INT AS rank FROM g
"""

CHECKLIST_SAMPLE_SQL = f"""
WITH first AS (
    SELECT * FROM qc_reviews WHERE {baseline_rule_sql()}
    ORDER BY region, theme, year, ogc_fid, reviewed_at NULLS FIRST LIMIT 1),
items AS (
    SELECT region, ogc_fid, unnest(range(len({_ITEMS.format(q='qcstatus')}))) AS pos,
           {_ITEMS.format(q='qcstatus')} AS arr FROM first)
SELECT region, ogc_fid, pos::INT AS pos, arr[pos + 1]->>'title' AS title, arr[pos + 1]->>'value' AS value
FROM items
WHERE coalesce(json_type(arr[pos + 1]) = 'OBJECT', false)
  AND position('remark' IN lower(coalesce(arr[pos + 1]->>'title', ''))) = 0
"""

def _lengths(theme: str, attributes: str) -> str:
    """Every text value of a source table with geometry, one row each, without spaces at its end."""
    return f"""SELECT '{theme}' AS theme, region, year, ogc_fid, attribute, length(rtrim(value, ' ')) AS length
        FROM (UNPIVOT (SELECT * FROM {theme}_src WHERE geometry IS NOT NULL) ON {attributes} INTO NAME attribute VALUE value)"""


OVERSIZED_VALUES_SQL = f"""
WITH found AS (
    {_lengths("existing", "bpdas, kttj, thnbuat, ints, struktur_v, namobj, fcode, lcode, metadata, kode_prov, fungsikws, noskkws, kawasan, konservasi, kab, prov, status_p, kttj_p")}
    UNION ALL
    {_lengths("potensi", "tahun, bpdas, kab, prov, thnbuat, ints, klshtn, kws, namobj, kawasan, status_p, ptrmgr_p")}
), limited AS (
    SELECT *, CASE WHEN attribute = 'kode_prov' THEN 10 WHEN attribute IN ('thnbuat', 'tahun', 'fcode', 'lcode') THEN 50 ELSE 255 END AS max_length
    FROM found
)
SELECT theme, region, year, ogc_fid, attribute, length::INT AS length, max_length FROM limited l
WHERE length > max_length AND EXISTS (
    SELECT 1 FROM source_columns c
    WHERE c.region = l.region AND c.theme = l.theme AND c.year = l.year AND c.column_name = l.attribute)
"""

ORACLES = {
    "qc_publish_rule": QC_PUBLISH_RULE_SQL,
    "qc_baseline_rule": QC_BASELINE_RULE_SQL,
    "publish_counts": PUBLISH_COUNTS_SQL,
    "qc_gate": QC_GATE_SQL,
    "scan_regions": SCAN_REGIONS_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "conform_schema": CONFORM_SCHEMA_SQL,
    "union_regions": UNION_REGIONS_SQL,
    "qc_progress": QC_PROGRESS_SQL,
    "qc_rule_disagreement": QC_RULE_DISAGREEMENT_SQL,
    "feature_counts": FEATURE_COUNTS_SQL,
    "distinct_regions": DISTINCT_REGIONS_SQL,
    "yearly_counts": YEARLY_COUNTS_SQL,
    "drop_missing_geometry": DROP_MISSING_GEOMETRY_SQL,
    "normalize_geometry": NORMALIZE_GEOMETRY_SQL,
    "geometry_profile": GEOMETRY_PROFILE_SQL,
    "stamp_region": STAMP_REGION_SQL,
    "assign_feature_ids": ASSIGN_FEATURE_IDS_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "failing_checks": FAILING_CHECKS_SQL,
    "checklist_sample": CHECKLIST_SAMPLE_SQL,
    "oversized_values": OVERSIZED_VALUES_SQL,
}
