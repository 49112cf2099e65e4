"""Reference SQL (DuckDB dialect) for the baseline deduplication queries."""

# The exact spelling of a geometry: type, every ordinate in order (negative zero folded to
# zero by adding 0.0) and the part types.
EXACT_SPELLING = """struct_pack(
    t := geometry.type,
    c := list_transform(geometry.coords, lambda p: list_transform(p, lambda r: list_transform(r,
            lambda v: list_transform(v, lambda x: x + 0.0)))),
    p := geometry.part_types)"""

LATEST_PER_GEOMETRY_SQL = f"""
WITH u AS (
    SELECT *, {EXACT_SPELLING} AS spelling FROM qc_reviews
    WHERE qcstatus IS NOT NULL AND geometry IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region, theme, year, spelling
        ORDER BY ogc_fid DESC, reviewed_at DESC NULLS LAST, qcstatus DESC) AS rn
    FROM u)
SELECT region, theme, year, ogc_fid, reviewed_at, qcstatus FROM ranked WHERE rn = 1
"""

ORACLES = {}
