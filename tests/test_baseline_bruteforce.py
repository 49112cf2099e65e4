"""Shape-based queries against plain-Python versions over the sf0.01 and odd tables."""

from collections import Counter, defaultdict

import pytest

from tests import brute
from tidewright.plans import compile as compiling

FOLDERS = ["sf001", "odd"]


def classes(pairs):
    """The partition of ids induced by a key: a set of frozensets of ids."""
    groups = defaultdict(set)
    for ident, key in pairs:
        groups[key].add(ident)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_geometry_keys_match_brute_identities(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = compiling.run_geometry_keys(spark, root).collect()
    src = brute.rows(root, "SELECT region, ogc_fid, year, geometry FROM existing_src WHERE geometry IS NOT NULL")

    def ident(r):
        return (r["region"], r["ogc_fid"], r["year"])

    assert classes([(ident(r.asDict()), r.shape_key) for r in got]) == classes(
        [(ident(r), brute.shape(r["geometry"])) for r in src]
    )
    assert classes([(ident(r.asDict()), r.exact_key) for r in got]) == classes(
        [(ident(r), brute.spelling(r["geometry"])) for r in src]
    )


def _year_rows(root, year):
    src = brute.rows(root, f"SELECT region, ogc_fid, geometry FROM existing_src WHERE year = {year} AND geometry IS NOT NULL")
    return [r for r in src if brute.vertex_count(r["geometry"]) > 0]


def _latest(rows, key):
    """One row per key value: highest ogc_fid, then latest reviewed_at (NULL lowest)."""
    best = {}
    for r in rows:
        k = key(r)
        rank = (r["ogc_fid"], r.get("reviewed_at") is not None, r.get("reviewed_at"))
        if k not in best or rank > best[k][0]:
            best[k] = (rank, r)
    return [r for _, r in best.values()]


def simulate_refresh(root, year=2025, only_region=None, only_theme=None):
    """The refresh, row by row: per region and theme, baseline rows, then approved QC rows,
    then source rows, each by descending id; a row enters if its shape is new there."""
    active = {r["region"] for r in brute.rows(root, "SELECT region FROM source_regions WHERE active")}
    reviews = brute.rows(root, f"SELECT * FROM qc_reviews WHERE year = {year}")
    scopes = {(r["region"], r["theme"]) for r in reviews if r["region"] in active}
    if only_region:
        scopes = {(only_region, only_theme)}
    out, metrics = [], {}
    for region, theme in sorted(scopes):
        mine = [r for r in reviews if r["region"] == region and r["theme"] == theme]
        usable = [r for r in mine if r["qcstatus"] is not None and r["geometry"] is not None]
        unique = _latest(usable, lambda r: brute.spelling(r["geometry"]))
        approved = [r for r in unique if brute.baseline_rule(r["qcstatus"])]
        src = brute.rows(
            root,
            f"SELECT ogc_fid, geometry FROM {theme}_src WHERE year = {year} AND region = '{region}' AND geometry IS NOT NULL",
        )
        src_unique = _latest(src, lambda r: brute.spelling(r["geometry"]))
        held = brute.rows(
            root,
            f"SELECT source_fid, geometry FROM baseline_rows WHERE year = {year} AND region = '{region}' AND theme = '{theme}'",
        )
        seen = set()
        tiers = [
            ("baseline", sorted(held, key=lambda r: -r["source_fid"]), "source_fid"),
            ("qc", sorted(approved, key=lambda r: -r["ogc_fid"]), "ogc_fid"),
            ("source", sorted(src_unique, key=lambda r: -r["ogc_fid"]), "ogc_fid"),
        ]
        added = Counter()
        for origin, rows, id_col in tiers:
            for r in rows:
                s = brute.shape(r["geometry"])
                if s in seen:
                    continue
                seen.add(s)
                out.append((region, theme, origin, r[id_col]))
                added[origin] += 1
        metrics[(region, theme)] = (len(unique), len(approved), added["qc"], added["source"], len(approved) + added["source"])
    return out, metrics
