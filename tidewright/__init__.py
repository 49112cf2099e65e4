"""tidewright: consolidate, deduplicate and publish regional mangrove polygon data on Spark.

The package is organised by role:

* ``functions``  - column expressions (QC checklist rules, geometry identity keys, slugs,
  artifact names, Web Mercator tile math) that stay inside Catalyst.
* ``sources``    - readers for regional tables, databases, GeoJSON, decoder dumps and the
  published-file listing.
* ``operators``  - DataFrame-to-DataFrame steps (schema conforming, QC gating, baseline
  deduplication, catalog merges, aggregations, tiles, geometry repair).
* ``sinks``      - writers for the national table, the append-only baseline, GeoJSON and
  zipped Shapefile bundles.
* ``plans``      - the end-to-end jobs (compile a year, refresh the baseline, backfill past
  years) and runners that apply one operator to a folder of tables.
* ``streaming``  - the row-local salvage step applied to a stream of decoder output.
"""

__version__ = "0.1.0"
