"""Writers: national tables, the append-only baseline, GeoJSON and Shapefile bundles."""
