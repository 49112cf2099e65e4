"""Readers for regional tables, databases, GeoJSON, decoder output and published files."""
