"""Incremental processing of review exports as they land (Structured Streaming)."""
