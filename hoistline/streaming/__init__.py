"""Incremental ingest of files that arrive over time."""
