"""Structured Streaming versions of the ingest, load and rollup jobs."""
