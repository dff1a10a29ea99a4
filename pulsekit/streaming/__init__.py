"""Structured Streaming forms of the ingest, summary and monitor jobs."""
