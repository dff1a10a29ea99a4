"""Readers for landed topics and stored tables, and idempotent sinks."""
