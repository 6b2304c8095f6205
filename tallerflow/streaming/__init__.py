"""Structured Streaming versions of the dump-line ingest."""
