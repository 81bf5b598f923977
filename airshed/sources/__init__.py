"""Readers of the raw tables, ingest jobs that write typed tables, and sinks."""
