"""Readers and writers: Parquet input tables, CSV exports, and the published sinks."""
