"""Readers and writers: Parquet tables, CSV exports, catalog tables."""
