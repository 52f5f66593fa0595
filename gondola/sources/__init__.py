"""Readers and writers: declared-schema table scans, CSV exports, Parquet stores, JDBC."""
