"""Readers and writers: Parquet tables, landed JSON responses, CSV exports."""
