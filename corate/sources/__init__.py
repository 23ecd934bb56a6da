"""Readers and writers: parquet tables, raw comma-separated rating text, pair and prediction files."""
