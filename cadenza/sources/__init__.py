"""Readers and writers: Parquet tables, CSV files, catalog tables, feed lines."""
