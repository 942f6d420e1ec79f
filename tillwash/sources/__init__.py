"""Readers and writers for Parquet tables, CSV directories, temporary views and warehouse tables."""
