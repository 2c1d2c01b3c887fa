"""Readers and writers: topics, files, Parquet tables and SQL databases."""
