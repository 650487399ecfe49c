"""Readers and writers: parquet tables, text files and skip-pattern sets."""
