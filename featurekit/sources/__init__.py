"""Readers and writers: Parquet tables, specimen CSV lines and CSV folders."""
