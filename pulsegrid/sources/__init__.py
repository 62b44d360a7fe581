"""Readers for the job inputs: Parquet tables, file streams, archives and CSV extracts."""
