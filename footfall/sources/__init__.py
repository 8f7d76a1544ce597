"""Readers for Parquet tables, delimited text directories and partitioned record logs."""
