"""Readers: Parquet tables, delimited and text files, topics and catalog tables."""
