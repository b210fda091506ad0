"""Readers for claims and related tables in Parquet, databases and text extracts."""
