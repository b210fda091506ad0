"""Output sinks: Parquet exports, updatable tables and console previews."""
