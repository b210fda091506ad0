"""Column expressions shared by all jobs: money, dates, names, scoring scales and data quality rules."""
