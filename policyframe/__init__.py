"""Insurance claims analytics on Apache Spark.

Each domain package provides DataFrame transformations and a ``jobs`` module that runs them
on a directory of Parquet tables. ``policyframe.plans`` orchestrates the main sections.
"""

__version__ = "0.1.0"
