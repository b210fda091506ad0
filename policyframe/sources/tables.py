"""Table sources and the claims loader shared by all jobs."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from policyframe.functions.money import net_claim
from policyframe.sources.schemas import (
    CHANGES_SCHEMA,
    CLAIM_COLUMNS,
    REQUIRED_CLAIM_COLUMNS,
    require_columns,
)


class TableSource(Protocol):
    """Interface for reading tables by name."""

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of the table. Every action on the result sees the same rows."""


@dataclass(frozen=True)
class ParquetFolder:
    """A table source in which each table is a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the table using its stored schema."""
        return self.spark.read.parquet(self.path(table))


def prepare_claims(raw_df: DataFrame) -> DataFrame:
    """Lowercase claim column names, validate required columns, and add ``net_claim``. Values are unchanged."""
    renames = {
        name: name.lower()
        for name in raw_df.columns
        if name.lower() in CLAIM_COLUMNS and not name.islower()
    }
    claims = require_columns(
        raw_df.withColumnsRenamed(renames), REQUIRED_CLAIM_COLUMNS, "claims"
    )
    return claims.withColumn("net_claim", net_claim())


def load_claims(source: TableSource, table: str = "claims") -> DataFrame:
    """Load claims from any source, preserving duplicates, and add ``net_claim``."""
    return prepare_claims(source.read(table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a Parquet folder."""
    return ParquetFolder(spark, data_dir).read(table)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``claims`` table from a Parquet folder and add ``net_claim``."""
    return load_claims(ParquetFolder(spark, data_dir))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``claim_changes`` table from a Parquet folder and validate required columns."""
    return require_columns(
        read_table(spark, data_dir, "claim_changes"), CHANGES_SCHEMA.names, "change log"
    )
